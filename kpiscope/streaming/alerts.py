"""Alerts for companies whose runway falls below a limit, appended as KPI submissions stream in.

A company's runway is that of its latest month so far, by the last submission for that month.  Every
micro-batch holds all submissions that are new, and window functions follow them in the order of their report times, so
no Python code keeps state.  What a micro-batch needs of earlier ones is one row per company.

Alerts and company rows are written to a folder named by the micro-batch.  A micro-batch that is repeated after a stop
starts from the same earlier rows and replaces its own folders, so alerts are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiscope.functions import nan_to_null
from kpiscope.session import settled
from kpiscope.sources import MONTHLY_METRICS_SCHEMA

RUNWAY_LIMIT = 6.0
_ALERTS = ("submission_id long, startup_id string, month string, runway_months double, previous_runway double, "
           "reported_at timestamp, batch long")
_COMPANIES = ("startup_id string, seen struct<reported_at: timestamp, submission_id: long>, last_month string, "
              "last_runway double, batch long")


def runway_falls(submissions: DataFrame, companies: DataFrame, limit: float = RUNWAY_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(alerts, companies afterwards) for new ``submissions``, given ``companies`` as earlier ones left them.

    A submission that is not newer than the last one seen of its company is a re-delivery or came too late, and is passed
    over.  Only submissions that set a company's runway are put in order, month by month, so a company that reports all
    the time is spread over as many tasks as it has months.
    """
    key, at = ["startup_id", "month"], F.struct("reported_at", "submission_id")
    fresh = settled(submissions.dropDuplicates(["submission_id"]).withColumn("at", at).join(companies, "startup_id", "left").where(
        F.col("seen").isNull() | (F.col("at") > F.col("seen"))))
    current = fresh.where(F.col("last_month").isNull() | (F.col("month") >= F.col("last_month")))
    # Once a later month has come in, submissions for this one no longer count.
    later = Window.partitionBy("startup_id").orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    closed = settled(current.groupBy(*key).agg(F.min("at").alias("first")).select(*key, F.min("first").over(later).alias("closed")))
    counted = settled(current.join(closed, key).where(F.col("closed").isNull() | (F.col("at") < F.col("closed"))))
    ends = counted.groupBy(*key).agg(F.max_by("runway_months", "at").alias("end"), F.first("last_runway").alias("carried"))
    before = F.coalesce(F.lag("end").over(Window.partitionBy("startup_id").orderBy("month")), F.col("carried"))
    ends = settled(ends.select(*key, "end", before.alias("before")))
    previous = F.coalesce(F.lag("runway_months").over(Window.partitionBy(*key).orderBy("at")), F.col("before"))
    alerts = counted.join(ends, key).withColumn("previous_runway", previous).where(
        (F.col("runway_months") < limit) & (F.col("previous_runway").isNull() | (F.col("previous_runway") >= limit))).select(
        "submission_id", *key, "runway_months", "previous_runway", "reported_at")
    newest = ends.groupBy("startup_id").agg(F.max("month").alias("new_month"), F.max_by("end", "month").alias("new_runway"))
    after = fresh.groupBy("startup_id").agg(
        F.max("at").alias("seen"), F.first("last_month").alias("last_month"), F.first("last_runway").alias("last_runway"))
    return alerts, after.join(newest, "startup_id", "left").select(
        "startup_id", "seen", F.coalesce("new_month", "last_month").alias("last_month"),
        F.coalesce("new_runway", "last_runway").alias("last_runway"))


def stream_runway_alerts(spark: SparkSession, source: str, known_ids: DataFrame, root: str, limit: float = RUNWAY_LIMIT) -> DataFrame:
    """Take in all submissions that are new at ``source`` and return every alert so far.

    Submissions without a company, month or runway, and those of unknown companies, are ignored.
    """
    known = known_ids.select("startup_id").where(F.col("startup_id").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        usable = batch.select("submission_id", "startup_id", "month", nan_to_null("runway_months").alias("runway_months"), "reported_at")
        usable = usable.dropna(subset=["startup_id", "month", "runway_months"]).join(known, "startup_id", "left_semi")
        if batch_id:
            earlier = spark.read.schema(_COMPANIES).parquet(f"{root}/companies").where(F.col("batch") < batch_id)
        else:
            earlier = spark.createDataFrame([], _COMPANIES)
        companies = earlier.groupBy("startup_id").agg(
            F.max_by(F.struct("seen", "last_month", "last_runway"), "batch").alias("row")).select("startup_id", "row.*")
        alerts, after = runway_falls(usable, companies, limit)
        alerts.write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")
        after.write.mode("overwrite").parquet(f"{root}/companies/batch={batch_id}")

    # Without a limit on files, a micro-batch takes in everything that is new, and so can put it in order.
    (spark.readStream.schema(MONTHLY_METRICS_SCHEMA).parquet(source).writeStream.foreachBatch(apply)
     .option("checkpointLocation", f"{root}/_progress").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(_ALERTS).parquet(f"{root}/alerts").drop("batch")


# Reference SQL (DuckDB): all submissions of a company followed in one go.
RUNWAY_ALERTS_SQL = """
WITH sent AS (
  SELECT DISTINCT submission_id, startup_id, month, runway_months, reported_at FROM monthly_metrics
  WHERE month IS NOT NULL AND startup_id IN (SELECT startup_id FROM startups)
    AND runway_months IS NOT NULL AND NOT isnan(runway_months)),
newest AS (
  SELECT *, max(month) OVER (PARTITION BY startup_id ORDER BY reported_at, submission_id) AS latest_month FROM sent),
steps AS (
  SELECT *, lag(runway_months) OVER (PARTITION BY startup_id ORDER BY reported_at, submission_id) AS previous_runway
  FROM newest WHERE month = latest_month)
SELECT submission_id, startup_id, month, runway_months, previous_runway, reported_at FROM steps
WHERE runway_months < 6 AND (previous_runway IS NULL OR previous_runway >= 6)
"""
