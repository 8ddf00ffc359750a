"""How each month's portfolio revenue changed after it was first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiscope.functions import nan_to_null, safe_ratio

_DAY_MICROS = 86_400_000_000


def revenue_vintages(startups: DataFrame, metrics: DataFrame) -> DataFrame:
    """Revenue of each month as it was known at the start of every later calendar month (UTC).

    One row per ``month`` and ``known_on``, from the first submission for the month up to the start of the month after
    the last submission of all.  ``companies`` and ``revenue`` take the revision in force at that time, and a revision
    without revenue adds nothing.  ``final_share`` is the revenue's share of what is known at the end.

    Revisions are reduced to one per company, month and cut-off before the shuffle.  Each then holds from its own
    cut-off until the next revision's, and only the sums of rows with equal spans, at most one per month and pair of
    cut-offs, are spread over the cut-offs that they cover.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("reported_at") / _DAY_MICROS).cast("int"))
    keyed = metrics.where(F.col("startup_id").isNotNull() & F.col("month").isNotNull())
    revisions = keyed.groupBy("startup_id", "month", F.add_months(F.trunc(day, "month"), 1).alias("since")).agg(
        F.max_by(F.struct("revenue_inr_lakhs"), F.struct("reported_at", "submission_id"))["revenue_inr_lakhs"].alias("revenue"))
    known = startups.select("startup_id").where(F.col("startup_id").isNotNull())
    following = F.lead("since").over(Window.partitionBy("startup_id", "month").orderBy("since"))
    spans = revisions.join(known, "startup_id", "left_semi").withColumn("until", following).groupBy(
        "month", "since", "until").agg(F.count(F.lit(1)).alias("companies"),
                                       F.coalesce(F.sum(nan_to_null("revenue")), F.lit(0.0)).alias("revenue"))
    # ``spans`` has months and cut-offs only, whatever the number of companies, so one task can hold it.
    last = Window.partitionBy(F.lit(0))
    covered = F.sequence("since", F.coalesce(F.add_months("until", -1), F.max("since").over(last)), F.expr("interval 1 month"))
    vintages = spans.withColumn("known_on", covered).withColumn("known_on", F.explode("known_on")).groupBy("month", "known_on").agg(
        F.sum("companies").alias("companies"), F.sum("revenue").alias("revenue"))
    final = F.max_by("revenue", "known_on").over(Window.partitionBy("month"))
    return vintages.withColumn("final_share", safe_ratio(F.col("revenue"), final))


# Reference SQL (DuckDB): the current revisions at every cut-off, found anew for each.
REVENUE_VINTAGES_SQL = """
WITH candidates AS (
  SELECT startup_id, month, submission_id, CAST(reported_at AS TIMESTAMP) AS arrived,
    CASE WHEN isnan(revenue_inr_lakhs) THEN NULL ELSE revenue_inr_lakhs END AS revenue
  FROM monthly_metrics
  WHERE startup_id IN (SELECT startup_id FROM startups) AND month IS NOT NULL),
cutoffs AS (
  SELECT unnest(generate_series(date_trunc('month', min(arrived)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(arrived)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS known_on
  FROM candidates),
known AS (
  SELECT month, known_on, startup_id, arg_max({'r': revenue}, (arrived, submission_id)).r AS revenue
  FROM candidates JOIN cutoffs ON arrived < known_on GROUP BY ALL),
totals AS (
  SELECT month, known_on, count(*) AS companies, coalesce(sum(revenue), 0.0) AS revenue FROM known GROUP BY ALL)
SELECT month, CAST(known_on AS DATE) AS known_on, companies, revenue,
  revenue / nullif(last_value(revenue) OVER (PARTITION BY month ORDER BY known_on
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS final_share
FROM totals
"""
