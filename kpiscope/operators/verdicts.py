"""Analysts' verdicts on a company's health in one month, and how well flags and models agree with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiscope.operators import evaluation as ev
from kpiscope.operators import modeling as mdl
from kpiscope.operators.ordering import asc, desc, ordered_rank
from kpiscope.plans.concurrency import run_concurrently
from kpiscope.session import settled

# Models fitted at the same time.
PARALLEL_FITS = 6


def current_verdicts(assessments: DataFrame) -> DataFrame:
    """The verdict in force per company and month: ``startup_id``, ``month``, ``is_at_risk``.

    The latest assessment counts, ties going to the higher id.  If it reached no verdict there is none, whatever
    earlier ones said.  Repeated rows change nothing.
    """
    latest = assessments.groupBy("startup_id", "month").agg(
        F.max(F.struct("assessed_at", "assessment_id", "archetype"))["archetype"].alias("archetype"))
    return latest.where(F.col("archetype").isNotNull()).select(
        "startup_id", "month", (F.col("archetype") == "at_risk").cast("int").alias("is_at_risk"))


def coming_verdicts(verdicts: DataFrame, months: int = 3) -> DataFrame:
    """``startup_id``, ``month`` and ``is_at_risk``: 1 if any verdict on the next ``months`` months says so, else 0.

    Without a verdict on those months there is no row.  A verdict never counts for its own month or a later one.
    """
    start = F.to_date(F.concat("month", F.lit("-01")))
    before = F.explode(F.array(*[F.date_format(F.add_months(start, -k), "yyyy-MM") for k in range(1, months + 1)]))
    return verdicts.select("startup_id", before.alias("month"), "is_at_risk").groupBy("startup_id", "month").agg(
        F.max("is_at_risk").alias("is_at_risk"))


def _share(a: str, b: str) -> F.Column:
    return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


def monthly_flag_quality(flags: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per month with assessed companies: flags, hits, precision, recall, base rate and lift of ``flags``."""
    flagged, at_risk = F.col("flagged") == 1, F.col("is_at_risk") == 1
    months = flags.select("startup_id", "month", "flagged").join(verdicts, ["startup_id", "month"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("assessed"), F.count_if(at_risk).alias("at_risk"), F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & at_risk).alias("hits"))
    return months.withColumns({"precision": _share("hits", "flagged"), "recall": _share("hits", "at_risk"),
                               "base_rate": _share("at_risk", "assessed")}).withColumn("lift", _share("precision", "base_rate"))


def walk_forward_scores(labelled: DataFrame, features: list[str], label: str = "is_at_risk", month: str = "month") -> DataFrame:
    """``labelled`` rows with the probability ``p`` of a model that knew only earlier months.

    One model, with its own scaler and class weights, is fitted per month on all rows of the months before it.
    Months without two classes before them are left out.  The models form a table of one row per month, so all rows
    are scored in one pass.
    """
    spark = labelled.sparkSession
    counts = {r[month]: (r["n"], r["positives"]) for r in labelled.groupBy(month).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("positives")).collect()}
    months, seen, positives = [], 0, 0
    for m in sorted(counts):
        if 0 < positives < seen:
            months.append(m)
        seen, positives = seen + counts[m][0], positives + counts[m][1]
    fits = run_concurrently([lambda m=m: mdl.fit_scorer(labelled.where(F.col(month) < m), features, label) for m in months],
                            PARALLEL_FITS, spark)
    models = spark.createDataFrame([(m, f.intercept, list(f.weights)) for m, f in zip(months, fits)],
                                   f"{month} string, _intercept double, _weights array<double>")
    p = mdl.linear_probability(features, F.col("_intercept"), [F.col("_weights")[i] for i in range(len(features))])
    return labelled.join(F.broadcast(models), month).withColumn("p", p).drop("_intercept", "_weights")


def walk_forward_backtest(labelled: DataFrame, features: list[str], entity: str = "startup_id") -> DataFrame:
    """Per month: what a model of the months before it would have been worth.

    ``labelled`` has one row per company and month, with the features and ``is_at_risk``.  The riskiest tenth of a month's
    rows, at least one, counts as flagged.  Rows of later months never change an earlier month's figures.
    """
    labelled = settled(labelled)
    scored = settled(walk_forward_scores(labelled, features).select("month", entity, "is_at_risk", "p"))
    sizes = labelled.groupBy("month").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("month", "earlier")
    months = scored.groupBy("month").agg(F.count(F.lit(1)).alias("test_rows"), F.avg("is_at_risk").alias("base_rate"))
    # Both tables have one row per month of the calendar.
    train = months.join(F.broadcast(sizes), F.col("earlier") < F.col("month")).groupBy("month").agg(F.sum("n").alias("train_rows"))
    months = months.join(train, "month").withColumn("flagged", F.greatest(F.floor(F.col("test_rows") / 10), F.lit(1)))
    ranked = ordered_rank(scored, [desc("p"), asc(entity)], ["month"], rank_col="place")
    hits = ranked.join(F.broadcast(months.select("month", "flagged")), "month").where("place <= flagged").groupBy("month").agg(
        F.avg("is_at_risk").alias("precision"))
    auc = ev.roc_auc(scored, "is_at_risk", "p", by=("month",)).select("month", "auc")
    return months.join(auc, "month").join(hits, "month").select(
        "month", "train_rows", "test_rows", "base_rate", "auc", F.col("flagged").cast("long"), "precision",
        _share("precision", "base_rate").alias("lift"))
