"""Monthly risk flags: the portfolio model applied to every month's trailing features.

The models are fitted once on the latest-month features (as in the portfolio
scoring job); the same scaler, logistic model and forest then score each
company-month's six-row rolling features.  Flags are written partitioned by
month in groups of months.  Every finished month records a fingerprint of the
inputs, and only the last one counts, so a stopped run resumes from the last
finished group, unchanged inputs cost no new fit, and an undone correction
brings the first flags back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kpiscope.functions import blend_scores
from kpiscope.operators.isolation import isolation_score
from kpiscope.operators.ordering import asc, desc, ordered_rank
from kpiscope.operators.panel import RISK_FEATURES, rolling_features
from kpiscope.plans import risk_models as rm
from kpiscope.plans.context import PortfolioInputs
from kpiscope.session import output_dir, settled
from kpiscope.sources import read_partitioned
from kpiscope.streaming.upsert import table_root_for

MONTHS_PER_WRITE = 12


def score_months(spark: SparkSession, data_dir: str, inputs: PortfolioInputs | None = None, frac: float = 0.1,
                 min_count: int = 1, blend: float = 0.7) -> DataFrame:
    """Score and flag every labelled company-month (not yet written).

    Each row is scored where it is, by both models, and the scores are written once before they are ranked.
    """
    p = inputs or PortfolioInputs(spark, data_dir, panel_readers=2)
    run, _ = rm.portfolio_run(spark, data_dir, p)
    rolling = rolling_features(p.panel).join(p.labels.select("startup_id"), "startup_id", "left_semi")
    # The models read scaled copies; the features themselves are returned.
    kept = {"_churn": F.col("avg_churn"), "_efficiency": F.col("burn_efficiency")}
    model_in = rm.prepare(rolling.select("startup_id", "month", *RISK_FEATURES).withColumns(kept), RISK_FEATURES,
                          run.extras["scaler"])
    nodes, psi = run.extras["forest"]
    lo, hi = run.extras["raw_bounds"]
    span = (hi - lo) if (hi is not None and lo is not None) else 0.0
    anomaly = F.lit(0.0) if span <= 0 else (isolation_score(RISK_FEATURES, nodes, psi) - F.lit(lo)) / F.lit(span)
    scored = run.fit.predict(model_in, "p").withColumn("anomaly_score", anomaly).select(
        "startup_id", "month", F.col("_churn").alias("avg_churn"), F.col("_efficiency").alias("burn_efficiency"),
        blend_scores("p", "anomaly_score", blend).alias("risk_score")).transform(settled)
    counts = scored.groupBy("month").agg(F.count(F.lit(1)).alias("_n"))
    ranked = ordered_rank(scored, [desc("risk_score"), asc("startup_id")], ["month"], rank_col="_r")
    k = F.greatest(F.floor(F.col("_n") * F.lit(frac)), F.lit(min_count))
    return (ranked.join(F.broadcast(counts), "month", "inner")
            .withColumn("flagged", (F.col("_r") <= F.least(k, F.col("_n"))).cast("int"))
            .select("startup_id", "month", "avg_churn", "burn_efficiency", "risk_score", "flagged"))


def _fingerprint(p: PortfolioInputs) -> str:
    """Tells different panels and labels apart, whatever order their rows come in."""
    parts = [df.agg(F.concat_ws("-", F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns)))).first()[0]
             for df in (p.panel, p.labels.dropDuplicates())]
    return "-".join(parts)


def _finished(spark: SparkSession, root: str) -> dict[str, str]:
    """The fingerprint of the inputs that each month's flags were made from."""
    try:
        return {r["month"]: r["mark"] for r in read_partitioned(spark, f"{root}/_finished").collect()}
    except AnalysisException:
        return {}


def _record(spark: SparkSession, root: str, months: list[str], mark: str) -> None:
    (spark.createDataFrame([(m, mark) for m in months], "month string, mark string").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{root}/_finished"))


def monthly_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the riskiest tenth in every month; resumes after a stop from finished months."""
    root = table_root_for(output_dir(spark, "monthly_risk_flags"), data_dir)
    p = PortfolioInputs(spark, data_dir, panel_readers=4)
    mark = _fingerprint(p)
    months = sorted(r["month"] for r in p.panel.join(p.labels, "startup_id", "left_semi")
                    .select("month").distinct().collect())
    finished = _finished(spark, root)
    todo = [m for m in months if finished.get(m) != mark]
    scored = score_months(spark, data_dir, p).transform(settled) if todo else None
    for i in range(0, len(todo), MONTHS_PER_WRITE):
        group = todo[i:i + MONTHS_PER_WRITE]
        # Until its flags are written, a month belongs to no inputs.
        _record(spark, root, group, "unfinished")
        (scored.where(F.col("month").isin(group)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{root}/flags"))
        _record(spark, root, group, mark)
    return read_partitioned(spark, f"{root}/flags").where(F.col("month").isin(months)).select(
        "startup_id", "month", "avg_churn", "burn_efficiency", "risk_score", "flagged")
