"""Jobs that hold monthly flags and models against the analysts' verdicts of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiscope.operators import evaluation as ev
from kpiscope.operators import modeling as mdl
from kpiscope.operators import verdicts as vd
from kpiscope.operators.ordering import flag_top_fraction
from kpiscope.operators.panel import RISK_FEATURES, rolling_features
from kpiscope.plans.context import PortfolioInputs
from kpiscope.plans.monthly_jobs import monthly_risk_flags
from kpiscope.session import output_dir, settled
from kpiscope.sources import read_table


def monthly_flag_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and lift of each month's risk flags against the verdicts on that month."""
    verdicts = vd.current_verdicts(read_table(spark, data_dir, "health_assessments"))
    return vd.monthly_flag_quality(monthly_risk_flags(spark, data_dir), verdicts)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, what the risk model would have been worth if fitted on the verdicts known until then."""
    verdicts = vd.current_verdicts(read_table(spark, data_dir, "health_assessments"))
    features = rolling_features(PortfolioInputs(spark, data_dir).panel).select("startup_id", "month", *RISK_FEATURES)
    return vd.walk_forward_backtest(features.join(verdicts, ["startup_id", "month"]), RISK_FEATURES)


def next_quarter_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability that each company is at risk within three months of its latest one; the riskiest tenth flagged.

    The model learns from all earlier company-months whose next quarter was assessed.  The AUC of a model that has
    not seen 30% of the companies, measured on those, is written as table ``holdout_auc``.
    """
    verdicts = vd.coming_verdicts(vd.current_verdicts(read_table(spark, data_dir, "health_assessments")))
    rows = settled(rolling_features(PortfolioInputs(spark, data_dir).panel).select("startup_id", "month", *RISK_FEATURES))
    train = settled(rows.join(verdicts, ["startup_id", "month"]))
    held_out = F.pmod(F.xxhash64("startup_id"), F.lit(10)) < 3
    trial = mdl.fit_scorer(train.where(~held_out), RISK_FEATURES, "is_at_risk")
    unseen = settled(train.where(held_out).select("is_at_risk", trial.probability().alias("p")))
    ev.roc_auc(unseen, "is_at_risk", "p").write.mode("overwrite").parquet(
        f"{out_dir or output_dir(spark, 'next_quarter_risk')}/holdout_auc")
    model = mdl.fit_scorer(train, RISK_FEATURES, "is_at_risk")
    latest = rows.groupBy("startup_id").agg(F.max_by(F.struct("month", *RISK_FEATURES), "month").alias("row")).select(
        "startup_id", "row.*")
    scored = settled(latest.select("startup_id", "month", model.probability().alias("p_at_risk")))
    return flag_top_fraction(scored, "p_at_risk", "startup_id", 0.1, 1)
