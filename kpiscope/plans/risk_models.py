"""Risk-model pipelines: features -> standardize -> split -> fit -> score -> flag.

One runner serves the three datasets.  The feature table is one row per
entity and is written once, because the split, the fit (an MLlib job per
L-BFGS iteration), the forest and the flagging all read it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiscope.functions import blend_scores
from kpiscope.operators import evaluation as ev
from kpiscope.operators import modeling as mdl
from kpiscope.operators.features import GLOBAL_FEATURES, US_FEATURES, global_model_frame, us_model_frame
from kpiscope.operators.isolation import fit_isolation_forest, min_max_scale, score_isolation_forest
from kpiscope.operators.ordering import flag_top_fraction
from kpiscope.operators.panel import RISK_FEATURES, TRAILING_COLUMNS
from kpiscope.plans.context import PortfolioInputs
from kpiscope.session import settled
from kpiscope.sources import read_table


@dataclass
class RiskRun:
    """A fitted risk model and its per-entity scores."""
    entity: str
    label: str
    features: list[str]
    scored: DataFrame  # entity, label, z-features, is_test, p, (anomaly_score, risk_score,) flagged
    fit: mdl.LogisticFit
    score_col: str = "p"
    extras: dict = field(default_factory=dict)

    def held_out(self) -> DataFrame:
        return self.scored.where(F.col("is_test"))

    def held_out_auc(self) -> DataFrame:
        return ev.roc_auc(self.held_out(), self.label, "p")

    def top_driver(self) -> str:
        return max(self.fit.coefficients(), key=lambda kv: (abs(kv[1]), kv[0]))[0]


def fill_zero(frame: DataFrame, features: list[str]) -> DataFrame:
    return frame.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features})


def prepare(frame: DataFrame, features: list[str], stats: DataFrame | None = None) -> DataFrame:
    """Gaps to 0, then population z-scores (over all rows, or with a fitted scaler)."""
    return mdl.standardize(fill_zero(frame, features), features, stats=stats)


def run_risk_model(frame: DataFrame, entity: str, label: str, features: list[str], with_anomaly: bool,
                   frac: float = 0.1, min_count: int = 0, seed: int = 42, blend: float = 0.7) -> RiskRun:
    """Fit the logistic model on a stratified 70%, score every row, optionally blend
    with the isolation-forest score, and flag the top ``frac``."""
    stats = mdl.scaler_stats(fill_zero(frame, features), features).transform(settled)
    model_in = prepare(frame, features, stats).transform(settled)
    extras = {"scaler": stats}
    split = mdl.stratified_split(model_in, entity, label, 0.3, seed).transform(settled)
    fit = mdl.logistic_fit(split.where(~F.col("is_test")), features, label)
    scored = fit.predict(split, "p")
    score_col = "p"
    if with_anomaly:
        nodes, psi = fit_isolation_forest(model_in, entity, features, 100, 256, seed)
        raw = score_isolation_forest(model_in, entity, features, nodes, psi).transform(settled)
        bounds = raw.agg(F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi")).collect()[0]
        extras.update(forest=(nodes, psi), raw_bounds=(bounds["lo"], bounds["hi"]))
        anomaly = min_max_scale(raw, "raw_score", "anomaly_score").select(entity, "anomaly_score")
        scored = (scored.join(anomaly, entity, "inner")
                  .withColumn("risk_score", blend_scores("p", "anomaly_score", blend)))
        score_col = "risk_score"
    scored = scored.transform(settled)
    flagged = flag_top_fraction(scored, score_col, entity, frac, min_count).transform(settled)
    return RiskRun(entity, label, features, flagged, fit, score_col, extras)


def portfolio_frame(p: PortfolioInputs) -> DataFrame:
    """Labelled companies with their trailing features and at-risk label."""
    return (p.trailing.join(p.labels.select("startup_id", "archetype"), "startup_id", "inner")
            .withColumn("is_at_risk", (F.col("archetype") == "at_risk").cast("int")).drop("archetype"))


def portfolio_run(spark: SparkSession, data_dir: str, inputs: PortfolioInputs | None = None) -> tuple[RiskRun, DataFrame]:
    p = inputs or PortfolioInputs(spark, data_dir)
    frame = portfolio_frame(p).transform(settled)
    model_frame = frame.select("startup_id", "is_at_risk", *RISK_FEATURES)
    return run_risk_model(model_frame, "startup_id", "is_at_risk", RISK_FEATURES, True, min_count=1), frame


def us_run(spark: SparkSession, data_dir: str) -> RiskRun:
    frame = us_model_frame(read_table(spark, data_dir, "us_outcomes")).transform(settled)
    return run_risk_model(frame, "company_id", "is_failed", US_FEATURES, True, min_count=0)


def global_run(spark: SparkSession, data_dir: str) -> RiskRun:
    frame = global_model_frame(read_table(spark, data_dir, "global_companies")).transform(settled)
    return run_risk_model(frame, "permalink", "is_failed", GLOBAL_FEATURES, False, min_count=0)


def portfolio_scores(run: RiskRun, frame: DataFrame) -> DataFrame:
    """The 15-column score table: trailing features, label, both model scores, blend and flag."""
    return (frame.select(*TRAILING_COLUMNS, "is_at_risk")
            .join(run.scored.select("startup_id", F.col("p").alias("p_risk_logreg"), "anomaly_score",
                                    "risk_score", F.col("flagged").alias("flagged_bottom10")),
                  "startup_id", "inner")
            .select(*TRAILING_COLUMNS, "is_at_risk", "p_risk_logreg", "anomaly_score", "risk_score",
                    "flagged_bottom10"))


def run_summary(spark: SparkSession, name: str, run: RiskRun) -> DataFrame:
    """One comparison row: size, base rate, held-out AUC, flag precision, lift, top driver."""
    q = ev.flag_quality(run.scored, run.label, "flagged")
    sizes = run.scored.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                           F.avg(F.col(run.label).cast("double")).alias("base_rate"))
    auc = run.held_out_auc().select("auc")
    return (sizes.crossJoin(auc).crossJoin(q.select(F.col("precision").alias("flag_precision")))
            .select(F.lit(name).alias("dataset"), "n_rows", "base_rate", "auc", "flag_precision",
                    F.when(F.col("base_rate") > 0, F.col("flag_precision") / F.col("base_rate")).alias("lift"),
                    F.lit(run.top_driver()).alias("top_driver")))
