"""Jobs over the resolved-outcome tables and the risk models, each ``(spark, data_dir)``.

The fixed-formula US predictions (probability falls with total funding) give
the evaluation jobs a score that does not depend on a fitted model.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiscope.functions import round_half_away
from kpiscope.operators import evaluation as ev
from kpiscope.operators import features as ft
from kpiscope.operators import hazards as hz
from kpiscope.operators import matching as mt
from kpiscope.operators import modeling as mdl
from kpiscope.operators import quality as qa
from kpiscope.operators import survival as sv
from kpiscope.operators import transfer as tr
from kpiscope.operators.boosting import boosting_fit, shap_attributions as tree_shap, shap_summary as shap_rank
from kpiscope.operators.boosting import tree_tables
from kpiscope.operators.isolation import anomaly_scores as forest_scores
from kpiscope.operators.ordering import asc, flag_top_fraction, ordered_rank
from kpiscope.operators.panel import RISK_FEATURES
from kpiscope.plans import risk_models as rm
from kpiscope.plans.concurrency import run_concurrently
from kpiscope.plans.context import PortfolioInputs
from kpiscope.session import checkpoint_dir, output_dir, settled
from kpiscope.sources import csv_sink, read_table


def us_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """US companies with funding: failure label y and a fixed-formula probability p."""
    us = read_table(spark, data_dir, "us_outcomes")
    p = round_half_away(F.lit(1.0) / (F.lit(1.0) + F.col("funding_total_usd") / F.lit(2_000_000.0)), 3)
    return (us.where(F.col("funding_total_usd").isNotNull())
            .select("company_id", (F.col("status") == "closed").cast("int").alias("y"), p.alias("p"))
            .withColumn("pred", (F.col("p") > 0.5).cast("int")))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return ev.classification_report(us_predictions(spark, data_dir), "y", "pred")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the funding-based failure score."""
    return ev.roc_auc(us_predictions(spark, data_dir), "y", "p")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points of the funding-based failure score."""
    return ev.roc_curve(us_predictions(spark, data_dir), "y", "p")


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score of the funding-based failure probability."""
    return ev.brier_score(us_predictions(spark, data_dir), "y", "p")


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed failure rate against mean prediction in ten bins."""
    return ev.calibration_curve(us_predictions(spark, data_dir), "y", "p")


def intervention_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net value of intervening on the top 2% ... 50% by predicted failure risk."""
    return ev.intervention_curve(us_predictions(spark, data_dir), "company_id", "y", "p")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagging share with the highest net value."""
    return ev.best_threshold(intervention_economics(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies per status, share and failure base rate."""
    return qa.label_balance(read_table(spark, data_dir, "us_outcomes"), "status", "closed")


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values and their share, highest first."""
    return qa.missingness(read_table(spark, data_dir, "us_outcomes"))


def negative_age_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an age recorded before founding."""
    return qa.negative_rows(read_table(spark, data_dir, "us_outcomes"), "age_")


def impute_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages clipped at zero and filled with the clipped median."""
    us = read_table(spark, data_dir, "us_outcomes")
    return ft.impute_median(us, ft.AGE_COLUMNS, 0.0).select("company_id", *ft.AGE_COLUMNS)


def funding_features_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log funding, funding span and velocity of US companies."""
    feats = ft.funding_features_ages(read_table(spark, data_dir, "us_outcomes"))
    return feats.select("company_id", "is_failed", "log_funding", "funding_span", "funding_velocity",
                        "age_first_funding_year")


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the ten US model features."""
    frame = ft.us_model_frame(read_table(spark, data_dir, "us_outcomes"))
    return qa.describe(frame, ft.US_FEATURES)


def global_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparseable dates and amounts in the global snapshot."""
    gc = read_table(spark, data_dir, "global_companies")
    return qa.parse_audit(gc, ["founded_at", "first_funding_at", "last_funding_at"], ["funding_total_usd"])


def funding_features_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of resolved global companies from raw dates and amounts."""
    feats = ft.funding_features_dates(read_table(spark, data_dir, "global_companies"))
    return feats.select("permalink", "is_failed", "log_funding", "funding_rounds", "funding_velocity",
                        "age_first_funding_year", "funding_span", "is_usa", "n_categories")


def _drivers(spark: SparkSession, frame: DataFrame, label: str, features: list[str]) -> DataFrame:
    model_in = rm.prepare(frame, features).transform(settled)
    return mdl.coefficient_table(spark, mdl.logistic_fit(model_in, features, label))


def us_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized logistic coefficients of the US failure model, fitted on all rows."""
    frame = ft.us_model_frame(read_table(spark, data_dir, "us_outcomes"))
    return _drivers(spark, frame, "is_failed", ft.US_FEATURES)


def global_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized logistic coefficients of the global failure model, fitted on all rows."""
    frame = ft.global_model_frame(read_table(spark, data_dir, "global_companies"))
    return _drivers(spark, frame, "is_failed", ft.GLOBAL_FEATURES)


def _write_reports(base: str, reports: dict[str, DataFrame]) -> None:
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{base}/{name}")


def outcome_risk_ages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """US risk model: logistic and anomaly scores blended, riskiest tenth flagged.

    Writes the data audit (missing values, negative ages, label balance) and the model's reports (held-out and
    cross-validated AUC, classification report, flag quality) as one table each.
    """
    us = read_table(spark, data_dir, "us_outcomes")
    base = out_dir or output_dir(spark, "outcome_risk_ages")
    _write_reports(base, {"missingness": missingness_report(spark, data_dir), "negative_ages": negative_age_rows(spark, data_dir),
                          "label_balance": label_balance(spark, data_dir)})
    run = rm.us_run(spark, data_dir)
    held = run.held_out().withColumn("pred", (F.col("p") > 0.5).cast("int"))
    _write_reports(base, {"holdout_auc": run.held_out_auc(), "cross_validated_auc": us_cross_validated_auc(spark, data_dir),
                          "holdout_report": ev.classification_report(held, "is_failed", "pred"),
                          "flag_quality": ev.flag_quality(run.scored, "is_failed", "flagged")})
    exact = ft.funding_features_ages(us).select("company_id", "log_funding")
    return (run.scored.select("company_id", "is_failed", F.col("p").alias("p_fail"), "anomaly_score",
                              "risk_score", "flagged")
            .join(exact, "company_id", "inner")
            .select("company_id", "is_failed", "log_funding", "p_fail", "anomaly_score", "risk_score", "flagged"))


def outcome_risk_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Global risk model: logistic probability alone, top decile flagged.

    Writes held-out and cross-validated AUC, flag quality and the coefficients, lowest first, as one table each.
    """
    run = rm.global_run(spark, data_dir)
    _write_reports(out_dir or output_dir(spark, "outcome_risk_dates"), {
        "holdout_auc": run.held_out_auc(), "cross_validated_auc": cross_validated_auc(spark, data_dir),
        "flag_quality": ev.flag_quality(run.scored, "is_failed", "flagged"),
        "coefficients": mdl.coefficient_table(spark, run.fit)})
    return run.scored.select("permalink", "is_failed", F.col("p").alias("p_fail"), "flagged")


def operating_company_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure probability of every company still operating, by the model of the resolved ones; riskiest tenth flagged."""
    world = read_table(spark, data_dir, "global_companies")
    resolved = ft.funding_features_dates(world).transform(settled)
    scorer = mdl.fit_scorer(resolved, ft.GLOBAL_FEATURES, "is_failed")
    operating = ft.funding_features_dates(world, ["operating"], ("name", "country_code"))
    scored = settled(operating.select("permalink", "name", "country_code", scorer.probability().alias("p_fail")))
    return flag_top_fraction(scored, "p_fail", "permalink", 0.1, 0)


def outcome_set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each US company, its namesakes among the resolved US companies of the global set."""
    world = read_table(spark, data_dir, "global_companies").where(F.col("country_code") == "USA")
    return mt.outcome_set_overlap(read_table(spark, data_dir, "us_outcomes"),
                                  ft.funding_features_dates(world, keep=("name", "city")))


def cv_folds(frame: DataFrame, entity: str, label: str, k: int = 5) -> DataFrame:
    """Stratified, unshuffled folds: class rows in key order fill folds in blocks.

    Fold sizes per class follow the positions f, f + k, ... of the labels
    sorted with 0s first; ranks within each class come from the ordered prefix.
    """
    counts = mdl.class_counts(frame, label)
    n0 = counts.get(0, 0)
    n = sum(counts.values())

    def positions(lo: int, hi: int, f: int) -> int:
        def upto(m: int) -> int:
            return max(0, -(-(m - f) // k)) if m > f else 0
        return upto(hi) - upto(lo)

    sizes = {0: [positions(0, n0, f) for f in range(k)], 1: [positions(n0, n, f) for f in range(k)]}
    ranked = ordered_rank(frame, [asc(entity)], [label], rank_col="_cr")
    fold = F.lit(None).cast("int")
    for cls in (0, 1):
        bounds, acc = [], 0
        for s in sizes[cls]:
            acc += s
            bounds.append(acc)
        expr = F.lit(k - 1)
        for f in range(k - 1, -1, -1):
            expr = F.when(F.col("_cr") <= bounds[f], F.lit(f)).otherwise(expr)
        fold = F.when(F.col(label) == cls, expr).otherwise(fold)
    return ranked.withColumn("fold", fold.cast("int")).drop("_cr")


def cross_validated_auc(spark: SparkSession, data_dir: str, model: str = "logistic") -> DataFrame:
    """Five-fold stratified cross-validated AUC of the global failure model."""
    frame = ft.global_model_frame(read_table(spark, data_dir, "global_companies"))
    model_in = rm.prepare(frame, ft.GLOBAL_FEATURES)
    return _cross_validate(spark, model_in, "permalink", "is_failed", ft.GLOBAL_FEATURES, model)


def us_cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validated AUC of the US failure model."""
    frame = ft.us_model_frame(read_table(spark, data_dir, "us_outcomes"))
    return _cross_validate(spark, rm.prepare(frame, ft.US_FEATURES), "company_id", "is_failed", ft.US_FEATURES, "logistic")


def _cross_validate(spark: SparkSession, model_in: DataFrame, entity: str, label: str, features: list[str],
                    model: str, k: int = 5) -> DataFrame:
    folded = cv_folds(model_in, entity, label, k).transform(settled)
    fitter = boosting_fit if model == "boosting" else mdl.logistic_fit

    def fold_auc(f: int):
        train = folded.where(F.col("fold") != f)
        test = folded.where(F.col("fold") == f)
        scored = fitter(train, features, label).predict(test, "p")
        auc = ev.roc_auc(scored, label, "p").select(
            F.lit(f).alias("fold"), (F.col("positives") + F.col("negatives")).alias("test_rows"), "auc")
        return auc.collect()[0]

    parts = run_concurrently([lambda f=f: fold_auc(f) for f in range(k)], spark=spark)
    rows = spark.createDataFrame([(int(r["fold"]), int(r["test_rows"]), r["auc"]) for r in parts],
                                 "fold int, test_rows bigint, auc double")
    stats = rows.agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))
    return rows.crossJoin(stats)


def _global_split(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = ft.global_model_frame(read_table(spark, data_dir, "global_companies"))
    model_in = rm.prepare(frame, ft.GLOBAL_FEATURES)
    return mdl.stratified_split(model_in, "permalink", "is_failed", 0.3, 42).transform(settled)


def _boosted(spark: SparkSession, data_dir: str):
    split = _global_split(spark, data_dir)
    fit = boosting_fit(split.where(~F.col("is_test")), ft.GLOBAL_FEATURES, "is_failed")
    return split, fit


def boosted_failure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted failure probabilities for resolved global companies."""
    split, fit = _boosted(spark, data_dir)
    return fit.predict(split, "p_boost").select("permalink", "is_failed", "is_test", "p_boost")


def global_intervention_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net value of an intervention programme at each flagging share, by the boosted model's probabilities."""
    scored = settled(boosted_failure_scores(spark, data_dir))
    curve = settled(ev.intervention_curve(scored, "permalink", "is_failed", "p_boost"))
    best = ev.best_threshold(curve).select(F.col("flag_pct").alias("_best"))
    return curve.crossJoin(F.broadcast(best)).withColumn("is_best", F.col("flag_pct") == F.col("_best")).drop("_best")


def shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out company and feature: TreeSHAP attribution of the boosted log-odds."""
    split, fit = _boosted(spark, data_dir)
    trees = tree_tables(spark, fit, f"{checkpoint_dir(spark)}/boosted-{uuid.uuid4().hex}")
    return tree_shap(split.where(F.col("is_test")), "permalink", ft.GLOBAL_FEATURES, trees)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution to the boosted score."""
    return shap_rank(shap_attributions(spark, data_dir))


def model_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic against boosting on one held-out split, with five-fold CV AUC for each."""
    split = _global_split(spark, data_dir)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    out_base = output_dir(spark, "model_benchmark")

    def evaluate(name: str, fitter):
        scored = fitter(train, ft.GLOBAL_FEATURES, "is_failed").predict(test, "p").transform(settled)
        held = ev.roc_auc(scored, "is_failed", "p").crossJoin(ev.brier_score(scored, "is_failed", "p"))
        ev.roc_curve(scored, "is_failed", "p").write.mode("overwrite").parquet(f"{out_base}/roc_{name}")
        ev.calibration_curve(scored, "is_failed", "p").write.mode("overwrite").parquet(
            f"{out_base}/calibration_{name}")
        h = held.collect()[0]
        return name, int(h["n_rows"]), h["auc"], h["brier"]

    def cross_validated(name: str):
        cv = _cross_validate(spark, split.drop("is_test"), "permalink", "is_failed", ft.GLOBAL_FEATURES, name)
        r = cv.agg(F.first("mean_auc").alias("m"), F.first("std_auc").alias("s")).collect()[0]
        return r["m"], r["s"]

    models = (("logistic", mdl.logistic_fit), ("boosting", boosting_fit))
    results = run_concurrently([lambda n=n, f=f: evaluate(n, f) for n, f in models]
                               + [lambda n=n: cross_validated(n) for n, _ in models], spark=spark)
    rows = [held + cv for held, cv in zip(results[:2], results[2:])]
    return spark.createDataFrame(rows, "model string, test_rows bigint, auc double, brier double, "
                                       "cv_auc_mean double, cv_auc_std double")


def survival_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = ft.funding_features_dates(read_table(spark, data_dir, "global_companies"))
    return ft.survival_durations(feats)


def survival_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years each resolved global company survived, failed or censored at the snapshot."""
    return survival_rows(spark, data_dir)


def funding_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact funding quartile of every survival row."""
    return sv.funding_quartiles(survival_rows(spark, data_dir))


def approx_funding_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate funding quartile edges and bucket sizes."""
    return sv.approx_quartile_edges(survival_rows(spark, data_dir))


def _survival_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    surv = survival_rows(spark, data_dir).transform(settled)
    q = sv.funding_quartiles(surv).select("permalink", "quartile")
    return surv.join(q, "permalink", "inner").transform(settled)


def kaplan_meier_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival per funding quartile."""
    return sv.kaplan_meier(_survival_by_quartile(spark, data_dir))


def median_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median survival per funding quartile."""
    return sv.median_survival(sv.kaplan_meier(_survival_by_quartile(spark, data_dir)))


def logrank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest against highest funding quartile, log-rank test."""
    return sv.logrank_test(_survival_by_quartile(spark, data_dir), 1, 4)


def survival_by_funding_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sizes, failures, median survival per quartile and the log-rank p; writes the curves."""
    rows = _survival_by_quartile(spark, data_dir)
    curve = sv.kaplan_meier(rows).transform(settled)
    curve.write.mode("overwrite").parquet(output_dir(spark, "kaplan_meier_curves"))
    return sv.survival_summary(rows, curve, sv.logrank_test(rows, 1, 4))


def failure_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How funding, rounds, location and breadth change a company's hazard of failure, each with the others held equal."""
    features = ["log_funding", "funding_rounds", "is_usa", "n_categories"]
    resolved = ft.funding_features_dates(read_table(spark, data_dir, "global_companies")).transform(settled)
    return hz.hazard_ratios(ft.survival_durations(resolved).join(resolved.select("permalink", *features), "permalink"), features)


def model_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure models of the US and the global companies, each tested on both sets."""
    us = ft.funding_features_ages(read_table(spark, data_dir, "us_outcomes")).withColumnRenamed("company_id", "company")
    world = ft.funding_features_dates(read_table(spark, data_dir, "global_companies")).withColumnRenamed("permalink", "company")
    shared = [c for c in ft.US_FEATURES if c in ft.GLOBAL_FEATURES]
    return tr.model_transfer({"us": us, "global": world}, shared)


def _labelled(p: PortfolioInputs) -> DataFrame:
    return rm.portfolio_frame(p).select("startup_id", "is_at_risk", *RISK_FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the six company risk features."""
    frame = _labelled(PortfolioInputs(spark, data_dir))
    filled = frame.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in RISK_FEATURES})
    return mdl.standardize(filled, RISK_FEATURES, prefix="z_").select(
        "startup_id", *[f"z_{c}" for c in RISK_FEATURES])


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights for the at-risk label."""
    return mdl.class_weights(_labelled(PortfolioInputs(spark, data_dir)), "is_at_risk")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 70/30 split of labelled companies that keeps class shares."""
    frame = _labelled(PortfolioInputs(spark, data_dir))
    return mdl.stratified_split(frame, "startup_id", "is_at_risk", 0.3, 42).select(
        "startup_id", "is_at_risk", "is_test")


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized logistic coefficients of the portfolio at-risk model, fitted on all rows."""
    return _drivers(spark, _labelled(PortfolioInputs(spark, data_dir)), "is_at_risk", RISK_FEATURES)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly score of every company's trailing features."""
    p = PortfolioInputs(spark, data_dir)
    model_in = rm.prepare(p.trailing.select("startup_id", *RISK_FEATURES), RISK_FEATURES).transform(settled)
    return forest_scores(model_in, "startup_id", RISK_FEATURES, 100, 256, 42)


def portfolio_risk_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score labelled companies with the blended model, flag the riskiest tenth, write reports."""
    run, frame = rm.portfolio_run(spark, data_dir)
    scores = rm.portfolio_scores(run, frame).transform(settled)
    base = out_dir or output_dir(spark, "portfolio_risk_scoring")
    held = run.held_out().withColumn("pred", (F.col("p") > 0.5).cast("int"))
    ev.classification_report(held, "is_at_risk", "pred").write.mode("overwrite").parquet(f"{base}/holdout_report")
    run.held_out_auc().write.mode("overwrite").parquet(f"{base}/holdout_auc")
    ev.flag_quality(run.scored, "is_at_risk", "flagged").write.mode("overwrite").parquet(f"{base}/flag_quality")
    csv_sink(scores, f"{base}/risk_scores_csv", [F.col("risk_score").desc(), F.col("startup_id").asc()])
    return scores


def portfolio_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report and AUC of the portfolio's logistic model on the companies it was not fitted on."""
    run, _ = rm.portfolio_run(spark, data_dir)
    held = run.held_out().withColumn("pred", (F.col("p") > 0.5).cast("int"))
    report = ev.classification_report(held, "is_at_risk", "pred")
    names = F.create_map(F.lit("0"), F.lit("healthy/struggling"), F.lit("1"), F.lit("at_risk"))
    return report.crossJoin(F.broadcast(run.held_out_auc().select("auc"))).select(
        F.coalesce(F.try_element_at(names, "row_label"), "row_label").alias("row_label"), "precision", "recall",
        "f1", "support", "auc")


def dataset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk method across the portfolio, US and global datasets, one row each."""
    portfolio, us, world = run_concurrently([lambda: rm.portfolio_run(spark, data_dir)[0],
                                             lambda: rm.us_run(spark, data_dir),
                                             lambda: rm.global_run(spark, data_dir)], spark=spark)
    return (rm.run_summary(spark, "portfolio", portfolio)
            .unionByName(rm.run_summary(spark, "us", us))
            .unionByName(rm.run_summary(spark, "global", world)))


def flag_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags raised, precision, recall, base rate and lift of the trailing-churn flags."""
    return ev.flag_quality(PortfolioInputs(spark, data_dir).scores, "is_at_risk", "flagged")


def flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's flag marked correct, false positive, missed or clear."""
    return ev.flag_audit(PortfolioInputs(spark, data_dir).scores, "startup_id", "is_at_risk", "flagged")


def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the trailing-churn score per true class."""
    return ev.score_separation(PortfolioInputs(spark, data_dir).scores, "is_at_risk", "risk_score")
