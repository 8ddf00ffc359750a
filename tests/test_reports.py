"""Coefficients against a Newton solver, written reports, audits and dashboard documents against the jobs they draw on."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from kpiscope.operators import features as ft
from kpiscope.operators.panel import RISK_FEATURES
from kpiscope.plans import feed_jobs, outcome_jobs, portfolio_jobs
from kpiscope.plans.context import PortfolioInputs
from kpiscope.plans.risk_models import portfolio_frame
from kpiscope.sources import read_table


@pytest.fixture(scope="module")
def data(tables_root) -> str:
    return str(tables_root / "sf0.001")


def _optimum(frame: pd.DataFrame, features: list[str], label: str) -> dict[str, float]:
    """Balanced, penalised logistic regression on z-scores by Newton's method."""
    x = frame[features].astype(float).fillna(0.0).to_numpy()
    spread = x.std(axis=0)
    x = np.where(spread > 1e-12, (x - x.mean(axis=0)) / np.where(spread > 1e-12, spread, 1), 0.0)
    x = np.column_stack((x, np.ones(len(x))))
    y = frame[label].to_numpy(float)
    weight = len(y) / (2 * np.where(y == 1, y.sum(), len(y) - y.sum()))
    penalty = np.diag([1.0] * len(features) + [0.0])
    beta = np.zeros(len(features) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (p - y)) + penalty @ beta)
    return dict(zip(features, beta))


@pytest.mark.parametrize("name", ["risk_drivers", "us_risk_drivers", "global_risk_drivers"])
def test_drivers_are_the_unique_optimum(spark, data, name):
    frame, features, label = {
        "risk_drivers": lambda: (portfolio_frame(PortfolioInputs(spark, data)), RISK_FEATURES, "is_at_risk"),
        "us_risk_drivers": lambda: (ft.us_model_frame(read_table(spark, data, "us_outcomes")), ft.US_FEATURES, "is_failed"),
        "global_risk_drivers": lambda: (ft.global_model_frame(read_table(spark, data, "global_companies")), ft.GLOBAL_FEATURES,
                                        "is_failed")}[name]()
    got = getattr(outcome_jobs, name)(spark, data).toPandas().sort_values("position")
    want = _optimum(frame.toPandas(), features, label)
    assert dict(zip(got["feature"], got["coefficient"])) == pytest.approx(want, rel=1e-4, abs=1e-6)
    assert got["coefficient"].is_monotonic_increasing


def test_outcome_models_write_their_reports(spark, data, tmp_path):
    scored = {"ages": outcome_jobs.outcome_risk_ages(spark, data, f"{tmp_path}/ages").toPandas(),
              "dates": outcome_jobs.outcome_risk_dates(spark, data, f"{tmp_path}/dates").toPandas()}

    def report(model: str, name: str) -> pd.DataFrame:
        return spark.read.parquet(f"{tmp_path}/{model}/{name}").toPandas()

    for model, table in scored.items():
        flags = table[table["flagged"] == 1]
        assert len(flags) == len(table) // 10
        quality = report(model, "flag_quality").iloc[0]
        assert quality["flags"] == len(flags) and quality["precision"] == pytest.approx(flags["is_failed"].mean())
        folds = report(model, "cross_validated_auc")
        assert folds["test_rows"].sum() == len(table) and folds["mean_auc"].iloc[0] == pytest.approx(folds["auc"].mean())
        held = report(model, "holdout_auc").iloc[0]
        assert held["positives"] + held["negatives"] == -(-len(table) * 3 // 10)
    assert report("ages", "holdout_report")["support"].max() == -(-len(scored["ages"]) * 3 // 10)
    assert report("ages", "label_balance")["companies"].sum() == report("ages", "negative_ages")["n_rows"].iloc[0]
    assert report("dates", "coefficients")["feature"].nunique() == len(ft.GLOBAL_FEATURES)


def test_missing_shares(spark, data):
    missing = pd.read_parquet(f"{data}/us_outcomes.parquet").isna().mean()
    want = missing[missing > 0].sort_values(ascending=False)
    got = outcome_jobs.missingness_report(spark, data).toPandas().sort_values("position")
    assert dict(zip(got["column_name"], got["missing_share"])) == pytest.approx(want.to_dict(), abs=6e-4)
    assert got["missing_share"].is_monotonic_decreasing


def _documents(feed) -> tuple[dict, dict[str, dict]]:
    rows = [(r["section"], r["item_key"], json.loads(r["document"])) for r in feed.collect()]
    return next(d for s, _, d in rows if s == "summary"), {key: d for s, key, d in rows if s == "company"}


def test_health_feed_holds_the_figures_of_its_jobs(spark, data):
    summary, companies = _documents(feed_jobs.health_feed(spark, data))
    stats = portfolio_jobs.health_summary(spark, data).first()
    assert (summary["stats"]["n"], summary["stats"]["n_eff"], summary["stats"]["top_sector"]) == (
        stats["companies"], stats["efficient"], stats["top_sector"])
    series = {r["sector"]: r for r in portfolio_jobs.sector_series(spark, data).collect()}
    revenue = portfolio_jobs.sector_revenue(spark, data).toPandas().pivot(index="month", columns="sector", values="revenue").fillna(0)
    assert summary["sectors"] == sorted(series) == sorted(revenue.columns)
    for sector, row in series.items():
        assert row["months"] == summary["months"] and row["revenue"] == summary["sector_series"][sector]
        assert row["revenue"] == pytest.approx(revenue.loc[row["months"], sector].tolist(), abs=0.5 + 1e-6)
    ladder = {r["startup_id"]: r["ladder_rank"] for r in portfolio_jobs.efficiency_ladder(spark, data).collect()}
    assert {k: d["ladder_rank"] for k, d in companies.items() if "ladder_rank" in d} == ladder


def test_insights_feed_holds_the_figures_of_its_jobs(spark, data):
    summary, companies = _documents(feed_jobs.insights_feed(spark, data))
    assert summary["stats"] == portfolio_jobs.insights_summary(spark, data).first().asDict()
    cliff = {r["month"]: (r["danger"], r["critical"]) for r in portfolio_jobs.cash_cliff(spark, data).collect()}
    assert dict(zip(summary["months"], zip(summary["danger"], summary["critical"]))) == cliff
    curve = portfolio_jobs.revenue_concentration(spark, data).collect()
    assert {k: d["position"] for k, d in companies.items()} == {r["startup_id"]: r["position"] for r in curve}


def test_approximate_medians_and_quartiles_are_close_in_rank(spark, data):
    exact = {r["stage"]: r for r in portfolio_jobs.capital_efficiency(spark, data).collect()}
    for row in portfolio_jobs.approx_capital_efficiency(spark, data).collect():
        assert row["companies"] == exact[row["stage"]]["companies"]
        assert row["approx_median"] == pytest.approx(exact[row["stage"]]["median_ratio"], rel=0.35)
    sizes = [r["n_rows"] for r in outcome_jobs.approx_funding_quartiles(spark, data).collect()]
    assert sum(sizes) == outcome_jobs.survival_durations(spark, data).count() and max(sizes) - min(sizes) <= max(3, sum(sizes) // 10)


def test_survival_summary_agrees_with_its_parts(spark, data):
    medians = {r["quartile"]: r["median_years"] for r in outcome_jobs.median_survival(spark, data).collect()}
    rows = outcome_jobs.survival_by_funding_quartile(spark, data).collect()
    assert {r["quartile"]: r["median_years"] for r in rows} == medians
    assert sum(r["n_rows"] for r in rows) == outcome_jobs.survival_durations(spark, data).count()
    assert {r["logrank_p"] for r in rows} == {outcome_jobs.logrank_test(spark, data).first()["p_value"]}
