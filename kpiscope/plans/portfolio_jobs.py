"""Portfolio warehouse and dashboard jobs, each runnable from a raw data folder.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the raw
Parquet tables, and returns a DataFrame.  Jobs that keep tables write them
under :func:`kpiscope.session.output_dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kpiscope.operators import panel as panel_ops
from kpiscope.operators import peers as pr
from kpiscope.operators import portfolio as pf
from kpiscope.operators import reporting as rp
from kpiscope.operators import vintages as vt
from kpiscope.operators import warehouse as wh
from kpiscope.plans.context import PortfolioInputs
from kpiscope.session import output_dir
from kpiscope.sources import csv_scan, csv_sink


def warehouse_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the register and submissions into the company table and month-partitioned panel."""
    p = PortfolioInputs(spark, data_dir)
    return wh.warehouse_load(spark, p.startups, p.metrics, out_dir or output_dir(spark, "warehouse"))


def company_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company dimension: one row per company, canonical sector, stage rank."""
    path = output_dir(spark, "company_register")
    wh.company_register(PortfolioInputs(spark, data_dir).startups).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw rows breaking primary keys, NOT NULL name and the company foreign key."""
    p = PortfolioInputs(spark, data_dir)
    return wh.constraint_check(p.startups, p.metrics)


def quarantined_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI submissions that the panel leaves out because of their keys, with the reason."""
    p = PortfolioInputs(spark, data_dir)
    return wh.quarantined_submissions(p.startups, p.metrics)


def rolling_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk features of every company-month over its last six reported months."""
    return panel_ops.rolling_features(PortfolioInputs(spark, data_dir).panel)


def latest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's most recent panel row."""
    return PortfolioInputs(spark, data_dir).latest


def burn_efficiency_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per unit of burn for every company-month."""
    return wh.burn_efficiency(PortfolioInputs(spark, data_dir).panel)


def trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-company risk features over the last six reported months."""
    return PortfolioInputs(spark, data_dir).trailing


def cash_runway_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash and runway rebuilt month by month from revenue, burn and opening cash."""
    p = PortfolioInputs(spark, data_dir)
    return panel_ops.cash_runway(p.panel, p.companies)


def mom_growth_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth recomputed beside the reported growth."""
    return panel_ops.mom_growth(PortfolioInputs(spark, data_dir).panel)


def strategy_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth-versus-efficiency quadrant and action per company."""
    return pf.strategy_quadrants(PortfolioInputs(spark, data_dir).trailing)


def efficiency_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies ranked by trailing burn efficiency, break-even marked."""
    return pf.efficiency_ladder(PortfolioInputs(spark, data_dir).trailing)


def efficiency_runway_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which companies earn the least per unit of burn, and how much runway they have."""
    p = PortfolioInputs(spark, data_dir)
    return pf.efficiency_runway_report(p.trailing, p.companies)


def sector_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by month and sector."""
    p = PortfolioInputs(spark, data_dir)
    return pf.sector_revenue(p.panel_with("revenue_inr_lakhs"), p.companies)


def sector_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-aligned whole-unit revenue series per sector."""
    p = PortfolioInputs(spark, data_dir)
    return pf.sector_series(pf.sector_revenue(p.panel_with("revenue_inr_lakhs"), p.companies))


def portfolio_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio-wide monthly revenue, burn and their ratio."""
    return pf.portfolio_efficiency(PortfolioInputs(spark, data_dir).panel_with("revenue_inr_lakhs",
                                                                               "burn_inr_lakhs"))


def cash_cliff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of companies under six and under three months of runway."""
    return pf.cash_cliff(PortfolioInputs(spark, data_dir).panel_with("runway_months"))


def distinct_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors present among reporting companies."""
    p = PortfolioInputs(spark, data_dir)
    return pf.distinct_sectors(p.panel_with(), p.companies)


def flag_top_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The riskiest tenth of labelled companies flagged on the trailing-churn score."""
    return PortfolioInputs(spark, data_dir).scores


def scalability_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing growth, revenue, burn, efficiency, sector and score per scored company."""
    return PortfolioInputs(spark, data_dir).scalability


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored company's latest month in full, with sector, score and flag."""
    p = PortfolioInputs(spark, data_dir)
    return pf.latest_snapshot(p.latest, p.companies, p.scores)


def portfolio_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures on the scored companies' latest months."""
    p = PortfolioInputs(spark, data_dir)
    return pf.portfolio_snapshot(pf.latest_snapshot(p.latest, p.companies, p.scores))


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health-dashboard headline figures."""
    p = PortfolioInputs(spark, data_dir, panel_readers=3)
    return pf.health_summary(p.panel, p.trailing, p.scores, p.sector_revenue)


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company risk scores in 25 equal bins."""
    return pf.risk_histogram(PortfolioInputs(spark, data_dir).scores)


def sector_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean growth, mean risk, revenue and growth per unit of risk by sector."""
    return PortfolioInputs(spark, data_dir).sector_risk_return


def sector_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's mean risk banded low, medium or high."""
    return pf.sector_risk_bands(PortfolioInputs(spark, data_dir).sector_risk_return)


def company_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored company's risk banded low, medium or high."""
    return pf.company_risk_bands(PortfolioInputs(spark, data_dir).scores)


def _ratios(p: PortfolioInputs, basis: str) -> DataFrame:
    if basis == "latest":
        return pf.capital_revenue_ratios(p.companies, p.latest, "revenue_inr_lakhs")
    return pf.capital_revenue_ratios(p.companies, p.trailing, "avg_revenue")


def capital_efficiency(spark: SparkSession, data_dir: str, basis: str = "trailing") -> DataFrame:
    """Exact median monthly revenue per unit of funding, by stage."""
    return pf.capital_efficiency(_ratios(PortfolioInputs(spark, data_dir), basis))


def approx_capital_efficiency(spark: SparkSession, data_dir: str, basis: str = "trailing") -> DataFrame:
    """Approximate per-stage median from a quantile sketch, for very large portfolios."""
    return pf.approx_capital_efficiency(_ratios(PortfolioInputs(spark, data_dir), basis))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto curve of latest revenue, largest companies first."""
    return pf.revenue_concentration(PortfolioInputs(spark, data_dir).latest)


def top_riskiest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five riskiest scored companies."""
    p = PortfolioInputs(spark, data_dir)
    return pf.top_riskiest(p.scores, p.trailing)


def insights_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insights-dashboard headline figures."""
    p = PortfolioInputs(spark, data_dir, panel_readers=3)
    return pf.insights_summary(pf.revenue_concentration(p.latest), pf.cash_cliff(p.panel), p.sector_risk_return)


def reporting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reliably each company reports: months skipped and revised, delay and missing values."""
    p = PortfolioInputs(spark, data_dir)
    return rp.reporting_scorecard(p.companies, p.metrics)


def revenue_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's portfolio revenue as it was known at the start of every later month."""
    p = PortfolioInputs(spark, data_dir)
    return vt.revenue_vintages(p.startups, p.metrics)


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the peers of its sector and stage that each company beats on growth, churn, efficiency and runway."""
    p = PortfolioInputs(spark, data_dir)
    return pr.peer_benchmark(p.trailing, p.companies)


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Burn per new user against the revenue that a user brings in, for each company."""
    return pr.unit_economics(PortfolioInputs(spark, data_dir).panel_with(
        "active_users", "monthly_churn_rate", "revenue_inr_lakhs", "burn_inr_lakhs"))


def portfolio_csv_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all company-months with company attributes as CSV, and return what the files hold.

    Every run writes a folder of its own, unless ``out_dir`` names one.
    """
    p = PortfolioInputs(spark, data_dir)
    extract = rp.company_month_extract(p.companies, p.panel)
    path = out_dir or f"{output_dir(spark, 'portfolio_csv_extract')}/{uuid.uuid4().hex}"
    csv_sink(extract, path)
    return csv_scan(spark, path, extract.schema)
