"""Shared inputs of the portfolio jobs, built lazily and reused within a job.

A job asks for the tables it needs.  The panel stays a plan, so a single reader
scans only the columns it uses; a job with several readers writes it once.  The company-level tables are written once per
job, because the ordered prefix's count, sample and rank passes read them again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kpiscope.operators import panel as panel_ops
from kpiscope.operators import portfolio as pf
from kpiscope.operators import warehouse as wh
from kpiscope.session import settled
from kpiscope.sources import read_table


class PortfolioInputs:
    """Raw tables of one data folder and the warehouse tables derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, panel_readers: int = 1):
        self.spark = spark
        self.data_dir = data_dir
        self.panel_readers = panel_readers

    @cached_property
    def startups(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "startups")

    @cached_property
    def metrics(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "monthly_metrics")

    @cached_property
    def labels(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "health_labels")

    @cached_property
    def companies(self) -> DataFrame:
        return wh.company_register(self.startups)

    @cached_property
    def panel(self) -> DataFrame:
        panel = wh.current_panel(self.startups, self.metrics)
        return settled(panel) if self.panel_readers > 1 else panel

    def panel_with(self, *values: str) -> DataFrame:
        """A one-off panel carrying only ``values``, for jobs that need a few figures."""
        return wh.current_panel(self.startups, self.metrics, list(values))

    @cached_property
    def latest(self) -> DataFrame:
        return wh.latest_health(self.panel)

    @cached_property
    def trailing(self) -> DataFrame:
        return panel_ops.trailing_features(self.panel).transform(settled)

    @cached_property
    def scores(self) -> DataFrame:
        """Fixed-formula company score (trailing churn) with the riskiest tenth flagged."""
        return pf.standin_scores(self.trailing, self.labels).transform(settled)

    @cached_property
    def sector_revenue(self) -> DataFrame:
        return pf.sector_revenue(self.panel, self.companies)

    @cached_property
    def scalability(self) -> DataFrame:
        return pf.scalability_map(self.trailing, self.companies, self.scores)

    @cached_property
    def sector_risk_return(self) -> DataFrame:
        return pf.sector_risk_return(self.scalability)
