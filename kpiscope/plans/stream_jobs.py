"""Incremental jobs: batch upserts and streaming ingestion of KPI submissions.

State (tables, manifest, stream checkpoints) lives under the session's
output and checkpoint folders, in a sub-folder keyed by the input path, so a
rerun on the same input resumes and never mixes with another input's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiscope.session import output_dir
from kpiscope.sources import read_table, table_path
from kpiscope.streaming.alerts import stream_runway_alerts
from kpiscope.streaming.ingest import ingest_submissions, read_cash_cliff
from kpiscope.streaming.upsert import read_panel, table_root_for, upsert_in_batches


def metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge quarterly batches of submissions into the panel; resumes from the batch manifest."""
    root = table_root_for(output_dir(spark, "metrics_upsert"), data_dir)
    startups = read_table(spark, data_dir, "startups")
    metrics = read_table(spark, data_dir, "monthly_metrics")
    return upsert_in_batches(spark, root, metrics, startups)


def _ingest(spark: SparkSession, data_dir: str, job: str, with_cash_cliff: bool) -> str:
    source = table_path(data_dir, "monthly_metrics")
    root = table_root_for(output_dir(spark, job), source)
    # The stream's progress lies beside the table it describes; the table may be a file, a folder or several files.
    ingest_submissions(spark, f"{data_dir.rstrip('/')}/monthly_metrics*.parquet", read_table(spark, data_dir, "startups"),
                       root, f"{root}/_progress", with_cash_cliff=with_cash_cliff)
    return root


def submission_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream submissions into the current panel with exactly-once upserts."""
    return read_panel(spark, _ingest(spark, data_dir, "submission_stream_ingest", False))


def cash_cliff_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash-cliff counts kept current as submissions stream in."""
    return read_cash_cliff(spark, _ingest(spark, data_dir, "cash_cliff_stream", True))


def runway_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each time a company's runway fell below six months, appended as submissions stream in."""
    root = table_root_for(output_dir(spark, "runway_alerts_stream"), table_path(data_dir, "monthly_metrics"))
    return stream_runway_alerts(spark, f"{data_dir.rstrip('/')}/monthly_metrics*.parquet",
                                read_table(spark, data_dir, "startups"), root)
