"""Jobs take in submissions that arrive after their first run, in the same session."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from kpiscope.operators import warehouse as wh
from kpiscope.operators.portfolio import cash_cliff
from kpiscope.plans import monthly_jobs, portfolio_jobs, stream_jobs
from kpiscope.sources import read_table


@pytest.mark.parametrize("job", [stream_jobs.metrics_upsert, stream_jobs.submission_stream_ingest,
                                 portfolio_jobs.burn_efficiency_view])
def test_later_submissions_enter(spark, tables_root, tmp_path, job):
    raw = str(tables_root / "sf0.001")
    metrics = read_table(spark, raw, "monthly_metrics").where("reported_at < '2023-06-01'")
    late, full = tmp_path / "late", tmp_path / "full"
    for folder in (late, full):
        folder.mkdir()
        shutil.copy(f"{raw}/startups.parquet", folder)
    metrics.coalesce(1).write.parquet(f"{full}/monthly_metrics.parquet")
    for rest in (0, 1):
        metrics.where(F.col("submission_id") % 2 == rest).coalesce(1).write.mode("append").parquet(
            f"{late}/monthly_metrics.parquet")
        found = {tuple(r) for r in job(spark, str(late)).collect()}
    assert found == {tuple(r) for r in job(spark, str(full)).collect()}


def test_skipped_and_panel_submissions_are_apart(spark, tables_root):
    data = str(tables_root / "odd")
    skipped = portfolio_jobs.quarantined_submissions(spark, data)
    assert skipped.count() == skipped.select("submission_id").distinct().count() > 0
    known = read_table(spark, data, "startups").select("startup_id")
    assert skipped.where("reason = 'unknown company'").join(known, "startup_id").count() == 0
    assert skipped.where("reason = 'null key' and startup_id is not null and month is not null").count() == 0


def test_rolling_features_end_in_the_trailing_ones(spark, tables_root):
    data = str(tables_root / "sf0.001")
    rolling = portfolio_jobs.rolling_risk_features(spark, data)
    last = rolling.groupBy("startup_id").agg(F.max_by("avg_revenue", "month").alias("last_revenue"))
    trailing = portfolio_jobs.trailing_features(spark, data).join(last, "startup_id")
    assert trailing.count() > 0
    assert trailing.where(F.abs(F.col("avg_revenue") - F.col("last_revenue")) > 1e-6).count() == 0


@pytest.mark.parametrize("job", [stream_jobs.metrics_upsert, stream_jobs.submission_stream_ingest, stream_jobs.cash_cliff_stream])
def test_companies_registered_later_enter_with_all_their_submissions(spark, tables_root, tmp_path, job):
    raw = str(tables_root / "sf0.001")
    metrics = read_table(spark, raw, "monthly_metrics").where("reported_at < '2023-06-01'")
    startups = read_table(spark, raw, "startups")
    metrics.coalesce(1).write.parquet(f"{tmp_path}/monthly_metrics.parquet")
    startups.where(F.crc32("startup_id") % 3 > 0).coalesce(1).write.parquet(f"{tmp_path}/startups.parquet")
    before = job(spark, str(tmp_path)).collect()
    startups.where(F.crc32("startup_id") % 3 == 0).coalesce(1).write.mode("append").parquet(f"{tmp_path}/startups.parquet")
    after = {tuple(r) for r in job(spark, str(tmp_path)).collect()}
    panel = wh.current_panel(startups, metrics)
    want = cash_cliff(panel) if job is stream_jobs.cash_cliff_stream else panel
    assert after == {tuple(r) for r in want.collect()} and after != {tuple(r) for r in before}


def test_an_undone_correction_brings_the_first_monthly_flags_back(spark, tables_root, tmp_path, monkeypatch):
    raw = str(tables_root / "sf0.001")
    for name in ("startups", "health_labels"):
        shutil.copy(f"{raw}/{name}.parquet", tmp_path)
    metrics = read_table(spark, raw, "monthly_metrics").where("month < '2023-09'")
    changed = metrics.withColumn("monthly_churn_rate", F.lit(0.5) - F.col("monthly_churn_rate"))
    fits, score = [], monthly_jobs.score_months
    monkeypatch.setattr(monthly_jobs, "score_months", lambda *args: fits.append(1) or score(*args))
    results = []
    for table in (metrics, changed, metrics, metrics):
        table.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/monthly_metrics.parquet")
        rows = monthly_jobs.monthly_risk_flags(spark, str(tmp_path)).collect()
        results.append({(r["startup_id"], r["month"]): (round(r["risk_score"], 6), r["flagged"]) for r in rows})
    assert results[0] == results[2] == results[3] != results[1]
    assert len(fits) == 3


def test_monthly_flags_compute_the_panel_once(spark, tables_root, tmp_path, monkeypatch):
    raw = str(tables_root / "sf0.001")
    for name in ("startups", "health_labels"):
        shutil.copy(f"{raw}/{name}.parquet", tmp_path)
    read_table(spark, raw, "monthly_metrics").where("month < '2023-05'").write.parquet(f"{tmp_path}/monthly_metrics.parquet")
    panels, current = [], wh.current_panel
    monkeypatch.setattr(wh, "current_panel", lambda *args: panels.append(args) or current(*args))
    assert monthly_jobs.monthly_risk_flags(spark, str(tmp_path)).where("flagged = 1").count() > 0
    assert len(panels) == 1
