"""Panel dedupe, batch upserts and streaming ingestion on built submissions with odd rows.

The submissions are made up for the test: revisions of the same company-month,
ties on report time, null keys, an unknown company and a NaN revenue.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kpiscope.operators import warehouse as wh
from kpiscope.sources import MONTHLY_METRICS_SCHEMA
from kpiscope.streaming import ingest, upsert
from kpiscope.streaming.ingest import ingest_submissions
from kpiscope.streaming.upsert import manifest_states, merge_batch, read_panel, reported_batches, upsert_in_batches
from tests.frames import table_difference

STARTUPS = [("S1", "Acme", "SaaS", "Seed", 2019, 10, 100.0), ("S2", "Beta", "FinTech", "Series A", 2018, 40, 900.0),
            ("S2", "Beta", "FinTech", "Series A", 2018, 40, 900.0), ("S3", "Gamma", "EdTech", "Pre-Seed", 2021, 4, 20.0)]
START_SCHEMA = ("startup_id string, name string, sector string, stage string, founded_year int, team_size int, "
                "total_funding_inr_lakhs double")


def _ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


def _submissions():
    rows = []
    sid = 0

    def add(startup, month, revenue, reported):
        nonlocal sid
        sid += 1
        rows.append((sid, startup, month, revenue, 5.0, 50.0, 10.0, 100, 0.02, 0.05, "portal", reported))

    for i, month in enumerate(["2024-01-01", "2024-02-01", "2024-06-01", "2024-08-01", "2024-11-01", "2025-02-01"]):
        y, m = int(month[:4]), int(month[5:7])
        add("S1", month, 10.0 + i, _ts(y, m, 5))
        add("S2", month, 20.0 + i, _ts(y, m, 6))
    add("S1", "2024-02-01", 99.0, _ts(2024, 9, 1))          # a late revision lands in a later batch
    add("S2", "2024-08-01", 77.0, _ts(2024, 8, 6))          # same report time: the higher id wins
    add("S2", "2024-08-01", 78.0, _ts(2024, 8, 6))
    add("S3", "2024-11-01", float("nan"), _ts(2024, 11, 9))  # NaN revenue becomes null
    add(None, "2024-11-01", 1.0, _ts(2024, 11, 9))           # null key
    add("S1", None, 1.0, _ts(2024, 11, 9))                   # null month
    add("ZZ", "2024-11-01", 1.0, _ts(2024, 11, 9))           # unknown company
    return rows


def _frames(spark):
    startups = spark.createDataFrame(STARTUPS, START_SCHEMA)
    metrics = spark.createDataFrame(_submissions(), MONTHLY_METRICS_SCHEMA)
    return startups, metrics


def _brute_panel(rows):
    pdf = pd.DataFrame(rows, columns=MONTHLY_METRICS_SCHEMA.fieldNames())
    pdf = pdf[pdf.startup_id.isin(["S1", "S2", "S3"]) & pdf.month.notna()]
    pdf = pdf.sort_values(["reported_at", "submission_id"]).groupby(["startup_id", "month"]).tail(1)
    return pdf


def test_current_panel_keeps_latest_revision(spark):
    startups, metrics = _frames(spark)
    got = wh.current_panel(startups, metrics).toPandas().set_index(["startup_id", "month"])
    want = _brute_panel(_submissions()).set_index(["startup_id", "month"])
    assert set(got.index) == set(want.index)
    assert got.loc[("S1", "2024-02-01"), "revenue_inr_lakhs"] == 99.0
    assert got.loc[("S2", "2024-08-01"), "revenue_inr_lakhs"] == 78.0
    assert pd.isna(got.loc[("S3", "2024-11-01"), "revenue_inr_lakhs"])
    reasons = wh.quarantined_submissions(startups, metrics).groupBy("reason").count().toPandas()
    assert dict(zip(reasons.reason, reasons["count"])) == {"null key": 2, "unknown company": 1}


def test_quarantine_sorts_no_raw_rows_to_find_unknown_companies(spark, capsys):
    startups, metrics = _frames(spark)
    # As in a stream with a register that is too large to broadcast.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        wh.quarantined_submissions(startups, metrics).explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan


def test_batch_upsert_equals_full_load_and_replays_cleanly(spark, tmp_path):
    startups, metrics = _frames(spark)
    root = str(tmp_path / "panel_table")
    full = wh.current_panel(startups, metrics).toPandas()
    first = upsert_in_batches(spark, root, metrics, startups).toPandas()
    assert table_difference(first, full) is None
    assert set(manifest_states(spark, root).values()) == {"committed"}
    # Replaying an already merged batch changes nothing.
    tagged = reported_batches(metrics)
    merge_batch(spark, root, 999, tagged.where(F.col("batch_id") == 0).drop("batch_id"), startups)
    assert table_difference(read_panel(spark, root).toPandas(), full) is None


def test_upsert_resumes_a_batch_left_staged(spark, tmp_path):
    startups, metrics = _frames(spark)
    root = str(tmp_path / "resumed")
    tagged = reported_batches(metrics)
    ids = sorted(r["batch_id"] for r in tagged.select("batch_id").distinct().collect())
    for b in ids[:-1]:
        merge_batch(spark, root, b, tagged.where(F.col("batch_id") == b).drop("batch_id"), startups)
    # Stage the last batch by hand as a stopped run would, then let the full run resume.
    last = ids[-1]
    merged = wh.current_panel(startups, metrics)
    later = tagged.where(F.col("batch_id") == last).select("month").distinct()
    merged.join(later, "month", "left_semi").select(*wh.PANEL_COLUMNS).write.parquet(f"{root}/_staging/batch={last}")
    spark.createDataFrame([(last, "staged")], "batch_id long, state string").write.mode("append").parquet(
        f"{root}/_manifest")
    got = upsert_in_batches(spark, root, metrics, startups).toPandas()
    assert table_difference(got, merged.toPandas()) is None


def test_stream_ingest_is_incremental_and_exact(spark, tmp_path):
    startups, metrics = _frames(spark)
    landing = tmp_path / "landing"
    rows = sorted(_submissions(), key=lambda r: r[0])
    halves = [rows[: len(rows) // 2], rows[len(rows) // 2:]]
    root, ckpt = str(tmp_path / "stream_table"), str(tmp_path / "stream_ckpt")
    spark.createDataFrame(halves[0], MONTHLY_METRICS_SCHEMA).coalesce(1).write.parquet(str(landing / "part_a"))
    first = ingest_submissions(spark, str(landing / "part_a"), startups, root, ckpt).toPandas()
    want_first = wh.current_panel(startups, spark.createDataFrame(halves[0], MONTHLY_METRICS_SCHEMA)).toPandas()
    assert table_difference(first, want_first) is None
    spark.createDataFrame(halves[1], MONTHLY_METRICS_SCHEMA).coalesce(1).write.mode("append").parquet(
        str(landing / "part_a"))
    second = ingest_submissions(spark, str(landing / "part_a"), startups, root, ckpt).toPandas()
    assert table_difference(second, wh.current_panel(startups, metrics).toPandas()) is None


def test_stream_merges_submissions_in_report_order(spark, tmp_path, monkeypatch):
    startups, metrics = _frames(spark)
    # The files hold the submissions in the opposite order of their report times.
    for rows in (metrics.where("reported_at >= '2024-09-01'"), metrics.where("reported_at < '2024-09-01'")):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    spans = []

    def merge(spark, root, batch_id, batch, known_ids, *args, **kwargs):
        spans.append(tuple(batch.agg(F.min("reported_at"), F.max("reported_at")).first()))
        merge_batch(spark, root, batch_id, batch, known_ids, *args, **kwargs)

    monkeypatch.setattr(ingest, "merge_batch", merge)
    got = ingest_submissions(spark, str(tmp_path / "landing"), startups, str(tmp_path / "table"), str(tmp_path / "progress"),
                             files_per_trigger=1)
    # A slice is a quarter of report times; it may have several files, also empty ones.
    quarters = [[(t.year, (t.month - 1) // 3) for t in span] for span in spans if span[0]]
    assert all(first == last for first, last in quarters)
    assert len(quarters) >= 4 and quarters == sorted(quarters)
    assert table_difference(got.toPandas(), wh.current_panel(startups, metrics).toPandas()) is None


def test_a_merging_task_takes_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    # Made up: 4,000 companies report one month, and do so again in a second batch.
    startups = spark.range(4000).select(F.format_string("S%06d", "id").alias("startup_id"))
    metrics = startups.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in MONTHLY_METRICS_SCHEMA if f.name != "startup_id"],
                              "startup_id").withColumns({
        "submission_id": F.crc32("startup_id"), "month": F.lit("2024-01-01"), "reported_at": F.lit(_ts(2024, 1, 5))})
    monkeypatch.setattr(upsert, "MERGED_ROWS", 200)
    for batch in (0, 1):
        merge_batch(spark, str(tmp_path), batch, metrics, startups)
    files = read_panel(spark, str(tmp_path)).groupBy(F.input_file_name()).count().toPandas()["count"]
    assert files.sum() == 4000 and files.max() < 300


def test_a_merge_that_stops_before_its_end_leaves_the_panel_whole(spark, tmp_path, monkeypatch):
    startups, metrics = _frames(spark)
    root, cut = str(tmp_path), F.col("submission_id") <= 9
    merge_batch(spark, root, 0, metrics.where(cut), startups)
    before = wh.current_panel(startups, metrics.where(cut)).toPandas()

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upsert, "_record", stop)
        merge_batch(spark, root, 1, metrics.where(~cut), startups)
    assert table_difference(read_panel(spark, root).toPandas(), before) is None
    merge_batch(spark, root, 1, metrics.where(~cut), startups)
    assert table_difference(read_panel(spark, root).toPandas(), wh.current_panel(startups, metrics).toPandas()) is None


def test_a_merge_writes_each_current_row_once(spark, tmp_path):
    startups, metrics = _frames(spark)
    merge_batch(spark, str(tmp_path), 0, metrics, startups)
    # Submissions that are kept out, and the record of merges, are no rows of the panel.
    files = [str(f) for f in tmp_path.rglob("*.parquet") if not {"quarantine", "_manifest"} & set(f.parts)]
    assert spark.read.parquet(*files).count() == wh.current_panel(startups, metrics).count()
