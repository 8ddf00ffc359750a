"""Runway alerts over several runs of the stream, on submissions made up for the test."""

from __future__ import annotations

import datetime as dt

from kpiscope.sources import MONTHLY_METRICS_SCHEMA
from kpiscope.streaming.alerts import stream_runway_alerts

ROWS = [("01", 8.0), ("02", 5.0), ("01", 2.0), ("03", 4.0), ("03", 7.0), ("04", 3.0)]


def _alerts(spark, folder, parts):
    """Alerts after each part of the submissions has come in."""
    source, found = str(folder / "metrics.parquet"), []
    for part in parts:
        rows = [{"submission_id": i, "startup_id": s, "month": f"2025-{ROWS[i % 10][0]}", "runway_months": ROWS[i % 10][1],
                 "reported_at": dt.datetime(2025, 6, 1 + i % 10)} for i, s in part]
        table = [tuple(r.get(f.name) for f in MONTHLY_METRICS_SCHEMA) for r in rows]
        if table:
            spark.createDataFrame(table, MONTHLY_METRICS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        known = spark.createDataFrame([("a",), ("b",)], "startup_id string")
        got = stream_runway_alerts(spark, source, known, str(folder / "out")).collect()
        found.append(sorted((r["submission_id"], r["previous_runway"]) for r in got))
    return found


def test_one_alert_per_fall_however_the_submissions_arrive(spark, tmp_path):
    a, other = [(i, "a") for i in range(6)], [(11, "b"), (13, "b"), (21, "unknown")]
    want = [(1, 8.0), (5, 7.0), (11, None)]
    for name, parts in {"once": [a + other], "reversed": [(a + other)[::-1]], "split": [a[:3] + other[:1], a[3:] + other[1:]],
                        "single": [[row] for row in a + other], "repeated": [a + other, [], [a[4], a[1], other[0]]]}.items():
        (tmp_path / name).mkdir()
        assert _alerts(spark, tmp_path / name, parts)[-1] == want, name
