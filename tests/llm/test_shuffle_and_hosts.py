"""Whole rows in shards of exact size, and host verdicts that chance alone does not bring about."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiscope.llm.quality import host_verdicts
from kpiscope.llm.sharding import shard_documents, shuffle_into_shards


@pytest.mark.parametrize("rows_per_part", [9, 50_000])
def test_every_row_arrives_whole_and_slots_have_no_gaps(spark, rows_per_part):
    # A third of the rows are equal, one text is long, and a column is already called slot.
    rows = [(i, None if i % 7 == 0 else "same" if i % 3 == 0 else "é" * i, i % 2) for i in range(997)] + [(5000, "x" * 300_000, 1)] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5)
    got = shuffle_into_shards(table, 8, rows_per_part=rows_per_part).collect()
    key = lambda row: (row[0], row[1] or "")
    assert sorted(((r["doc_id"], r["text"]) for r in got), key=key) == sorted(((i, t) for i, t, _ in rows), key=key)
    slots = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(8)]
    assert all(found == list(range(125)) for found in slots)
    # Neighbours in the table are no more often neighbours in a shard than chance has it.
    order = [r["doc_id"] for r in sorted(got, key=lambda r: (r["shard"], r["slot"]))]
    assert np.mean(np.abs(np.diff(order)) == 1) < 0.02


def test_no_documents(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_equal_hosts_are_not_rejected_and_bad_ones_are(spark):
    rng = np.random.default_rng(2)
    rows = [(f"h{h}", bool(rng.random() < 0.12)) for h in range(6000) for _ in range(rng.integers(1, 6))]
    judged = spark.createDataFrame(rows, "host string, weak boolean")
    assert host_verdicts(judged, "host").where("host_rejected").count() == 0
    bad = spark.createDataFrame([(f"bad{h}", i > 2) for h in range(600) for i in range(40)], "host string, weak boolean")
    found = host_verdicts(judged.union(bad), "host").where(F.col("host").startswith("bad"))
    assert found.where("host_rejected").count() == 600
