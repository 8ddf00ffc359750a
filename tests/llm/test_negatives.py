"""Hard negatives against a search of all pairs, on vectors of any length, with nulls, ties and repeated rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiscope.llm import negatives
from kpiscope.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label string, rank string"


def _all_pairs(rows, scale=16, positives=2, most=3, band=(30, 90)):
    rows = {r[0]: r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None
            and all(x is not None and np.isfinite(x) for x in r[1])}
    vectors = {i: np.floor(scale * np.array(r[1] + [0.0] * (8 - len(r[1])))) for i, r in rows.items()}
    found = set()
    for a in rows:
        if a % 4:
            continue
        order = sorted((-int(vectors[a] @ vectors[i]), i) for i in rows if i != a)
        for score, p in [x for x in order if rows[x[1]][2] == rows[a][2]][:positives]:
            fits = [x for x in order if rows[x[1]][2] != rows[a][2] and band[0] * -score <= 100 * -x[0] <= band[1] * -score]
            found |= {(a, p, n, i, -score, -s) for n, (s, i) in enumerate(fits[:most], 1)}
    return found


def _mined(spark, rows):
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 4 == 0,
                              positives=2, negatives=3, scale=16.0).collect()
    assert len(got) == len({tuple(r) for r in got})
    return {tuple(r) for r in got}


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_a_search_of_all_pairs(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] * rng.uniform(0.2, 3) + spread * rng.normal(size=8)).tolist(), "abc"[i % 3], "x")
            for i in range(400)]
    assert _mined(spark, rows) == _all_pairs(rows)


def test_odd_rows(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.integers(-2, 3, 8).astype(float).tolist(), "ab"[i % 2], None) for i in range(60)]
    rows += rows[:7]
    rows += [(100, None, "a", None), (104, [1.0, None] + [0.0] * 6, "a", None), (108, [float("nan")] * 8, "b", None),
             (112, [1.0] * 8, None, None), (None, [1.0] * 8, "a", None), (116, [], "a", None), (120, [0.0] * 8, "b", None),
             (124, [2.0, 1.0, -1.0], "a", None)]
    assert _mined(spark, rows) == _all_pairs(rows)


def test_no_rows(spark):
    assert _mined(spark, []) == set()


def test_coordinate_lists_lose_no_row():
    rng = np.random.default_rng(7)
    vectors = np.floor(40 * rng.normal(size=(900, 6)) * rng.uniform(0.1, 2, (900, 1)))
    narrowed = 0
    for bucket in negatives.length_buckets(np.arange(900), np.zeros(900, np.int64), vectors):
        for anchor in vectors[:60]:
            length = np.sqrt(anchor @ anchor)
            scores = bucket.vectors @ anchor
            for least in (np.quantile(scores, 0.5), np.quantile(scores, 0.999), scores.max(), -5.0, 0.0):
                rows = bucket.candidates(anchor / length, length, least)
                narrowed += rows is not None
                assert rows is None or set(np.flatnonzero(scores >= least)) <= set(rows)
    assert narrowed
