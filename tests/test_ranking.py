"""Distributed ranking, top fractions, quantiles and splits against brute force on built rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from kpiscope.operators import modeling as mdl
from kpiscope.operators.ordering import asc, desc, exact_quantiles, flag_top_fraction, ordered_rank, top_count


def _rows(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    # Few distinct scores (many ties), a hot group holding half the rows, and some null scores.
    grp = np.where(rng.random(n) < 0.5, "hot", rng.choice(["a", "b", "c"], n))
    score = rng.integers(0, 12, n).astype(float)
    score[rng.random(n) < 0.1] = np.nan
    pdf = pd.DataFrame({"id": [f"e{i:04d}" for i in range(n)], "grp": grp, "score": score, "w": rng.integers(1, 5, n)})
    df = spark.createDataFrame(pdf).withColumn("score", F.nanvl("score", F.lit(None)))
    return df, pdf


def test_ordered_rank_matches_sort_with_many_buckets(spark):
    df, pdf = _rows(spark)
    got = ordered_rank(df, [desc("score"), asc("id")], ["grp"], rank_col="r", running={"cum_w": "w"},
                       buckets=7).toPandas()
    want = pdf.sort_values(["grp", "score", "id"], ascending=[True, False, True], na_position="last")
    want["r"] = want.groupby("grp").cumcount() + 1
    want["cum_w"] = want.groupby("grp")["w"].cumsum()
    merged = got.merge(want[["id", "r", "cum_w"]], on="id", suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert (merged["r"] == merged["r_want"]).all()
    assert (merged["cum_w"] == merged["cum_w_want"]).all()


def test_ordered_rank_single_bucket_equals_many(spark):
    df, _ = _rows(spark, seed=5)
    one = ordered_rank(df, [asc("score"), asc("id")], rank_col="r", buckets=1).select("id", "r").toPandas()
    many = ordered_rank(df, [asc("score"), asc("id")], rank_col="r", buckets=16).select("id", "r").toPandas()
    merged = one.merge(many, on="id", suffixes=("_one", "_many"))
    assert len(merged) == len(one) and (merged["r_one"] == merged["r_many"]).all()


def test_a_thousand_buckets_rank_like_a_sort_in_any_direction(spark):
    rng = np.random.default_rng(9)
    n = 30_000
    # A third of the rows share one value; names hold quotes and letters that JSON escapes.
    value = np.where(rng.random(n) < 0.33, 7.25, rng.normal(size=n).round(3) * 1e-3)
    names = np.array(['a "b"', "é\\n", "x,y", None], dtype=object)[rng.integers(0, 4, n)]
    pdf = pd.DataFrame({"id": rng.permutation(n), "value": value, "name": names})
    df = spark.createDataFrame(pdf, "id long, value double, name string")
    df = df.withColumn("value", F.when(F.col("id") % 11 == 0, None).otherwise(F.col("value")))
    pdf.loc[pdf["id"] % 11 == 0, "value"] = np.nan
    got = ordered_rank(df, [asc("name", nulls_last=False), desc("value"), asc("id")], rank_col="r", buckets=1024)
    want = pdf.assign(name=pdf["name"].fillna("")).sort_values(["name", "value", "id"], ascending=[True, False, True])
    assert got.orderBy("r").toPandas()["id"].tolist() == want["id"].tolist()


def test_flag_top_fraction_takes_exact_count_and_breaks_ties_by_key(spark):
    df, pdf = _rows(spark, n=257)
    got = flag_top_fraction(df, "score", "id", frac=0.1, min_count=1, buckets=5).toPandas()
    k = top_count(len(pdf), 0.1, 1)
    assert k == 25
    order = pdf.sort_values(["score", "id"], ascending=[False, True], na_position="last")
    assert set(got.loc[got["flagged"] == 1, "id"]) == set(order["id"].head(k))


def test_top_count_uses_exact_arithmetic():
    assert top_count(30, 0.1) == 3
    assert top_count(7, 0.1, 1) == 1
    assert top_count(0, 0.1, 1) == 0


def test_exact_quantiles_match_numpy_linear(spark):
    df, pdf = _rows(spark, n=401)
    got = exact_quantiles(df, "score", [0.25, 0.5, 0.75], ["grp"], buckets=6).toPandas().set_index("grp")
    for g, part in pdf.dropna(subset=["score"]).groupby("grp"):
        want = np.quantile(part["score"].to_numpy(), [0.25, 0.5, 0.75])
        assert got.loc[g, "n"] == len(part)
        np.testing.assert_allclose(got.loc[g, ["q0", "q1", "q2"]].to_numpy(float), want)


def test_stratified_split_hits_quota_per_class(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"id": [f"k{i}" for i in range(203)], "y": (rng.random(203) < 0.3).astype(int)})
    got = mdl.stratified_split(spark.createDataFrame(pdf), "id", "y", 0.3, 42, buckets=4).toPandas()
    quota = mdl.test_quotas(pdf["y"].value_counts().to_dict(), 0.3)
    assert sum(quota.values()) == -(-203 * 3 // 10)
    for cls, q in quota.items():
        assert int(got.loc[got["y"] == cls, "is_test"].sum()) == q
    again = mdl.stratified_split(spark.createDataFrame(pdf), "id", "y", 0.3, 42, buckets=1).toPandas()
    assert set(got.loc[got["is_test"], "id"]) == set(again.loc[again["is_test"], "id"])
