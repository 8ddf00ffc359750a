"""Isolation forest anomaly scores (Liu, Ting and Zhou, 2008) on Spark.

MLlib has no isolation forest, so the work is split the Spark way:

* a pool of at most ``trees x sample`` rows is drawn by a seeded hash of the
  key (a per-partition top-k; the table is never multiplied by the tree count);
* each tree takes ``min(sample, n)`` rows of the pool by a second, per-tree
  hash and is grown by ``groupBy(tree).applyInPandas`` - one small task per tree;
* only the finished trees (at most ``trees x (2^(depth+1) - 1)`` nodes) reach
  the driver, and every row is scored map-side by a pandas function.

A tree splits a node on a feature drawn at random among those not constant in
the node, at a threshold drawn uniformly between the node's min and max, until
a depth of ceil(log2(sample)) or a single row.  Path length is the leaf depth
plus c(m) for a leaf of m rows; the score is 2^(-mean path / c(sample)).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = ("tree long, node long, feature int, threshold double, left long, right long, "
               "size long, depth int")


def average_path_length(m):
    """c(m): mean path length of an unsuccessful search in a binary tree of m rows."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def _grow(features: list[str], seed: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf.sort_values("_key")[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = []
        stack = [(0, np.arange(len(x)), 0)]
        next_id = 1
        while stack:
            node, idx, depth = stack.pop()
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if depth >= max_depth or len(idx) <= 1 or usable.size == 0:
                rows.append((tree, node, -1, np.nan, -1, -1, len(idx), depth))
                continue
            f = int(usable[rng.integers(usable.size)])
            thr = float(rng.uniform(lo[f], hi[f]))
            go_left = sub[:, f] < thr
            left, right = next_id, next_id + 1
            next_id += 2
            rows.append((tree, node, f, thr, left, right, len(idx), depth))
            stack.append((right, idx[~go_left], depth + 1))
            stack.append((left, idx[go_left], depth + 1))
        return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size",
                                           "depth"])
    return grow


def fit_isolation_forest(df: DataFrame, entity: str, features: list[str], trees: int = 100, sample: int = 256,
                         seed: int = 42) -> tuple[pd.DataFrame, int]:
    """Grow the forest; returns the node table and the per-tree sample size."""
    n = df.count()
    psi = max(1, min(sample, n))
    pool_size = min(n, trees * psi)
    keyed = df.select(entity, *[F.col(c).cast("double").alias(c) for c in features])
    pool = (keyed.withColumn("_h", F.xxhash64(F.lit(seed), F.col(entity)))
            .orderBy("_h", entity).limit(pool_size))
    per_tree = (pool.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
                .withColumn("_th", F.xxhash64(F.lit(seed), F.col("tree"), F.col(entity))))
    w = Window.partitionBy("tree").orderBy("_th", entity)
    chosen = (per_tree.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") <= psi)
              .select("tree", F.col(entity).alias("_key"), *features))
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    nodes = chosen.groupBy("tree").applyInPandas(_grow(features, seed, max_depth), NODE_SCHEMA)
    return nodes.toPandas(), psi


def _pack(nodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split features, thresholds and path lengths of trees filled up to full depth, level by level.

    The children of place i are 2i + 1 and 2i + 2.  Below a leaf that ends early every place leads to its path length,
    so all rows take the same number of steps.
    """
    depth = int(nodes["depth"].max())
    trees = list(nodes.groupby("tree", sort=True))
    feature = np.zeros((len(trees), 2 ** depth - 1), np.int64)
    threshold = np.zeros(feature.shape)
    length = np.zeros((len(trees), 2 ** depth))
    for t, (_, tree) in enumerate(trees):
        found = {r.node: r for r in tree.itertuples()}
        stack = [(0, 0)]
        while stack:
            node, place = stack.pop()
            r = found[node]
            if r.feature >= 0:
                feature[t, place], threshold[t, place] = r.feature, r.threshold
                stack += [(r.left, 2 * place + 1), (r.right, 2 * place + 2)]
            else:
                width = 2 ** (depth - r.depth)
                first = (place + 1 - 2 ** r.depth) * width
                length[t, first:first + width] = r.depth + average_path_length([r.size])[0]
    return feature, threshold, length


def isolation_score(features: list[str], nodes: pd.DataFrame, psi: int) -> Column:
    """Anomaly score 2^(-mean path / c(psi)) of a row; missing features count as 0."""
    feature, threshold, length = _pack(nodes)
    c_psi = float(average_path_length([psi])[0]) or 1.0

    def score(*columns: pd.Series) -> pd.Series:
        n = len(columns[0])
        x = np.concatenate([c.to_numpy(dtype=float) for c in columns])
        rows, total, left = np.arange(n), np.zeros(n), np.empty(n, bool)
        at, value, bound = np.empty(n, np.int64), np.empty(n), np.empty(n)
        for split, cut, path in zip(feature * n, threshold, length):
            place = np.zeros(n, np.int64)
            for _ in range(len(path).bit_length() - 1):
                # Places are always in range; "clip" lets numpy write into the given array without a copy.
                np.take(split, place, out=at, mode="clip")
                at += rows
                np.take(x, at, out=value, mode="clip")
                np.take(cut, place, out=bound, mode="clip")
                np.less(value, bound, out=left)
                place += place
                place += 2
                place -= left
            place -= len(cut)
            total += np.take(path, place, out=value, mode="clip")
        return pd.Series(np.power(2.0, -(total / len(length)) / c_psi))

    return F.pandas_udf(score, "double")(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])


def score_isolation_forest(df: DataFrame, entity: str, features: list[str], nodes: pd.DataFrame, psi: int,
                           out: str = "raw_score") -> DataFrame:
    """Every row's key and anomaly score, computed map-side."""
    return df.select(entity, isolation_score(features, nodes, psi).alias(out))


def min_max_scale(df: DataFrame, col: str, out: str) -> DataFrame:
    """(x - min) / (max - min) over all rows; 0 when every value is equal."""
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    scaled = F.when(span > 0, (F.col(col) - F.col("_lo")) / span).otherwise(F.lit(0.0))
    return df.crossJoin(F.broadcast(bounds)).withColumn(out, scaled).drop("_lo", "_hi")


def anomaly_scores(df: DataFrame, entity: str, features: list[str], trees: int = 100, sample: int = 256,
                   seed: int = 42) -> DataFrame:
    """Isolation-forest score per row, min-max scaled to [0, 1]."""
    nodes, psi = fit_isolation_forest(df, entity, features, trees, sample, seed)
    raw = score_isolation_forest(df, entity, features, nodes, psi)
    return min_max_scale(raw, "raw_score", "anomaly_score").select(entity, "anomaly_score")
