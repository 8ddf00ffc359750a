"""Gradient-boosted failure model (MLlib) and its path-dependent TreeSHAP attributions.

The boosted model is MLlib's ``GBTClassifier`` (logistic loss, margin F with
probability 1 / (1 + exp(-2F)), so the log-odds are 2F).  Attributions follow
Lundberg, Erion and Lee (2018): for a tree and a feature subset S, the
expected output E[f | x_S] follows x at splits on features in S and averages
the children by training counts elsewhere; Shapley values of that game are
exact.  A depth-3 tree uses at most seven features, so every subset of a
tree's features is enumerated and evaluated for a whole Arrow batch at once.

Node tables are read from the saved model's Parquet data (split, leaf value
and ``rawCount`` per node), broadcast with the task closure, and applied to
every row by ``mapInPandas``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiscope.operators.modeling import sized_for_fit
from kpiscope.session import checkpoint_dir


@dataclass
class BoostedFit:
    model: GBTClassificationModel
    features: list[str]

    def predict(self, df: DataFrame, out: str = "p_boost") -> DataFrame:
        assembled = VectorAssembler(inputCols=self.features, outputCol="_features").transform(df)
        scored = self.model.transform(assembled)
        return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).drop(
            "_features", "rawPrediction", "probability", "prediction")


def boosting_fit(train: DataFrame, features: list[str], label: str, depth: int = 3, rounds: int = 100,
                 learning_rate: float = 0.1, min_leaf: int = 20, bins: int = 255, seed: int = 42) -> BoostedFit:
    """Gradient-boosted trees without class weights; every split child keeps ``min_leaf`` rows.

    The session's shared checkpoint folder is resolved first, so MLlib
    checkpoints the per-round predictions every ten rounds and a lost executor
    never replays the whole boosting lineage.
    """
    checkpoint_dir(train.sparkSession)
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(
        train.select(*features, F.col(label).cast("double").alias("_label")))
    assembled = sized_for_fit(assembled, assembled.count()).persist()
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", maxDepth=depth, maxIter=rounds,
                        stepSize=learning_rate, minInstancesPerNode=min_leaf, maxBins=bins, seed=seed,
                        subsamplingRate=1.0, featureSubsetStrategy="all", lossType="logistic",
                        checkpointInterval=10)
    model = gbt.fit(assembled)
    assembled.unpersist()
    return BoostedFit(model, list(features))


def tree_tables(spark: SparkSession, fit: BoostedFit, path: str) -> list[dict]:
    """Save the model to ``path`` and read back each tree's nodes (a model-sized table)."""
    fit.model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.leftChild",
        "nodeData.rightChild", F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr")).toPandas()
    weights = list(fit.model.treeWeights)
    trees = []
    for tid, g in data.groupby("treeID"):
        g = g.set_index("id").sort_index()
        trees.append({
            "weight": float(weights[int(tid)]),
            "value": g["prediction"].to_dict(), "count": g["rawCount"].to_dict(),
            "left": g["leftChild"].to_dict(), "right": g["rightChild"].to_dict(),
            "feature": g["feature"].to_dict(),
            "threshold": {k: (float(v[0]) if len(v) else math.nan) for k, v in g["thr"].items()},
        })
    return trees


def _leaf_paths(tree: dict) -> list[tuple[float, list[tuple[int, float, bool, float]]]]:
    """Per leaf: its value and the path of (feature, threshold, goes_left, cover share)."""
    out = []
    stack = [(0, [])]
    while stack:
        node, path = stack.pop()
        if tree["left"][node] < 0:
            out.append((tree["value"][node], path))
            continue
        total = float(tree["count"][node])
        for child, is_left in ((tree["left"][node], True), (tree["right"][node], False)):
            share = float(tree["count"][child]) / total if total > 0 else 0.0
            stack.append((child, path + [(int(tree["feature"][node]), tree["threshold"][node], is_left, share)]))
    return out


def compile_trees(trees: list[dict]) -> list[dict]:
    """Per tree: features used, leaf paths, and the Shapley subset weights."""
    compiled = []
    for t in trees:
        leaves = _leaf_paths(t)
        used = sorted({f for _, path in leaves for f, _, _, _ in path})
        m = len(used)
        weights = [math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m) for s in range(m)] if m else []
        compiled.append({"weight": t["weight"], "leaves": leaves, "used": used, "subset_weights": weights})
    return compiled


def expected_value(tree: dict) -> float:
    """Training-count-weighted mean output of one compiled tree."""
    total = 0.0
    for value, path in tree["leaves"]:
        share = 1.0
        for _, _, _, s in path:
            share *= s
        total += value * share
    return total


def _subset_values(tree: dict, x: np.ndarray) -> dict[frozenset, np.ndarray]:
    """E[f | x_S] for every subset S of the tree's features, for each row of x."""
    used = tree["used"]
    n = x.shape[0]
    follow = []
    for value, path in tree["leaves"]:
        conds = [((x[:, f] <= thr) if is_left else (x[:, f] > thr), f, share) for f, thr, is_left, share in path]
        follow.append((value, conds))
    values = {}
    for size in range(len(used) + 1):
        for subset in combinations(used, size):
            s = frozenset(subset)
            acc = np.zeros(n)
            for value, conds in follow:
                w = np.ones(n)
                for cond, f, share in conds:
                    w = w * (cond if f in s else share)
                acc += value * w
            values[s] = acc
    return values


def shap_values(trees: list[dict], x: np.ndarray, n_features: int, scale: float = 2.0) -> np.ndarray:
    """Path-dependent Shapley attributions of ``scale`` x the boosted margin, rows x features."""
    phi = np.zeros((x.shape[0], n_features))
    for tree in trees:
        used = tree["used"]
        if not used:
            continue
        vals = _subset_values(tree, x)
        for i in used:
            others = [f for f in used if f != i]
            contrib = np.zeros(x.shape[0])
            for size in range(len(others) + 1):
                wgt = tree["subset_weights"][size]
                for subset in combinations(others, size):
                    s = frozenset(subset)
                    contrib += wgt * (vals[s | {i}] - vals[s])
            phi[:, i] += scale * tree["weight"] * contrib
    return phi


def shap_attributions(df: DataFrame, entity: str, features: list[str], trees: list[dict],
                      scale: float = 2.0) -> DataFrame:
    """Long table (entity, feature, value, shap, base_value) for every row, computed map-side."""
    compiled = compile_trees(trees)
    base = scale * sum(t["weight"] * expected_value(t) for t in compiled)

    def explain(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            phi = shap_values(compiled, x, len(features), scale)
            k = len(features)
            yield pd.DataFrame({
                entity: np.repeat(pdf[entity].to_numpy(), k),
                "feature": np.tile(np.array(features, dtype=object), len(pdf)),
                "value": x.reshape(-1), "shap": phi.reshape(-1), "base_value": np.full(len(pdf) * k, base),
            })

    schema = f"{entity} string, feature string, value double, shap double, base_value double"
    return df.select(entity, *[F.col(c).cast("double") for c in features]).mapInPandas(explain, schema)


def shap_summary(attributions: DataFrame) -> DataFrame:
    """Features ranked by mean absolute attribution (one row per feature)."""
    agg = attributions.groupBy("feature").agg(
        F.avg(F.abs("shap")).alias("mean_abs_shap"),
        F.avg(F.when(F.col("value") > 0, F.col("shap"))).alias("mean_value_when_positive"))
    # One row per model feature, so a plain ordered window is bounded by the schema.
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return agg.select(F.row_number().over(w).cast("int").alias("position"), "feature", "mean_abs_shap",
                      "mean_value_when_positive")
