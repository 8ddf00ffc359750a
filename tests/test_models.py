"""Model operators: held-out accuracy on built rows, exact SHAP additivity, outlier isolation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from kpiscope.operators import evaluation as ev
from kpiscope.operators import modeling as mdl
from kpiscope.operators.boosting import boosting_fit, shap_attributions, shap_summary, tree_tables
from kpiscope.operators.isolation import (anomaly_scores, average_path_length, fit_isolation_forest,
                                          isolation_score)
from kpiscope.session import checkpoint_dir

FEATURES = ["x1", "x2", "x3"]


def _labelled(spark, n=600, seed=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    logit = 2.5 * x[:, 0] - 1.5 * x[:, 1]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    pdf = pd.DataFrame({"id": [f"r{i:04d}" for i in range(n)], "x1": x[:, 0], "x2": x[:, 1], "x3": x[:, 2], "y": y})
    return mdl.stratified_split(spark.createDataFrame(pdf), "id", "y", 0.3, 42).persist()


def test_logistic_model_generalizes_to_held_out_rows(spark):
    split = _labelled(spark)
    fit = mdl.logistic_fit(split.where(~F.col("is_test")), FEATURES, "y")
    coefs = dict(fit.coefficients())
    assert coefs["x1"] > 0 > coefs["x2"] and abs(coefs["x3"]) < abs(coefs["x2"])
    auc = ev.roc_auc(fit.predict(split.where(F.col("is_test")), "p"), "y", "p").first()["auc"]
    assert auc > 0.85


def test_boosted_model_attributions_add_up_to_its_log_odds(spark):
    split = _labelled(spark, n=400, seed=8)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    fit = boosting_fit(train, FEATURES, "y", rounds=8, min_leaf=5)
    auc = ev.roc_auc(fit.predict(test, "p"), "y", "p").first()["auc"]
    assert auc > 0.8
    trees = tree_tables(spark, fit, checkpoint_dir(spark) + "/test_boosted_model")
    attributions = shap_attributions(test, "id", FEATURES, trees)
    per_row = attributions.groupBy("id").agg(F.sum("shap").alias("phi"), F.first("base_value").alias("base"),
                                             F.count(F.lit(1)).alias("k"))
    scored = fit.predict(test, "p").select("id", "p")
    rows = per_row.join(scored, "id").toPandas()
    assert len(rows) == test.count() and (rows["k"] == len(FEATURES)).all()
    log_odds = np.log(rows["p"] / (1 - rows["p"]))
    np.testing.assert_allclose(rows["phi"] + rows["base"], log_odds, rtol=1e-7, atol=1e-7)
    ranked = shap_summary(attributions).toPandas().sort_values("position")
    assert ranked["feature"].iloc[0] == "x1" and ranked["feature"].iloc[-1] == "x3"


def test_isolation_forest_ranks_planted_outliers_highest(spark):
    rng = np.random.default_rng(12)
    inliers = rng.normal(size=(500, 3))
    outliers = rng.normal(size=(5, 3)) * 0.3 + 8.0
    x = np.vstack([inliers, outliers])
    pdf = pd.DataFrame({"id": [f"p{i:04d}" for i in range(len(x))], "x1": x[:, 0], "x2": x[:, 1], "x3": x[:, 2]})
    got = anomaly_scores(spark.createDataFrame(pdf), "id", FEATURES, trees=50, sample=128, seed=42).toPandas()
    assert len(got) == len(pdf)
    assert got["anomaly_score"].between(0, 1).all()
    top = set(got.nlargest(5, "anomaly_score")["id"])
    assert top == {f"p{i:04d}" for i in range(500, 505)}


def test_isolation_score_equals_a_walk_down_every_tree(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame(np.round(rng.normal(size=(300, 3)), 1), columns=FEATURES).assign(id=[f"p{i:03d}" for i in range(300)])
    frame = spark.createDataFrame(rows)
    nodes, psi = fit_isolation_forest(frame, "id", FEATURES, trees=7, sample=50)
    trees = [{r.node: r for r in tree.itertuples()} for _, tree in nodes.groupby("tree")]

    def walk(row):
        total = 0.0
        for tree in trees:
            at = tree[0]
            while at.feature >= 0:
                at = tree[at.left if row[FEATURES[at.feature]] < at.threshold else at.right]
            total += at.depth + average_path_length([at.size])[0]
        return 2 ** (-total / len(trees) / average_path_length([psi])[0])

    got = {r["id"]: r["score"] for r in frame.select("id", isolation_score(FEATURES, nodes, psi).alias("score")).collect()}
    for row in rows.to_dict("records"):
        assert math.isclose(got[row["id"]], walk(row), rel_tol=1e-12)


def test_standardize_gives_zero_mean_unit_population_sd(spark):
    split = _labelled(spark, n=200)
    z = mdl.standardize(split, FEATURES, prefix="z_").toPandas()
    for c in FEATURES:
        assert math.isclose(z[f"z_{c}"].mean(), 0.0, abs_tol=1e-9)
        assert math.isclose(z[f"z_{c}"].std(ddof=0), 1.0, rel_tol=1e-9)
