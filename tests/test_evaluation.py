"""Evaluation and survival operators against brute-force formulas on built rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from kpiscope.operators import evaluation as ev
from kpiscope.operators import survival as sv


def _scored(spark, n=240, seed=7):
    rng = np.random.default_rng(seed)
    y = (rng.random(n) < 0.35).astype(int)
    # Rounded scores give many ties, which the exact AUC counts as half a pair.
    p = np.round(np.clip(0.3 * y + rng.random(n) * 0.7, 0, 1), 1)
    pdf = pd.DataFrame({"id": [f"c{i}" for i in range(n)], "y": y, "p": p})
    return spark.createDataFrame(pdf), pdf


def _pair_auc(y, p):
    pos, neg = p[y == 1], p[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_roc_auc_equals_pair_count(spark):
    df, pdf = _scored(spark)
    got = ev.roc_auc(df, "y", "p", buckets=5).first()
    assert got["positives"] == pdf["y"].sum() and got["negatives"] == (1 - pdf["y"]).sum()
    assert math.isclose(got["auc"], _pair_auc(pdf["y"].to_numpy(), pdf["p"].to_numpy()), rel_tol=1e-12)


def test_roc_auc_single_class_is_null(spark):
    df = spark.createDataFrame([("a", 1, 0.2), ("b", 1, 0.9)], "id string, y int, p double")
    assert ev.roc_auc(df, "y", "p").first()["auc"] is None


def test_roc_curve_area_matches_auc(spark):
    df, pdf = _scored(spark, seed=9)
    curve = ev.roc_curve(df, "y", "p", buckets=3).toPandas().sort_values("point")
    assert curve.iloc[0][["fpr", "tpr"]].tolist() == [0.0, 0.0]
    assert curve.iloc[-1][["fpr", "tpr"]].tolist() == [1.0, 1.0]
    assert (np.diff(curve["fpr"]) >= 0).all() and (np.diff(curve["tpr"]) >= 0).all()
    area = np.trapezoid(curve["tpr"], curve["fpr"])
    assert math.isclose(area, _pair_auc(pdf["y"].to_numpy(), pdf["p"].to_numpy()), rel_tol=1e-12)


def test_classification_report_counts(spark):
    df, pdf = _scored(spark)
    pdf["pred"] = (pdf["p"] > 0.5).astype(int)
    got = ev.classification_report(spark.createDataFrame(pdf), "y", "pred").toPandas()
    rows = got.set_index("row_label")
    tp = int(((pdf.y == 1) & (pdf.pred == 1)).sum())
    fp = int(((pdf.y == 0) & (pdf.pred == 1)).sum())
    fn = int(((pdf.y == 1) & (pdf.pred == 0)).sum())
    tn = len(pdf) - tp - fp - fn
    assert math.isclose(rows.loc["1", "precision"], tp / (tp + fp))
    assert math.isclose(rows.loc["1", "recall"], tp / (tp + fn))
    assert math.isclose(rows.loc["0", "precision"], tn / (tn + fn))
    assert int(rows.loc["1", "support"]) == int(pdf.y.sum())
    assert math.isclose(rows.loc["accuracy", "f1"], (tp + tn) / len(pdf))


def test_brier_and_calibration(spark):
    df, pdf = _scored(spark)
    got = ev.brier_score(df, "y", "p").first()
    assert math.isclose(got["brier"], float(((pdf.p - pdf.y) ** 2).mean()), rel_tol=1e-12)
    cal = ev.calibration_curve(df, "y", "p", bins=10).toPandas().set_index("bin")
    assert int(cal["n_rows"].sum()) == len(pdf)
    bins = np.clip(np.ceil(pdf.p * 10).astype(int) - 1, 0, 9)
    for b, part in pdf.groupby(bins):
        assert math.isclose(cal.loc[b, "observed_rate"], part.y.mean())
        assert math.isclose(cal.loc[b, "mean_predicted"], part.p.mean())


def _km(times, events):
    out, s = {}, 1.0
    for t in sorted(set(times)):
        at_risk = sum(1 for u in times if u >= t)
        d = sum(1 for u, e in zip(times, events) if u == t and e == 1)
        s *= 1 - d / at_risk
        out[t] = s
    return out


def test_kaplan_meier_matches_product_limit(spark):
    rng = np.random.default_rng(1)
    n = 150
    pdf = pd.DataFrame({"quartile": rng.integers(1, 3, n), "duration_years": rng.integers(1, 15, n) / 2.0,
                        "event": (rng.random(n) < 0.6).astype(int)})
    got = sv.kaplan_meier(spark.createDataFrame(pdf)).toPandas()
    for q, part in pdf.groupby("quartile"):
        want = _km(part.duration_years.tolist(), part.event.tolist())
        mine = got[got.quartile == q].set_index("t")["survival"]
        assert set(mine.index) == set(want)
        for t, s in want.items():
            assert math.isclose(mine[t], s, rel_tol=1e-12, abs_tol=1e-15)


def test_logrank_matches_textbook_statistic(spark):
    rng = np.random.default_rng(2)
    n = 200
    pdf = pd.DataFrame({"quartile": rng.integers(1, 3, n), "duration_years": rng.integers(1, 20, n) / 4.0,
                        "event": (rng.random(n) < 0.5).astype(int)})
    got = sv.logrank_test(spark.createDataFrame(pdf), 1, 2).first()
    o = e = v = 0.0
    for t in sorted(pdf.duration_years.unique()):
        at = pdf[pdf.duration_years >= t]
        d = int(((pdf.duration_years == t) & (pdf.event == 1)).sum())
        if d == 0:
            continue
        m, m1 = len(at), int((at.quartile == 1).sum())
        o += int(((pdf.duration_years == t) & (pdf.event == 1) & (pdf.quartile == 1)).sum())
        e += d * m1 / m
        if m > 1:
            v += d * (m1 / m) * (1 - m1 / m) * (m - d) / (m - 1)
    chi2 = (o - e) ** 2 / v
    assert math.isclose(got["observed"], o) and math.isclose(got["expected"], e, rel_tol=1e-12)
    assert math.isclose(got["chi2"], chi2, rel_tol=1e-9)
    assert math.isclose(got["p_value"], math.erfc(math.sqrt(chi2 / 2)), rel_tol=1e-9)
