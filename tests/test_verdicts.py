"""Verdicts, monthly flag quality and the walk-forward backtest on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiscope.operators import evaluation as ev
from kpiscope.operators import modeling as mdl
from kpiscope.operators import verdicts as vd

DAY = dt.datetime(2025, 2, 1)


def test_a_current_assessment_without_a_verdict_hides_older_ones(spark):
    rows = [(1, "A", "m1", "at_risk", DAY), (1, "A", "m1", "at_risk", DAY), (2, "A", "m1", None, DAY + dt.timedelta(1)),
            (3, "B", "m1", "healthy", DAY), (4, "B", "m1", "at_risk", DAY), (5, "C", "m2", "struggling", DAY)]
    table = spark.createDataFrame(rows, "assessment_id long, startup_id string, month string, archetype string, assessed_at timestamp")
    got = {tuple(r) for r in vd.current_verdicts(table).collect()}
    assert got == {("B", "m1", 1), ("C", "m2", 0)}


def test_flag_quality_per_month(spark):
    flags = spark.createDataFrame([("A", "m1", 1), ("B", "m1", 0), ("C", "m1", 1), ("D", "m1", 1), ("A", "m2", 0)],
                                  "startup_id string, month string, flagged int")
    verdicts = spark.createDataFrame([("A", "m1", 1), ("B", "m1", 1), ("C", "m1", 0), ("A", "m2", 0), ("A", "m3", 1)],
                                     "startup_id string, month string, is_at_risk int")
    got = {r["month"]: tuple(r)[1:] for r in vd.monthly_flag_quality(flags, verdicts).collect()}
    assert got["m1"] == pytest.approx((3, 2, 2, 1, 0.5, 0.5, 2 / 3, 0.75))
    assert got["m2"] == (1, 0, 0, 0, None, None, 0.0, None) and len(got) == 2


def _months(spark, last_shift=0.0):
    rng = np.random.default_rng(3)
    rows = []
    for m in range(5):
        for i in range(60):
            x, z = rng.normal(size=2)
            risk = int(m > 0 and rng.random() < 1 / (1 + np.exp(-3 * x)))
            shift = last_shift if m == 4 else 0.0
            rows.append((f"c{i:02d}", f"2025-0{m + 1}", float(x + shift), None if i % 9 == 0 else float(z), 5.0, risk))
    return spark.createDataFrame(rows, "startup_id string, month string, x double, z double, same double, is_at_risk int")


def test_backtest_equals_one_model_per_month_and_ignores_later_months(spark):
    features = ["x", "z", "same"]
    labelled = _months(spark)
    got = {r["month"]: r for r in vd.walk_forward_backtest(labelled, features).collect()}
    # The first month has nothing before it, and the second only rows of one class.
    assert sorted(got) == ["2025-03", "2025-04", "2025-05"]
    row = got["2025-04"]
    train, test = labelled.where("month < '2025-04'"), labelled.where("month = '2025-04'").fillna(0.0)
    stats = mdl.scaler_stats(train.fillna(0.0), features)
    fit = mdl.logistic_fit(mdl.standardize(train.fillna(0.0), features, stats=stats), features, "is_at_risk")
    scored = fit.predict(mdl.standardize(test, features, stats=stats), "p")
    assert row["auc"] == pytest.approx(ev.roc_auc(scored, "is_at_risk", "p").first()["auc"], rel=1e-6) and row["auc"] > 0.8
    top = scored.orderBy(F.desc("p"), "startup_id").limit(6).agg(F.avg("is_at_risk")).first()[0]
    assert (row["train_rows"], row["test_rows"], row["flagged"], row["precision"]) == (180, 60, 6, top)
    changed = {r["month"]: r for r in vd.walk_forward_backtest(_months(spark, 9.0), features).collect()}
    assert all(changed[m] == got[m] for m in ("2025-03", "2025-04"))
