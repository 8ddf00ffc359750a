"""Peers, unit economics, vintages, hazards, model transfer and coming verdicts on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiscope.operators import hazards, peers, transfer, verdicts, vintages


def test_equal_peers_count_half_and_missing_values_not_at_all(spark):
    rows = [("a", 0.1, 1.0), ("b", 0.2, None), ("c", 0.2, None), ("d", None, None), ("e", 0.5, 2.0)]
    trailing = spark.createDataFrame(rows, "startup_id string, avg_churn double, avg_growth double").withColumns(
        {"burn_efficiency": F.lit(1.0), "runway_capped": F.lit(None).cast("double")})
    companies = spark.createDataFrame([(i, "SaaS", None if i == "e" else "Seed") for i in "abcde"],
                                      "startup_id string, sector string, stage string")
    got = {r["startup_id"]: tuple(r)[3:] for r in peers.peer_benchmark(trailing, companies).collect()}
    assert got == {"a": (3, None, 1.0, 0.5, None), "b": (3, None, 0.25, 0.5, None), "c": (3, None, 0.25, 0.5, None),
                   "d": (3, None, None, 0.5, None), "e": (0, None, None, None, None)}


def test_users_won_start_from_the_previous_row(spark):
    rows = [("a", "2025-01", 100, 0.5, 9.0, 9.0), ("a", "2025-03", 120, 0.1, 60.0, 24.0), ("a", "2025-04", 60, 0.1, None, 12.0)]
    panel = spark.createDataFrame(rows, "startup_id string, month string, active_users long, monthly_churn_rate double, "
                                        "burn_inr_lakhs double, revenue_inr_lakhs double")
    assert tuple(peers.unit_economics(panel, 2).first()) == pytest.approx(("a", 30.0, 2.0, 0.2, 2.0, 1.0))


def test_later_submissions_leave_earlier_cut_offs_alone(spark):
    startups = spark.createDataFrame([("a",), ("b",)], "startup_id string")

    def known(rows):
        table = spark.createDataFrame([(i, s, "2025-01", v, dt.datetime(2025, *at)) for i, (s, v, at) in enumerate(rows)],
                                      "submission_id long, startup_id string, month string, revenue_inr_lakhs double, reported_at timestamp")
        return {r["known_on"].month: tuple(r)[2:] for r in vintages.revenue_vintages(startups, table).collect()}

    first = [("a", 5.0, (2, 3)), ("a", 7.0, (2, 9)), ("x", 9.0, (2, 3)), ("b", 1.0, (3, 1))]
    assert known(first) == {3: (1, 7.0, 0.875), 4: (2, 8.0, 1.0)}
    assert known([*first, ("a", None, (5, 2))]) == {3: (1, 7.0, 7.0), 4: (2, 8.0, 8.0), 5: (2, 8.0, 8.0), 6: (2, 1.0, 1.0)}


def test_hazard_ratios_are_at_the_top_of_the_likelihood(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(200, 2)), 2)
    t = np.ceil(rng.exponential(np.exp(-0.8 * x[:, 0])) * 8)
    event = (rng.random(200) < 0.7).astype(int)
    rows = spark.createDataFrame([(float(a), int(e), float(u), float(v), 3.0) for a, e, (u, v) in zip(t, event, x)],
                                 "duration_years double, event int, x double, y double, same double")
    got = {r["feature"]: r for r in hazards.hazard_ratios(rows, ["x", "y", "same"]).collect()}
    z = (x - x.mean(axis=0)) / x.std(axis=0)

    def likelihood(b):
        return sum(z[i] @ b - np.log(np.exp(z[t >= t[i]] @ b).sum()) for i in np.flatnonzero(event))

    top = np.array([got["x"]["coefficient"], got["y"]["coefficient"]])
    step, unit = 1e-3, np.eye(2)
    for k in range(2):
        assert abs(likelihood(top + step * unit[k]) - likelihood(top - step * unit[k])) / (2 * step) < 1e-4
    curvature = -np.array([[(likelihood(top + step * (a + b)) - likelihood(top + step * (a - b)) - likelihood(top - step * (a - b))
                             + likelihood(top - step * (a + b))) / (4 * step * step) for a in unit] for b in unit])
    errors = np.sqrt(np.diag(np.linalg.inv(curvature)))
    assert [got["x"]["std_error"], got["y"]["std_error"]] == pytest.approx(errors, rel=1e-3)
    assert got["x"]["hazard_ratio"] > 1.5 and tuple(got["same"])[1:] == (0.0, 1.0, None, None, None)
    quiet = hazards.hazard_ratios(rows.withColumn("event", F.lit(0)), ["x"]).first()
    assert tuple(quiet) == ("x", 0.0, 1.0, None, None, None)


def test_a_set_is_judged_alike_whatever_the_other_one_holds(spark):
    rng = np.random.default_rng(4)

    def companies(sign):
        x = rng.normal(size=150)
        return spark.createDataFrame([(f"c{i:03d}", int(rng.random() < 1 / (1 + np.exp(-3 * sign * v))), float(v)) for i, v in enumerate(x)],
                                     "company string, is_failed int, x double")

    one, alike, opposite = companies(1), companies(1), companies(-1)
    got, other = ({(r["trained_on"], r["tested_on"]): r for r in transfer.model_transfer({"one": one, "two": two}, ["x"]).collect()}
                  for two in (alike, opposite))
    assert len(got) == 4 and got["one", "one"] == other["one", "one"]
    assert got["one", "two"]["auc"] > 0.8 > 0.2 > other["one", "two"]["auc"] and got["one", "two"]["lift"] > 1


def test_verdicts_count_only_for_the_three_months_before(spark):
    rows = [("a", "2025-02", 1), ("a", "2024-12", 0)]
    got = {tuple(r) for r in verdicts.coming_verdicts(
        spark.createDataFrame(rows, "startup_id string, month string, is_at_risk int")).collect()}
    assert got == {("a", "2025-01", 1), ("a", "2024-12", 1), ("a", "2024-11", 1), ("a", "2024-10", 0), ("a", "2024-09", 0)}
