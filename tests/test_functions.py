"""Column helpers on one row per edge case: NULLs, NaN, zero denominators, ties at halves."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from kpiscope import functions as kf


def _eval(spark, rows, schema, exprs):
    return [r.asDict() for r in spark.createDataFrame(rows, schema).select(
        *[e.alias(name) for name, e in exprs.items()]).collect()]


def test_clip_keeps_missing_and_bounds_values(spark):
    got = _eval(spark, [(-2.0,), (None,), (5.0,), (50.0,)], "x double", {"c": kf.clip("x", 0.0, 36.0)})
    assert [r["c"] for r in got] == [0.0, None, 5.0, 36.0]


def test_safe_ratio_and_nan_to_null(spark):
    got = _eval(spark, [(1.0, 0.0), (1.0, 4.0), (None, 2.0), (float("nan"), 1.0)], "a double, b double",
                {"r": kf.safe_ratio("a", "b"), "n": kf.nan_to_null("a")})
    assert [r["r"] for r in got][:3] == [None, 0.25, None]
    assert got[3]["n"] is None and got[1]["n"] == 1.0


def test_rounding_modes_differ_only_on_halves(spark):
    got = _eval(spark, [(0.125,), (2.5,), (-2.5,), (1.234,)], "x double",
                {"away": kf.round_half_away("x", 0), "even": kf.round_half_even("x", 0),
                 "away2": kf.round_half_away("x", 2)})
    assert [r["away"] for r in got] == [0.0, 3.0, -3.0, 1.0]
    assert [r["even"] for r in got] == [0.0, 2.0, -2.0, 1.0]
    assert got[3]["away2"] == 1.23


def test_parse_date_and_number_reject_malformed_text(spark):
    rows = [("2012-03-04", "1500.5"), ("2012-3-4", "1,500"), ("3000-01-01", "-"), (None, ".5"), ("x", "+7")]
    got = _eval(spark, rows, "d string, n string", {"d": kf.parse_date("d"), "n": kf.parse_number("n")})
    assert [r["d"] for r in got] == [dt.date(2012, 3, 4), None, None, None, None]
    assert [r["n"] for r in got] == [1500.5, None, None, 0.5, 7.0]


def test_years_between_is_signed_days_over_365_25(spark):
    got = _eval(spark, [(dt.date(2015, 12, 1), dt.date(2010, 12, 1))], "e date, s date",
                {"y": kf.years_between("e", "s"), "back": kf.years_between("s", "e")})
    assert math.isclose(got[0]["y"], 1826 / 365.25) and math.isclose(got[0]["back"], -1826 / 365.25)


def test_category_count_treats_missing_and_empty_as_one(spark):
    got = _eval(spark, [("a|b|c",), ("",), (None,), ("solo",)], "c string", {"n": kf.category_count("c")})
    assert [r["n"] for r in got] == [3, 1, 1, 1]


def test_indicator_band_and_range(spark):
    rows = [("USA", 0.5), (None, 0.3), ("IND", 0.31), ("USA", None)]
    got = _eval(spark, rows, "country string, s double", {
        "us": kf.indicator("country", "USA"), "band": kf.risk_band("s", 0.3, 0.5),
        "inside": kf.strictly_between("s", 0.3, 0.5)})
    assert [r["us"] for r in got] == [1, 0, 0, 1]
    assert [r["band"] for r in got] == ["medium", "low", "medium", None]
    assert [r["inside"] for r in got] == [False, False, True, False]


def test_blend_scores_weights_probability_and_anomaly(spark):
    got = _eval(spark, [(1.0, 0.0), (0.2, 1.0)], "p double, a double", {"b": kf.blend_scores("p", "a", 0.7)})
    assert math.isclose(got[0]["b"], 0.7) and math.isclose(got[1]["b"], 0.7 * 0.2 + 0.3)


def test_month_key_and_entity_label(spark):
    got = _eval(spark, [(dt.date(2024, 2, 29), "S007", "SaaS")], "d date, i string, s string",
                {"m": kf.month_key("d"), "l": kf.entity_label("i", "s"), "ln": kf.log_amount(F.lit(0.0))})
    assert got[0] == {"m": "2024-02", "l": "S007 (SaaS)", "ln": 0.0}
