"""Lossless CSV, the watchlist's laws and matching by name, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from kpiscope.operators.matching import outcome_set_overlap
from kpiscope.plans import outcome_jobs
from kpiscope.sources import csv_scan, csv_sink, read_table

ODD_TEXTS = ["plain", " outer  and inner ", "\ttab\t", 'a "quoted", comma', '"', '""', "back\\slash\\", '\\"', "line\nbreak", "cr\r\nlf",
             "lone\rcr", "#hash", "नमस्ते é ß", "null", "NaN", "a,b", "'", ",", "\n", None, "x" * 5000]


def test_csv_returns_what_was_written(spark, tmp_path):
    rows = [(i, text, value, whole) for i, (text, value, whole) in enumerate(zip(
        ODD_TEXTS, [0.1, 1 / 3, 1e-300, -1.5e300, None, 123456789.123456789] * 4, [2 ** 62 + 1, None, -7] * 7))]
    table = spark.createDataFrame(rows, "id int, text string, value double, whole long")
    csv_sink(table.repartition(3), str(tmp_path / "csv"), [F.col("id")])
    got = csv_scan(spark, str(tmp_path / "csv"), table.schema).collect()
    assert sorted(tuple(r) for r in got) == sorted(rows)


def test_other_operating_companies_change_no_probability(spark, tables_root, tmp_path):
    world = read_table(spark, str(tables_root / "sf0.001"), "global_companies")
    some = world.where((F.col("status") != "operating") | F.col("status").isNull() | (F.crc32("permalink") % 2 == 0))
    world.write.parquet(str(tmp_path / "all/global_companies.parquet"))
    some.write.parquet(str(tmp_path / "some/global_companies.parquet"))
    whole, part = ({r["permalink"]: r for r in outcome_jobs.operating_company_watchlist(spark, str(tmp_path / name)).collect()}
                   for name in ("all", "some"))
    assert 0 < len(part) < len(whole)
    assert all(abs(whole[k]["p_fail"] - r["p_fail"]) < 1e-6 for k, r in part.items())
    assert sum(r["flagged"] for r in whole.values()) == len(whole) // 10
    ranked = sorted(whole.values(), key=lambda r: (-r["p_fail"], r["permalink"]))
    assert all(r["flagged"] == (i < len(whole) // 10) for i, r in enumerate(ranked))


def test_common_names_are_spread_and_counted(spark):
    us = [(f"c{i}", " Acme  Inc" if i % 3 else "ÉTOILE", "Oslo" if i % 2 else None, "closed" if i % 5 else "acquired")
          for i in range(200)] + [("blank", "  ", "Oslo", "closed"), ("none", "Other", "Oslo", "closed")]
    world = [("acme inc ", "OSLO", 1)] * 3 + [("ACME INC", None, 0), ("étoile", " oslo", 0), (" ", "Oslo", 1), (None, "Oslo", 1)]
    us_table = spark.createDataFrame(us, "company_id string, name string, city string, status string")
    world_table = spark.createDataFrame(world, "name string, city string, is_failed int")
    few, many = (sorted(tuple(r) for r in outcome_set_overlap(us_table, world_table, n).collect()) for n in (7, 10 ** 6))
    assert few == many and len(few) == len(us)
    found = {r[0]: r[3:] for r in few}
    assert found["c1"] == (4, 3, 3) and found["c2"] == (4, 0, 3) and found["c5"] == (4, 3, 1)
    assert found["c3"] == (1, 1, 0) and found["blank"] == found["none"] == (0, 0, 0)
