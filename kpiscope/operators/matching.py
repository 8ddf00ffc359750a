"""Companies that occur in two datasets, matched by name and counted without listing pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows with one key that a single task joins; more are spread over several tasks.
ROWS_PER_KEY = 1_000_000


def plain_name(col: str) -> Column:
    """Lower-case text with single spaces inside and none around it; null if nothing is left."""
    text = F.trim(F.regexp_replace(F.lower(col), r"(?U)\s+", " "))
    return F.when(text != "", text)


def join_totals(rows: DataFrame, totals: DataFrame, keys: list[str], entity: str, rows_per_key: int = ROWS_PER_KEY) -> DataFrame:
    """Left join of ``rows`` with ``totals``, which has one row per key.

    A key that more than ``rows_per_key`` rows share is split: its total is repeated once per part, and the rows are dealt
    to the parts by ``entity``.  There are at most (rows / ``rows_per_key``) such keys, so their list is broadcast.
    """
    common = F.broadcast(rows.groupBy(*keys).count().where(F.col("count") > rows_per_key).select(
        *keys, F.ceil(F.col("count") / rows_per_key).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(common, keys, "left").withColumn("_part", F.pmod(F.hash(entity), parts)).drop("_parts")
    copies = totals.join(common, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copies, [*keys, "_part"], "left").drop("_part")


def outcome_set_overlap(us: DataFrame, world: DataFrame, rows_per_key: int = ROWS_PER_KEY) -> DataFrame:
    """Per US company: how many of ``world`` have its name, and how many of these its city or its outcome.

    Names and cities are compared by :func:`plain_name`; missing ones match nothing.  ``world`` has ``name``, ``city`` and
    ``is_failed``.  It is counted per name before the join, so a common name makes no pairs.
    """
    mine = us.select("company_id", "name", "status", plain_name("name").alias("_name"), plain_name("city").alias("_city"))
    theirs = world.select(plain_name("name").alias("_name"), plain_name("city").alias("_city"), "is_failed").where(
        F.col("_name").isNotNull())
    by_name = theirs.groupBy("_name").agg(F.count(F.lit(1)).alias("_n"), F.sum("is_failed").alias("_failed"))
    by_city = theirs.where(F.col("_city").isNotNull()).groupBy("_name", "_city").agg(F.count(F.lit(1)).alias("_near"))
    found = join_totals(join_totals(mine, by_name, ["_name"], "company_id", rows_per_key), by_city, ["_name", "_city"],
                        "company_id", rows_per_key)
    same = F.when(F.col("status") == "closed", F.col("_failed")).otherwise(F.col("_n") - F.col("_failed"))
    return found.select("company_id", "name", "status", *[F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (
        (F.col("_n"), "matches"), (F.col("_near"), "same_city"), (same, "same_outcome"))])


# Reference SQL (DuckDB): all pairs of equal names, counted per US company.
_PLAIN = "nullif(trim(regexp_replace(lower({0}), '[\\s\\x0B\\x85\\p{{Z}}]+', ' ', 'g')), '')"


def outcome_set_overlap_sql(global_features: str) -> str:
    """The whole query, given the statement of the resolved global companies."""
    return f"""
WITH g AS (SELECT {_PLAIN.format("c.name")} AS n, {_PLAIN.format("c.city")} AS city, f.is_failed
           FROM ({global_features}) f JOIN global_companies c USING (permalink) WHERE c.country_code = 'USA')
SELECT u.company_id, u.name, u.status, count(g.n) AS matches,
  count(*) FILTER (WHERE g.city = {_PLAIN.format("u.city")}) AS same_city,
  count(*) FILTER (WHERE g.is_failed = CAST(u.status = 'closed' AS INTEGER)) AS same_outcome
FROM us_outcomes u LEFT JOIN g ON g.n = {_PLAIN.format("u.name")}
GROUP BY u.company_id, u.name, u.status
"""
