"""Input audits: label balance, missingness, impossible values, parse failures, summaries.

Each audit is one pass of aggregates (partial on the map side), then a
reshape of the single result row; no audit gathers rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiscope.functions import parse_date, parse_number, round_half_even
from kpiscope.operators.ordering import exact_quantiles


def label_balance(df: DataFrame, col: str = "status", positive: str = "closed") -> DataFrame:
    """Rows per value of ``col`` (NULL its own row), their share, and the positive base rate."""
    totals = df.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(col) == positive).alias("_pos"))
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("companies"))
    return (counts.crossJoin(F.broadcast(totals))
            .select(F.col(col).alias(col), F.col("companies").cast("bigint"),
                    (F.col("companies") / F.col("_n")).alias("share"),
                    (F.col("_pos") / F.col("_n")).alias("base_rate")))


def _is_missing(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missingness(df: DataFrame, digits: int = 3) -> DataFrame:
    """Missing share per column, only columns with gaps, highest share first."""
    cols = df.columns
    shares = df.agg(*[F.avg(_is_missing(df, c).cast("double")).alias(c) for c in cols])
    long = shares.unpivot([], cols, "column_name", "share").where(F.col("share") > 0)
    # One row per column of the table, so this window is bounded by the schema.
    order = Window.orderBy(F.col("share").desc(), F.col("column_name").asc())
    return long.select(F.row_number().over(order).cast("int").alias("position"), "column_name",
                       round_half_even("share", digits).alias("missing_share"))


def negative_rows(df: DataFrame, prefix: str = "age_") -> DataFrame:
    """Rows where any column named with ``prefix`` is below 0 (NULL is not negative)."""
    cols = [c for c in df.columns if c.startswith(prefix)]
    any_negative = F.lit(False)
    for c in cols:
        any_negative = any_negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return df.agg(F.count_if(any_negative).cast("bigint").alias("negative_rows"),
                  F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def describe(df: DataFrame, cols: list[str], buckets: int | None = None) -> DataFrame:
    """Per feature: n, mean, sample std, min, exact quartiles (linear), max.

    The features are unpivoted into one long column so a single distributed
    ranking, grouped by feature, yields every quartile.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "feature", "value")
    stats = long.groupBy("feature").agg(
        F.count("value").cast("bigint").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["feature"], buckets=buckets).select(
        "feature", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))
    return stats.join(qs, "feature", "left").select(
        "feature", "n", "mean", "std", "min_value", "p25", "p50", "p75", "max_value")


def parse_audit(df: DataFrame, date_cols: list[str], number_cols: list[str]) -> DataFrame:
    """Per raw text column: rows missing, present but unparseable, and parsed."""
    aggs = []
    for c in date_cols + number_cols:
        parsed = parse_date(c) if c in date_cols else parse_number(c)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__missing"),
                 F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__unparseable"),
                 F.count_if(parsed.isNotNull()).alias(f"{c}__parsed")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__missing").cast("bigint").alias("missing"),
                              F.col(f"{c}__unparseable").cast("bigint").alias("unparseable"),
                              F.col(f"{c}__parsed").cast("bigint").alias("parsed"))
                     for c in date_cols + number_cols])
    return one.select(F.inline(rows))


# Reference SQL (DuckDB) for the audits.
LABEL_BALANCE_SQL = """
SELECT status, count(*) AS companies, count(*) / sum(count(*)) OVER () AS share,
  (SELECT count(*) FILTER (WHERE status = 'closed') / count(*) FROM us_outcomes) AS base_rate
FROM us_outcomes GROUP BY status
"""

NEGATIVE_AGE_ROWS_SQL = """
SELECT count(*) FILTER (WHERE coalesce(age_first_funding_year < 0, false) OR coalesce(age_last_funding_year < 0, false)
  OR coalesce(age_first_milestone_year < 0, false) OR coalesce(age_last_milestone_year < 0, false)) AS negative_rows,
  count(*) AS n_rows
FROM us_outcomes
"""

_DATE_OK = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "AND year(try_cast({c} AS DATE)) BETWEEN 1677 AND 2262 THEN try_cast({c} AS DATE) END")
_AMOUNT_OK = ("CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
              "THEN CAST({c} AS DOUBLE) END")


def parsed_date_sql(col: str) -> str:
    """DuckDB expression: strict YYYY-MM-DD text within the supported years, else NULL."""
    return _DATE_OK.format(c=col)


def parsed_amount_sql(col: str) -> str:
    """DuckDB expression: whole text as a plain decimal number, else NULL."""
    return _AMOUNT_OK.format(c=col)


GLOBAL_PARSE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({expr}) IS NULL) AS unparseable, "
    f"count(*) FILTER (WHERE ({expr}) IS NOT NULL) AS parsed FROM global_companies"
    for c, expr in [(c, parsed_date_sql(c)) for c in ("founded_at", "first_funding_at", "last_funding_at")]
    + [("funding_total_usd", parsed_amount_sql("funding_total_usd"))])
