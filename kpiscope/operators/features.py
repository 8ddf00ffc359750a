"""Model features for the outcome tables: cleaned ages, funding pace, parsed dates.

All features are row-local column expressions; the only global step is the
per-column median used to fill gaps, which comes from one distributed ranking
over the unpivoted columns and reaches each row as a one-row broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiscope.functions import (
    category_count, clip, indicator, log_amount, parse_date, parse_number, strictly_between, years_between,
)
from kpiscope.operators.ordering import exact_median
from kpiscope.operators.quality import parsed_amount_sql, parsed_date_sql

AGE_COLUMNS = ["age_first_funding_year", "age_last_funding_year", "age_first_milestone_year",
               "age_last_milestone_year"]
# Features of the US outcome model, in model order.
US_FEATURES = ["log_funding", "funding_rounds", "funding_velocity", "age_first_funding_year", "milestones",
               "relationships", "avg_participants", "has_VC", "has_roundA", "has_roundB"]
# Features of the global outcome model, in model order.
GLOBAL_FEATURES = ["log_funding", "funding_rounds", "funding_velocity", "age_first_funding_year", "funding_span",
                   "is_usa", "n_categories"]
# Outcomes that count as resolved in the global snapshot; 'closed' is failure.
RESOLVED_STATUSES = ["closed", "acquired", "ipo"]
SNAPSHOT_DATE = dt.date(2015, 12, 1)


def impute_median(df: DataFrame, cols: list[str], lower: float | None = 0.0,
                  buckets: int | None = None) -> DataFrame:
    """Clip each column below at ``lower`` first, then fill gaps with its clipped median."""
    clipped = df.withColumns({c: clip(c, lo=lower) for c in cols}) if lower is not None else df
    long = clipped.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "_col", "_v")
    medians = exact_median(long, "_v", ["_col"], buckets=buckets)
    one_row = medians.groupBy().pivot("_col", cols).agg(F.first("median"))
    one_row = one_row.select(*[F.col(c).alias(f"_med_{c}") for c in cols])
    filled = clipped.crossJoin(F.broadcast(one_row))
    return filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in cols}).drop(
        *[f"_med_{c}" for c in cols])


def funding_features_ages(us: DataFrame, buckets: int | None = None) -> DataFrame:
    """US companies: failure label, log funding, funding span and velocity from cleaned ages."""
    cleaned = impute_median(us, AGE_COLUMNS, 0.0, buckets=buckets)
    span = F.greatest(F.col("age_last_funding_year") - F.col("age_first_funding_year"), F.lit(0.0))
    return cleaned.select(
        "*", indicator("status", "closed").alias("is_failed"),
        log_amount("funding_total_usd").alias("log_funding"),
        span.alias("funding_span"),
        (F.col("funding_rounds") / (span + F.lit(0.5))).alias("funding_velocity"))


def us_model_frame(us: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row per US company: id, label and the ten model features with gaps set to 0."""
    feats = funding_features_ages(us, buckets=buckets)
    return feats.select("company_id", "is_failed",
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in US_FEATURES])


def funding_features_dates(gc: DataFrame, statuses: list[str] = RESOLVED_STATUSES,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """Global companies of the given statuses (resolved ones): features from raw date text and amount text.

    Rows without a parsable amount or age at first funding are dropped.  ``keep`` names raw columns to carry along.
    """
    resolved = gc.where(F.col("status").isin(statuses))
    founded = parse_date("founded_at")
    first = parse_date("first_funding_at")
    last = parse_date("last_funding_at")
    amount = parse_number("funding_total_usd")
    years_span = years_between(last, first)
    span = F.when(years_span.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(years_span, F.lit(0.0)))
    feats = resolved.select(
        "permalink", indicator("status", "closed").alias("is_failed"),
        log_amount(amount).alias("log_funding"), "funding_rounds",
        (F.col("funding_rounds") / (span + F.lit(0.5))).alias("funding_velocity"),
        years_between(first, founded).alias("age_first_funding_year"),
        span.alias("funding_span"),
        indicator("country_code", "USA").alias("is_usa"),
        category_count("category_list").cast("int").alias("n_categories"),
        founded.alias("_founded"), last.alias("_last"), amount.alias("_amount"), *keep)
    return feats.where(F.col("log_funding").isNotNull() & F.col("age_first_funding_year").isNotNull())


def global_model_frame(gc: DataFrame) -> DataFrame:
    """One row per resolved global company: id, label and the seven features with gaps set to 0."""
    feats = funding_features_dates(gc)
    return feats.select("permalink", "is_failed",
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in GLOBAL_FEATURES])


def survival_durations(feats: DataFrame, snapshot: dt.date = SNAPSHOT_DATE, grace: float = 1.0,
                       max_years: float = 25.0) -> DataFrame:
    """Years survived: to last funding plus ``grace`` if failed, else to the snapshot (censored).

    Takes the output of :func:`funding_features_dates`; keeps 0 < years < ``max_years``.
    """
    failed = years_between(F.col("_last"), F.col("_founded")) + F.lit(grace)
    alive = years_between(F.lit(snapshot), F.col("_founded"))
    duration = F.when(F.col("is_failed") == 1, failed).otherwise(alive)
    out = feats.where(F.col("_founded").isNotNull()).select(
        "permalink", duration.alias("duration_years"), F.col("is_failed").cast("int").alias("event"),
        F.col("_amount").alias("funding_usd"))
    return out.where(strictly_between("duration_years", 0.0, max_years))


# Reference SQL (DuckDB) for the US features: ages clipped at 0, gaps filled with the clipped median.
_CLIPPED = ",\n  ".join(f"CASE WHEN {c} < 0 THEN 0.0 ELSE {c} END AS {c}" for c in AGE_COLUMNS)
_FILLED = ",\n  ".join(f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM clipped)) AS {c}" for c in AGE_COLUMNS)
IMPUTE_AGES_SQL = f"""
WITH clipped AS (SELECT * REPLACE ({_CLIPPED}) FROM us_outcomes)
SELECT company_id, {", ".join(AGE_COLUMNS)} FROM (SELECT company_id, {_FILLED} FROM clipped)
"""

US_FEATURES_SQL = f"""
WITH clipped AS (SELECT * REPLACE ({_CLIPPED}) FROM us_outcomes),
filled AS (SELECT * REPLACE ({_FILLED}) FROM clipped)
SELECT company_id, CAST(status = 'closed' AS INTEGER) AS is_failed, ln(1 + funding_total_usd) AS log_funding,
  greatest(age_last_funding_year - age_first_funding_year, 0) AS funding_span,
  funding_rounds / (greatest(age_last_funding_year - age_first_funding_year, 0) + 0.5) AS funding_velocity,
  age_first_funding_year
FROM filled
"""

FEATURE_DESCRIBE_SQL = f"""
WITH f AS (SELECT coalesce(a.log_funding, 0.0) AS log_funding, CAST(u.funding_rounds AS DOUBLE) AS funding_rounds,
                  a.funding_velocity, a.age_first_funding_year, CAST(u.milestones AS DOUBLE) AS milestones,
                  CAST(u.relationships AS DOUBLE) AS relationships, u.avg_participants,
                  CAST(u.has_VC AS DOUBLE) AS has_VC, CAST(u.has_roundA AS DOUBLE) AS has_roundA,
                  CAST(u.has_roundB AS DOUBLE) AS has_roundB
           FROM ({US_FEATURES_SQL}) a JOIN us_outcomes u USING (company_id)),
long AS (UNPIVOT f ON {", ".join(US_FEATURES)} INTO NAME feature VALUE v)
SELECT feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM long GROUP BY feature
"""


def _global_features_sql() -> str:
    founded, first, last = (parsed_date_sql(c) for c in ("founded_at", "first_funding_at", "last_funding_at"))
    amount = parsed_amount_sql("funding_total_usd")
    return f"""
SELECT * FROM (
  SELECT permalink, CAST(status = 'closed' AS INTEGER) AS is_failed, ln(1 + amount) AS log_funding, funding_rounds,
    funding_rounds / (span + 0.5) AS funding_velocity,
    date_diff('day', founded, first_d) / 365.25 AS age_first_funding_year, span AS funding_span,
    CAST(coalesce(country_code = 'USA', false) AS INTEGER) AS is_usa,
    CAST(length(coalesce(category_list, '')) - length(replace(coalesce(category_list, ''), '|', '')) + 1 AS INTEGER)
      AS n_categories,
    founded, last_d, amount
  FROM (SELECT *, CASE WHEN first_d IS NULL OR last_d IS NULL THEN NULL
                       ELSE greatest(date_diff('day', first_d, last_d) / 365.25, 0) END AS span
        FROM (SELECT *, {founded} AS founded, {first} AS first_d, {last} AS last_d, {amount} AS amount
              FROM global_companies WHERE status IN ('closed', 'acquired', 'ipo'))))
WHERE log_funding IS NOT NULL AND age_first_funding_year IS NOT NULL
"""


GLOBAL_FEATURES_SQL = _global_features_sql()

FUNDING_FEATURES_DATES_SQL = f"""
SELECT permalink, is_failed, log_funding, funding_rounds, funding_velocity, age_first_funding_year, funding_span,
  is_usa, n_categories FROM ({GLOBAL_FEATURES_SQL})
"""

SURVIVAL_DURATIONS_SQL = f"""
SELECT permalink, duration_years, event, funding_usd FROM (
  SELECT permalink, CASE WHEN is_failed = 1 THEN date_diff('day', founded, last_d) / 365.25 + 1
                         ELSE date_diff('day', founded, DATE '2015-12-01') / 365.25 END AS duration_years,
         is_failed AS event, amount AS funding_usd
  FROM ({GLOBAL_FEATURES_SQL}) WHERE founded IS NOT NULL)
WHERE duration_years IS NOT NULL AND duration_years > 0 AND duration_years < 25
"""
