"""Survival analysis by funding quartile: quantile buckets, Kaplan-Meier, log-rank.

Survival records are first counted per (group, duration).  Durations come
from whole days and stop at 25 years, so each group has at most ~9,000
distinct times and the per-group windows below run over those counts, never
over the raw rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiscope.operators.features import SURVIVAL_DURATIONS_SQL
from kpiscope.operators.ordering import exact_quantiles
from kpiscope.operators.warehouse import sql_with

# Labels of the four funding quartiles, lowest first.
QUARTILE_LABELS = ["Q1 (lowest)", "Q2", "Q3", "Q4 (highest)"]


def quantile_buckets(df: DataFrame, col: str, q: int = 4, out: str = "quartile",
                     buckets: int | None = None) -> DataFrame:
    """Bucket 1 + number of inner quantile edges strictly below the value.

    Edges are exact, linear-interpolated quantiles; equal values share a
    bucket and repeated edges may leave a bucket empty.
    """
    probs = [i / q for i in range(q + 1)]
    edges = exact_quantiles(df, col, probs, buckets=buckets).drop("n")
    inner = [F.col(f"q{i}") for i in range(1, q)]
    bucket = F.lit(1)
    for e in inner:
        bucket = bucket + (F.col(col) > e).cast("int")
    return df.crossJoin(F.broadcast(edges)).withColumn(out, bucket.cast("int")).drop(
        *[f"q{i}" for i in range(q + 1)])


def funding_quartiles(surv: DataFrame, buckets: int | None = None) -> DataFrame:
    labels = F.element_at(F.array(*[F.lit(x) for x in QUARTILE_LABELS]), F.col("quartile"))
    return (quantile_buckets(surv, "funding_usd", 4, "quartile", buckets=buckets)
            .select("permalink", "funding_usd", "quartile", labels.alias("label")))


def approx_quartile_edges(surv: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartile edges from a bounded-memory sketch, exact ends, and rows per bucket."""
    edges = surv.agg(F.min("funding_usd").alias("e0"),
                     F.percentile_approx("funding_usd", [0.25, 0.5, 0.75], accuracy).alias("_mid"),
                     F.max("funding_usd").alias("e4"))
    edges = edges.select("e0", F.col("_mid")[0].alias("e1"), F.col("_mid")[1].alias("e2"),
                         F.col("_mid")[2].alias("e3"), "e4")
    f = F.col("funding_usd")
    counts = surv.where(f.isNotNull()).crossJoin(F.broadcast(edges)).agg(
        *[F.count_if(((f >= F.col("e0")) if q == 1 else (f > F.col(f"e{q - 1}"))) & (f <= F.col(f"e{q}")))
          .alias(f"n{q}") for q in range(1, 5)])
    rows = F.array(*[F.struct(F.lit(q).alias("quartile"), F.col(f"e{q - 1}").alias("lo"),
                              F.col(f"e{q}").alias("hi"), F.col(f"n{q}").cast("bigint").alias("n_rows"))
                     for q in range(1, 5)])
    return edges.crossJoin(counts).select(F.inline(rows))


def _time_counts(df: DataFrame, duration: str, event: str, by: str) -> DataFrame:
    return df.groupBy(by, F.col(duration).alias("t")).agg(
        F.count(F.lit(1)).alias("n_t"),
        F.count_if(F.col(event) == 1).alias("events"),
        F.count_if(F.col(event) != 1).alias("censored"))


def kaplan_meier(df: DataFrame, duration: str = "duration_years", event: str = "event",
                 by: str = "quartile") -> DataFrame:
    """Survival S(t) per group; rows censored at t are still at risk at t."""
    counts = _time_counts(df, duration, event, by)
    later = Window.partitionBy(by).orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    upto = Window.partitionBy(by).orderBy(F.col("t").asc()).rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("n_t").over(later))
    curve = at_risk.withColumn("survival", F.product(F.lit(1.0) - F.col("events") / F.col("at_risk")).over(upto))
    return curve.select(F.col(by).cast("int").alias(by), "t", F.col("at_risk").cast("bigint"),
                        F.col("events").cast("bigint"), F.col("censored").cast("bigint"), "survival")


def median_survival(curve: DataFrame, by: str = "quartile") -> DataFrame:
    """First time with S(t) <= 0.5 per group; NULL when never reached."""
    return curve.groupBy(by).agg(F.min(F.when(F.col("survival") <= 0.5, F.col("t"))).alias("median_years"))


@F.pandas_udf(T.DoubleType())
def chi2_one_dof_p(chi2: pd.Series) -> pd.Series:
    """Upper tail of a chi-square with one degree of freedom: erfc(sqrt(x / 2))."""
    return chi2.map(lambda x: math.erfc(math.sqrt(x / 2.0)) if x == x and x is not None else float("nan"))


def logrank_test(df: DataFrame, a, b, duration: str = "duration_years", event: str = "event",
                 by: str = "quartile") -> DataFrame:
    """Log-rank test of group ``a`` against group ``b`` (one degree of freedom)."""
    two = df.where(F.col(by).isin(a, b)).withColumn("_in_a", (F.col(by) == F.lit(a)).cast("int"))
    counts = two.groupBy(F.col(duration).alias("t")).agg(
        F.count(F.lit(1)).alias("m"), F.sum("_in_a").alias("m1"),
        F.count_if(F.col(event) == 1).alias("d"),
        F.count_if((F.col(event) == 1) & (F.col("_in_a") == 1)).alias("d1"))
    # Pooled distinct times are bounded (whole days within the duration cap), so
    # one ordered window over them is small.
    later = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = counts.select("t", "d", "d1", F.sum("m").over(later).alias("n"), F.sum("m1").over(later).alias("n1"))
    ev = risk.where(F.col("d") > 0)
    share = F.col("n1") / F.col("n")
    var_term = F.when(F.col("n") > 1, F.col("d") * share * (1 - share) * (F.col("n") - F.col("d"))
                      / (F.col("n") - 1)).otherwise(F.lit(0.0))
    tot = ev.agg(F.coalesce(F.sum("d1"), F.lit(0)).cast("double").alias("observed"),
                 F.coalesce(F.sum(F.col("d") * share), F.lit(0.0)).alias("expected"),
                 F.coalesce(F.sum(var_term), F.lit(0.0)).alias("variance"))
    chi2 = F.when(F.col("variance") > 0, F.pow(F.col("observed") - F.col("expected"), 2) / F.col("variance"))
    out = tot.withColumn("chi2", chi2)
    return out.withColumn("p_value", chi2_one_dof_p(F.col("chi2")))


def survival_summary(quartiles: DataFrame, curve: DataFrame, test: DataFrame,
                     duration: str = "duration_years", event: str = "event") -> DataFrame:
    """One row per quartile 1-4: label, size, failures, median survival and the log-rank p."""
    spark = quartiles.sparkSession
    grid = spark.createDataFrame([(i + 1, lab) for i, lab in enumerate(QUARTILE_LABELS)], "quartile int, label string")
    sizes = quartiles.groupBy("quartile").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.count_if(F.col(event) == 1).alias("events"))
    med = median_survival(curve)
    return (grid.join(sizes, "quartile", "left").join(med, "quartile", "left")
            .crossJoin(F.broadcast(test.select(F.col("p_value").alias("logrank_p"))))
            .select("quartile", "label", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "median_years", "logrank_p"))


# Reference SQL (DuckDB) bodies over the ``surv`` CTE of survival rows.
FUNDING_QUARTILES_SQL = """
SELECT permalink, funding_usd, quartile,
  CASE quartile WHEN 1 THEN 'Q1 (lowest)' WHEN 2 THEN 'Q2' WHEN 3 THEN 'Q3' ELSE 'Q4 (highest)' END AS label
FROM (SELECT s.permalink, s.funding_usd,
        CAST(1 + (s.funding_usd > e.q1)::INT + (s.funding_usd > e.q2)::INT + (s.funding_usd > e.q3)::INT AS INTEGER)
          AS quartile
      FROM surv s, (SELECT quantile_cont(funding_usd, 0.25) AS q1, quantile_cont(funding_usd, 0.5) AS q2,
                           quantile_cont(funding_usd, 0.75) AS q3 FROM surv) e)
"""

KAPLAN_MEIER_SQL = f"""
WITH q AS (SELECT s.*, f.quartile FROM surv s JOIN ({FUNDING_QUARTILES_SQL}) f USING (permalink)),
c AS (SELECT quartile, duration_years AS t, count(*) AS n_t, count(*) FILTER (WHERE event = 1) AS events,
             count(*) FILTER (WHERE event <> 1) AS censored FROM q GROUP BY 1, 2),
r AS (SELECT *, sum(n_t) OVER (PARTITION BY quartile ORDER BY t DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM c)
SELECT quartile, t, CAST(at_risk AS BIGINT) AS at_risk, events, censored,
  product(1 - events / at_risk) OVER (PARTITION BY quartile ORDER BY t
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM r
"""

MEDIAN_SURVIVAL_SQL = f"""
SELECT quartile, min(t) FILTER (WHERE survival <= 0.5) AS median_years FROM ({KAPLAN_MEIER_SQL}) GROUP BY quartile
"""


def survival_sql(body: str) -> str:
    """A complete reference query over the survival rows."""
    return sql_with(("surv", SURVIVAL_DURATIONS_SQL), body=body)
