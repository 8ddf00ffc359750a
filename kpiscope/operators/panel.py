"""Per-company time-series operators over the current panel.

Every window here is partitioned by company.  After the panel's dedupe a
company has at most one row per month, so no window partition grows with the
number of submissions, however hot a company's sync channel is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiscope.functions import clip, round_half_away, safe_ratio

TRAILING_COLUMNS = ["startup_id", "avg_growth", "growth_volatility", "avg_churn", "latest_runway", "avg_burn",
                    "avg_revenue", "latest_cash", "burn_efficiency", "runway_capped"]
# Model inputs derived from the trailing window, in model order.
RISK_FEATURES = ["avg_growth", "growth_volatility", "avg_churn", "runway_capped", "burn_efficiency",
                 "latest_cash"]


def trailing_rows(panel: DataFrame, n: int = 6, key: str = "startup_id", order: str = "month") -> DataFrame:
    """The last ``n`` rows of each company by month, whatever the calendar gaps.

    ``row_number() <= n`` is planned with a window group limit, which trims
    each company to n rows before the sort finishes.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return panel.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n).drop("_pos")


def _last_non_null(value: str, order: str = "month") -> F.Column:
    # max_by skips rows whose ordering is NULL, so this is the latest non-null value.
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def trailing_features(panel: DataFrame, n: int = 6, runway_cap: float = 36.0) -> DataFrame:
    """Risk features from each company's last ``n`` panel rows.

    Means skip NULLs, growth volatility is the sample standard deviation,
    runway and cash are the latest non-null values, and burn efficiency is a
    ratio of means.  Runway is capped at ``runway_cap`` (NULL stays NULL).
    """
    rows = trailing_rows(panel, n)
    feats = rows.groupBy("startup_id").agg(
        F.avg("mom_growth_rate").alias("avg_growth"),
        F.stddev_samp("mom_growth_rate").alias("growth_volatility"),
        F.avg("monthly_churn_rate").alias("avg_churn"),
        _last_non_null("runway_months").alias("latest_runway"),
        F.avg("burn_inr_lakhs").alias("avg_burn"),
        F.avg("revenue_inr_lakhs").alias("avg_revenue"),
        _last_non_null("cash_balance_inr_lakhs").alias("latest_cash"),
    )
    return feats.select(
        *TRAILING_COLUMNS[:-2],
        safe_ratio("avg_revenue", "avg_burn").alias("burn_efficiency"),
        clip("latest_runway", hi=runway_cap).alias("runway_capped"),
    )


def rolling_features(panel: DataFrame, n: int = 6, runway_cap: float = 36.0) -> DataFrame:
    """trailing_features for every company-month: the last ``n`` rows up to that month.

    One sliding ROWS frame per company; the latest month of each company
    reproduces ``trailing_features`` exactly.
    """
    w = (Window.partitionBy("startup_id").orderBy("month")
         .rowsBetween(-(n - 1), Window.currentRow))
    out = panel.select(
        "startup_id", "month",
        F.avg("mom_growth_rate").over(w).alias("avg_growth"),
        F.stddev_samp("mom_growth_rate").over(w).alias("growth_volatility"),
        F.avg("monthly_churn_rate").over(w).alias("avg_churn"),
        F.last("runway_months", ignorenulls=True).over(w).alias("latest_runway"),
        F.avg("burn_inr_lakhs").over(w).alias("avg_burn"),
        F.avg("revenue_inr_lakhs").over(w).alias("avg_revenue"),
        F.last("cash_balance_inr_lakhs", ignorenulls=True).over(w).alias("latest_cash"),
    )
    return out.withColumns({
        "burn_efficiency": safe_ratio("avg_revenue", "avg_burn"),
        "runway_capped": clip("latest_runway", hi=runway_cap),
    })


def cash_runway(panel: DataFrame, companies: DataFrame, opening_share: float = 0.65,
                runway_cap: float = 99.0) -> DataFrame:
    """Rebuild cash and runway month by month from revenue, burn and opening cash.

    Opening cash is ``opening_share`` of total funding.  Cash falls by positive
    net burn only (NULL nets add nothing) and stops at 0; runway is
    cash / net to 1 decimal, capped, or the cap when the company is not burning.
    """
    opening = companies.select("startup_id",
                               (F.lit(opening_share) * F.col("total_funding_inr_lakhs")).alias("_opening"))
    net = F.col("burn_inr_lakhs") - F.col("revenue_inr_lakhs")
    w = Window.partitionBy("startup_id").orderBy("month").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    spent = F.sum(F.coalesce(F.greatest(F.col("net_burn"), F.lit(0.0)), F.lit(0.0))).over(w)
    rows = (panel.select("startup_id", "month", "revenue_inr_lakhs", "burn_inr_lakhs")
            .join(opening, "startup_id", "left")
            .withColumn("net_burn", net.cast("double"))
            .withColumn("_spent", spent))
    cash = F.when(F.col("_opening").isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.col("_opening") - F.col("_spent"), F.lit(0.0)))
    rows = rows.withColumn("cash_rebuilt", cash)
    runway = (F.when(F.col("net_burn").isNull() | F.col("cash_rebuilt").isNull(), F.lit(None).cast("double"))
              .when(F.col("net_burn") <= 0, F.lit(runway_cap))
              .otherwise(F.least(round_half_away(F.col("cash_rebuilt") / F.col("net_burn"), 1),
                                 F.lit(runway_cap))))
    return rows.select("startup_id", "month", "net_burn", "cash_rebuilt", runway.alias("runway_rebuilt"))


def mom_growth(panel: DataFrame) -> DataFrame:
    """Revenue over the previous panel row's revenue, minus 1; NULL when undefined."""
    w = Window.partitionBy("startup_id").orderBy("month")
    prev = F.lag("revenue_inr_lakhs").over(w)
    return panel.select("startup_id", "month",
                        (safe_ratio(F.col("revenue_inr_lakhs"), prev) - F.lit(1.0)).alias("growth_rebuilt"),
                        F.col("mom_growth_rate").alias("reported_growth"))


# Reference SQL (DuckDB): trailing features from the last six panel rows.
TRAILING_BODY_SQL = """
SELECT startup_id, avg_growth, growth_volatility, avg_churn, latest_runway, avg_burn, avg_revenue, latest_cash,
  CASE WHEN avg_burn = 0 THEN NULL ELSE avg_revenue / avg_burn END AS burn_efficiency,
  CASE WHEN latest_runway > 36 THEN 36.0 ELSE latest_runway END AS runway_capped
FROM (
  SELECT startup_id,
    avg(mom_growth_rate) AS avg_growth, stddev_samp(mom_growth_rate) AS growth_volatility,
    avg(monthly_churn_rate) AS avg_churn,
    arg_max(runway_months, month) FILTER (WHERE runway_months IS NOT NULL) AS latest_runway,
    avg(burn_inr_lakhs) AS avg_burn, avg(revenue_inr_lakhs) AS avg_revenue,
    arg_max(cash_balance_inr_lakhs, month) FILTER (WHERE cash_balance_inr_lakhs IS NOT NULL) AS latest_cash
  FROM (SELECT *, row_number() OVER (PARTITION BY startup_id ORDER BY month DESC) AS rn FROM panel)
  WHERE rn <= 6 GROUP BY startup_id)
"""

# Reference SQL (DuckDB): cash and runway rebuilt from revenue and burn.
CASH_RUNWAY_BODY_SQL = """
SELECT startup_id, month, net_burn, cash_rebuilt,
  CASE WHEN net_burn IS NULL OR cash_rebuilt IS NULL THEN NULL WHEN net_burn <= 0 THEN 99.0
       ELSE least(round(cash_rebuilt / net_burn * 10) / 10, 99.0) END AS runway_rebuilt
FROM (
  SELECT startup_id, month, net_burn,
    CASE WHEN opening IS NULL THEN NULL
         ELSE greatest(opening - sum(coalesce(greatest(net_burn, 0), 0)) OVER (
           PARTITION BY startup_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) END
      AS cash_rebuilt
  FROM (SELECT p.startup_id, p.month, p.burn_inr_lakhs - p.revenue_inr_lakhs AS net_burn,
               0.65 * c.total_funding_inr_lakhs AS opening
        FROM panel p LEFT JOIN companies c USING (startup_id)))
"""

# Reference SQL (DuckDB): month-over-month growth recomputed from revenue.
MOM_GROWTH_BODY_SQL = """
SELECT startup_id, month,
  CASE WHEN prev = 0 THEN NULL ELSE revenue_inr_lakhs / prev - 1 END AS growth_rebuilt,
  mom_growth_rate AS reported_growth
FROM (SELECT *, lag(revenue_inr_lakhs) OVER (PARTITION BY startup_id ORDER BY month) AS prev FROM panel)
"""
