"""Fund-level analyses behind the health and insights dashboards.

Inputs are the warehouse panel, the company table, trailing features and a
company score table (``startup_id, risk_score, is_at_risk, flagged``).  All
grouping is by month, sector or stage after the data is already one row per
company-month, and whole-portfolio orderings go through the ordered prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiscope.functions import risk_band, round_half_away, safe_ratio
from kpiscope.operators.ordering import asc, desc, exact_median, flag_top_fraction, ordered_rank, top_k
from kpiscope.operators.panel import TRAILING_BODY_SQL
from kpiscope.operators.warehouse import WAREHOUSE_CTES, sql_with

# Bands on a company risk score: medium above 0.3, high above 0.5.
COMPANY_BAND_MEDIUM, COMPANY_BAND_HIGH = 0.3, 0.5
# Bands on a sector's mean risk: medium above 0.28, high above 0.35.
SECTOR_BAND_MEDIUM, SECTOR_BAND_HIGH = 0.28, 0.35


def with_sector(df: DataFrame, companies: DataFrame, drop_null: bool = True) -> DataFrame:
    sectors = companies.select("startup_id", "sector")
    if drop_null:
        return df.join(sectors.where(F.col("sector").isNotNull()), "startup_id", "inner")
    return df.join(sectors, "startup_id", "left")


def standin_scores(trailing: DataFrame, labels: DataFrame, frac: float = 0.1, min_count: int = 1) -> DataFrame:
    """A fixed-formula company score for dashboards and evaluation tests.

    Labelled companies with a trailing churn; risk_score is the trailing mean
    churn to 6 decimals, and the riskiest tenth (at least one) is flagged.
    """
    rows = (trailing.where(F.col("avg_churn").isNotNull())
            .join(labels.select("startup_id", "archetype"), "startup_id", "inner")
            .select("startup_id", round_half_away("avg_churn", 6).alias("risk_score"),
                    (F.col("archetype") == F.lit("at_risk")).cast("int").alias("is_at_risk")))
    return flag_top_fraction(rows, "risk_score", "startup_id", frac, min_count).select(
        "startup_id", "risk_score", "is_at_risk", "flagged")


def sector_revenue(panel: DataFrame, companies: DataFrame) -> DataFrame:
    """Revenue summed by month and canonical sector (companies without a sector left out)."""
    return (with_sector(panel.select("startup_id", "month", "revenue_inr_lakhs"), companies)
            .groupBy("month", "sector")
            .agg(F.coalesce(F.sum("revenue_inr_lakhs"), F.lit(0.0)).alias("revenue")))


def sector_series(sector_rev: DataFrame) -> DataFrame:
    """One month-aligned, whole-unit revenue series per sector.

    The month axis has one entry per reporting month, so the arrays are
    bounded by the calendar, not by the number of companies.
    """
    months = sector_rev.agg(F.array_sort(F.collect_set("month")).alias("months"))
    per_sector = sector_rev.groupBy("sector").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("_by_month"))
    return (per_sector.crossJoin(F.broadcast(months))
            .select("sector", "months",
                    F.transform("months", lambda m: round_half_away(
                        F.coalesce(F.try_element_at(F.col("_by_month"), m), F.lit(0.0)), 0)).alias("revenue")))


def portfolio_efficiency(panel: DataFrame) -> DataFrame:
    """Monthly total revenue and burn across the portfolio, and their ratio."""
    sums = panel.groupBy("month").agg(
        F.coalesce(F.sum("revenue_inr_lakhs"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("burn_inr_lakhs"), F.lit(0.0)).alias("burn"))
    return sums.withColumn("efficiency", safe_ratio("revenue", "burn"))


def cash_cliff(panel: DataFrame, danger: float = 6.0, critical: float = 3.0) -> DataFrame:
    """Monthly counts of companies reporting under 6 and under 3 months of runway."""
    return panel.groupBy("month").agg(
        F.count_if(F.col("runway_months") < danger).cast("bigint").alias("danger"),
        F.count_if(F.col("runway_months") < critical).cast("bigint").alias("critical"),
        F.count(F.lit(1)).cast("bigint").alias("reporting"))


def distinct_sectors(panel: DataFrame, companies: DataFrame) -> DataFrame:
    """Sectors present among reporting companies, with company counts."""
    reporting = panel.select("startup_id").distinct()
    return (with_sector(reporting, companies).groupBy("sector")
            .agg(F.count(F.lit(1)).cast("bigint").alias("companies")))


def strategy_quadrants(trailing: DataFrame, efficiency: float = 1.0, growth: float = 0.0) -> DataFrame:
    """Growth-versus-efficiency quadrant and recommended action per company."""
    eff = F.col("burn_efficiency") >= F.lit(efficiency)
    grow = F.col("avg_growth") >= F.lit(growth)
    known = F.col("burn_efficiency").isNotNull() & F.col("avg_growth").isNotNull()
    quadrant = (F.when(~known, F.lit(None).cast("string"))
                .when(eff & grow, "Stars").when(grow, "Cash-Hungry Growers")
                .when(eff, "Steady Earners").otherwise("Zombies"))
    action = (F.when(~known, F.lit(None).cast("string"))
              .when(eff & grow, "double down").when(grow, "fund")
              .when(eff, "maintain").otherwise("intervene"))
    return trailing.select("startup_id", "avg_growth", "burn_efficiency",
                           quadrant.alias("quadrant"), action.alias("action"))


def efficiency_ladder(trailing: DataFrame, buckets: int | None = None) -> DataFrame:
    """Zero-based rank by trailing efficiency, most efficient first; break-even is >= 1."""
    rows = trailing.where(F.col("burn_efficiency").isNotNull()).select("startup_id", "burn_efficiency")
    ranked = ordered_rank(rows, [desc("burn_efficiency"), asc("startup_id")], rank_col="_r", buckets=buckets)
    return ranked.select("startup_id", (F.col("_r") - 1).cast("bigint").alias("ladder_rank"),
                         "burn_efficiency", (F.col("burn_efficiency") >= 1).alias("break_even"))


def efficiency_runway_report(trailing: DataFrame, companies: DataFrame, buckets: int | None = None) -> DataFrame:
    """Companies from least to most revenue per unit of burn, with runway and quadrant."""
    quads = strategy_quadrants(trailing).select("startup_id", "quadrant")
    rows = (trailing.select("startup_id", "burn_efficiency", "latest_runway", "runway_capped")
            .join(companies.select("startup_id", "name", "sector"), "startup_id", "left")
            .join(quads, "startup_id", "left"))
    ranked = ordered_rank(rows, [asc("burn_efficiency"), asc("startup_id")], rank_col="position",
                          buckets=buckets)
    return (ranked.select(F.col("position").cast("bigint"), "startup_id", "name", "sector", "burn_efficiency",
                          "latest_runway", "runway_capped", "quadrant")
            .orderBy("position"))


def scalability_map(trailing: DataFrame, companies: DataFrame, scores: DataFrame) -> DataFrame:
    """Trailing growth, revenue, burn and efficiency with sector and score per scored company."""
    return (scores.select("startup_id", "risk_score")
            .join(trailing.select("startup_id", "avg_growth", "avg_revenue", "avg_burn", "burn_efficiency"),
                  "startup_id", "inner")
            .join(companies.select("startup_id", "sector"), "startup_id", "left")
            .select("startup_id", "sector", "avg_growth", "avg_revenue", "avg_burn", "burn_efficiency",
                    "risk_score"))


def latest_snapshot(latest: DataFrame, companies: DataFrame, scores: DataFrame) -> DataFrame:
    """Each scored company's latest panel row, with sector, score and flag."""
    return (scores.select("startup_id", "risk_score", "flagged")
            .join(latest, "startup_id", "inner")
            .join(companies.select("startup_id", "sector"), "startup_id", "left")
            .select("startup_id", "month", "sector", "revenue_inr_lakhs", "burn_inr_lakhs", "runway_months",
                    "cash_balance_inr_lakhs", "risk_score", F.col("flagged").cast("int")))


def portfolio_snapshot(snapshot: DataFrame) -> DataFrame:
    """Total revenue, companies out-earning their burn, flags and companies on latest rows."""
    return snapshot.agg(
        F.coalesce(F.sum("revenue_inr_lakhs"), F.lit(0.0)).alias("total_revenue"),
        F.count_if(F.col("revenue_inr_lakhs") > F.col("burn_inr_lakhs")).cast("bigint").alias("revenue_above_burn"),
        F.count_if(F.col("flagged") == 1).cast("bigint").alias("flagged"),
        F.count(F.lit(1)).cast("bigint").alias("companies"))


def risk_histogram(scores: DataFrame, bins: int = 25) -> DataFrame:
    """Counts of scores in ``bins`` equal bins on [0, 1]; a score of 1 joins the last bin."""
    spark: SparkSession = scores.sparkSession
    s = F.col("risk_score")
    counted = (scores.where(s.isNotNull() & (s >= 0) & (s <= 1))
               .select(F.least(F.floor(s * bins) + 1, F.lit(bins)).cast("int").alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("companies")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counted), "bin", "left")
            .select("bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("lo"),
                    (F.col("bin") / F.lit(float(bins))).alias("hi"),
                    F.coalesce(F.col("companies"), F.lit(0)).cast("bigint").alias("companies")))


def sector_risk_return(scal_map: DataFrame) -> DataFrame:
    """Per sector: mean growth, mean risk, summed revenue, companies, growth per unit risk."""
    agg = (scal_map.where(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.avg("avg_growth").alias("mean_growth"), F.avg("risk_score").alias("mean_risk"),
        F.coalesce(F.sum("avg_revenue"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("companies")))
    return agg.withColumn("growth_per_risk", safe_ratio("mean_growth", "mean_risk"))


def sector_risk_bands(srr: DataFrame) -> DataFrame:
    return srr.select("sector", "mean_risk",
                      risk_band("mean_risk", SECTOR_BAND_MEDIUM, SECTOR_BAND_HIGH).alias("band"))


def company_risk_bands(scores: DataFrame) -> DataFrame:
    return scores.select("startup_id", "risk_score",
                         risk_band("risk_score", COMPANY_BAND_MEDIUM, COMPANY_BAND_HIGH).alias("band"))


def capital_revenue_ratios(companies: DataFrame, revenue: DataFrame, revenue_col: str) -> DataFrame:
    """Per company: revenue / total funding with its stage (gaps and zero funding left out)."""
    return (revenue.select("startup_id", F.col(revenue_col).alias("_rev"))
            .join(companies.select("startup_id", "stage", "stage_rank", "total_funding_inr_lakhs"),
                  "startup_id", "inner")
            .where(F.col("_rev").isNotNull() & F.col("stage").isNotNull()
                   & F.col("total_funding_inr_lakhs").isNotNull() & (F.col("total_funding_inr_lakhs") != 0))
            .select("startup_id", "stage", "stage_rank",
                    (F.col("_rev") / F.col("total_funding_inr_lakhs")).alias("ratio")))


def capital_efficiency(ratios: DataFrame, buckets: int | None = None) -> DataFrame:
    """Exact median revenue-to-funding ratio per stage, from a distributed ranking."""
    med = exact_median(ratios, "ratio", ["stage"], buckets=buckets)
    ranks = ratios.groupBy("stage").agg(F.first("stage_rank").alias("stage_rank"))
    return (med.join(ranks, "stage", "inner")
            .select("stage", F.col("stage_rank").cast("int"), F.col("median").alias("median_ratio"),
                    F.col("n").cast("bigint").alias("companies")))


def approx_capital_efficiency(ratios: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-stage median from a bounded-memory quantile sketch (rank error ~ n / accuracy)."""
    return ratios.groupBy("stage").agg(
        F.first("stage_rank").cast("int").alias("stage_rank"),
        F.percentile_approx("ratio", 0.5, accuracy).alias("approx_median"),
        F.count(F.lit(1)).cast("bigint").alias("companies"))


def revenue_concentration(latest: DataFrame, buckets: int | None = None) -> DataFrame:
    """Pareto curve of latest revenue: cumulative share by rank, largest first."""
    rows = latest.where(F.col("revenue_inr_lakhs").isNotNull()).select(
        "startup_id", F.col("revenue_inr_lakhs").alias("revenue"))
    ranked = ordered_rank(rows, [desc("revenue"), asc("startup_id")], rank_col="position",
                          running={"_cum": "revenue"}, buckets=buckets)
    total = rows.agg(F.sum("revenue").alias("_total"))
    pct = F.when(F.col("_total") == 0, F.lit(None).cast("double")).otherwise(
        round_half_away(F.lit(100.0) * F.col("_cum") / F.col("_total"), 1))
    return (ranked.crossJoin(F.broadcast(total))
            .select(F.col("position").cast("bigint"), "startup_id", "revenue", pct.alias("cumulative_pct")))


def top_riskiest(scores: DataFrame, trailing: DataFrame, k: int = 5) -> DataFrame:
    """The k riskiest scored companies with runway, churn and true label."""
    top = top_k(scores.select("startup_id", "risk_score", "is_at_risk"), "risk_score", "startup_id", k)
    return (top.join(trailing.select("startup_id", "latest_runway", "avg_churn"), "startup_id", "left")
            .select("position", "startup_id", "risk_score", "latest_runway", "avg_churn", "is_at_risk")
            .orderBy("position"))


def _arg_best(value: str, label: str) -> F.Column:
    # Highest value, ties to the alphabetically first label; NULL values never win.
    return F.min_by(F.col(label), F.struct(-F.col(value), F.col(label)))


def health_summary(panel: DataFrame, trailing: DataFrame, scores: DataFrame, sector_rev: DataFrame) -> DataFrame:
    """Health headline: latest revenue, efficient and flagged companies, top sector, months."""
    totals = panel.agg(F.max("month").alias("latest_month"),
                       F.countDistinct("startup_id").cast("bigint").alias("companies"),
                       F.countDistinct("month").cast("bigint").alias("months_observed"))
    latest_rev = (panel.join(totals.select("latest_month"), F.col("month") == F.col("latest_month"))
                  .agg(F.coalesce(F.sum("revenue_inr_lakhs"), F.lit(0.0)).alias("latest_revenue")))
    efficient = trailing.agg(F.count_if(F.col("burn_efficiency") >= 1).cast("bigint").alias("efficient"))
    flagged = scores.agg(F.count_if(F.col("flagged") == 1).cast("bigint").alias("flagged"))
    top = (sector_rev.join(totals.select("latest_month"), F.col("month") == F.col("latest_month"))
           .where(F.col("revenue").isNotNull())
           .agg(_arg_best("revenue", "sector").alias("top_sector")))
    return (totals.crossJoin(latest_rev).crossJoin(efficient).crossJoin(flagged).crossJoin(top)
            .select("latest_month", "latest_revenue", "efficient", "companies", "flagged", "top_sector",
                    "months_observed"))


def insights_summary(concentration: DataFrame, cliff: DataFrame, srr: DataFrame, top_n: int = 10) -> DataFrame:
    """Insights headline: top-10 revenue share, danger zone now and at start, best and worst sector."""
    share = concentration.where(F.col("position") <= top_n).agg(
        F.max_by("cumulative_pct", "position").alias("top10_share"))
    danger = cliff.agg(F.max_by("danger", "month").cast("bigint").alias("danger_now"),
                       F.min_by("danger", "month").cast("bigint").alias("danger_start"))
    best = srr.where(F.col("mean_growth").isNotNull()).agg(
        _arg_best("mean_growth", "sector").alias("best_sector"))
    worst = srr.where(F.col("mean_risk").isNotNull()).agg(
        _arg_best("mean_risk", "sector").alias("worst_sector"))
    return (share.crossJoin(danger).crossJoin(best).crossJoin(worst)
            .select("top10_share", "danger_now", "danger_start", "best_sector", "worst_sector"))


# Reference SQL (DuckDB) bodies for the portfolio queries.  They run after the
# common table expressions companies, panel, tf (trailing features) and
# scores (the trailing-churn score with flags); see ``portfolio_sql``.
STANDIN_SCORES_SQL = """
SELECT startup_id, risk_score, is_at_risk,
  CAST(rk <= least(greatest(n // 10, 1), n) AS INTEGER) AS flagged
FROM (SELECT *, row_number() OVER (ORDER BY risk_score DESC, startup_id) AS rk, count(*) OVER () AS n
      FROM (SELECT tf.startup_id, round(tf.avg_churn * 1000000) / 1000000 AS risk_score,
                   CAST(l.archetype = 'at_risk' AS INTEGER) AS is_at_risk
            FROM tf JOIN health_labels l USING (startup_id) WHERE tf.avg_churn IS NOT NULL))
"""

SECTOR_REVENUE_SQL = """
SELECT p.month, c.sector, coalesce(sum(p.revenue_inr_lakhs), 0.0) AS revenue
FROM panel p JOIN companies c USING (startup_id) WHERE c.sector IS NOT NULL GROUP BY 1, 2
"""

PORTFOLIO_EFFICIENCY_SQL = """
SELECT month, revenue, burn, CASE WHEN burn = 0 THEN NULL ELSE revenue / burn END AS efficiency
FROM (SELECT month, coalesce(sum(revenue_inr_lakhs), 0.0) AS revenue, coalesce(sum(burn_inr_lakhs), 0.0) AS burn
      FROM panel GROUP BY month)
"""

CASH_CLIFF_SQL = """
SELECT month, count(*) FILTER (WHERE runway_months < 6) AS danger,
  count(*) FILTER (WHERE runway_months < 3) AS critical, count(*) AS reporting
FROM panel GROUP BY month
"""

DISTINCT_SECTORS_SQL = """
SELECT c.sector, count(*) AS companies FROM (SELECT DISTINCT startup_id FROM panel) p
JOIN companies c USING (startup_id) WHERE c.sector IS NOT NULL GROUP BY 1
"""

STRATEGY_QUADRANTS_SQL = """
SELECT startup_id, avg_growth, burn_efficiency,
  CASE WHEN avg_growth IS NULL OR burn_efficiency IS NULL THEN NULL
       WHEN burn_efficiency >= 1 AND avg_growth >= 0 THEN 'Stars' WHEN avg_growth >= 0 THEN 'Cash-Hungry Growers'
       WHEN burn_efficiency >= 1 THEN 'Steady Earners' ELSE 'Zombies' END AS quadrant,
  CASE WHEN avg_growth IS NULL OR burn_efficiency IS NULL THEN NULL
       WHEN burn_efficiency >= 1 AND avg_growth >= 0 THEN 'double down' WHEN avg_growth >= 0 THEN 'fund'
       WHEN burn_efficiency >= 1 THEN 'maintain' ELSE 'intervene' END AS action
FROM tf
"""

EFFICIENCY_LADDER_SQL = """
SELECT startup_id, row_number() OVER (ORDER BY burn_efficiency DESC, startup_id) - 1 AS ladder_rank,
  burn_efficiency, burn_efficiency >= 1 AS break_even
FROM tf WHERE burn_efficiency IS NOT NULL
"""

EFFICIENCY_RUNWAY_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY tf.burn_efficiency ASC NULLS LAST, tf.startup_id) AS position,
  tf.startup_id, c.name, c.sector, tf.burn_efficiency, tf.latest_runway, tf.runway_capped, q.quadrant
FROM tf LEFT JOIN companies c USING (startup_id)
LEFT JOIN ({STRATEGY_QUADRANTS_SQL}) q USING (startup_id)
ORDER BY position
"""

SCALABILITY_MAP_SQL = """
SELECT s.startup_id, c.sector, tf.avg_growth, tf.avg_revenue, tf.avg_burn, tf.burn_efficiency, s.risk_score
FROM scores s JOIN tf USING (startup_id) LEFT JOIN companies c USING (startup_id)
"""

LATEST_SNAPSHOT_SQL = """
SELECT s.startup_id, lh.month, c.sector, lh.revenue_inr_lakhs, lh.burn_inr_lakhs, lh.runway_months,
  lh.cash_balance_inr_lakhs, s.risk_score, s.flagged
FROM scores s
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY startup_id ORDER BY month DESC) AS rn FROM panel)
      WHERE rn = 1) lh USING (startup_id)
LEFT JOIN companies c USING (startup_id)
"""

PORTFOLIO_SNAPSHOT_SQL = f"""
SELECT coalesce(sum(revenue_inr_lakhs), 0.0) AS total_revenue,
  count(*) FILTER (WHERE revenue_inr_lakhs > burn_inr_lakhs) AS revenue_above_burn,
  count(*) FILTER (WHERE flagged = 1) AS flagged, count(*) AS companies
FROM ({LATEST_SNAPSHOT_SQL})
"""

HEALTH_SUMMARY_SQL = f"""
WITH lm AS (SELECT max(month) AS latest_month, count(DISTINCT startup_id) AS companies,
                   count(DISTINCT month) AS months_observed FROM panel),
sr AS ({SECTOR_REVENUE_SQL})
SELECT lm.latest_month,
  (SELECT coalesce(sum(revenue_inr_lakhs), 0.0) FROM panel WHERE month = lm.latest_month) AS latest_revenue,
  (SELECT count(*) FROM tf WHERE burn_efficiency >= 1) AS efficient,
  lm.companies,
  (SELECT count(*) FROM scores WHERE flagged = 1) AS flagged,
  (SELECT sector FROM sr WHERE month = lm.latest_month ORDER BY revenue DESC, sector LIMIT 1) AS top_sector,
  lm.months_observed
FROM lm
"""

RISK_HISTOGRAM_SQL = """
SELECT b.bin, (b.bin - 1) / 25.0 AS lo, b.bin / 25.0 AS hi, coalesce(h.companies, 0) AS companies
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 26)) b
LEFT JOIN (SELECT CAST(least(floor(risk_score * 25) + 1, 25) AS INTEGER) AS bin, count(*) AS companies
           FROM scores WHERE risk_score >= 0 AND risk_score <= 1 GROUP BY 1) h USING (bin)
"""

SECTOR_RISK_RETURN_SQL = f"""
SELECT sector, mean_growth, mean_risk, revenue, companies,
  CASE WHEN mean_risk = 0 THEN NULL ELSE mean_growth / mean_risk END AS growth_per_risk
FROM (SELECT sector, avg(avg_growth) AS mean_growth, avg(risk_score) AS mean_risk,
             coalesce(sum(avg_revenue), 0.0) AS revenue, count(*) AS companies
      FROM ({SCALABILITY_MAP_SQL}) WHERE sector IS NOT NULL GROUP BY sector)
"""

SECTOR_RISK_BANDS_SQL = f"""
SELECT sector, mean_risk, CASE WHEN mean_risk IS NULL THEN NULL WHEN mean_risk > 0.35 THEN 'high'
  WHEN mean_risk > 0.28 THEN 'medium' ELSE 'low' END AS band
FROM ({SECTOR_RISK_RETURN_SQL})
"""

COMPANY_RISK_BANDS_SQL = """
SELECT startup_id, risk_score, CASE WHEN risk_score IS NULL THEN NULL WHEN risk_score > 0.5 THEN 'high'
  WHEN risk_score > 0.3 THEN 'medium' ELSE 'low' END AS band
FROM scores
"""

CAPITAL_EFFICIENCY_SQL = """
SELECT c.stage, any_value(c.stage_rank) AS stage_rank,
  quantile_cont(tf.avg_revenue / c.total_funding_inr_lakhs, 0.5) AS median_ratio, count(*) AS companies
FROM tf JOIN companies c USING (startup_id)
WHERE tf.avg_revenue IS NOT NULL AND c.total_funding_inr_lakhs IS NOT NULL AND c.total_funding_inr_lakhs <> 0
  AND c.stage IS NOT NULL
GROUP BY c.stage
"""

REVENUE_CONCENTRATION_SQL = """
SELECT position, startup_id, revenue,
  CASE WHEN total = 0 THEN NULL ELSE round(100.0 * cum / total * 10) / 10 END AS cumulative_pct
FROM (SELECT startup_id, revenue,
        row_number() OVER (ORDER BY revenue DESC, startup_id) AS position,
        sum(revenue) OVER (ORDER BY revenue DESC, startup_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(revenue) OVER () AS total
      FROM (SELECT startup_id, revenue_inr_lakhs AS revenue
            FROM (SELECT *, row_number() OVER (PARTITION BY startup_id ORDER BY month DESC) AS rn FROM panel)
            WHERE rn = 1)
      WHERE revenue IS NOT NULL)
"""

TOP_RISKIEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s.risk_score DESC, s.startup_id) AS INTEGER) AS position, s.startup_id,
  s.risk_score, tf.latest_runway, tf.avg_churn, s.is_at_risk
FROM scores s JOIN tf USING (startup_id)
ORDER BY s.risk_score DESC, s.startup_id LIMIT 5
"""

INSIGHTS_SUMMARY_SQL = f"""
WITH rc AS ({REVENUE_CONCENTRATION_SQL}), cc AS ({CASH_CLIFF_SQL}), srr AS ({SECTOR_RISK_RETURN_SQL})
SELECT (SELECT cumulative_pct FROM rc WHERE position <= 10 ORDER BY position DESC LIMIT 1) AS top10_share,
  (SELECT danger FROM cc ORDER BY month DESC LIMIT 1) AS danger_now,
  (SELECT danger FROM cc ORDER BY month ASC LIMIT 1) AS danger_start,
  (SELECT sector FROM srr WHERE mean_growth IS NOT NULL ORDER BY mean_growth DESC, sector LIMIT 1) AS best_sector,
  (SELECT sector FROM srr WHERE mean_risk IS NOT NULL ORDER BY mean_risk DESC, sector LIMIT 1) AS worst_sector
"""

FLAG_QUALITY_SQL = """
SELECT flags, CASE WHEN flags = 0 THEN NULL ELSE hits / flags END AS precision,
  CASE WHEN pos = 0 THEN NULL ELSE hits / pos END AS recall, CASE WHEN n = 0 THEN NULL ELSE pos / n END AS base_rate,
  CASE WHEN flags = 0 OR pos = 0 THEN NULL ELSE (hits / flags) / (pos / n) END AS lift
FROM (SELECT count(*) FILTER (WHERE flagged = 1) AS flags,
             CAST(count(*) FILTER (WHERE flagged = 1 AND is_at_risk = 1) AS DOUBLE) AS hits,
             CAST(count(*) FILTER (WHERE is_at_risk = 1) AS DOUBLE) AS pos, CAST(count(*) AS DOUBLE) AS n
      FROM scores)
"""

FLAG_AUDIT_SQL = """
SELECT startup_id, flagged, is_at_risk,
  CASE WHEN flagged = 1 AND is_at_risk = 1 THEN 'correct' WHEN flagged = 1 THEN 'false_positive'
       WHEN is_at_risk = 1 THEN 'missed' ELSE 'clear' END AS outcome
FROM scores
"""

SCORE_SEPARATION_SQL = """
SELECT is_at_risk, count(risk_score) AS n, avg(risk_score) AS mean, stddev_samp(risk_score) AS std,
  min(risk_score) AS min_value, quantile_cont(risk_score, 0.25) AS p25, quantile_cont(risk_score, 0.5) AS p50,
  quantile_cont(risk_score, 0.75) AS p75, max(risk_score) AS max_value
FROM scores GROUP BY is_at_risk
"""


def portfolio_sql(body: str) -> str:
    """A complete reference query: the warehouse, trailing and score CTEs, then ``body``."""
    return sql_with(*WAREHOUSE_CTES, ("tf", TRAILING_BODY_SQL), ("scores", STANDIN_SCORES_SQL), body=body)
