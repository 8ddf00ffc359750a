"""How companies compare with their peers, and whether a new user earns back what it costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiscope.functions import round_half_away, safe_ratio
from kpiscope.operators.ordering import asc, ordered_rank
from kpiscope.operators.panel import trailing_rows
from kpiscope.session import settled

# Result column: trailing feature, and whether a higher value is better.
PEER_MEASURES = {
    "beats_growth": ("avg_growth", True),
    "beats_churn": ("avg_churn", False),
    "beats_efficiency": ("burn_efficiency", True),
    "beats_runway": ("runway_capped", True),
}


def peer_benchmark(trailing: DataFrame, companies: DataFrame) -> DataFrame:
    """Share of the companies of equal sector and stage that each company beats on growth, churn, efficiency and runway.

    Equal values count half, and peers without a value are left out.  A company without a sector or stage has no peers.
    Sector and stage form few, large groups, so values are counted first and ranked through the ordered prefix
    instead of a window per group.
    """
    group = ["sector", "stage"]
    placed = settled(trailing.join(companies.select("startup_id", *group), "startup_id", "left").select(
        "startup_id", *group, *[round_half_away(F.col(feature) if higher else -F.col(feature), 6).alias(name)
                                for name, (feature, higher) in PEER_MEASURES.items()]))
    grouped = placed.where(F.col("sector").isNotNull() & F.col("stage").isNotNull())
    values = settled(grouped.unpivot(["startup_id", *group], list(PEER_MEASURES), "measure", "value").where("value is not null"))
    by = [*group, "measure"]
    tied = values.groupBy(*by, "value").agg(F.count(F.lit(1)).alias("equal"))
    ranked = ordered_rank(tied, [asc("value")], by, running={"upto": "equal"})
    sizes = tied.groupBy(*by).agg(F.sum("equal").alias("n"))
    beaten = F.col("upto") - F.col("equal") + (F.col("equal") - 1) / 2
    shares = ranked.join(F.broadcast(sizes), by).select(*by, "value", F.try_divide(beaten, F.col("n") - 1).alias("share"))
    beats = values.join(shares, [*by, "value"]).groupBy("startup_id").agg(
        *[F.max(F.when(F.col("measure") == name, F.col("share"))).alias(name) for name in PEER_MEASURES])
    # One row per sector and stage.
    peers = grouped.groupBy(*group).agg((F.count(F.lit(1)) - 1).alias("peers"))
    return placed.select("startup_id", *group).join(F.broadcast(peers), group, "left").join(beats, "startup_id", "left").select(
        "startup_id", *group, F.coalesce("peers", F.lit(0)).cast("long").alias("peers"), *PEER_MEASURES)


def unit_economics(panel: DataFrame, n: int = 6) -> DataFrame:
    """Per company over its last ``n`` panel rows: users won, burn per new user, and revenue over a user's lifetime.

    Users won are those beyond what the churn rate left of the previous row's, even if that row precedes the ``n``.
    ``payback`` is lifetime revenue per unit of burn.  Ratios are null without a denominator.
    """
    latest_first = Window.partitionBy("startup_id").orderBy(F.col("month").desc())
    stayed = F.lead("active_users").over(latest_first) * (1 - F.col("monthly_churn_rate"))
    won = F.col("active_users") - stayed
    rows = trailing_rows(panel.withColumn("won", round_half_away(F.when(won > 0, won).when(won <= 0, 0.0), 6)), n)

    def per(value: str, unit: str) -> F.Column:
        both = F.col(value).isNotNull() & F.col(unit).isNotNull()
        return safe_ratio(F.sum(F.when(both, F.col(value))), F.sum(F.when(both, F.col(unit))))

    sums = rows.groupBy("startup_id").agg(
        F.sum("won").alias("new_users"), per("burn_inr_lakhs", "won").alias("burn_per_new_user"),
        per("revenue_inr_lakhs", "active_users").alias("revenue_per_user"), F.avg("monthly_churn_rate").alias("churn"))
    return sums.withColumn("lifetime_revenue", safe_ratio("revenue_per_user", "churn")).withColumn(
        "payback", safe_ratio("lifetime_revenue", "burn_per_new_user")).drop("churn")


def _beats_sql(name: str, feature: str, higher: bool) -> str:
    mine, theirs = (f"round({side}.{feature} * 1000000) / 1000000" for side in ("a", "b"))
    worse = f"{theirs} {'<' if higher else '>'} {mine}"
    return f"avg(CASE WHEN {worse} THEN 1.0 WHEN {theirs} = {mine} THEN 0.5 WHEN {theirs} IS NOT NULL AND {mine} IS NOT NULL THEN 0.0 END) AS {name}"


# Reference SQL (DuckDB): every company held against every peer.
PEER_BENCHMARK_SQL = f"""
WITH placed AS (SELECT t.*, c.sector, c.stage FROM tf t LEFT JOIN companies c USING (startup_id))
SELECT a.startup_id, any_value(a.sector) AS sector, any_value(a.stage) AS stage, count(b.startup_id) AS peers,
  {", ".join(_beats_sql(name, *measure) for name, measure in PEER_MEASURES.items())}
FROM placed a LEFT JOIN placed b ON a.sector = b.sector AND a.stage = b.stage AND a.startup_id <> b.startup_id
GROUP BY a.startup_id
"""

# Reference SQL (DuckDB): users won and their worth over the last six panel rows.
UNIT_ECONOMICS_SQL = """
WITH won AS (
  SELECT *, active_users - lag(active_users) OVER w * (1 - monthly_churn_rate) AS gain,
    row_number() OVER (PARTITION BY startup_id ORDER BY month DESC) AS rn
  FROM panel WINDOW w AS (PARTITION BY startup_id ORDER BY month)),
six AS (
  SELECT *, CASE WHEN gain IS NOT NULL THEN round(greatest(gain, 0) * 1000000) / 1000000 END AS gained FROM won WHERE rn <= 6),
ratios AS (
  SELECT startup_id, sum(gained) AS new_users,
    sum(burn_inr_lakhs) FILTER (WHERE gained IS NOT NULL)
      / nullif(sum(gained) FILTER (WHERE burn_inr_lakhs IS NOT NULL), 0) AS burn_per_new_user,
    sum(revenue_inr_lakhs) FILTER (WHERE active_users IS NOT NULL)
      / nullif(sum(active_users) FILTER (WHERE revenue_inr_lakhs IS NOT NULL), 0) AS revenue_per_user,
    avg(monthly_churn_rate) AS churn
  FROM six GROUP BY startup_id)
SELECT startup_id, new_users, burn_per_new_user, revenue_per_user, revenue_per_user / nullif(churn, 0) AS lifetime_revenue,
  revenue_per_user / nullif(churn, 0) / nullif(burn_per_new_user, 0) AS payback
FROM ratios
"""
