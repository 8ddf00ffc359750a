"""Dashboard feeds as nested JSON documents.

A feed is written as a set of JSON rows rather than one giant document: a
``summary`` row nests everything whose size is bounded by the calendar, the
sectors or the stages (series, monthly ratios, headline stats), and one
``company`` row per company carries that company's chart points.  No row
grows with the number of companies, so the feed never gathers the portfolio
into one task; a dashboard reads the summary plus the company rows it shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiscope.operators import portfolio as pf
from kpiscope.plans.context import PortfolioInputs


def health_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio-health feed: sector series, efficiency, quadrant points and headline stats."""
    p = PortfolioInputs(spark, data_dir, panel_readers=4)
    series = pf.sector_series(p.sector_revenue)
    ser_doc = series.agg(F.first("months").alias("months"),
                         F.array_sort(F.collect_list("sector")).alias("sectors"),
                         F.map_from_entries(F.collect_list(F.struct("sector", "revenue"))).alias("sector_series"))
    eff = pf.portfolio_efficiency(p.panel).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("month", "efficiency"))), lambda s: s["efficiency"])
        .alias("port_eff"))
    stats = pf.health_summary(p.panel, p.trailing, p.scores, p.sector_revenue).select(
        F.struct(F.col("latest_revenue").alias("total_rev"), F.col("efficient").alias("n_eff"),
                 F.col("companies").alias("n"), "flagged", "top_sector").alias("stats"))
    summary = (ser_doc.crossJoin(eff).crossJoin(stats)
               .select(F.lit("summary").alias("section"), F.lit(None).cast("string").alias("item_key"),
                       F.to_json(F.struct("months", "sectors", "sector_series", "port_eff", "stats"))
                       .alias("document")))
    ladder = pf.efficiency_ladder(p.trailing).select("startup_id", "ladder_rank")
    points = (p.scalability.join(p.scores.select("startup_id", "flagged"), "startup_id", "left")
              .join(ladder, "startup_id", "full"))
    company = points.select(
        F.lit("company").alias("section"), F.col("startup_id").alias("item_key"),
        F.to_json(F.struct("ladder_rank", F.col("burn_efficiency").alias("efficiency"),
                           F.col("avg_growth").alias("growth"), F.col("avg_revenue").alias("mean_revenue"),
                           F.col("risk_score").alias("risk"), F.col("flagged").alias("flag"), "sector"))
        .alias("document"))
    return summary.unionByName(company)


def insights_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund-insights feed: Pareto curve, cash cliff, sector risk-return, stage efficiency, stats."""
    p = PortfolioInputs(spark, data_dir, panel_readers=4)
    cliff = pf.cash_cliff(p.panel).agg(
        F.array_sort(F.collect_list(F.struct("month", "danger", "critical"))).alias("_c"))
    cliff = cliff.select(F.transform("_c", lambda s: s["month"]).alias("months"),
                         F.transform("_c", lambda s: s["danger"]).alias("danger"),
                         F.transform("_c", lambda s: s["critical"]).alias("critical"))
    rr = p.sector_risk_return.agg(F.array_sort(F.collect_list(
        F.struct("sector", F.col("mean_growth").alias("growth"), F.col("mean_risk").alias("risk"), "revenue",
                 F.col("companies").alias("count")))).alias("rr"))
    ratios = pf.capital_revenue_ratios(p.companies, p.trailing, "avg_revenue")
    stages = pf.capital_efficiency(ratios).agg(F.array_sort(F.collect_list(
        F.struct("stage_rank", "stage", "median_ratio", "companies"))).alias("_s"))
    stages = stages.select(F.struct(F.transform("_s", lambda s: s["stage"]).alias("labels"),
                                    F.transform("_s", lambda s: s["median_ratio"]).alias("medians"),
                                    F.transform("_s", lambda s: s["companies"]).alias("counts")).alias("stages"))
    concentration = pf.revenue_concentration(p.latest)
    stats = pf.insights_summary(concentration, pf.cash_cliff(p.panel), p.sector_risk_return).select(
        F.struct("top10_share", "danger_now", "danger_start", "best_sector", "worst_sector").alias("stats"))
    summary = (cliff.crossJoin(rr).crossJoin(stages).crossJoin(stats)
               .select(F.lit("summary").alias("section"), F.lit(None).cast("string").alias("item_key"),
                       F.to_json(F.struct("months", "danger", "critical", "rr", "stages", "stats"))
                       .alias("document")))
    company = concentration.select(
        F.lit("company").alias("section"), F.col("startup_id").alias("item_key"),
        F.to_json(F.struct("position", "revenue", F.col("cumulative_pct").alias("pareto"))).alias("document"))
    return summary.unionByName(company)
