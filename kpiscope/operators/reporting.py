"""How reliably companies report their KPIs, and the flat extract of company-months for outside tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiscope.functions import entity_label, nan_to_null
from kpiscope.operators import warehouse as wh

KPI_COLUMNS = wh.PANEL_VALUE_COLUMNS[:7]
EXTRACT_COLUMNS = ["startup_id", "month", "entity_label", "name", "sector", "stage", "total_funding_inr_lakhs",
                   *KPI_COLUMNS, "efficiency"]
_DAY_MICROS = 86_400_000_000.0


def reporting_scorecard(companies: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per company of the register: submissions, months reported, skipped and revised, mean delay and missing values.

    Submissions are reduced to one row per company and month before anything is grouped by company, in one scan.
    Re-delivered submissions count once.  A company that never reported has zeros, and no last month or delay.
    """
    gaps = sum((F.isnull(nan_to_null(c) if metrics.schema[c].dataType.simpleString() == "double" else F.col(c)).cast("int")
                for c in KPI_COLUMNS), F.lit(0))
    once = metrics.where(F.col("startup_id").isNotNull() & F.col("month").isNotNull()).groupBy(
        "startup_id", "month", "submission_id").agg(F.max(F.struct("reported_at", "submission_id", gaps.alias("gaps"))).alias("sent"))
    months = once.groupBy("startup_id", "month").agg(
        F.count(F.lit(1)).alias("sent"), F.min("sent.reported_at").alias("first"), F.max("sent")["gaps"].alias("gaps"))
    month_start = F.to_date(F.concat(F.substring("month", 1, 7), F.lit("-01")))
    month_end = F.unix_date(F.add_months(month_start, 1)) * F.lit(_DAY_MICROS)
    number = F.year(month_start) * 12 + F.month(month_start)
    per_company = months.groupBy("startup_id").agg(
        F.sum("sent").alias("submissions"), F.count(F.lit(1)).alias("months_reported"),
        (F.max(number) - F.min(number) + 1 - F.count(F.lit(1))).alias("months_skipped"),
        F.count_if(F.col("sent") > 1).alias("months_revised"), F.max("month").alias("last_month"),
        (F.avg(F.unix_micros("first") - month_end) / _DAY_MICROS).alias("mean_delay_days"), F.sum("gaps").alias("missing_values"))

    def count(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return companies.select("startup_id").join(per_company, "startup_id", "left").select(
        "startup_id", count("submissions"), count("months_reported"), count("months_skipped"), count("months_revised"),
        "last_month", "mean_delay_days", count("missing_values"))


def company_month_extract(companies: DataFrame, panel: DataFrame) -> DataFrame:
    """Every company-month with its company's attributes, a label for charts and its burn efficiency."""
    label = F.when(F.col("sector").isNotNull(), entity_label("startup_id", "sector"))
    attributes = companies.select("startup_id", label.alias("entity_label"), "name", "sector", "stage", "total_funding_inr_lakhs")
    return panel.withColumn("efficiency", wh.efficiency()).join(attributes, "startup_id").select(*EXTRACT_COLUMNS)


# Reference SQL (DuckDB) over the company table and, for the extract, the panel.
REPORTING_SCORECARD_SQL = f"""
WITH s AS (SELECT DISTINCT startup_id, month, submission_id, reported_at FROM monthly_metrics WHERE month IS NOT NULL),
m AS (SELECT startup_id, month, count(*) AS n, min(reported_at) AS first,
        CAST(month || '-01' AS DATE) AS start FROM s WHERE startup_id IS NOT NULL GROUP BY startup_id, month),
r AS (SELECT startup_id, sum(n) AS submissions, count(*) AS months_reported,
        date_diff('month', min(start), max(start)) + 1 - count(*) AS months_skipped,
        count(*) FILTER (WHERE n > 1) AS months_revised, max(month) AS last_month,
        avg(date_diff('microsecond', CAST(start + INTERVAL 1 MONTH AS TIMESTAMP), CAST(first AS TIMESTAMP)) / 86400e6)
          AS mean_delay_days FROM m GROUP BY startup_id),
g AS (SELECT startup_id, sum({" + ".join(f"({c} IS NULL)::INT" for c in KPI_COLUMNS)}) AS gaps FROM panel GROUP BY startup_id)
SELECT c.startup_id, CAST(coalesce(submissions, 0) AS BIGINT) AS submissions,
  CAST(coalesce(months_reported, 0) AS BIGINT) AS months_reported, CAST(coalesce(months_skipped, 0) AS BIGINT) AS months_skipped,
  CAST(coalesce(months_revised, 0) AS BIGINT) AS months_revised, last_month, mean_delay_days,
  CAST(coalesce(gaps, 0) AS BIGINT) AS missing_values
FROM companies c LEFT JOIN r USING (startup_id) LEFT JOIN g USING (startup_id)
"""

COMPANY_MONTH_EXTRACT_SQL = f"""
SELECT p.startup_id, p.month, p.startup_id || ' (' || c.sector || ')' AS entity_label, nullif(c.name, '') AS name, c.sector,
  c.stage, c.total_funding_inr_lakhs, {", ".join(f"p.{c}" for c in KPI_COLUMNS)}, e.efficiency
FROM panel p JOIN companies c USING (startup_id) JOIN ({wh.BURN_EFFICIENCY_SQL}) e
  ON e.startup_id = p.startup_id AND e.month = p.month
"""
