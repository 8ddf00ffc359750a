"""Warehouse tables: the company dimension and the current company-month panel.

The panel keeps, for every (startup_id, month), the submission with the latest
``reported_at`` (ties to the higher ``submission_id``).  It is computed with a
``max_by`` aggregate, which Spark partially aggregates on the map side: a
company that syncs thousands of revisions per month is reduced to one row per
month inside each input task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiscope.functions import nan_to_null, round_half_away, safe_ratio
from kpiscope.sources import read_partitioned

# Canonical sector names, in the register's own order.
SECTORS = ["SaaS", "FinTech", "HealthTech", "EdTech", "AgriTech", "DeepTech", "D2C", "CleanTech",
           "Logistics", "AI/ML"]
# Funding stages in order; the position is the stage rank.
STAGES = ["Pre-Seed", "Seed", "Pre-Series A", "Series A"]

PANEL_VALUE_COLUMNS = ["revenue_inr_lakhs", "burn_inr_lakhs", "cash_balance_inr_lakhs", "runway_months",
                       "active_users", "monthly_churn_rate", "mom_growth_rate", "submission_id", "reported_at"]
PANEL_COLUMNS = ["startup_id", "month"] + PANEL_VALUE_COLUMNS
_DOUBLE_VALUES = ["revenue_inr_lakhs", "burn_inr_lakhs", "cash_balance_inr_lakhs", "runway_months",
                  "monthly_churn_rate", "mom_growth_rate"]


def canonical_sector(col) -> F.Column:
    """Trimmed, case-insensitive match to a canonical sector; anything else is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    mapping = F.create_map(*[x for s in SECTORS for x in (F.lit(s.lower()), F.lit(s))])
    key = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.try_element_at(mapping, key)


def stage_rank(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    mapping = F.create_map(*[x for i, s in enumerate(STAGES, start=1) for x in (F.lit(s), F.lit(i))])
    return F.try_element_at(mapping, c).cast("int")


def company_register(startups: DataFrame) -> DataFrame:
    """One row per company with sector in canonical spelling and a stage rank.

    Re-exported rows are identical, so any one copy is kept.  Names, stages
    and numbers pass through unchanged: validation reports, it does not repair.
    """
    return (startups.dropDuplicates(["startup_id"])
            .select("startup_id", "name", canonical_sector("sector").alias("sector"), "stage",
                    stage_rank("stage").alias("stage_rank"), "founded_year", "team_size",
                    "total_funding_inr_lakhs"))


def current_panel(startups: DataFrame, metrics: DataFrame, values: list[str] | None = None) -> DataFrame:
    """The warehouse panel: current submission per (startup_id, month).

    Null keys are dropped, the revision choice is a partially aggregated
    ``max_by`` on (reported_at, submission_id), and only then are companies
    missing from the register removed - so the semi join shuffles one row per
    company-month, not every raw submission.  NaN becomes NULL.

    ``values`` narrows the carried value columns (default: all of them).  The
    chosen revision does not depend on it, so a job that needs one or two
    figures scans and shuffles only those.
    """
    values = PANEL_VALUE_COLUMNS if values is None else [c for c in PANEL_VALUE_COLUMNS if c in values]
    keyed = metrics.where(F.col("startup_id").isNotNull() & F.col("month").isNotNull())
    order = F.struct("reported_at", "submission_id")
    carried = F.struct(*values) if values else F.struct(F.lit(0).alias("_none"))
    latest = keyed.groupBy("startup_id", "month").agg(F.max_by(carried, order).alias("_row"))
    known = startups.select("startup_id").where(F.col("startup_id").isNotNull())
    panel = latest.join(known, "startup_id", "left_semi").select(
        "startup_id", "month", *[F.col(f"_row.{c}").alias(c) for c in values])
    return panel.withColumns({c: nan_to_null(c) for c in _DOUBLE_VALUES if c in values}).select(
        "startup_id", "month", *values)


def quarantined_submissions(startups: DataFrame, metrics: DataFrame) -> DataFrame:
    """Submissions kept out of the panel, each once, with its reason: ``null key`` or ``unknown company``.

    The raw rows meet the register in one anti join with nothing between it and
    the shuffle, so adaptive skew handling can split a company with many rows.
    Streams run without that, so the register is hashed: raw rows pass by it one
    by one, and no task sorts all rows of a company.
    """
    no_key = F.col("startup_id").isNull() | F.col("month").isNull()
    known = startups.select("startup_id").where(F.col("startup_id").isNotNull()).hint("shuffle_hash")
    return set_aside(metrics, metrics.where(~no_key).join(known, "startup_id", "left_anti"))


def set_aside(metrics: DataFrame, unknown: DataFrame) -> DataFrame:
    """Submissions with a null key and the ``unknown`` ones, those of companies not registered, each once with its reason."""
    no_key = F.col("startup_id").isNull() | F.col("month").isNull()
    skipped = metrics.where(no_key).withColumn("reason", F.lit("null key")).unionByName(
        unknown.withColumn("reason", F.lit("unknown company")))
    doubles = [f.name for f in metrics.schema if f.dataType.simpleString() == "double"]
    return skipped.dropDuplicates(["submission_id"]).withColumns({c: nan_to_null(c) for c in doubles}).select(
        *metrics.columns, "reason")


def constraint_check(startups: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count raw rows that break the warehouse constraints, one row per check.

    Each table is read once and reduced to counts per key on the map side, so
    hot keys are combined early and no raw row is joined.
    """
    has_id, rows = F.col("startup_id").isNotNull(), F.col("rows")
    registered = startups.groupBy("startup_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.isnull("name")).alias("unnamed"))
    companies = registered.agg(F.sum(F.when(has_id & (rows > 1), rows)).alias("startups_duplicate_key"),
                               F.sum("unnamed").alias("startups_null_name"))
    known = registered.where(has_id).select("startup_id", F.lit(True).alias("known"))
    keys = metrics.groupBy("startup_id", "month").agg(F.count(F.lit(1)).alias("rows")).join(known, "startup_id", "left")
    whole = has_id & F.col("month").isNotNull()
    submissions = keys.agg(F.sum(F.when(~whole, rows)).alias("metrics_null_key"),
                           F.sum(F.when(whole & (rows > 1), rows)).alias("metrics_duplicate_key"),
                           F.sum(F.when(has_id & F.col("known").isNull(), rows)).alias("metrics_orphan"))

    def checks(counts: DataFrame, table: str) -> DataFrame:
        return counts.unpivot([], counts.columns, "check_name", "violations").select(
            "check_name", F.lit(table).alias("table_name"), F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))

    return checks(companies, "startups").unionByName(checks(submissions, "monthly_metrics"))


def latest_health(panel: DataFrame) -> DataFrame:
    """Each company's own latest panel row, taken whole (nulls stay null)."""
    latest = panel.groupBy("startup_id").agg(
        F.max_by(F.struct(*[c for c in PANEL_COLUMNS if c != "startup_id"]), F.col("month")).alias("_row"))
    return latest.select("startup_id", "_row.*")


def efficiency() -> F.Column:
    """Revenue per unit of burn of a panel row, 3 decimals; zero burn is NULL."""
    return round_half_away(safe_ratio("revenue_inr_lakhs", "burn_inr_lakhs"), 3)


def burn_efficiency(panel: DataFrame) -> DataFrame:
    """Revenue per unit of burn for every company-month."""
    return panel.select("startup_id", "month", efficiency().alias("efficiency"))


def register_views(spark: SparkSession, companies: DataFrame, panel: DataFrame) -> None:
    """Make the tables and the two views queryable by name in Spark SQL."""
    companies.createOrReplaceTempView("companies")
    panel.createOrReplaceTempView("monthly_panel")
    latest_health(panel).createOrReplaceTempView("latest_health")
    burn_efficiency(panel).createOrReplaceTempView("burn_efficiency")


def warehouse_load(spark: SparkSession, startups: DataFrame, metrics: DataFrame, out_dir: str) -> DataFrame:
    """Write the company table, the month-partitioned panel and the quarantine.

    Each table is written with overwrite, so a rerun after a stop leaves the
    same tables and never appends duplicates.  Returns the panel read back
    from storage, which also cuts the lineage for later jobs.
    """
    base = out_dir.rstrip("/")
    companies = company_register(startups)
    companies.write.mode("overwrite").parquet(f"{base}/companies")
    panel = current_panel(startups, metrics)
    # Rows are clustered by month inside each task, so a task keeps one open
    # writer at a time; a full rebuild replaces every month (static overwrite).
    (panel.sortWithinPartitions("month", "startup_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("month").parquet(f"{base}/panel"))
    quarantined_submissions(startups, metrics).write.mode("overwrite").parquet(f"{base}/quarantine")
    stored_companies = spark.read.parquet(f"{base}/companies")
    stored_panel = read_partitioned(spark, f"{base}/panel").select(*PANEL_COLUMNS)
    register_views(spark, stored_companies, stored_panel)
    return stored_panel


# Reference SQL (DuckDB) for the panel: the current submission per company-month.
PANEL_SQL = """
WITH ranked AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.startup_id, m.month
                                 ORDER BY m.reported_at DESC, m.submission_id DESC) AS rn
  FROM monthly_metrics m
  WHERE m.startup_id IS NOT NULL AND m.month IS NOT NULL
    AND m.startup_id IN (SELECT startup_id FROM startups)
)
SELECT startup_id, month,
  CASE WHEN isnan(revenue_inr_lakhs) THEN NULL ELSE revenue_inr_lakhs END AS revenue_inr_lakhs,
  CASE WHEN isnan(burn_inr_lakhs) THEN NULL ELSE burn_inr_lakhs END AS burn_inr_lakhs,
  CASE WHEN isnan(cash_balance_inr_lakhs) THEN NULL ELSE cash_balance_inr_lakhs END AS cash_balance_inr_lakhs,
  CASE WHEN isnan(runway_months) THEN NULL ELSE runway_months END AS runway_months,
  active_users,
  CASE WHEN isnan(monthly_churn_rate) THEN NULL ELSE monthly_churn_rate END AS monthly_churn_rate,
  CASE WHEN isnan(mom_growth_rate) THEN NULL ELSE mom_growth_rate END AS mom_growth_rate,
  submission_id, reported_at
FROM ranked WHERE rn = 1
"""

COMPANY_REGISTER_SQL = """
SELECT DISTINCT startup_id, name,
  CASE lower(trim(sector))
    WHEN 'saas' THEN 'SaaS' WHEN 'fintech' THEN 'FinTech' WHEN 'healthtech' THEN 'HealthTech'
    WHEN 'edtech' THEN 'EdTech' WHEN 'agritech' THEN 'AgriTech' WHEN 'deeptech' THEN 'DeepTech'
    WHEN 'd2c' THEN 'D2C' WHEN 'cleantech' THEN 'CleanTech' WHEN 'logistics' THEN 'Logistics'
    WHEN 'ai/ml' THEN 'AI/ML' END AS sector,
  stage,
  CAST(CASE stage WHEN 'Pre-Seed' THEN 1 WHEN 'Seed' THEN 2 WHEN 'Pre-Series A' THEN 3
                  WHEN 'Series A' THEN 4 END AS INTEGER) AS stage_rank,
  founded_year, team_size, total_funding_inr_lakhs
FROM startups
"""

LATEST_HEALTH_SQL = f"""
WITH panel AS ({PANEL_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY startup_id ORDER BY month DESC) AS rn FROM panel)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

BURN_EFFICIENCY_SQL = f"""
WITH panel AS ({PANEL_SQL})
SELECT startup_id, month,
  round(CASE WHEN burn_inr_lakhs = 0 THEN NULL ELSE revenue_inr_lakhs / burn_inr_lakhs END * 1000) / 1000
    AS efficiency
FROM panel
"""

CONSTRAINT_CHECK_SQL = """
SELECT 'startups_duplicate_key' AS check_name, 'startups' AS table_name,
  CAST(coalesce(sum(c), 0) AS BIGINT) AS violations
FROM (SELECT count(*) AS c FROM startups GROUP BY startup_id HAVING count(*) > 1)
UNION ALL
SELECT 'startups_null_name', 'startups', CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM startups
UNION ALL
SELECT 'metrics_null_key', 'monthly_metrics',
  CAST(count(*) FILTER (WHERE startup_id IS NULL OR month IS NULL) AS BIGINT) FROM monthly_metrics
UNION ALL
SELECT 'metrics_duplicate_key', 'monthly_metrics', CAST(coalesce(sum(c), 0) AS BIGINT)
FROM (SELECT count(*) AS c FROM monthly_metrics WHERE startup_id IS NOT NULL AND month IS NOT NULL
      GROUP BY startup_id, month HAVING count(*) > 1)
UNION ALL
SELECT 'metrics_orphan', 'monthly_metrics', CAST(count(*) AS BIGINT) FROM monthly_metrics
WHERE startup_id IS NOT NULL AND startup_id NOT IN (SELECT startup_id FROM startups)
"""


def sql_with(*ctes: tuple[str, str], body: str) -> str:
    """Compose reference SQL from named common table expressions.

    A body that opens with its own WITH clause has its expressions appended.
    """
    head = "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes)
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return head + ",\n" + stripped[4:]
    return head + "\n" + body


# Reference SQL: company table and panel as common table expressions.
WAREHOUSE_CTES = (("companies", COMPANY_REGISTER_SQL), ("panel", PANEL_SQL))
