"""Explicit schemas for the raw inputs, and scan/sink helpers.

Every raw table is read with a fixed ``StructType`` so that a job never pays
for schema inference and a drifting file fails loudly instead of silently
changing types.  Parquet scans prune columns and push filters down on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STARTUPS_SCHEMA = T.StructType([
    T.StructField("startup_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("founded_year", T.IntegerType()),
    T.StructField("team_size", T.IntegerType()),
    T.StructField("total_funding_inr_lakhs", T.DoubleType()),
])

HEALTH_LABELS_SCHEMA = T.StructType([
    T.StructField("startup_id", T.StringType()),
    T.StructField("archetype", T.StringType()),
    T.StructField("assessed_at", T.TimestampType()),
])

HEALTH_ASSESSMENTS_SCHEMA = T.StructType([
    T.StructField("assessment_id", T.LongType()),
    T.StructField("startup_id", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("archetype", T.StringType()),
    T.StructField("assessed_at", T.TimestampType()),
])

MONTHLY_METRICS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("startup_id", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("revenue_inr_lakhs", T.DoubleType()),
    T.StructField("burn_inr_lakhs", T.DoubleType()),
    T.StructField("cash_balance_inr_lakhs", T.DoubleType()),
    T.StructField("runway_months", T.DoubleType()),
    T.StructField("active_users", T.LongType()),
    T.StructField("monthly_churn_rate", T.DoubleType()),
    T.StructField("mom_growth_rate", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
])

US_OUTCOMES_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("funding_total_usd", T.DoubleType()),
    T.StructField("funding_rounds", T.IntegerType()),
    T.StructField("age_first_funding_year", T.DoubleType()),
    T.StructField("age_last_funding_year", T.DoubleType()),
    T.StructField("age_first_milestone_year", T.DoubleType()),
    T.StructField("age_last_milestone_year", T.DoubleType()),
    T.StructField("milestones", T.IntegerType()),
    T.StructField("relationships", T.IntegerType()),
    T.StructField("avg_participants", T.DoubleType()),
    T.StructField("has_VC", T.IntegerType()),
    T.StructField("has_angel", T.IntegerType()),
    T.StructField("has_roundA", T.IntegerType()),
    T.StructField("has_roundB", T.IntegerType()),
    T.StructField("has_roundC", T.IntegerType()),
    T.StructField("has_roundD", T.IntegerType()),
    T.StructField("is_top500", T.IntegerType()),
])

# Dates and amounts stay raw text here; parsing is an explicit, audited step.
GLOBAL_COMPANIES_SCHEMA = T.StructType([
    T.StructField("permalink", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("homepage_url", T.StringType()),
    T.StructField("category_list", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("funding_total_usd", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("funding_rounds", T.IntegerType()),
    T.StructField("founded_at", T.StringType()),
    T.StructField("first_funding_at", T.StringType()),
    T.StructField("last_funding_at", T.StringType()),
])

SCHEMAS = {
    "startups": STARTUPS_SCHEMA,
    "health_labels": HEALTH_LABELS_SCHEMA,
    "health_assessments": HEALTH_ASSESSMENTS_SCHEMA,
    "monthly_metrics": MONTHLY_METRICS_SCHEMA,
    "us_outcomes": US_OUTCOMES_SCHEMA,
    "global_companies": GLOBAL_COMPANIES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _nan_to_null(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})


def read_table(spark: SparkSession, data_dir: str, name: str, nan_as_null: bool = False) -> DataFrame:
    """Read one raw table with its explicit schema.

    ``nan_as_null`` turns floating NaN into NULL, so that aggregates skip it as
    missing instead of propagating it.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return _nan_to_null(df) if nan_as_null else df


# Quotes are doubled, outer spaces belong to the text, and only a line feed ends a row.
_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False}
# A file with line breaks inside text is read by one task, so files are kept to this many rows.
CSV_ROWS_PER_FILE = 1_000_000


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV with a header row; an empty field is missing, and text may hold line breaks.

    With no schema the types are inferred, which costs an extra pass and is
    meant for audits; production jobs pass the schema.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, order_by: list[Column] | None = None) -> None:
    """Write a CSV with a header that :func:`csv_scan` reads back unchanged.

    ``order_by`` gives a globally sorted output.  The sort is a range-partitioned
    shuffle, so part files come out in order without gathering rows in one task.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite").options(**_CSV_OPTIONS, quoteAll=False, escapeQuotes=True,
                                         maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path))


def read_partitioned(spark: SparkSession, path: str, partition_cols: tuple[str, ...] = ("month",)) -> DataFrame:
    """Read a table written with ``partitionBy``, keeping its partition columns as strings.

    Partition discovery would otherwise turn values such as ``2024-01-01``
    into dates; the data columns keep the types stored in the files.
    """
    inferred = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, T.StringType(), True) if f.name in partition_cols else f for f in inferred]
    return spark.read.schema(T.StructType(fields)).parquet(path)
