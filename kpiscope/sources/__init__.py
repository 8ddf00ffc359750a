"""Typed readers and writers for the raw tables and job outputs."""

from kpiscope.sources.tables import (
    GLOBAL_COMPANIES_SCHEMA,
    HEALTH_ASSESSMENTS_SCHEMA,
    HEALTH_LABELS_SCHEMA,
    MONTHLY_METRICS_SCHEMA,
    SCHEMAS,
    STARTUPS_SCHEMA,
    US_OUTCOMES_SCHEMA,
    csv_scan,
    csv_sink,
    read_partitioned,
    read_table,
    table_path,
)

__all__ = [
    "GLOBAL_COMPANIES_SCHEMA",
    "HEALTH_ASSESSMENTS_SCHEMA",
    "HEALTH_LABELS_SCHEMA",
    "MONTHLY_METRICS_SCHEMA",
    "SCHEMAS",
    "STARTUPS_SCHEMA",
    "US_OUTCOMES_SCHEMA",
    "csv_scan",
    "csv_sink",
    "read_partitioned",
    "read_table",
    "table_path",
]
