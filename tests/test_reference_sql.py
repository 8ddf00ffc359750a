"""Every job with a SQL statement of its result matches DuckDB on the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys), where most edge cases live.
"""

from __future__ import annotations

import duckdb
import pytest

from kpiscope.plans import feed_jobs, monthly_jobs, outcome_jobs, portfolio_jobs, stream_jobs
from kpiscope.reference_sql import reference_queries
from tests.frames import table_difference

RAW_TABLES = ["startups", "monthly_metrics", "health_labels", "us_outcomes", "global_companies"]
JOB_MODULES = [portfolio_jobs, outcome_jobs, stream_jobs, feed_jobs, monthly_jobs]
STATEMENTS = reference_queries()


def job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, tables_root):
    path = tables_root / request.param
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield str(path), con
    con.close()


def test_every_statement_names_a_job():
    for name in STATEMENTS:
        assert callable(job(name))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, folder, name):
    path, con = folder
    got = job(name)(spark, path).toPandas()
    want = con.execute(STATEMENTS[name]).df()
    assert table_difference(got, want) is None, table_difference(got, want)
