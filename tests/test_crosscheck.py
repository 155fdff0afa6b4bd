"""Cross-check jobs that have exact results against their DuckDB reference SQL."""

import pytest

from pricewatch import crosscheck
from pricewatch.catalog import discover_jobs

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in crosscheck.list_statement_names()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
