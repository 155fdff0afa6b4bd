"""Cross-check the contamination and nearest-neighbor jobs against brute-force DuckDB queries."""

import duckdb
import pytest

from pricewatch import crosscheck
from pricewatch.llm.jobs import benchmark_contamination, nearest_embeddings
from tests.support import assert_same_rows


@pytest.mark.parametrize("job", [benchmark_contamination, nearest_embeddings])
def test_search_job_matches_duckdb_reference(spark, sample_dir, job):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    reference = connection.sql(crosscheck.load_statement(job.__name__))
    actual_df = job(spark, sample_dir)
    expected = reference.fetchall()
    assert expected
    assert actual_df.columns == reference.columns
    assert_same_rows(actual_df, expected)
