"""Test the corpus reports against their DuckDB reference queries."""

import duckdb
import pytest

from ordersift.llm import queries, sql
from tests.compare import assert_same_rows

STATEMENTS = {
    queries.substring_dedup: sql.REMOVED_WORD_COUNTS,
    queries.benchmark_contamination: sql.BENCHMARK_HITS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_report_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(STATEMENTS[query])
        actual = query(spark, sample_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())
