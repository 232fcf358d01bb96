"""Check that each deterministic corpus query matches its DuckDB reference SQL."""

import duckdb
import pytest

from rankfactor.llm import queries, queries_sql
from tests.llm.corpus import SCHEMAS
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", ["embedding_dedup", "benchmark_contamination", "jaccard_join", "url_filter"]
)
def test_query_matches_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir).toArrow(), expected)
