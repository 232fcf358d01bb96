"""Every deterministic query returns the same rows as its DuckDB reference SQL."""

from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from rankfactor.queries import formats
from tests.support import assert_same_rows, run_sql

MODULES = [
    "formats",
    "graph",
    "scores",
    "ranking",
    "training",
    "evaluation",
    "models",
    "streams",
]


def queries_with_sql():
    for module_name in MODULES:
        sql_module = import_module(f"rankfactor.queries.{module_name}_sql")
        query_module = import_module(f"rankfactor.queries.{module_name}")
        for name, query in getmembers(query_module, isfunction):
            if query.__module__ == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_sql(result, data_dir, sql):
    assert_same_rows(result, run_sql(data_dir, sql))


def test_ordering_queries_return_sorted_rows(spark, sample_dir):
    ranks = formats.order_ranks(spark, sample_dir).collect()
    assert ranks == sorted(ranks, key=lambda row: (-row.score, row.id))
    vectors = formats.order_factors(spark, sample_dir).collect()
    assert vectors == sorted(vectors, key=lambda row: (row.id < 0, abs(row.id)))
