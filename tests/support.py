"""Helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankfactor.model import Model
from rankfactor.plans import sizing
from rankfactor.sources.tables import EDGE_SCHEMA, SCHEMAS, small_table

SMALL_TASK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    sizing.MIN_TASK_ROWS: "20",
    sizing.MAX_TASK_VALUES: "12000",
}


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring the originals on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def edge_table(spark, edges):
    """Create an edge DataFrame from ``(src, dst)`` or ``(src, dst, weight)`` tuples."""
    return small_table(spark, [(*edge, 1.0)[:3] for edge in edges], EDGE_SCHEMA)


def score_table(spark, scores):
    return small_table(spark, list(scores.items()), "id BIGINT, score DOUBLE")


def vector_table(spark, vectors):
    rows = [
        (key, [float(value) for value in vector]) for key, vector in vectors.items()
    ]
    return small_table(spark, rows, "id BIGINT, factors ARRAY<DOUBLE>")


def make_model(spark, row_factors, col_factors):
    k = len(next(iter(row_factors.values())))
    return Model(vector_table(spark, row_factors), vector_table(spark, col_factors), k)


def collect_by_id(df, column):
    return dict(df.select("id", column).collect())


def write_lines(path, lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir):
    """Read the lines of all part files in ``output_dir``, in filename order."""
    parts = sorted(Path(output_dir).glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            assert pc.list_flatten(left).equals(pc.list_flatten(right)), name
        elif pa.types.is_timestamp(left.type):
            assert left.cast(pa.int64()).equals(right.cast(pa.int64())), name
        elif pa.types.is_floating(left.type):
            assert left.type == right.type, name
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-12, err_msg=name)
        else:
            assert left.equals(right), name


def _sort_rows(table):
    exact_cols = [field.name for field in table.schema if field.type != pa.float64()]
    sort_keys = {
        name: table[name]
        for name in exact_cols
        if not pa.types.is_list(table[name].type)
    }
    sort_keys |= {
        name: pc.round(table[name], 7)
        for name in table.column_names
        if name not in exact_cols
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
