"""Read the built-in queries' Parquet input tables, and create small DataFrames from local rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

EDGE_SCHEMA = "src BIGINT, dst BIGINT, weight DOUBLE"
_SCORES_SCHEMA = "id BIGINT, score DOUBLE"
_FACTORS_SCHEMA = "id BIGINT, factors ARRAY<DOUBLE>"

SCHEMAS = {
    "link_lines": "line_id BIGINT, line STRING",
    "matrix_lines": "line_id BIGINT, split STRING, line STRING",
    "factor_lines": "line_id BIGINT, folder STRING, line STRING",
    "links": f"{EDGE_SCHEMA}, seen_at TIMESTAMP, loaded_at TIMESTAMP",
    "vertex_scores": _SCORES_SCHEMA,
    "score_updates": _SCORES_SCHEMA,
    "topic_anchors": "id BIGINT, topic STRING",
    "ratings": f"{EDGE_SCHEMA}, rated_at TIMESTAMP, loaded_at TIMESTAMP",
    "held_out": f"{EDGE_SCHEMA}, split STRING, rated_at TIMESTAMP, loaded_at TIMESTAMP",
    "row_factors": _FACTORS_SCHEMA,
    "col_factors": _FACTORS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
