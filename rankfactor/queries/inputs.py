"""Cleaned views of the input tables, shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from rankfactor.functions.lines import parse_factors, parse_weighted_edges
from rankfactor.model import COLUMNS, DEFAULT_K, ROWS, Model
from rankfactor.operators.graph import valid_edges, weighted_edges
from rankfactor.sources.archives import export_lines_by_column
from rankfactor.sources.tables import read_table
from rankfactor.sources.text import build_model_from_latest_vectors


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``src, dst`` for links with non-null endpoints."""
    return valid_edges(read_table(spark, data_dir, "links")).select("src", "dst")


def weighted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``src, dst, weight`` for links with non-null endpoints and a finite weight."""
    return weighted_edges(read_table(spark, data_dir, "links")).select(
        "src", "dst", "weight"
    )


def rating_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``src, dst, weight`` for ratings with non-null IDs and a finite weight."""
    return weighted_edges(read_table(spark, data_dir, "ratings")).select(
        "src", "dst", "weight"
    )


def held_out_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``split, src, dst, weight`` for held-out rows with non-null IDs and finite weights."""
    entries = weighted_edges(read_table(spark, data_dir, "held_out"))
    return entries.select("split", "src", "dst", "weight")


def stored_model(spark: SparkSession, data_dir: str) -> Model:
    """Load a model from the valid vectors in ``row_factors`` and ``col_factors``."""
    return Model.checked(
        read_table(spark, data_dir, "row_factors"),
        read_table(spark, data_dir, "col_factors"),
    )


def text_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``matrix_lines`` into ``split, src, dst, weight``, dropping malformed lines."""
    parsed = parse_weighted_edges(read_table(spark, data_dir, "matrix_lines"))
    return parsed.filter("well_formed").select("split", "src", "dst", "weight")


def text_model(spark: SparkSession, data_dir: str) -> Model:
    """Load a model from each ID's last valid vector of length ``DEFAULT_K`` in ``factor_lines``."""
    parsed = parse_factors(read_table(spark, data_dir, "factor_lines")).filter(
        "well_formed"
    )
    return build_model_from_latest_vectors(
        parsed.withColumnRenamed("folder", "side"), DEFAULT_K, ["line_id"]
    )


def export_matrix_files(
    spark: SparkSession, data_dir: str, *splits: str
) -> dict[str, str]:
    """Export splits of ``matrix_lines`` as text files and return each split's directory."""
    prefix = export_lines_by_column(
        read_table(spark, data_dir, "matrix_lines"), "split", list(splits)
    )
    return {split: prefix + split for split in splits}


def export_model_files(spark: SparkSession, data_dir: str) -> str:
    """Export ``factor_lines`` to the W and H directories and return their common path prefix."""
    lines = read_table(spark, data_dir, "factor_lines")
    return export_lines_by_column(lines, "folder", [ROWS, COLUMNS], ordered=True)
