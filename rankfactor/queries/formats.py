"""Queries that read and write the text formats."""

from pyspark.sql import DataFrame, SparkSession

from rankfactor.functions import lines
from rankfactor.jobs.evaluation import export_product
from rankfactor.model import COLUMNS, DEFAULT_K, ROWS, Model
from rankfactor.operators.matrix import predict
from rankfactor.operators.scores import finite_scores
from rankfactor.plans.lineage import new_scratch_path
from rankfactor.plans.parallel import run_concurrently
from rankfactor.queries.inputs import held_out_entries, stored_model
from rankfactor.sources import text
from rankfactor.sources.tables import read_table


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the edge list into a typed edge, flagging malformed lines."""
    return lines.parse_edges(read_table(spark, data_dir, "link_lines")).drop("line")


def read_weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the matrix files into a typed entry, flagging malformed lines."""
    return lines.parse_weighted_edges(read_table(spark, data_dir, "matrix_lines")).drop(
        "line"
    )


def read_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the saved model into an exact id and vector, flagging malformed lines."""
    return lines.parse_factors(read_table(spark, data_dir, "factor_lines")).drop("line")


def order_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored scores in ranking file order: score descending, then id ascending."""
    return text.order_ranks(finite_scores(read_table(spark, data_dir, "vertex_scores")))


def write_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored scores as a text ranking, and read it back with its line numbers."""
    path = new_scratch_path(spark, "ranks")
    text.write_ranks(finite_scores(read_table(spark, data_dir, "vertex_scores")), path)
    saved_df = text.read_ranks(spark, path, strict=True)
    return text.with_line_numbers(saved_df).select("line_no", "id", "score")


def split_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the stored vectors to W or H by id sign, as in a saved model. Id 0 is dropped."""
    return Model.split_by_sign(stored_model(spark, data_dir).sides(), DEFAULT_K).sides()


def order_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored vectors in model file order: rows 1, 2, ..., then columns -1, -2, ..."""
    model = stored_model(spark, data_dir).signed()
    row_factors = text.order_factors(model.rows, ROWS)
    column_factors = text.order_factors(model.columns, COLUMNS)
    return Model(row_factors, column_factors, model.k).sides()


def write_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored model as text in directories W and H, and read it back with line numbers."""
    prefix = new_scratch_path(spark, "model") + "/"
    text.write_factors(stored_model(spark, data_dir), prefix)
    saved_df = text.read_factors(spark, prefix, strict=True)
    row_factors, column_factors = run_concurrently(
        spark,
        lambda: text.with_line_numbers(saved_df.filter(f"side = '{ROWS}'")),
        lambda: text.with_line_numbers(saved_df.filter(f"side = '{COLUMNS}'")),
    )
    return row_factors.union(column_factors).select("side", "line_no", "id", "factors")


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model's predictions for the held-out entries as an edge list, and read it back."""
    predictions = predict(
        held_out_entries(spark, data_dir), stored_model(spark, data_dir)
    )
    path = text.write_predictions(
        predictions, new_scratch_path(spark, "predictions") + "/"
    )
    return _read_saved_predictions(spark, path)


def dense_product_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dense matrix reconstructed from the model as an edge list, and read it back."""
    prefix = new_scratch_path(spark, "predictions") + "/"
    path = export_product(stored_model(spark, data_dir), prefix, compress=True)
    return _read_saved_predictions(spark, path)


def _read_saved_predictions(spark: SparkSession, path: str) -> DataFrame:
    saved_df = text.read_weighted_edges(spark, path, strict=True)
    return saved_df.selectExpr("src", "dst", "weight AS prediction")
