"""Evaluation queries for the stored models."""

from pyspark.sql import DataFrame, SparkSession

from rankfactor.jobs.evaluation import evaluate_saved_model
from rankfactor.model import DEFAULT_K
from rankfactor.operators import evaluation, recommend
from rankfactor.plans.parallel import run_concurrently
from rankfactor.queries.inputs import (
    held_out_entries,
    export_matrix_files,
    export_model_files,
    rating_entries,
    stored_model,
)
from rankfactor.sources.tables import read_table

_HELD_OUT_SPLITS = ("validation", "test")


def model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the text-format model on the validation and test files, with RMSE in stars."""
    model_prefix, split_paths = run_concurrently(
        spark,
        lambda: export_model_files(spark, data_dir),
        lambda: export_matrix_files(spark, data_dir, *_HELD_OUT_SPLITS),
    )
    return evaluate_saved_model(spark, model_prefix, split_paths, k=DEFAULT_K)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the typed model on the validation and test ratings, with RMSE in stars."""
    held_out = held_out_entries(spark, data_dir)
    splits = {
        split: held_out.filter(held_out["split"] == split) for split in _HELD_OUT_SPLITS
    }
    return evaluation.evaluate_model(stored_model(spark, data_dir), splits)


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and residual for every held-out rating that the model can score."""
    return evaluation.compute_residuals(
        held_out_entries(spark, data_dir), stored_model(spark, data_dir)
    )


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, minimum and maximum of the signed residuals, to show prediction bias."""
    held_out = held_out_entries(spark, data_dir)
    model = stored_model(spark, data_dir)
    return evaluation.summarize_residuals(held_out, model)


def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics per held-out split, with counts of unscored entries by cause."""
    held_out = held_out_entries(spark, data_dir)
    model = stored_model(spark, data_dir)
    return evaluation.compute_prediction_error(held_out, model)


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the model's error by user and item activity level."""
    held_out = held_out_entries(spark, data_dir)
    model = stored_model(spark, data_dir)
    return evaluation.error_by_activity(
        held_out, rating_entries(spark, data_dir), model
    )


def error_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's prediction bias and its share of the total squared error."""
    held_out = held_out_entries(spark, data_dir)
    model = stored_model(spark, data_dir)
    return evaluation.error_by_column(held_out, model)


def star_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of predicted versus actual star ratings."""
    held_out = held_out_entries(spark, data_dir)
    model = stored_model(spark, data_dir)
    return evaluation.star_confusion(held_out, model)


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's held-out error with global, user and item mean baselines."""
    held_out = held_out_entries(spark, data_dir)
    model = stored_model(spark, data_dir)
    return evaluation.baseline_comparison(
        held_out, rating_entries(spark, data_dir), model
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the model's residuals for each held-out split."""
    held_out = held_out_entries(spark, data_dir)
    model = stored_model(spark, data_dir)
    return evaluation.approx_residual_quantiles(
        held_out, model, [1, 5, 25, 50, 75, 95, 99]
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recall@10 and NDCG@10 per user. Test items rated four stars or more are relevant."""
    relevant_items = held_out_entries(spark, data_dir).filter(
        "split = 'test' AND weight >= 0.8"
    )
    ratings = read_table(spark, data_dir, "ratings")
    return recommend.ranking_quality(
        stored_model(spark, data_dir), ratings, relevant_items, n=10
    )
