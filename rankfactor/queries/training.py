"""Queries for factor model training and hyperparameter tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.functions.scalars import utc_day
from rankfactor.functions.vectors import explode_dimensions
from rankfactor.jobs import promotion
from rankfactor.jobs.evaluation import evaluate_saved_model
from rankfactor.jobs.training import continue_training, extend_model, train_from_files
from rankfactor.model import DEFAULT_K
from rankfactor.operators import link_models, matrix, tuning
from rankfactor.operators import nmf as trainers
from rankfactor.operators.graph import valid_edges, weighted_edges
from rankfactor.plans.lineage import new_scratch_path
from rankfactor.queries.inputs import (
    held_out_entries,
    export_matrix_files,
    export_model_files,
    rating_entries,
    stored_model,
    text_entries,
    weighted_links,
)
from rankfactor.sources import text
from rankfactor.sources.models import save_model
from rankfactor.sources.tables import read_table


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ratings before training: size, density, duplicates, invalid id signs and skew."""
    return matrix.matrix_profile(read_table(spark, data_dir, "ratings"))


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a random factor vector for every user and item, with one row per dimension."""
    vectors = trainers.init_factors(rating_entries(spark, data_dir))
    return explode_dimensions(vectors, ["id"], factor="factors")


def nmf_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored vector's descent direction for the squared error on the ratings."""
    gradients = matrix.nmf_gradient(
        rating_entries(spark, data_dir), stored_model(spark, data_dir)
    )
    exploded = explode_dimensions(
        gradients, ["side", "id", "n_entries"], gradient="gradient"
    )
    return exploded.select("side", "id", "dim", "gradient", "n_entries")


def nmf_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularised training loss of the stored model."""
    return matrix.nmf_objective(
        rating_entries(spark, data_dir), stored_model(spark, data_dir)
    )


def nmf_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's factors after one training iteration on the ratings."""
    vectors = trainers.nmf_update(
        rating_entries(spark, data_dir), stored_model(spark, data_dir)
    )
    exploded = explode_dimensions(vectors, ["side", "id", "moved"], factor="factors")
    return exploded.select("side", "id", "dim", "factor", "moved")


def nmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorise the text matrix with the training job's defaults, without exporting files."""
    return trainers.nmf(text_entries(spark, data_dir).filter("split = 'train'"))


def nmf_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorise the training file into directories W and H; return initial and trained factors.

    Id 0 is trained but not saved to either directory, so its side is null.
    """
    prefix = new_scratch_path(spark, "model") + "/"
    report = train_from_files(
        spark, export_matrix_files(spark, data_dir, "train")["train"], prefix
    )
    saved = text.read_factors(spark, prefix, strict=True).select(
        "id", "side", "factors"
    )
    vectors = saved.unionByName(
        report.vectors.filter("id = 0"), allowMissingColumns=True
    )
    exploded = _with_initial_factors(vectors, ["id", "side"], DEFAULT_K)
    return exploded.select("id", "dim", "side", "initial", "factor")


def train_save_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training file, save the model, and evaluate the saved model on all splits."""
    split_paths = export_matrix_files(spark, data_dir, "train", "validation", "test")
    prefix = new_scratch_path(spark, "model") + "/"
    report = train_from_files(spark, split_paths["train"], prefix)
    return evaluate_saved_model(
        spark, prefix, split_paths, baseline=report.mean_weight
    ).select(
        "split",
        "n_matched",
        "n_unmatched",
        "rmse_stars",
        "baseline_stars",
        "max_residual",
        "min_residual",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rank-8 candidate, compare it with the saved model, and publish the better one."""
    split_paths = export_matrix_files(spark, data_dir, "train", "validation", "test")
    train_path = split_paths.pop("train")
    work_dir = new_scratch_path(spark, "promotion")
    outputs = f"{work_dir}/candidate", f"{work_dir}/published"
    current = export_model_files(spark, data_dir)
    return promotion.retrain_and_promote(
        spark, current, train_path, split_paths, *outputs, k=8
    )


def nmf_resume_from_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the saved text model for ten more iterations across two runs, and read it back."""
    train_path = export_matrix_files(spark, data_dir, "train")["train"]
    work_dir = new_scratch_path(spark, "training")
    paths = (
        export_model_files(spark, data_dir),
        train_path,
        f"{work_dir}/model",
        f"{work_dir}/state",
    )
    continue_training(spark, *paths, k=DEFAULT_K, max_iter=10, halt_after=5)
    continue_training(spark, *paths, k=DEFAULT_K, max_iter=10)
    saved = text.read_factors(spark, f"{work_dir}/model", strict=True)
    return explode_dimensions(saved, ["side", "id"], factor="factors")


def nmf_shared_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorise the weighted links with one shared source and destination vector per vertex."""
    k = 50
    return _with_initial_factors(
        trainers.nmf(weighted_links(spark, data_dir), k, max_iter=10), ["id"], k
    )


def nmf_two_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorise the weighted links with separate source and destination vectors per vertex."""
    vectors = trainers.nmf_dual_role(weighted_links(spark, data_dir), max_iter=10)
    return explode_dimensions(
        vectors, ["id"], initial_w="initial_w", initial_h="initial_h", w="w", h="h"
    )


def fold_in_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vectors for users and items missing from the stored model, and save the new model."""
    entries = rating_entries(spark, data_dir)
    model = stored_model(spark, data_dir)
    return extend_model(entries, model, new_scratch_path(spark, "model"))


def nmf_skewed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a ratings model using least squares, which is robust to popularity skew."""
    vectors = trainers.fit_least_squares(rating_entries(spark, data_dir))
    return save_model(
        vectors, new_scratch_path(spark, "model"), DEFAULT_K, reg=matrix.REG
    )


def nmf_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the stored model with early stopping; save the best and return the learning curve."""
    validation = held_out_entries(spark, data_dir).filter("split = 'validation'")
    entries = rating_entries(spark, data_dir)
    model = stored_model(spark, data_dir)
    return _save_best_model(spark, tuning.early_stopping(entries, validation, model))


def nmf_learn_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five iterations at each learning rate from 1e-6 to 1e-2 to find which rates diverge."""
    entries = rating_entries(spark, data_dir)
    model = stored_model(spark, data_dir)
    curves = tuning.learn_rate_sweep(
        entries, model, [1e-6, 1e-5, 1e-4, 1e-3, 1e-2], iterations=5
    )
    exponent = "int(round(log10(learn_rate))) AS rate_exponent"
    return curves.selectExpr(exponent, "iteration", "train_rmse")


def nmf_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search rank and regularisation by validation error, and save the best model."""
    held_out = held_out_entries(spark, data_dir)
    result = tuning.grid_search(
        rating_entries(spark, data_dir),
        held_out.filter("split = 'validation'"),
        held_out.filter("split = 'test'"),
        ks=[5, 20, 50],
        regs=[0.1, 1.0],
    )
    return _save_best_model(spark, result)


def nmf_start_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of latent dimensions across random initialisations, for three ranks."""
    return tuning.initialization_stability(
        rating_entries(spark, data_dir), ks=[4, 8, 20]
    )


def link_weight_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the weights of the last day's links with a model trained on all earlier links."""
    links = weighted_edges(read_table(spark, data_dir, "links"))
    links = links.select("src", "dst", "weight", utc_day("loaded_at").alias("day"))
    is_last_day = F.col("day") == links.agg(F.max("day")).first()[0]
    return link_models.predict_link_weights(
        links.filter(~is_last_day), links.filter(is_last_day)
    )


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the ten most likely missing links for each vertex."""
    return link_models.suggest_links(_read_valid_links(spark, data_dir), n=10)


def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overlapping communities and return each vertex's membership strengths."""
    return link_models.communities(_read_valid_links(spark, data_dir))


def _read_valid_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_edges(read_table(spark, data_dir, "links")).select(
        "src", "dst", "weight"
    )


def _with_initial_factors(
    vectors: DataFrame, keep_columns: list[str], k: int
) -> DataFrame:
    with_initial = vectors.withColumn(
        "initial", trainers.initial_vector(k, trainers.SEED)
    )
    return explode_dimensions(
        with_initial, keep_columns, initial="initial", factor="factors"
    )


def _save_best_model(spark: SparkSession, result: tuning.TuningResult) -> DataFrame:
    if best := result.best:
        save_model(
            best.sides(), new_scratch_path(spark, "model"), best.k, **result.settings
        )
    return result.report
