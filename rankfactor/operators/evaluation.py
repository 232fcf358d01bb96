"""Model evaluation on held-out ``split, src, dst, weight`` entries.

An entry is matched if both its row and its column have a factor vector. Its residual is the
prediction minus its weight.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfactor.functions.scalars import MAX_STARS, double_sql, to_star_rating
from rankfactor.model import Model
from rankfactor.operators.matrix import predict
from rankfactor.plans.lineage import checkpoint_with_metrics, materialize
from rankfactor.plans.parallel import run_concurrently
from rankfactor.sources.tables import small_table

# Fixed denominator used by legacy error reports, regardless of dataset size.
LEGACY_COUNT = 2000010

_RESIDUAL_SQL = "prediction - weight AS residual"
_RMSE_SQL = "sqrt(avg(residual * residual))"


def compute_residuals(held_out: DataFrame, model: Model) -> DataFrame:
    """Return the matched entries with their ``prediction`` and ``residual``."""
    return predict(held_out, model).selectExpr(
        *held_out.columns, "prediction", _RESIDUAL_SQL
    )


def score_entries(held_out: DataFrame, model: Model) -> DataFrame:
    """Return all entries with ``has_src``, ``has_dst`` and ``residual`` (null if unmatched)."""
    return predict(held_out, model, "left").selectExpr(
        *held_out.columns,
        "src_factors IS NOT NULL AS has_src",
        "dst_factors IS NOT NULL AS has_dst",
        _RESIDUAL_SQL,
    )


def summarize_residuals(held_out: DataFrame, model: Model) -> DataFrame:
    """Return one row with the count, sum, max and min of the signed residuals across all splits."""
    return compute_residuals(held_out, model).selectExpr(
        "count(*) AS n",
        "sum(residual) AS total",
        "max(residual) AS max_residual",
        "min(residual) AS min_residual",
    )


def compute_prediction_error(held_out: DataFrame, model: Model) -> DataFrame:
    """Return matched counts, unmatched counts by cause, and error metrics for each split.

    ``signed_root_error`` is a legacy metric, not a true error measure: the square root of the mean
    signed residual, or null if that mean is negative.
    """
    return (
        score_entries(held_out, model)
        .groupBy("split")
        .agg(
            F.expr("count_if(has_src AND has_dst) AS n_matched"),
            F.expr("count_if(NOT has_src AND has_dst) AS n_no_src"),
            F.expr("count_if(has_src AND NOT has_dst) AS n_no_dst"),
            F.expr("count_if(NOT has_src AND NOT has_dst) AS n_no_both"),
            F.expr("sum(residual) AS residual_sum"),
            F.expr("max(residual) AS max_residual"),
            F.expr("min(residual) AS min_residual"),
            F.expr(f"{_RMSE_SQL} AS rmse"),
            F.expr(
                f"{_root_mean_residual_sql('count(residual)')} AS signed_root_error"
            ),
        )
    )


def evaluate_model(
    model: Model,
    sets: Mapping[str, DataFrame],
    baseline: float | None = None,
    legacy_count: int = LEGACY_COUNT,
) -> DataFrame:
    """Return exactly one row per named dataset, with its error on the star rating scale.

    ``signed_root_error`` divides by the fixed ``legacy_count`` to stay comparable with legacy
    reports. If ``baseline`` is given, ``baseline_stars`` is the RMSE of that constant prediction.
    """
    metric_exprs = {
        "n_matched": "count(residual)",
        "n_unmatched": "count_if(residual IS NULL)",
        "rmse_stars": f"{MAX_STARS} * {_RMSE_SQL}",
        "signed_root_error": f"{MAX_STARS} * {_root_mean_residual_sql(str(legacy_count))}",
        "max_residual": "max(residual)",
        "min_residual": "min(residual)",
    }
    if baseline is not None:
        squared_error_sql = f"pow({double_sql(baseline)} - weight, 2)"
        metric_exprs["baseline_stars"] = (
            f"{MAX_STARS} * sqrt(avg(nvl2(residual, {squared_error_sql}, NULL)))"
        )
    return _aggregate_by_split(
        score_entries(_union_splits(sets), model), sets, metric_exprs
    )


def compare_models(
    current: Model, candidate: Model, sets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return exactly one row per named dataset, with each model's coverage and RMSE in stars.

    RMSE is computed only over entries that both models score, so the values are comparable.
    """
    scored = score_entries(_union_splits(sets), current)
    scored = scored.selectExpr("split", "src", "dst", "weight", "residual AS old")
    scored = score_entries(scored, candidate).withColumnRenamed("residual", "new")
    metric_exprs = {
        "n_both": "count(old + new)",
        "n_current_only": "count(old) - count(old + new)",
        "n_candidate_only": "count(new) - count(old + new)",
        "current_stars": f"{MAX_STARS} * sqrt(avg(nvl2(new, old * old, NULL)))",
        "candidate_stars": f"{MAX_STARS} * sqrt(avg(nvl2(old, new * new, NULL)))",
    }
    k_exprs = (
        f"nullif({current.k}, 0) AS current_k",
        f"nullif({candidate.k}, 0) AS candidate_k",
    )
    return _aggregate_by_split(scored, sets, metric_exprs).selectExpr(
        "split", *k_exprs, *metric_exprs
    )


def error_by_activity(
    held_out: DataFrame, training: DataFrame, model: Model
) -> DataFrame:
    """Compute error metrics by split, row activity band and column activity band.

    An id's band is its training entry count rounded down to a power of ten, or 0 if it has none.
    """
    band_sql = "bigint(rpad('1', length(string(count(*))), '0')) AS band"
    return (
        predict(held_out, _with_training_aggregate(model, training, band_sql))
        .selectExpr("*", _RESIDUAL_SQL)
        .fillna(0, ["src_band", "dst_band"])
        .groupBy("split", "src_band", "dst_band")
        .agg(
            F.expr("count(*) AS n_matched"),
            F.expr("avg(residual) AS mean_residual"),
            F.expr(f"{_RMSE_SQL} AS rmse"),
        )
    )


def error_by_column(held_out: DataFrame, model: Model) -> DataFrame:
    """Compute each matrix column's error and share of total squared error across all splits."""
    column_errors, metrics = checkpoint_with_metrics(
        compute_residuals(held_out, model)
        .groupBy("dst")
        .agg(
            F.expr("count(*) AS n_matched"),
            F.expr("avg(residual) AS mean_residual"),
            F.expr(f"{_RMSE_SQL} AS rmse"),
            F.expr("sum(residual * residual) AS squared_error"),
        ),
        F.expr("coalesce(sum(squared_error), 0) AS total"),
    )
    error_share = F.try_divide("squared_error", F.lit(metrics["total"]))
    return column_errors.withColumn("error_share", error_share).drop("squared_error")


def star_confusion(held_out: DataFrame, model: Model) -> DataFrame:
    """Build a star rating confusion matrix per split, with shares normalized by actual rating."""
    counts = (
        predict(held_out, model)
        .groupBy(
            "split",
            to_star_rating("weight").alias("actual_stars"),
            to_star_rating("prediction").alias("predicted_stars"),
        )
        .agg(F.count("*").alias("n_entries"))
    )
    actual_rating_total = F.sum("n_entries").over(
        Window.partitionBy("split", "actual_stars")
    )
    return counts.withColumn("share", F.col("n_entries") / actual_rating_total)


def baseline_comparison(
    held_out: DataFrame, training: DataFrame, model: Model
) -> DataFrame:
    """Compare the model's error with three training-mean baselines on the same entries per split."""
    global_mean = training.selectExpr("coalesce(avg(weight), 0)").scalar()
    predictors = {
        "model": "prediction",
        "global_mean": "global_mean",
        "src_mean": "coalesce(src_mean, global_mean)",
        "dst_mean": "coalesce(dst_mean, global_mean)",
    }
    residuals_sql = ", ".join(
        f"'{name}', {prediction} - weight" for name, prediction in predictors.items()
    )
    return (
        predict(
            held_out, _with_training_aggregate(model, training, "avg(weight) AS mean")
        )
        .withColumn("global_mean", global_mean)
        .selectExpr(
            "split",
            f"stack({len(predictors)}, {residuals_sql}) AS (predictor, residual)",
        )
        .groupBy("split", "predictor")
        .agg(
            F.expr("count(*) AS n_matched"),
            F.expr(f"{_RMSE_SQL} AS rmse"),
            F.expr("avg(abs(residual)) AS mae"),
        )
    )


def approx_residual_quantiles(
    held_out: DataFrame,
    model: Model,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the residual quantile for each split and ``level_percent``.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        "residual", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        compute_residuals(held_out, model)
        .groupBy("split")
        .agg(F.count("*").alias("n_matched"), quantiles.alias("residual"))
        .withColumn("level_percent", F.lit(list(percentiles)))
        .select(
            "split", "n_matched", F.inline(F.arrays_zip("level_percent", "residual"))
        )
        .select("split", "level_percent", "n_matched", "residual")
    )


def _union_splits(sets: Mapping[str, DataFrame]) -> DataFrame:
    split_dfs = (
        entries.select(F.lit(name).alias("split"), "src", "dst", "weight")
        for name, entries in sets.items()
    )
    return reduce(DataFrame.union, split_dfs)


def _aggregate_by_split(
    scored: DataFrame, sets: Iterable[str], metric_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate metrics by ``split``. Empty splits still get a row, with counts of 0."""
    aggregated = scored.groupBy("split").agg(
        *(F.expr(sql).alias(name) for name, sql in metric_exprs.items())
    )
    split_names = small_table(
        scored.sparkSession, [(name,) for name in sets], "split STRING"
    )
    count_cols = [name for name in metric_exprs if name.startswith("n_")]
    return split_names.join(aggregated, "split", "left").fillna(0, count_cols)


def _with_training_aggregate(
    model: Model, training: DataFrame, aggregate_sql: str
) -> Model:
    """Add a per-id training aggregate to the model's vectors, so a single join fetches both."""

    def join_aggregate(vectors: DataFrame, endpoint: str) -> DataFrame:
        aggregated = training.groupBy(F.col(endpoint).alias("id")).agg(
            F.expr(aggregate_sql)
        )
        return materialize(vectors.join(aggregated, "id", "left"))

    rows, columns = run_concurrently(
        training.sparkSession,
        lambda: join_aggregate(model.rows, "src"),
        lambda: join_aggregate(model.columns, "dst"),
    )
    return Model(rows, columns, model.k)


def _root_mean_residual_sql(count_sql: str) -> str:
    return f"IF(sum(residual) < 0, NULL, sqrt(try_divide(sum(residual), {count_sql})))"
