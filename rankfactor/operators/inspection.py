"""Diagnostics for interpreting a model's latent dimensions and checking factor vector quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.vectors import (
    explode_dimensions,
    constant_vector,
    is_valid_vector,
    squared_norm,
    sum_of_values,
    sum_vectors,
)
from rankfactor.model import DEFAULT_K, Model, stack_sides
from rankfactor.plans.ordering import top_per_group


def factor_top_members(model: Model, n: int = 10) -> DataFrame:
    """Return the top ``n`` ids by positive loading per side and dimension, with their share."""
    keys = ["side", "dim"]
    loadings = explode_dimensions(
        model.sides(), ["side", "id"], factor="factors"
    ).filter("factor > 0")
    # Small enough to broadcast: at most two rows per dimension.
    totals = F.broadcast(loadings.groupBy(keys).agg(F.sum("factor").alias("total")))
    return (
        top_per_group(loadings, keys, [F.desc("factor"), "id"], n)
        .join(totals, keys)
        .selectExpr(*keys, "place", "id", "factor", "factor / total AS share")
    )


def dominant_factor(model: Model) -> DataFrame:
    """Find the dimension that contributes most to each vector's predictions.

    Returns ``side, id, segment, share``. Each value is weighted by its dimension's total on the
    opposite side, so the result is invariant to rescaling between sides. ``segment`` and ``share``
    are null if no weighted loading is positive.
    """

    def assign_segments(vectors: DataFrame, opposite_vectors: DataFrame) -> DataFrame:
        totals = constant_vector(
            opposite_vectors.agg(sum_vectors("factors", model.k)).first()[0]
        )
        clipped_loadings = F.zip_with(
            "factors", totals, lambda x, total: F.greatest(x * total, F.lit(0.0))
        )
        loadings = vectors.withColumn("loads", clipped_loadings)
        return loadings.selectExpr(
            "id", "loads", "nullif(array_max(loads), 0) AS largest"
        ).select(
            "id",
            F.expr("int(array_position(loads, largest)) - 1 AS segment"),
            F.try_divide("largest", sum_of_values("loads")).alias("share"),
        )

    return stack_sides(
        assign_segments(model.rows, model.columns),
        assign_segments(model.columns, model.rows),
    )


def factor_health(rows: DataFrame, columns: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return one row of quality metrics per stored side.

    Counts invalid vectors, and reports the norms and clipping-induced sparsity of the valid ones.
    """
    dead_dims_sql = " + ".join(
        f"int(count_if(factors[{dim}] != 0) = 0)" for dim in range(k)
    )

    def summarize_side(df: DataFrame) -> DataFrame:
        vectors = df.select(
            F.when(is_valid_vector("factors", k), F.col("factors")).alias("factors")
        )
        vector_stats = vectors.select(
            "factors",
            F.expr("array_size(filter(factors, x -> x = 0)) AS zeros"),
            F.sqrt(squared_norm("factors", k)).alias("length"),
        )
        return vector_stats.selectExpr(
            "count(factors) AS n_usable",
            "count_if(factors IS NULL) AS n_broken",
            f"count_if(zeros = {k}) AS n_all_zero",
            "count_if(array_min(factors) < 0) AS n_negative",
            f"{dead_dims_sql} AS n_dead_dims",
            f"avg(zeros) / {k} AS zero_share",
            "avg(length) AS mean_length",
            "max(length) AS max_length",
        )

    return stack_sides(summarize_side(rows), summarize_side(columns))
