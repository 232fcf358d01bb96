"""Predictions, recommendations and similarity search from a model.

The exact methods score every pair, tile by tile, which scales linearly as long as one side is a
fixed-size catalogue. When both sides grow, use the approximate methods.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.vectors import divide_by_scalar, squared_norm
from rankfactor.model import Model
from rankfactor.operators.matrix import matched_entries
from rankfactor.operators.nearest import approx_top_products
from rankfactor.operators.tiles import all_products, top_products
from rankfactor.plans.lineage import materialize


def predict_all(model: Model) -> DataFrame:
    """Return ``src, dst, prediction`` for the Cartesian product of matrix rows and columns."""
    return all_products(model.rows, model.columns, model.k).toDF(
        "src", "dst", "prediction"
    )


def recommend_columns(model: Model, rated: DataFrame, n: int = 10) -> DataFrame:
    """Return ``src, place, dst, prediction``: each row's top ``n`` columns not in ``rated``."""
    excluded_pairs = rated.selectExpr("src AS query", "dst AS candidate")
    top_n = top_products(model.rows, model.columns, model.k, n, excluded_pairs)
    return top_n.toDF("src", "place", "dst", "prediction")


def recommend_rows(model: Model, rated: DataFrame, n: int = 100) -> DataFrame:
    """Return ``dst, place, src, prediction``: each column's top ``n`` rows not in ``rated``."""
    excluded_pairs = rated.selectExpr("dst AS query", "src AS candidate")
    top_n = top_products(model.columns, model.rows, model.k, n, excluded_pairs)
    return top_n.toDF("dst", "place", "src", "prediction")


def approx_recommend_columns(
    model: Model, n: int = 10, recall: float = 0.97
) -> DataFrame:
    """Return ``src, place, dst, prediction``: each row's approximate top ``n`` columns.

    Already rated pairs are not excluded.
    """
    top_n = approx_top_products(model.rows, model.columns, model.k, n, recall)
    return top_n.toDF("src", "place", "dst", "prediction")


def similar_vectors(vectors: DataFrame, k: int, n: int = 10) -> DataFrame:
    """Find each vector's ``n`` nearest neighbors by cosine similarity.

    Returns ``id, place, neighbor, similarity``, excluding self-matches and zero vectors.
    """
    unit_vectors = _normalize_vectors(vectors, k)
    top_n = top_products(unit_vectors, unit_vectors, k, n, skip_self=True)
    return top_n.toDF("id", "place", "neighbor", "similarity")


def approx_similar_vectors(
    vectors: DataFrame, k: int, n: int = 10, recall: float = 0.9
) -> DataFrame:
    """Approximate :func:`similar_vectors`, finding about ``recall`` of the true neighbors."""
    unit_vectors = _normalize_vectors(vectors, k)
    top_n = approx_top_products(
        unit_vectors, unit_vectors, k, n, recall, skip_self=True
    )
    return top_n.toDF("id", "place", "neighbor", "similarity")


def ranking_quality(
    model: Model, rated: DataFrame, liked: DataFrame, n: int = 10
) -> DataFrame:
    """Evaluate each row's top ``n`` recommendations against the ground truth in ``liked``.

    Returns ``src, n_liked, n_hits, recall, ndcg``. A liked pair counts only if it could be
    recommended: both ids have a vector and the pair is not in ``rated``. Rows with no such pair are
    omitted.
    """
    join_keys = ["src", "dst"]
    rated = rated.select(join_keys)
    relevant_pairs = matched_entries(liked.select(join_keys), model).distinct()
    relevant_pairs = materialize(
        relevant_pairs.join(rated.distinct(), join_keys, "left_anti")
    )
    eval_rows = model.rows.join(
        relevant_pairs.selectExpr("src AS id").distinct(), "id", "left_semi"
    )
    recommendations = recommend_columns(
        Model(eval_rows, model.columns, model.k), rated, n
    )
    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    )
    return (
        relevant_pairs.join(recommendations, join_keys, "left")
        .groupBy("src")
        .agg(
            F.expr("count(*) AS n_liked"),
            F.expr("count(place) AS n_hits"),
            F.expr("coalesce(sum(1 / log2(place + 1)), 0) AS gain"),
        )
        .withColumn("recall", F.expr("n_hits / n_liked"))
        .withColumn(
            "ndcg", F.col("gain") / ideal_dcg[F.expr(f"int(least(n_liked, {n})) - 1")]
        )
        .drop("gain")
    )


def _normalize_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop zero vectors and scale the rest to unit L2 norm."""
    max_abs = F.expr("greatest(array_max(factors), -array_min(factors))")
    normalized = vectors.filter(max_abs > 0)
    # Divide by the largest absolute value first to avoid overflow or underflow when squaring.
    for divisor in (max_abs, F.sqrt(squared_norm("factors", k))):
        normalized = normalized.select(
            "id", divide_by_scalar("factors", divisor).alias("factors")
        )
    return normalized
