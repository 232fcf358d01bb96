"""Single-pass operations on a sparse matrix of ``src, dst, weight`` entries and its factor model.

A missing cell is treated as unobserved rather than zero. Duplicate entries are each counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.scalars import double_sql
from rankfactor.functions.vectors import dot, squared_norm, sum_vectors
from rankfactor.model import COLUMNS, ROWS, Model
from rankfactor.operators.graph import (
    IS_WEIGHTED_EDGE,
    rename_for_endpoint,
    explode_edge_endpoints,
)
from rankfactor.plans.skew import lookup_join

REG = 0.1


def predict(entries: DataFrame, model: Model, how: str = "inner") -> DataFrame:
    """Add ``src_factors``, ``dst_factors`` and their dot product, ``prediction``, to each entry.

    Entries missing either vector are dropped, or get a null prediction with ``how="left"``.
    """
    lookups = {
        "dst": rename_for_endpoint(model.columns, "dst"),
        "src": rename_for_endpoint(model.rows, "src"),
    }
    with_vectors = lookup_join(entries, lookups, how)
    return with_vectors.withColumn(
        "prediction", dot("src_factors", "dst_factors", model.k)
    )


def matched_entries(entries: DataFrame, model: Model) -> DataFrame:
    """Return the entries whose row and column both have a vector in the model."""
    lookups = {
        "dst": model.columns.selectExpr("id AS dst"),
        "src": model.rows.selectExpr("id AS src"),
    }
    return lookup_join(entries, lookups, "left_semi")


def nmf_gradient(entries: DataFrame, model: Model) -> DataFrame:
    """Return ``side, id, gradient, n_entries`` for each vector.

    The gradient is the sum, over the vector's entries, of the error times the opposite vector.
    """
    stack_args = f"'{ROWS}', src, dst_factors, '{COLUMNS}', dst, src_factors"
    return (
        predict(entries, model)
        .withColumn("error", F.expr("weight - prediction"))
        .selectExpr("error", f"stack(2, {stack_args}) AS (side, id, opposite)")
        .groupBy("side", "id")
        .agg(
            sum_vectors("opposite", model.k, times="error").alias("gradient"),
            F.count("*").alias("n_entries"),
        )
    )


def nmf_objective(entries: DataFrame, model: Model, reg: float = REG) -> DataFrame:
    """Return one row with the squared error, the L2 penalty and the objective (half their sum).

    The penalty covers only the vectors used by a matched entry.
    """
    loss_terms = predict(entries, model).select(
        "src",
        "dst",
        F.expr("pow(weight - prediction, 2) AS squared_error"),
        squared_norm("src_factors", model.k).alias("src_size"),
        squared_norm("dst_factors", model.k).alias("dst_size"),
    )
    endpoints = explode_edge_endpoints(
        loss_terms, "squared_error", "src_size", "dst_size"
    )
    vector_stats = endpoints.groupBy("outgoing", "id").agg(
        F.expr("count_if(outgoing) AS n"),
        F.expr("sum(IF(outgoing, squared_error, 0)) AS squared_error"),
        F.expr("max(IF(outgoing, src_size, dst_size)) AS size"),
    )
    return vector_stats.selectExpr(
        "coalesce(sum(n), 0) AS n_matched",
        "coalesce(sum(squared_error), 0) AS squared_error",
        f"{double_sql(reg)} * coalesce(sum(size), 0) AS penalty",
    ).withColumn("objective", F.expr("squared_error / 2 + penalty / 2"))


def matrix_profile(ratings: DataFrame) -> DataFrame:
    """Return one row of size, density and data quality metrics for a rating table, in one scan."""
    # Invalid rows are grouped into a single (null, null) cell, and then under a single null id.
    cell_stats = ratings.groupBy(
        *(
            F.expr(f"IF({IS_WEIGHTED_EDGE}, {key}, NULL) AS {key}")
            for key in ("src", "dst")
        )
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(weight < 0 OR weight > 1) AS out_of_range"),
        F.expr("sum(weight) AS weight"),
    )
    id_stats = (
        explode_edge_endpoints(cell_stats, "n", "out_of_range", "weight")
        .groupBy("id")
        .agg(
            F.expr("sum(IF(outgoing, n, 0)) AS as_src"),
            F.expr("sum(IF(outgoing, 0, n)) AS as_dst"),
            F.expr("count_if(outgoing) AS cells"),
            F.expr(
                "sum(IF(outgoing AND (id <= 0 OR neighbor >= 0), n, 0)) AS wrong_sign"
            ),
            F.expr("sum(IF(outgoing, out_of_range, 0)) AS out_of_range"),
            F.expr("sum(IF(outgoing, weight, 0)) AS weight"),
        )
    )
    valid_filter = "FILTER (WHERE id IS NOT NULL)"
    metrics = {
        "n_entries": f"sum(as_src) {valid_filter}",
        "n_skipped": "sum(as_src) FILTER (WHERE id IS NULL)",
        "n_cells": f"sum(cells) {valid_filter}",
        "n_src": f"count_if(as_src > 0) {valid_filter}",
        "n_dst": f"count_if(as_dst > 0) {valid_filter}",
        "n_wrong_sign": "sum(wrong_sign)",
        "n_both_roles": f"count_if(as_src > 0 AND as_dst > 0) {valid_filter}",
        "n_out_of_range": f"sum(out_of_range) {valid_filter}",
        "max_src_entries": f"max(as_src) {valid_filter}",
        "max_dst_entries": f"max(as_dst) {valid_filter}",
        "total_weight": f"sum(weight) {valid_filter}",
    }
    totals = id_stats.selectExpr(
        *(f"coalesce({sql}, 0) AS {name}" for name, sql in metrics.items())
    )
    return totals.selectExpr(
        "n_entries",
        "n_skipped",
        "n_cells",
        "n_src",
        "n_dst",
        "try_divide(n_cells, double(n_src) * n_dst) AS density",
        "n_wrong_sign",
        "n_both_roles",
        "n_out_of_range",
        "max_src_entries",
        "max_dst_entries",
        "try_divide(total_weight, n_entries) AS mean_weight",
    )
