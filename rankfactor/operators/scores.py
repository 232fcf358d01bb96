"""Summaries and comparisons of ``id, score`` DataFrames. Non-finite scores are ignored."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.scalars import is_finite_sql, is_finite
from rankfactor.operators.pagerank import RESET_PROB, TOLERANCE
from rankfactor.plans.lineage import materialize
from rankfactor.plans.ordering import (
    with_row_number,
    with_global_rank,
    top_overall,
    top_per_group,
)
from rankfactor.plans.parallel import run_concurrently
from rankfactor.plans.skew import lookup_join
from rankfactor.sources.tables import small_table


def finite_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a finite score."""
    return scores.filter(is_finite("score"))


def normalize_scores(scores: DataFrame) -> DataFrame:
    """Normalize the scores to sum to 1, returning null scores if the total is 0."""
    finite = finite_scores(scores)
    total = finite.agg(F.sum("score")).scalar()
    return finite.select("id", F.try_divide("score", total).alias("score"))


def top_scores(scores: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows by score, with their rank in ``place``.

    Scores are compared to 12 decimal places, with ties broken by lowest id.
    """
    return top_overall(scores, [F.round("score", 12).desc(), "id"], n)


def score_summary(scores: DataFrame) -> DataFrame:
    """Return one row with the counts, total, mean and maximum score, and the top 1% share."""
    cleaned_scores = scores.selectExpr(
        "id", f"IF({is_finite_sql('score')}, score, NULL) AS score"
    )
    n, n_rows, total, mean, max_score, p98 = cleaned_scores.selectExpr(
        "count(score)",
        "count(*)",
        "sum(score)",
        "avg(score)",
        "max(score)",
        "percentile_approx(score, 0.98, 1000)",
    ).first()
    top_share = None
    if total:
        # The top 1% is safely above the approximate p98, so only about 2% of the rows need sorting.
        candidates = cleaned_scores.filter(F.col("score") >= p98)
        ranked = with_row_number(candidates, [F.desc("score"), "id"], "place")
        top_percentile = ranked.filter(f"place <= {math.ceil(n / 100)}")
        top_share = top_percentile.agg(F.sum("score")).first()[0] / total
    return small_table(
        scores.sparkSession,
        [(n, n_rows - n, total, mean, max_score, top_share)],
        "n BIGINT, n_skipped BIGINT, total DOUBLE, mean DOUBLE, largest DOUBLE, top_share DOUBLE",
    )


def l1_distance(old: DataFrame, new: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Return one row with the L1 distance over shared ids and whether it is below ``tol``."""
    metrics = _join_old_and_new_scores(old, new, "full").selectExpr(
        "count(new - old) AS n_shared",
        "count_if(new IS NULL) AS n_old_only",
        "count_if(old IS NULL) AS n_new_only",
        "coalesce(sum(abs(new - old)), 0) AS l1",
    )
    return metrics.withColumn("converged", F.col("l1") < tol)


def rank_movers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old rank, new rank and rank gain of each shared id. Ties get the same rank."""
    joined = _join_old_and_new_scores(old, new, "inner")
    old_ranks, new_ranks = run_concurrently(
        old.sparkSession,
        lambda: with_global_rank(joined.select("id", "old"), "old", "old_place"),
        lambda: with_global_rank(joined.select("id", "new"), "new", "new_place"),
    )
    return old_ranks.join(new_ranks, "id").selectExpr(
        "id", "old_place", "new_place", "old_place - new_place AS gain"
    )


def rank_contributors(
    edges: DataFrame, scores: DataFrame, n: int = 3, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Return the top ``n`` contributing sources and total inflow per ``dst`` for one iteration."""
    edge_counts = edges.groupBy("src", "dst").agg(F.count("*").alias("n_edges"))
    sources = (
        edges.groupBy("src")
        .agg(F.count("*").alias("out_degree"))
        .join(finite_scores(scores).withColumnRenamed("id", "src"), "src")
    )
    contribution = (1 - reset_prob) * F.col("score") * F.expr("n_edges / out_degree")
    contributions = materialize(
        lookup_join(edge_counts, {"src": sources}).select(
            "dst", "src", contribution.alias("contribution")
        )
    )
    top_n = top_per_group(
        contributions, ["dst"], [F.round("contribution", 9).desc(), "src"], n
    )
    inflow = contributions.groupBy("dst").agg(F.sum("contribution").alias("inflow"))
    return top_n.join(inflow, "dst").select(
        "dst", "place", "src", "contribution", "inflow"
    )


def _join_old_and_new_scores(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    return (
        finite_scores(old)
        .selectExpr("id", "score AS old")
        .join(finite_scores(new).selectExpr("id", "score AS new"), "id", how)
    )
