"""Approximate maximum inner product search, for when there are too many pairs to score exactly.

Candidates are clustered into a tree of cells whose depth grows with the number of candidates. A
query descends through its highest-scoring cells and is scored only against their members. The
number of probes is calibrated on a random sample of queries: their exact results are computed, and
the search uses just enough probes to reach the target recall. The tree is stored as DataFrames, and
only aggregate statistics are collected to the driver.

A dot product is bounded by the product of the two norms (Cauchy-Schwarz). When norms vary, as they
do with popularity, scoring the highest-norm candidates therefore gives provably exact results for
most queries, and only the remaining queries need the tree.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.cells import CENTROIDS_SCHEMA, make_split_task
from rankfactor.functions.scalars import uniform_sql
from rankfactor.functions.vectors import squared_norm
from rankfactor.operators.tiles import assign_single_cell, top_products_by_cell
from rankfactor.options import require_positive, require_probability
from rankfactor.plans.lineage import (
    materialize,
    store_and_measure,
    materialize_and_drop_intermediates,
)
from rankfactor.plans.ordering import top_per_group
from rankfactor.plans.parallel import run_concurrently
from rankfactor.plans.skew import lookup_join

# These values keep a cell's sample small enough for Spark to apply the limit before the shuffle.
_MAX_FAN_OUT = 32
_SAMPLE_PER_CELL = 1000
_WIDENING = 4
# A query is shuffled once for each cell that it probes, which costs about as much as scoring it
# against this many vectors. Cells therefore grow to this size before more cells are added.
_WORTH_A_VISIT = 2048
_SMALLEST_CELL = 64
_FEW_CELLS = 64
# The highest-norm candidates are scored first. Subject to the count and fraction limits below,
# enough are scored that only about _UNPROVEN_SHARE of the queries lack a provably exact result.
_FEWEST_LONGEST, _MOST_LONGEST = 2048, 131_072
_LONGEST_SHARE = 0.25
_UNPROVEN_SHARE = 0.002


def approx_top_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n: int,
    recall: float = 0.95,
    barred: DataFrame | None = None,
    skip_self: bool = False,
    cell_size: int | None = None,
    trial_queries: int = 1000,
) -> DataFrame:
    """Approximate :func:`~rankfactor.operators.tiles.top_products` at about the given ``recall``.

    Every candidate is indexed, in cells of about ``cell_size`` (by default 64 to 2,048, depending
    on the number of candidates). A cell's centroids are fitted on up to 1,000 of its members.
    Recall is measured on a sample of about ``trial_queries`` queries. Scores are exact and top-n
    lists are complete: queries with too few eligible matches are retried with more probes.
    """
    require_positive(
        n=n, recall=recall, cell_size=cell_size, trial_queries=trial_queries
    )
    require_probability(recall=recall)
    if barred is None:
        # Among duplicate vectors, only those with the lowest ids can appear in any top-n list.
        candidates = top_per_group(candidates, ["factors"], ["id"], n + 1)
    (queries, n_queries), (candidates, n_candidates) = run_concurrently(
        queries.sparkSession,
        lambda: _materialize_and_count(queries),
        lambda: _materialize_and_count(candidates),
    )
    cell_size = cell_size or min(
        max(n_candidates // _FEW_CELLS, _SMALLEST_CELL), _WORTH_A_VISIT
    )
    sample_queries = queries.filter(
        F.expr(uniform_sql("id")) * n_queries < trial_queries
    )

    def search(query_vectors: DataFrame, candidate_vectors: DataFrame) -> DataFrame:
        return top_products_by_cell(
            query_vectors, candidate_vectors, k, n, barred, skip_self
        )

    def search_with_norm_bound() -> DataFrame:
        top_n = materialize(
            search(queries, materialize(candidates.filter(_l2_norm(k) > cutoff)))
        )
        bounds = queries.select(
            F.col("id").alias("query"), (_l2_norm(k) * cutoff).alias("bound")
        )
        exact_queries = (
            top_n.filter(f"place = {n}").join(bounds, "query").filter("score >= bound")
        )
        return top_n.join(exact_queries.select("query"), "query", "left_semi")

    spark, results = queries.sparkSession, []
    ground_truth = materialize_and_drop_intermediates(
        spark, lambda: search(sample_queries, candidates)
    )
    cutoff = _estimate_norm_cutoff(
        sample_queries, ground_truth.filter(f"place = {n}"), candidates, n_candidates, k
    )
    if cutoff is not None:
        results.append(
            materialize_and_drop_intermediates(spark, search_with_norm_bound)
        )
        resolved_ids = results[0].filter(f"place = {n}").selectExpr("query AS id")
        queries, n_queries = _materialize_and_count(
            queries.join(resolved_ids, "id", "left_anti")
        )
        if not n_queries:
            return results[0]
        # With so few queries left, brute-force scoring is cheaper than indexing the candidates.
        if n_queries <= _WORTH_A_VISIT:
            return results[0].union(
                materialize_and_drop_intermediates(
                    spark, lambda: search(queries, candidates)
                )
            )

    tree = CellTree.of(candidates, n_candidates / cell_size, k)
    n_probes = tree.probes_needed(sample_queries, ground_truth, recall)
    while True:
        top_n = search(tree.probe(queries, n_probes), tree.members)
        top_n, metrics = store_and_measure(
            top_n, F.expr(f"count_if(place = {n}) AS n_full")
        )
        n_queries -= metrics["n_full"]
        if not n_queries or n_probes >= tree.max_cells:
            return reduce(DataFrame.union, results, top_n)
        complete_queries = top_n.filter(f"place = {n}").select("query")
        results.append(top_n.join(complete_queries, "query", "left_semi"))
        queries = materialize(
            queries.join(complete_queries.toDF("id"), "id", "left_anti")
        )
        n_probes *= _WIDENING


@dataclass(frozen=True)
class CellTree:
    """A hierarchical clustering index over a set of vectors.

    Each of the ``levels`` holds centroids as ``cell, id, factors``, where ``cell`` is the parent.
    ``members`` holds the vectors with the same schema, assigned to the leaf cells. A tree with many
    cells starts at the deepest level that is cheap to score exhaustively, all assigned to cell 0.
    """

    levels: list[DataFrame]
    members: DataFrame
    k: int
    max_cells: int

    @classmethod
    def of(cls, vectors: DataFrame, n_cells: float, k: int) -> "CellTree":
        """Build a tree of about ``n_cells`` leaf cells from vectors that are all in cell 0."""
        depth = max(2, math.ceil(math.log(max(n_cells, 1), _MAX_FAN_OUT)))
        fan_out = max(2, math.ceil(n_cells ** (1 / depth)))
        levels = []
        for _ in range(depth):
            hashed = vectors.withColumn("draw", F.xxhash64("id"))
            sample = top_per_group(
                hashed, ["cell"], ["draw"], _SAMPLE_PER_CELL
            ).groupBy("cell")
            levels.append(
                materialize(
                    sample.applyInArrow(make_split_task(k, fan_out), CENTROIDS_SCHEMA)
                )
            )
            # Append a bias dimension so that the highest dot product gives the nearest centroid.
            bias = -squared_norm("factors", k) / 2
            nearest = top_products_by_cell(
                vectors.withColumn("factors", F.array_append("factors", 1.0)),
                levels[-1].withColumn("factors", F.array_append("factors", bias)),
                k + 1,
                n=1,
            )
            vectors = materialize(_reassign_cells(vectors, nearest))
        if n_cells >= _FEW_CELLS:
            start_level = max(
                i for i in range(depth) if fan_out ** (i + 1) <= 2 * _WORTH_A_VISIT
            )
            levels = [
                assign_single_cell(levels[start_level]),
                *levels[start_level + 1 :],
            ]
        return cls(levels, vectors, k, fan_out**depth)

    def probe(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Assign each query to leaf cells by beam search, keeping ``n_probes`` cells per level."""
        assigned = queries
        for centroids in self.levels:
            assigned = _reassign_cells(
                queries,
                materialize(
                    top_products_by_cell(assigned, centroids, self.k, n_probes)
                ),
            )
        return assigned

    def probes_needed(
        self, sample_queries: DataFrame, ground_truth: DataFrame, recall: float
    ) -> int:
        """Return the minimum number of probes that guarantees ``recall`` on the sample queries.

        A true match is guaranteed to be found if, at every level, the rank of its ancestor cell
        is no greater than the number of probes.
        """
        match_cells = lookup_join(
            ground_truth,
            {"candidate": self.members.selectExpr("id AS candidate", "cell")},
        )
        max_probes = 2 * _MAX_FAN_OUT
        while True:
            probes_per_match = match_cells.selectExpr(
                "query", "cell AS candidate", "1 AS needed"
            )
            for centroids in reversed(self.levels):
                cell_ranks = top_products_by_cell(
                    sample_queries, assign_single_cell(centroids), self.k, max_probes
                )
                probes_per_match = (
                    probes_per_match.join(cell_ranks, ["query", "candidate"], "left")
                    .join(centroids.selectExpr("id AS candidate", "cell"), "candidate")
                    .selectExpr(
                        "query",
                        "cell",
                        f"greatest(needed, nvl(place, {max_probes + 1}))",
                    )
                    .toDF(*probes_per_match.columns)
                )
            n_probes = (
                probes_per_match.selectExpr(
                    f"ceil(percentile(needed, {recall}))"
                ).first()[0]
                or 1
            )
            if n_probes <= max_probes:
                return n_probes
            max_probes *= _WIDENING


def _l2_norm(k: int) -> Column:
    return F.sqrt(squared_norm("factors", k))


def _estimate_norm_cutoff(
    sample_queries: DataFrame,
    nth_matches: DataFrame,
    candidates: DataFrame,
    n_candidates: int,
    k: int,
) -> float | None:
    """Estimate the norm above which candidates are scored first.

    Returns None if there are too few candidates, or if the highest-norm ones would not give
    provably exact results for most of the sample queries.
    """
    max_candidates = min(int(n_candidates * _LONGEST_SHARE), _MOST_LONGEST)
    if max_candidates < _FEWEST_LONGEST:
        return None

    def get_norm_at_rank(rank: int) -> float:
        sorted_norms = candidates.select(_l2_norm(k).alias("length")).orderBy(
            F.desc("length")
        )
        return sorted_norms.limit(rank).agg(F.min("length")).first()[0]

    # A candidate with a smaller norm than this cannot be in the query's top n.
    required_norm = F.try_divide("score", _l2_norm(k))
    target_cutoff, median_cutoff = (
        nth_matches.join(sample_queries.withColumnRenamed("id", "query"), "query")
        .agg(F.percentile(required_norm, _UNPROVEN_SHARE), F.median(required_norm))
        .first()
    )
    if median_cutoff is None or not median_cutoff > (
        min_cutoff := get_norm_at_rank(max_candidates)
    ):
        return None
    return min(max(target_cutoff, min_cutoff), get_norm_at_rank(_FEWEST_LONGEST))


def _materialize_and_count(vectors: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = store_and_measure(
        assign_single_cell(vectors), F.expr("count(*) AS n")
    )
    return materialized, metrics["n"]


def _reassign_cells(vectors: DataFrame, centroid_matches: DataFrame) -> DataFrame:
    """Assign each vector to the cells of its matched centroids."""
    assignments = centroid_matches.selectExpr("query AS id", "candidate AS cell")
    return assignments.join(vectors.drop("cell"), "id").select("cell", "id", "factors")
