"""PageRank by power iteration.

A step sets each score to ``(1 - reset_prob)`` times the sum of its incoming contributions, plus
``reset_prob`` times the mean previous score. Dangling vertices (dead ends) contribute nothing, so
the total may decrease between steps; scores are normalised only at the end. Multiple rankings of
one graph are computed together as columns of one DataFrame, so a step scans the edges once and
shuffles once regardless of their number. Small graphs use row-level joins; large graphs are first
packed into arrays.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.scalars import double_sql, per_step_literal_sql
from rankfactor.operators.graph import degrees
from rankfactor.operators.packed import PackedScores, should_pack_edges
from rankfactor.operators.pinned import CachedGraph, pinned
from rankfactor.options import (
    require_non_negative,
    require_positive,
    require_probability,
)
from rankfactor.plans.lineage import RollingCheckpointer, checkpoint_with_metrics
from rankfactor.plans.skew import lookup_join

RESET_PROB = 0.15
TOLERANCE = 0.0001
MAX_ITER = 100


@dataclass(frozen=True)
class WalkConfig:
    """The configuration of one random walk.

    ``column`` names its score column. The reset mass is split across all vertices, or across those
    flagged by the boolean column ``reset_to``. With ``recycle_dead_ends``, the score of dangling
    vertices is redistributed in the same way.
    """

    column: str = "score"
    reset_prob: float = RESET_PROB
    reset_to: str | None = None
    recycle_dead_ends: bool = False

    def __post_init__(self) -> None:
        require_probability(reset_prob=self.reset_prob)

    @property
    def resets_here(self) -> str:
        """The SQL predicate that selects the vertices receiving reset mass."""
        return f"{self.reset_to} IS TRUE" if self.reset_to else "true"


@dataclass(frozen=True)
class WalkProgress:
    """The convergence metrics of a walk after ``steps`` steps."""

    steps: int
    l1_change: float
    total: float
    dead_end_total: float
    n_reset_vertices: int

    def is_final(self, tol: float, max_iter: int) -> bool:
        """Return whether the walk has converged, reached ``max_iter``, or has no reset vertices."""
        return (
            self.l1_change < tol or self.steps >= max_iter or self.n_reset_vertices == 0
        )


@dataclass(frozen=True)
class RankingState:
    """The ``vertices`` with their unnormalised scores, and each walk's progress after every step.

    ``details`` holds additional vertex attributes, such as degrees, that the steps do not read.
    """

    vertices: DataFrame
    details: DataFrame
    history: dict[WalkConfig, tuple[WalkProgress, ...]] = field(repr=False)

    @property
    def steps(self) -> int:
        """The maximum number of steps taken by any walk."""
        return max(history[-1].steps for history in self.history.values())

    def unfinished(self, tol: float, max_iter: int) -> list[WalkConfig]:
        """Return the walks that have not yet met a stopping criterion."""
        return [
            walk
            for walk, history in self.history.items()
            if not history[-1].is_final(tol, max_iter)
        ]

    def scores(self, *detail_cols: str) -> DataFrame:
        """Return the vertices with ``detail_cols`` and each walk's scores normalised to sum to 1."""
        normalised = {}
        for walk, (*_, latest) in self.history.items():
            if latest.total == 0 and latest.n_reset_vertices:
                raise ValueError(
                    "dead ends have drained all score; use a reset_prob above 0"
                )
            normalised[walk.column] = F.try_divide(walk.column, F.lit(latest.total))
        scores = self.vertices.withColumns(normalised)
        return (
            scores.join(self.details.select("id", *detail_cols), "id")
            if detail_cols
            else scores
        )


def pagerank(
    edges: DataFrame,
    max_iter: int = MAX_ITER,
    reset_prob: float = RESET_PROB,
    tol: float = TOLERANCE,
    *,
    weight: str = "1",
    start: DataFrame | None = None,
    partitions: int | None = None,
) -> RankingState:
    """Run PageRank until a step's L1 change is below ``tol``, for at most ``max_iter`` steps.

    A source splits its score in proportion to ``weight``, a positive SQL expression over the edges.
    Scores are initialised to 1, or warm-started from ``start`` (``id, score``), in which case the
    ``warm`` detail column flags the vertices that had a starting score.
    """
    require_positive(partitions=partitions)
    require_non_negative(tol=tol, max_iter=max_iter)
    walks = [WalkConfig(reset_prob=reset_prob)]
    with pinned(edges, weight, partitions) as graph:
        return run_walks(graph, init_scores(graph, start), walks, tol, max_iter)


def pagerank_step(
    edges: DataFrame, scores: DataFrame, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Run one PageRank step from ``scores``, defaulting missing scores to 1.

    Returns ``id, old_score, score``, without normalisation.
    """
    require_probability(reset_prob=reset_prob)
    edges = edges.select("src", "dst")
    vertices = degrees(edges).join(scores.select("id", "score"), "id", "left")
    vertices = vertices.selectExpr(
        "id", "out_degree", "coalesce(double(score), 1D) AS old_score"
    )
    sources = vertices.filter("out_degree > 0")
    contribs = sources.selectExpr("id AS src", "old_score / out_degree AS share")
    incoming = (
        lookup_join(edges, {"src": contribs})
        .groupBy(F.expr("dst AS id"))
        .agg(F.sum("share"))
    )
    reset_mass = reset_prob * vertices.agg(F.avg("old_score")).scalar()
    score = (1 - reset_prob) * F.zeroifnull("received") + reset_mass
    return vertices.join(incoming.toDF("id", "received"), "id", "left").select(
        "id", "old_score", score.alias("score")
    )


def init_scores(
    graph: CachedGraph, initial_scores: DataFrame | None = None
) -> DataFrame:
    """Return the graph's vertices with their ``score`` from ``initial_scores``, defaulting to 1."""
    if initial_scores is None:
        return graph.vertices.withColumn("score", F.lit(1.0))
    return graph.vertices.join(
        initial_scores.select("id", "score"), "id", "left"
    ).withColumns(
        {
            "warm": F.expr("score IS NOT NULL"),
            "score": F.expr("coalesce(double(score), 1D)"),
        }
    )


def run_walks(
    graph: CachedGraph,
    vertices: DataFrame,
    walks: Sequence[WalkConfig],
    tol: float,
    max_iter: int,
) -> RankingState:
    """Run each walk until it individually meets a stopping criterion.

    ``vertices`` holds the graph's vertices with their initial scores.
    """
    ranking = init_ranking_state(vertices, walks)
    for next_ranking in iterate_ranking(graph, ranking, tol, max_iter, last_only=True):
        ranking = next_ranking
    return replace(ranking, vertices=graph.hand_back(ranking.vertices))


def init_ranking_state(
    vertices: DataFrame,
    walks: Sequence[WalkConfig],
    steps: int = 0,
    l1_change: float = math.inf,
) -> RankingState:
    """Build the initial state for a new run, or for a run resumed after ``steps`` steps."""
    state_cols = [
        name for walk in walks for name in (walk.column, walk.reset_to) if name
    ]
    state, metrics = checkpoint_with_metrics(
        vertices.select("id", "out_weight", *state_cols).repartition("id"),
        *(_build_walk_metrics(walk, double_sql(l1_change)) for walk in walks),
    )
    history = {
        walk: (_progress_from_metrics(steps, metrics[walk.column]),) for walk in walks
    }
    return RankingState(state, vertices.drop(*state_cols), history)


def iterate_ranking(
    graph: CachedGraph,
    ranking: RankingState,
    tol: float,
    max_iter: int,
    last_only: bool = False,
) -> Iterator[RankingState]:
    """Yield the state after each step. Only the two most recent states remain readable.

    Set ``last_only`` if only the final state's vertices will be read, so steps can shuffle less.
    """
    if ranking.unfinished(tol, max_iter) and should_pack_edges(graph):
        resets = {walk.column: walk.resets_here for walk in ranking.history}
        step = partial(
            _run_packed_step, PackedScores(graph, ranking.vertices, resets, last_only)
        )
    else:
        step = partial(_run_step, graph, trail=RollingCheckpointer())
    while walks := ranking.unfinished(tol, max_iter):
        ranking = step(ranking, walks)
        yield ranking


def _run_packed_step(
    scores: PackedScores, ranking: RankingState, walks: list[WalkConfig]
) -> RankingState:
    history = dict(ranking.history)
    reset_mass = {
        walk: _reset_mass_per_vertex(walk, history[walk][-1]) for walk in walks
    }
    metrics = scores.step(
        {walk.column: (1 - walk.reset_prob, reset_mass[walk]) for walk in walks}
    )
    for walk in walks:
        previous = history[walk][-1]
        history[walk] += (
            WalkProgress(
                previous.steps + 1, *metrics[walk.column], previous.n_reset_vertices
            ),
        )
    return RankingState(scores.vertices(), ranking.details, history)


def _run_step(
    graph: CachedGraph,
    ranking: RankingState,
    walks: list[WalkConfig],
    trail: RollingCheckpointer,
) -> RankingState:
    score_cols = [walk.column for walk in walks]
    src_scores = ranking.vertices.selectExpr("id AS src", "out_weight", *score_cols)
    incoming = (
        graph.join_pairs(src_scores)
        .groupBy(F.expr("dst AS id"))
        .agg(
            *(
                F.expr(f"sum({name} * (weight / out_weight)) AS {name}_in")
                for name in score_cols
            )
        )
    )
    score_sql = {
        walk.column: _next_score_sql(walk, ranking.history[walk][-1]) for walk in walks
    }
    state_cols = ranking.vertices.columns
    # Aliasing ``id``, even to its own name, would lose its partitioning in the checkpoint.
    updated = ranking.vertices.join(incoming, "id", "left").selectExpr(
        *(
            f"{score_sql[name]} AS {name}" if name in score_sql else name
            for name in state_cols
        ),
        *(f"{name} AS {name}_old" for name in score_cols),
    )
    vertices, metrics = trail.add_and_measure(
        updated,
        *(
            _build_walk_metrics(walk, f"sum(abs({walk.column} - {walk.column}_old))")
            for walk in walks
        ),
        keep=state_cols,
    )
    history = dict(ranking.history)
    for walk in walks:
        history[walk] += (
            _progress_from_metrics(history[walk][-1].steps + 1, metrics[walk.column]),
        )
    return RankingState(vertices, ranking.details, history)


def _reset_mass_per_vertex(walk: WalkConfig, previous: WalkProgress) -> float:
    """Return the reset mass that each reset vertex receives in the next step."""
    total_mass = walk.reset_prob * previous.total
    if walk.recycle_dead_ends:
        total_mass += (1 - walk.reset_prob) * previous.dead_end_total
    return total_mass / previous.n_reset_vertices


def _next_score_sql(walk: WalkConfig, previous: WalkProgress) -> str:
    damping_factor = 1 - walk.reset_prob
    mass_sql = per_step_literal_sql(double_sql(_reset_mass_per_vertex(walk, previous)))
    reset_sql = f"IF({walk.resets_here}, {mass_sql}, 0D)"
    return (
        f"{double_sql(damping_factor)} * coalesce({walk.column}_in, 0D) + {reset_sql}"
    )


def _build_walk_metrics(walk: WalkConfig, l1_change_sql: str) -> Column:
    metric_exprs = [
        l1_change_sql,
        f"sum({walk.column})",
        f"sum(IF(out_weight = 0, {walk.column}, 0D))",
        f"sum(IF({walk.resets_here}, 1D, 0D))",
    ]
    return F.expr(f"struct({', '.join(metric_exprs)}) AS {walk.column}")


def _progress_from_metrics(steps: int, metrics: Sequence[float | None]) -> WalkProgress:
    l1_change, total, dead_end_total, n_reset_vertices = (
        metric or 0.0 for metric in metrics
    )
    return WalkProgress(steps, l1_change, total, dead_end_total, int(n_reset_vertices))
