"""PageRank variants, HITS, and diagnostics for comparing PageRank settings."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.scalars import double_sql
from rankfactor.model import stack_sides
from rankfactor.operators.graph import OPPOSITE_ENDPOINT
from rankfactor.operators.pagerank import (
    MAX_ITER,
    RESET_PROB,
    TOLERANCE,
    RankingState,
    WalkConfig,
    run_walks,
)
from rankfactor.operators.pinned import CachedGraph, pinned
from rankfactor.options import require_positive, require_probability
from rankfactor.plans.lineage import checkpoint, checkpoint_with_metrics
from rankfactor.plans.parallel import run_concurrently
from rankfactor.sources.tables import small_table

# Number of steps to batch into one query plan when no global aggregate is needed between them.
_STEPS_PER_JOB = 10


def convergence_trace(ranking: RankingState) -> DataFrame:
    """Return the L1 change, total score and dead-end share per iteration of a single ranking."""
    ((_, *step_stats),) = ranking.history.values()
    return small_table(
        ranking.vertices.sparkSession,
        [
            (
                stats.steps,
                stats.l1_change,
                stats.total,
                stats.dead_end_total / stats.total if stats.total else None,
            )
            for stats in step_stats
        ],
        "iteration INT, l1_change DOUBLE, total DOUBLE, dead_end_share DOUBLE",
    )


def reset_sweep(
    edges: DataFrame,
    reset_probs: Sequence[float],
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
) -> DataFrame:
    """Run PageRank for each reset probability and return ``reset_prob, id, score``.

    Each run stops independently of the others.
    """
    walks = [WalkConfig(f"score_{i}", prob) for i, prob in enumerate(reset_probs)]
    stack_args = ", ".join(
        f"{double_sql(walk.reset_prob)}, {walk.column}" for walk in walks
    )
    return (
        _run_from_uniform_scores(edges, walks, tol, max_iter)
        .scores()
        .selectExpr("id", f"stack({len(walks)}, {stack_args}) AS (reset_prob, score)")
        .select("reset_prob", "id", "score")
    )


def dead_end_effect(
    edges: DataFrame, steps: int, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Compare PageRank with and without redistribution from dead ends (dangling vertices).

    ``score`` drops the mass that reaches them; ``textbook_score`` redistributes it to all vertices.
    """
    walks = [
        WalkConfig("score", reset_prob),
        WalkConfig("textbook_score", reset_prob, recycle_dead_ends=True),
    ]
    scores = _run_from_uniform_scores(edges, walks, tol=0.0, max_iter=steps).scores()
    return scores.selectExpr(
        "id", "out_weight = 0 AS dead_end", "score", "textbook_score"
    )


def topic_pagerank(
    edges: DataFrame,
    anchors: DataFrame,
    steps: int,
    reset_prob: float = RESET_PROB,
    topics_per_pass: int = 16,
) -> DataFrame:
    """Run personalized PageRank per topic, starting from and resetting to the topic's anchors.

    ``anchors`` has columns ``id, topic``. Returns ``topic, id, score``, omitting vertices whose
    score for the topic is zero.
    """
    rankings = [
        small_table(edges.sparkSession, [], "topic STRING, id BIGINT, score DOUBLE")
    ]
    with pinned(edges) as graph:
        valid_anchors = (
            anchors.filter("topic IS NOT NULL").select("id", "topic").distinct()
        )
        valid_anchors = checkpoint(
            valid_anchors.join(graph.vertices, "id", "left_semi")
        )
        for topics in _paginate_topics(valid_anchors, topics_per_pass):
            rankings.append(
                _rank_topics(graph, valid_anchors, topics, steps, reset_prob)
            )
    return reduce(DataFrame.unionByName, rankings)


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run the HITS algorithm and return ``id, hub, authority``.

    Each iteration sums hub scores forward along the edges, then the new authority scores backward.
    """
    require_positive(iterations=iterations)
    with pinned(edges) as graph:
        # With hub scores initialized to 1, the first authority scores are the in-degrees.
        authorities = graph.vertices.selectExpr(
            "id", f"in_degree / {graph.n_edges} AS score"
        )
        sender_endpoints = ["dst", "src"] * (iterations - 1)
        for batch_start in range(0, len(sender_endpoints), _STEPS_PER_JOB):
            for endpoint in sender_endpoints[
                batch_start : batch_start + _STEPS_PER_JOB
            ]:
                authorities = _propagate_scores(graph, authorities, endpoint)
            authorities = _checkpoint_and_normalize(authorities)
        hubs = _checkpoint_and_normalize(_propagate_scores(graph, authorities, "dst"))
    return graph.hand_back(
        graph.vertices.join(hubs.withColumnRenamed("score", "hub"), "id", "left")
        .join(authorities.withColumnRenamed("score", "authority"), "id", "left")
        .selectExpr(
            "id", "coalesce(hub, 0) AS hub", "coalesce(authority, 0) AS authority"
        )
    )


def bipartite_rank(
    entries: DataFrame, steps: int, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Run PageRank on matrix rows and columns, treating positive entries as undirected edges.

    The graph has no dead ends, so the mean score stays 1. Returns ``side, id, score``, with each
    side normalized to sum to 1.
    """
    require_probability(reset_prob=reset_prob)
    score_sql = (
        f"{double_sql(1 - reset_prob)} * score + {double_sql(reset_prob)} AS score"
    )

    def compute_next_scores(senders: DataFrame, endpoint: str) -> DataFrame:
        received = _propagate_scores(
            graph, senders, endpoint, share="weight / total_weight"
        )
        return received.selectExpr("id", score_sql, "total_weight")

    with pinned(entries, "weight") as graph:
        row_scores, column_scores = (
            graph.vertices.filter(f"{weight_column} > 0").selectExpr(
                "id", "1D AS score", f"{weight_column} AS total_weight"
            )
            for weight_column in ("out_weight", "in_weight")
        )
        for step in range(steps):
            if step and step % _STEPS_PER_JOB == 0:
                row_scores, column_scores = checkpoint(row_scores), checkpoint(
                    column_scores
                )
            row_scores, column_scores = compute_next_scores(
                column_scores, "dst"
            ), compute_next_scores(row_scores, "src")
        sides = run_concurrently(
            entries.sparkSession,
            lambda: _checkpoint_and_normalize(row_scores),
            lambda: _checkpoint_and_normalize(column_scores),
        )
    return graph.hand_back(stack_sides(*sides))


def _run_from_uniform_scores(
    edges: DataFrame, walks: list[WalkConfig], tol: float, max_iter: int
) -> RankingState:
    with pinned(edges) as graph:
        initial_scores = graph.vertices.withColumns(
            {walk.column: F.lit(1.0) for walk in walks}
        )
        return run_walks(graph, initial_scores, walks, tol, max_iter)


def _paginate_topics(anchors: DataFrame, page_size: int) -> Iterator[list[str]]:
    """Yield the distinct topics in sorted pages, using keyset pagination."""
    remaining = topics = anchors.select("topic").distinct()
    while page := [row.topic for row in remaining.orderBy("topic").take(page_size)]:
        yield page
        if len(page) < page_size:
            return
        remaining = topics.filter(F.col("topic") > page[-1])


def _rank_topics(
    graph: CachedGraph,
    anchors: DataFrame,
    topics: list[str],
    steps: int,
    reset_prob: float,
) -> DataFrame:
    walks = {
        topic: WalkConfig(f"score_{i}", reset_prob, reset_to=f"anchor_{i}")
        for i, topic in enumerate(topics)
    }
    anchor_flags = anchors.groupBy("id").agg(
        *(
            F.max(F.col("topic") == topic).alias(f"anchor_{i}")
            for i, topic in enumerate(topics)
        )
    )
    initial_scores = graph.vertices.join(anchor_flags, "id", "left").withColumns(
        {walk.column: F.expr(f"double({walk.resets_here})") for walk in walks.values()}
    )
    scores = run_walks(
        graph, initial_scores, list(walks.values()), tol=0.0, max_iter=steps
    ).scores()
    topic_structs = [
        F.struct(F.lit(topic).alias("topic"), F.col(walk.column).alias("score"))
        for topic, walk in walks.items()
    ]
    return scores.select("id", F.inline(F.array(*topic_structs))).filter("score > 0")


def _propagate_scores(
    graph: CachedGraph, senders: DataFrame, endpoint: str, share: str = "weight"
) -> DataFrame:
    """Send ``score * share`` from ``endpoint``, and sum the scores and weights per receiver."""
    messages = graph.join_pairs(senders.withColumnRenamed("id", endpoint), endpoint)
    return messages.groupBy(F.expr(f"{OPPOSITE_ENDPOINT[endpoint]} AS id")).agg(
        F.expr(f"sum(score * ({share})) AS score"),
        F.expr("sum(weight) AS total_weight"),
    )


def _checkpoint_and_normalize(scores: DataFrame) -> DataFrame:
    """Checkpoint ``id, score`` and normalize the scores to sum to 1."""
    scores, metrics = checkpoint_with_metrics(
        scores.select("id", "score"), F.expr("coalesce(sum(score), 1) AS total")
    )
    return scores.withColumn("score", F.col("score") / metrics["total"])
