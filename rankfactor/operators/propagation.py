"""Pregel-style score propagation with user-defined message, merge and update expressions."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.scalars import double_sql, per_step_literal_sql
from rankfactor.operators.graph import MergeFunction, rename_for_endpoint, send_messages
from rankfactor.operators.pagerank import MAX_ITER, RESET_PROB, TOLERANCE, init_scores
from rankfactor.operators.pinned import CachedGraph, pinned
from rankfactor.options import require_non_negative, require_probability
from rankfactor.plans.lineage import (
    RollingCheckpointer,
    checkpoint_with_metrics,
    store_and_measure,
)

# Checkpoints inherit the plan's size estimate, and joining on both endpoints squares it.
# Periodically materializing to a table resets the estimate.
_STEPS_PER_MATERIALIZATION = 12


@dataclass(frozen=True)
class PropagationResult:
    """The final, unnormalized ``id, score`` of every vertex and the number of iterations run."""

    scores: DataFrame
    steps: int


def propagate(
    edges: DataFrame,
    initial_scores: DataFrame | None = None,
    *,
    update: Column,
    to_src: Column | None = None,
    to_dst: Column | None = None,
    merge: MergeFunction = F.sum,
    reset_prob: float = RESET_PROB,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITER,
) -> PropagationResult:
    """Update all scores synchronously until the L1 change is below ``tol``, or ``max_iter`` times.

    Scores start from ``initial_scores`` (``id, score``) and default to 1. In each iteration:

    1. Each edge sends the messages ``to_src`` and ``to_dst``: expressions over the edge columns,
       ``src_score`` and ``dst_score``. Null messages are dropped.
    2. The aggregate function ``merge`` combines a vertex's incoming messages into ``message``.
    3. ``update``, an expression over ``id``, ``score`` and ``message`` (null if none was received),
       computes the new score, to which ``reset_prob`` times the previous mean score is added.

    A message that references only one endpoint's score is computed on the cached edge partitions.
    Referencing both requires shuffling the edges in every iteration.
    """
    require_probability(reset_prob=reset_prob)
    require_non_negative(tol=tol, max_iter=max_iter)
    message_groups = _group_messages_by_endpoints(edges, to_src=to_src, to_dst=to_dst)
    message_agg = merge(F.col("message")).alias("message")
    mean_score = F.expr("avg(score) AS mean")
    check_exprs = F.expr("sum(abs(score - old)) AS change"), F.expr(
        "count_if(score IS NULL) AS n_null"
    )
    with pinned(edges) as graph:
        scores = (
            init_scores(graph, initial_scores).select("id", "score").repartition("id")
        )
        scores, metrics = checkpoint_with_metrics(scores, mean_score)
        checkpointer, steps, l1_change = RollingCheckpointer(), 0, math.inf
        while graph.n_vertices and steps < max_iter and not l1_change < tol:
            messages = (
                send_messages(
                    _build_triplets(graph, scores, endpoints),
                    **message_groups[endpoints],
                )
                for endpoints in message_groups
            )
            merged_messages = (
                reduce(DataFrame.union, messages).groupBy("id").agg(message_agg)
            )
            reset_term = F.expr(
                per_step_literal_sql(double_sql(reset_prob * metrics["mean"]))
            )
            updated = scores.join(merged_messages, "id", "left").select(
                "id", (update + reset_term).alias("score"), F.expr("score AS old")
            )
            steps += 1
            truncate_lineage = (
                checkpointer.add_and_measure
                if steps % _STEPS_PER_MATERIALIZATION
                else store_and_measure
            )
            updated, metrics = truncate_lineage(updated, mean_score, *check_exprs)
            if metrics["n_null"]:
                raise ValueError(
                    "update gave a null score; it must handle a null message"
                )
            scores, l1_change = updated.drop("old"), metrics["change"]
    return PropagationResult(graph.hand_back(scores), steps)


def _group_messages_by_endpoints(
    edges: DataFrame, **messages: Column | None
) -> dict[tuple[str, ...], dict[str, Column]]:
    """Group message expressions by the endpoints whose scores they reference."""
    triplets = edges.selectExpr("*", "0D AS src_score", "0D AS dst_score")
    groups: dict[tuple[str, ...], dict[str, Column]] = {}
    for name, message in messages.items():
        if message is not None:
            references = (
                triplets.select(message)
                ._jdf.queryExecution()
                .analyzed()
                .references()
                .toString()
            )
            endpoints = tuple(
                endpoint
                for endpoint in ("src", "dst")
                if f"{endpoint}_score" in references.lower()
            )
            groups.setdefault(endpoints or ("src",), {})[name] = message
    if not groups:
        raise ValueError("give a message for at least one end: to_src or to_dst")
    return groups


def _build_triplets(
    graph: CachedGraph, scores: DataFrame, endpoints: tuple[str, ...]
) -> DataFrame:
    triplets = graph.join_edges(rename_for_endpoint(scores, endpoints[0]), endpoints[0])
    for endpoint in endpoints[1:]:
        triplets = graph.hubs(endpoint).join(
            triplets, rename_for_endpoint(scores, endpoint), endpoint
        )
    return triplets
