"""PageRank jobs: ranking text files, resuming from snapshots, and warm-starting."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankfactor.operators.pagerank import (
    MAX_ITER,
    RESET_PROB,
    TOLERANCE,
    RankingState,
    WalkConfig,
    iterate_ranking,
    init_ranking_state,
    pagerank,
    init_scores,
)
from rankfactor.operators.pinned import pinned
from rankfactor.operators.scores import finite_scores
from rankfactor.options import (
    require_non_negative,
    require_positive,
    require_probability,
)
from rankfactor.plans.lineage import materialize, temporary_tables
from rankfactor.plans.parallel import run_concurrently
from rankfactor.sources import text
from rankfactor.sources.files import HadoopFileSystem
from rankfactor.sources.snapshots import SnapshotStore

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankingReport:
    """The number of completed steps, and whether the ranking has been written."""

    steps: int
    finished: bool = True


def rank_link_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    reset_prob: float = RESET_PROB,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITER,
    partitions: int | None = None,
    strict: bool = False,
    rejects: str | None = None,
    state: str | None = None,
) -> RankingReport:
    """Rank the ``src dst`` edge list in ``source``; write ``(id,score)`` lines by descending score.

    Malformed lines are written to ``rejects`` (by default ``<output>.rejects``), or fail the job in
    ``strict`` mode. Given a ``state`` directory, the job snapshots every step there and resumes
    from it when rerun.
    """
    require_probability(reset_prob=reset_prob)
    require_non_negative(tol=tol, max_iter=max_iter)
    require_positive(partitions=partitions)
    if not state:
        HadoopFileSystem(spark).refuse_existing(output)
    rejects = None if strict else rejects or text.default_rejects_path(output)
    options = {
        "reset_prob": reset_prob,
        "tol": tol,
        "max_iter": max_iter,
        "partitions": partitions,
    }
    with temporary_tables(spark):
        edges = text.well_formed(text.read_edges(spark, source, strict), rejects)
        if state:
            return rank_resumably(edges, state, output, **options)
        ranking = pagerank(edges, **options)
    text.write_ranks(ranking.scores(), output)
    _log.info("ranked %s in %d steps", source, ranking.steps)
    return RankingReport(ranking.steps)


def rank_resumably(
    edges: DataFrame,
    state: str,
    output: str,
    *,
    reset_prob: float = RESET_PROB,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITER,
    partitions: int | None = None,
    halt_after: int | None = None,
) -> RankingReport:
    """Run PageRank on ``edges``, snapshotting every step under ``state``; rerun to resume.

    The run stops once ``halt_after`` steps are committed. The run that finishes publishes the
    ranking to ``output``, atomically and exactly once. Snapshots from a run with different edges or
    a different reset probability are rejected.
    """
    require_non_negative(tol=tol, max_iter=max_iter)
    require_positive(partitions=partitions)
    spark = edges.sparkSession
    fs = HadoopFileSystem(spark)
    snapshots = SnapshotStore(spark, state)
    walk = WalkConfig(reset_prob=reset_prob)

    with pinned(edges, partitions=partitions) as graph:
        run = {
            "reset_prob": reset_prob,
            "edges": graph.n_edges,
            "fingerprint": _compute_fingerprint(edges),
        }

        def save_snapshot(ranking: RankingState) -> None:
            table = snapshots.write(ranking.vertices.select("id", "score"))
            l1_change = ranking.history[walk][-1].l1_change
            snapshots.commit(ranking.steps, run=run, table=table, l1_change=l1_change)

        if snapshot := snapshots.latest_of(run):
            saved_scores = snapshots.read(
                "id BIGINT, score DOUBLE", snapshot.notes["table"]
            )
            initial = init_scores(graph, saved_scores)
            ranking = init_ranking_state(
                initial, [walk], snapshot.number, snapshot.notes["l1_change"]
            )
            _log.info("resuming after step %d", snapshot.number)
        else:
            ranking = init_ranking_state(init_scores(graph), [walk])
        if not snapshot or ranking.unfinished(tol, max_iter):
            fs.refuse_existing(output)

        limit = max_iter if halt_after is None else min(max_iter, halt_after)
        run_step = partial(next, iterate_ranking(graph, ranking, tol, limit), None)
        next_ranking = run_step() if snapshot else ranking
        while next_ranking:
            ranking = next_ranking
            _, next_ranking = run_concurrently(
                spark, partial(save_snapshot, ranking), run_step
            )

    if ranking.unfinished(tol, max_iter):
        return RankingReport(ranking.steps, finished=False)
    if not fs.exists(output):
        fs.publish(output, partial(text.write_ranks, graph.hand_back(ranking.scores())))
    return RankingReport(ranking.steps)


def refresh_scores(
    edges: DataFrame,
    previous_scores: DataFrame,
    output: str,
    *,
    reset_prob: float = RESET_PROB,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITER,
) -> DataFrame:
    """Warm-start PageRank from previous positive scores, and write ``id, warm, score`` as Parquet.

    The output has exactly the vertices of the current graph: existing ones are updated, new ones
    are inserted, and the rest are dropped.
    """
    HadoopFileSystem(edges.sparkSession).refuse_existing(output)
    initial = finite_scores(previous_scores).filter("score > 0")
    ranking = pagerank(edges, max_iter, reset_prob, tol, start=initial)
    return materialize(ranking.scores("warm").select("id", "warm", "score"), output)


def _compute_fingerprint(edges: DataFrame) -> str:
    """Return an order-independent checksum of the edges, including duplicates."""
    checksum_sql = (
        "string(sum(CAST(xxhash64(bigint(src), bigint(dst)) AS DECIMAL(38))))"
    )
    return edges.selectExpr(checksum_sql).first()[0]
