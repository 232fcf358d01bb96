"""Executor-side tasks for one tile of a matrix product, used by :mod:`rankfactor.operators.tiles`.

A tile is a table of ``role, id, factors, barred``. It holds query vectors, candidate vectors, and
the pairs of a query ``id`` and a ``barred`` candidate to exclude from the results.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankfactor.functions.arrays import register_module_by_value, to_matrix

QUERY, CANDIDATE, BARRED_PAIR = 0, 1, 2
PRODUCTS_SCHEMA = "query BIGINT, candidate BIGINT, score DOUBLE"
TOP_PRODUCTS_SCHEMA = f"{PRODUCTS_SCHEMA}, level DOUBLE, place INT"

# Scores that agree to nine decimals count as tied, so summation order cannot affect the ranking.
_QUANTIZATION_SCALE = 1e9
_SCORES_PER_CHUNK = 1 << 20


def make_all_products_task(
    k: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a task that emits the dot products of all query-candidate pairs, chunk by chunk."""

    def score_all_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, candidates, scores in _iter_score_chunks(
            pa.Table.from_batches(batches), k
        ):
            yield pa.record_batch(
                {
                    "query": np.repeat(queries, len(candidates)),
                    "candidate": np.tile(candidates, len(queries)),
                    "score": scores.ravel(),
                }
            )

    return score_all_pairs


def make_top_products_task(
    k: int, n: int, skip_self: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a task that emits each query's top ``n`` candidates in the tile.

    Candidates are ranked by quantised score (``level``), with ties broken by lower id.
    """

    def select_top_n(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        exclusions = _filter_by_role(tile, BARRED_PAIR)
        excluded_queries = exclusions["id"].to_numpy()
        excluded_candidates = (
            exclusions["barred"].to_numpy() if exclusions.num_rows else excluded_queries
        )
        max_abs = pc.max(pc.abs(pc.list_flatten(tile["factors"]))).as_py() or 0.0
        for queries, candidates, scores in _iter_score_chunks(tile, k):
            if not np.isfinite(k * max_abs * max_abs):
                np.nan_to_num(scores, copy=False)
            start = excluded_queries.searchsorted(queries[0])
            stop = excluded_queries.searchsorted(queries[-1], "right")
            _mask_excluded_pairs(
                scores,
                queries,
                candidates,
                excluded_queries[start:stop],
                excluded_candidates[start:stop],
            )
            if skip_self:
                _mask_excluded_pairs(scores, queries, candidates, queries, queries)
            columns = _top_n_indices(scores, min(n, len(candidates)))
            top_scores = np.take_along_axis(scores, columns, axis=1)
            row, rank = np.nonzero(top_scores > -np.inf)
            yield pa.record_batch(
                {
                    "query": queries[row],
                    "candidate": candidates[columns[row, rank]],
                    "score": top_scores[row, rank],
                    "level": _quantize_scores(top_scores[row, rank]),
                    "place": (rank + 1).astype(np.int32),
                }
            )

    return select_top_n


def _filter_by_role(tile: pa.Table, role: int) -> pa.Table:
    return tile.filter(pc.equal(tile["role"], role)).sort_by("id")


def _iter_score_chunks(
    tile: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a chunk of query ids, all candidate ids (both ascending), and their score matrix."""
    queries = _filter_by_role(tile, QUERY)
    candidates = _filter_by_role(tile, CANDIDATE)
    if not queries.num_rows or not candidates.num_rows:
        return
    left = to_matrix(queries["factors"], k)
    right = to_matrix(candidates["factors"], k)
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    step = max(1, _SCORES_PER_CHUNK // len(right))
    for start in range(0, len(left), step):
        yield query_ids[start : start + step], candidate_ids, left[
            start : start + step
        ] @ right.T


def _mask_excluded_pairs(
    scores: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    excluded_queries: np.ndarray,
    excluded_candidates: np.ndarray,
) -> None:
    rows = queries.searchsorted(excluded_queries).clip(max=len(queries) - 1)
    columns = candidates.searchsorted(excluded_candidates).clip(max=len(candidates) - 1)
    present = (queries[rows] == excluded_queries) & (
        candidates[columns] == excluded_candidates
    )
    scores[rows[present], columns[present]] = -np.inf


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Quantise scores to integer levels, rounding half away from zero."""
    return np.trunc(scores * _QUANTIZATION_SCALE + np.copysign(0.5, scores))


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return each row's top ``n`` columns by descending quantised score, ties by lower index."""
    cutoff = np.partition(scores, -n, axis=1)[:, [-n]]
    keep = scores >= cutoff - 2 / _QUANTIZATION_SCALE
    tie_rows = np.flatnonzero(np.count_nonzero(keep, axis=1) > n)
    levels = _quantize_scores(scores[tie_rows])
    cutoff_level = _quantize_scores(cutoff[tie_rows])
    above = levels > cutoff_level
    tied = levels == cutoff_level
    remaining_slots = n - above.sum(axis=1, keepdims=True)
    keep[tie_rows] = above | (tied & (tied.cumsum(axis=1) <= remaining_slots))
    columns = (np.flatnonzero(keep) % scores.shape[1]).reshape(-1, n)
    order = np.argsort(
        -_quantize_scores(np.take_along_axis(scores, columns, axis=1)),
        axis=1,
        kind="stable",
    )
    return np.take_along_axis(columns, order, axis=1)


register_module_by_value(__name__)
