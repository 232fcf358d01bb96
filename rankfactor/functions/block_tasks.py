"""Executor-side tasks that process one matrix block, used by :mod:`rankfactor.operators.blocked`.

Between steps, vectors are shuffled as messages (``PARCELS_SCHEMA``): one row holds everything that
one block sends to another. A vector's master copy has ``routes`` and is forwarded; a replica has
none and is read-only. Message values are compressed losslessly, so each zero produced by clipping
takes one bit.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankfactor.functions.arrays import (
    from_binary,
    arrays_to_binary,
    find_indices,
    register_module_by_value,
    squeeze,
    to_binary,
    to_matrix,
    to_vectors,
    decompress_doubles,
)
from rankfactor.functions.update_rules import (
    UpdateRule,
    compute_entry_errors,
    split_columns,
)

VECTORS_SCHEMA = "side STRING, id BIGINT, factors ARRAY<DOUBLE>, routes ARRAY<INT>"
PARCELS_SCHEMA = "block INT, sides BINARY, ids BINARY, factors BINARY, n_routes BINARY, routes BINARY"
PACKED_SCHEMA = (
    "route INT, own_ids ARRAY<BIGINT>, other_ids ARRAY<BIGINT>,"
    " counts BINARY, other_positions BINARY, weights BINARY"
)
ERRORS_SCHEMA = "model INT, n BIGINT, squared_error DOUBLE"
GRAM_SCHEMA = "cell BIGINT, value DOUBLE"

# A route, ``phase * blocks + block``, encodes which block needs a vector in which phase. This
# special phase routes a master to its owning block, and applies in every step.
HOME_PHASE = -1

# Entries are processed in chunks of about this many vector values, to fit in the CPU cache.
_CHUNK_VALUES = 1 << 17

BlockTask = Callable[[pa.Table, pa.Table], pa.Table]
BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Vectors(NamedTuple):
    """A columnar batch of vectors. ``sides`` holds one-letter codes; ``routes`` is flattened."""

    sides: np.ndarray
    ids: np.ndarray
    factors: np.ndarray
    n_routes: np.ndarray
    routes: np.ndarray

    @classmethod
    def of_rows(cls, rows: pa.RecordBatch, k: int) -> "Vectors":
        sides = from_binary(rows["side"].cast(pa.binary()), np.uint8)
        routes = rows["routes"]
        factors = to_matrix(rows["factors"], k)
        n_routes = routes.value_lengths().to_numpy()
        return cls(
            sides, rows["id"].to_numpy(), factors, n_routes, routes.flatten().to_numpy()
        )

    @classmethod
    def of_parcels(cls, messages: pa.Table, k: int) -> "Vectors":
        dtypes = {
            "sides": np.uint8,
            "ids": np.int64,
            "n_routes": np.int32,
            "routes": np.int32,
        }
        metadata = {
            name: from_binary(messages[name], dtype) for name, dtype in dtypes.items()
        }
        return cls(
            factors=_decode_message_values(messages, k).reshape(-1, k), **metadata
        )

    def masters(self) -> tuple["Vectors", np.ndarray]:
        """Return a writable copy of the master vectors and their row indices in this batch."""
        rows = np.flatnonzero(self.n_routes)
        return Vectors(*(values[rows] for values in self[:-1]), self.routes), rows

    def to_rows(self) -> pa.Table:
        """Convert to a table with one row per vector."""
        offsets = np.append(0, np.cumsum(self.n_routes)).astype(np.int32)
        return pa.table(
            {
                "side": pa.array(self.sides.view("S1")).cast(pa.string()),
                "id": self.ids,
                "factors": to_vectors(self.factors),
                "routes": pa.ListArray.from_arrays(offsets, self.routes),
            }
        )

    def to_parcels(self, phase: int, blocks: int) -> pa.Table:
        """Build one message per destination block.

        Masters go to their owning blocks, and replicas to the blocks that read them in ``phase``.
        """
        phases, targets = np.divmod(self.routes, blocks)
        active = np.flatnonzero((phases == phase) | (phases == HOME_PHASE))
        active = active[np.argsort(targets[active], kind="stable")]
        rows = np.repeat(np.arange(len(self.ids)), self.n_routes)[active]
        n_routes = self.n_routes[rows] * (phases[active] == HOME_PHASE)
        shifts = np.repeat(
            np.cumsum(self.n_routes)[rows] - np.cumsum(n_routes), n_routes
        )
        routes = self.routes[shifts + np.arange(len(shifts))]

        block, starts, sizes = np.unique(
            targets[active], return_index=True, return_counts=True
        )
        factors = (
            self.factors.take(rows[i : i + n], axis=0) for i, n in zip(starts, sizes)
        )
        return pa.table(
            {
                "block": block,
                "sides": to_binary(self.sides[rows], sizes),
                "ids": to_binary(self.ids[rows], sizes),
                "factors": arrays_to_binary(map(squeeze, factors)),
                "n_routes": to_binary(n_routes, sizes),
                "routes": to_binary(routes, np.add.reduceat(n_routes, starts)),
            }
        )

    def find(self, ids: np.ndarray, side: str) -> np.ndarray:
        """Return the row indices of the vectors with these ids on the given side."""
        side_rows = np.flatnonzero(self.sides == ord(side))
        return side_rows[find_indices(ids, self.ids[side_rows])]


def pack(entries: pa.Table) -> pa.Table:
    """Pack a block's entries into one row in compressed sparse row (CSR) form for fast rereads."""
    own = entries["own"].to_numpy()
    order = np.argsort(own, kind="stable")
    own_ids, counts = np.unique(own[order], return_counts=True)
    other_ids, other_positions = np.unique(
        entries["other"].to_numpy()[order], return_inverse=True
    )
    return pa.table(
        {
            "route": entries["route"][:1],
            "own_ids": to_vectors(own_ids[None, :]),
            "other_ids": to_vectors(other_ids[None, :]),
            "counts": [counts.astype(np.int32).tobytes()],
            "other_positions": [other_positions.astype(np.int32).tobytes()],
            "weights": [entries["weight"].to_numpy()[order].tobytes()],
        }
    )


def make_send_task(k: int, phase: int, blocks: int) -> BatchTask:
    """Build a task that converts master vector rows to the messages for ``phase``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from Vectors.of_rows(batch, k).to_parcels(phase, blocks).to_batches()

    return send


def make_update_task(
    rule: UpdateRule, sides: tuple[str, str], emit: Callable[[Vectors], pa.Table]
) -> BlockTask:
    """Build a task that updates a block's ``sides[0]`` vectors from its ``sides[1]`` vectors.

    The read-only replicas are freed before ``emit`` builds the output from the masters.
    """

    def update(packed: pa.Table, messages: pa.Table) -> Vectors:
        vectors = Vectors.of_parcels(messages, rule.k)
        updated, master_rows = vectors.masters()
        for rows, own, sums in _iter_partial_sums(rule, packed, vectors, sides):
            updated.factors[master_rows.searchsorted(rows)] = rule.update(own, sums)
        return updated

    return lambda packed, messages: emit(update(packed, messages))


def make_cold_update_task(
    rule: UpdateRule, sides: tuple[str, str], hot_ids: np.ndarray
) -> BlockTask:
    """Like :func:`make_update_task`, but defer the hot ids and mark their rows as ``pending``.

    The pending rows are their master vectors and this block's partial sums, which have no routes.
    """

    def update(packed: pa.Table, messages: pa.Table) -> pa.Table:
        vectors = Vectors.of_parcels(messages, rule.k)
        (updated, master_rows), partials = vectors.masters(), []
        is_hot = np.isin(vectors.ids, hot_ids) & (vectors.sides == ord(sides[0]))
        for rows, own, sums in _iter_partial_sums(rule, packed, vectors, sides):
            hot = is_hot[rows]
            updated.factors[master_rows.searchsorted(rows[~hot])] = rule.update(
                own[~hot], sums[~hot]
            )
            partials.append(
                _build_partial_sums_table(sides[0], vectors.ids[rows[hot]], sums[hot])
            )
        rows = pa.concat_tables([updated.to_rows(), *partials])
        pending = np.ones(rows.num_rows, bool)
        pending[: len(master_rows)] = is_hot[master_rows]
        return rows.combine_chunks().append_column("pending", [pending])

    return update


def merge_hot_task(rule: UpdateRule, side: str, finish: bool) -> BatchTask:
    """Build a task that incrementally aggregates the partial sums of each hot id.

    If ``finish`` is set, the task also updates the master vectors from the totals.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.zeros(0, np.int64)
        totals = np.zeros((0, rule.n_sums))
        masters = []
        for batch in batches:
            is_partial = pc.equal(pc.list_value_length(batch["routes"]), 0)
            masters.append(batch.filter(pc.invert(is_partial)))
            partials = batch.filter(is_partial)
            summands = np.vstack([totals, to_matrix(partials["factors"], rule.n_sums)])
            ids, inverse = np.unique(
                np.append(ids, partials["id"].to_numpy()), return_inverse=True
            )
            totals = np.zeros((len(ids), rule.n_sums))
            np.add.at(totals, inverse, summands)
        if not finish:
            yield from [
                *masters,
                *_build_partial_sums_table(side, ids, totals).to_batches(),
            ]
            return
        for batch in masters:
            vectors = Vectors.of_rows(batch, rule.k)
            updated = vectors.factors.copy()
            mask = np.isin(vectors.ids, ids)
            updated[mask] = rule.update(
                updated[mask], totals[ids.searchsorted(vectors.ids[mask])]
            )
            yield from vectors._replace(factors=updated).to_rows().to_batches()

    return merge


def make_error_task(widths: list[int], own_side: str, other_side: str) -> BlockTask:
    """Build a task that sums the squared errors of a block's entries for each model.

    The models' factors are concatenated column-wise, with the given ``widths``.
    """

    def sum_squared_errors(packed: pa.Table, messages: pa.Table) -> pa.Table:
        n, totals = 0, np.zeros(len(widths))
        chunks = _iter_entry_chunks(
            packed, Vectors.of_parcels(messages, sum(widths)), own_side, other_side
        )
        batches = ((own, *batch) for _, own, entries in chunks for batch in entries)
        for own, counts, others, weights in batches:
            n += len(weights)
            models = zip(split_columns(own, widths), split_columns(others, widths))
            totals += [
                np.square(compute_entry_errors(f, counts, g, weights)).sum()
                for f, g in models
            ]
        model_ids = np.arange(len(widths), dtype=np.int32)
        return pa.table(
            {"model": model_ids, "n": [n] * len(widths), "squared_error": totals}
        )

    return sum_squared_errors


def make_gram_task(k: int) -> BatchTask:
    """Build a task that emits a partition's partial Gram matrix of ``factors``, a row per cell."""

    def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            vectors = to_matrix(batch["factors"], k)
            total += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(k * k), "value": total.ravel()})

    return compute_gram


def _decode_message_values(messages: pa.Table, k: int) -> np.ndarray:
    """Decode all message values into one flat array, avoiding a copy if none are compressed."""
    payloads = messages["factors"]
    bounds = k * np.append(
        0, np.cumsum(pc.binary_length(messages["sides"]), dtype=np.int64)
    )
    if np.sum(pc.binary_length(payloads).to_numpy()) == 8 * bounds[-1]:
        return from_binary(payloads, np.float64)
    values = np.empty(bounds[-1])
    for row, (start, stop) in enumerate(pairwise(bounds)):
        decompress_doubles(
            from_binary(payloads.slice(row, 1), np.uint8), values[start:stop]
        )
    return values


def _iter_partial_sums(
    rule: UpdateRule, packed: pa.Table, vectors: Vectors, sides: tuple[str, str]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``rows, own, sums`` for each chunk of the block's own ids."""
    for rows, own, entries in _iter_entry_chunks(packed, vectors, *sides):
        yield rows, own, reduce(np.add, (rule.sums(own, *batch) for batch in entries))


def _iter_entry_chunks(
    packed: pa.Table, vectors: Vectors, own_side: str, other_side: str
) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, ...]]]]:
    """Yield ``rows, own, entries`` for each chunk of the block's own ids.

    ``entries`` yields batches of ``counts, others, weights``. A high-degree id gets its own chunk,
    split into several batches.
    """
    if not packed.num_rows:
        return
    values = vectors.factors
    k = vectors.factors.shape[1]
    own_rows = vectors.find(packed["own_ids"][0].values.to_numpy(), own_side)
    other_rows = vectors.find(packed["other_ids"][0].values.to_numpy(), other_side)
    counts = from_binary(packed["counts"], np.int32)
    other_positions = from_binary(packed["other_positions"], np.int32)
    weights = from_binary(packed["weights"], np.float64)

    offsets = np.concatenate([[0], np.cumsum(counts)])
    step = max(1, _CHUNK_VALUES // k)

    def iter_batches(first: int, stop: int) -> Iterator[tuple[np.ndarray, ...]]:
        for start in range(offsets[first], offsets[stop], 2 * step):
            span = slice(start, min(start + 2 * step, offsets[stop]))
            others = values.take(other_rows[other_positions[span]], axis=0)
            yield np.minimum(counts[first:stop], len(others)), others, weights[span]

    chunk_starts = np.flatnonzero(
        (np.diff(offsets[:-1] // step, prepend=-1) > 0) | (counts > step)
    )
    for first, stop in pairwise([*chunk_starts, len(counts)]):
        rows = own_rows[first:stop]
        yield rows, values[rows], iter_batches(first, stop)


def _build_partial_sums_table(side: str, ids: np.ndarray, sums: np.ndarray) -> pa.Table:
    empty_routes = to_vectors(np.zeros((len(ids), 0), np.int32))
    sides = pa.repeat(side, len(ids))
    return pa.table(
        {"side": sides, "id": ids, "factors": to_vectors(sums), "routes": empty_routes}
    )


register_module_by_value(__name__)
