"""Per-block PageRank tasks, run on executors by :mod:`rankfactor.operators.packed`.

Layout, scores and messages are serialised as named arrays, scoped to a ``tile`` or a whole block. A
tile holds edges from one block to another, and has the id ``(piece * blocks + receiver) * blocks +
sender``. Each of its messages sums over a segment of ``sources`` and is delivered to a segment of
``targets``. A block's vertices are sorted by id; scores have one column per walk.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from rankfactor.functions.arrays import (
    from_byte_planes,
    arrays_to_binary,
    register_module_by_value,
    squeeze,
    to_byte_planes,
    decompress_doubles,
)

ARRAYS_SCHEMA = "block INT, tile BIGINT, name STRING, content BINARY"
STATE_SCHEMA = f"{ARRAYS_SCHEMA}, figures ARRAY<DOUBLE>"
# Per walk: the L1 change, the total score, the total score of dangling vertices, the total of
# ``dead_end_sums``, and the number of scores that may still increase.
N_METRICS = 5

_WHOLE_BLOCK = -1
_COVER_PASSES = 3

# (destination block, tile, name, array)
ArrayRecord = tuple[int, int, str, np.ndarray]
BlockTask = Callable[[pa.Table, pa.Table], pa.Table]


class _ArrayLookup:
    """Looks up a table's arrays by name and tile. Missing arrays are read as empty."""

    def __init__(self, table: pa.Table):
        self._contents = table["content"]
        self._rows = defaultdict(dict)
        keys = zip(table["name"].to_pylist(), table["tile"].to_pylist())
        for row, (name, tile) in enumerate(keys):
            self._rows[name][tile] = row

    def tiles(self, name: str) -> list[int]:
        return sorted(self._rows[name])

    def read(
        self, name: str, tile: int = _WHOLE_BLOCK, dtype: type = np.float64
    ) -> np.ndarray:
        row = self._rows[name].get(tile)
        return np.frombuffer(
            b"" if row is None else self._contents[row].as_buffer(), dtype
        )

    def flags(self, name: str, tile: int, count: int) -> np.ndarray:
        return np.unpackbits(self.read(name, tile, np.uint8), count=count).view(bool)


def make_pack_task(blocks: int) -> Callable[[pa.Table], pa.Table]:
    """Build a task that packs a tile's edges into sender ``sources`` and receiver ``targets``.

    A message is either the sum for one destination, or one source's score, shared by all of that
    source's edges in the tile.
    """

    def pack_tile(edges: pa.Table) -> Iterator[ArrayRecord]:
        tile = edges["tile"][0].as_py()
        sender, receiver = _get_tile_blocks(tile, blocks)
        src, dst, weight = (edges[name].to_numpy() for name in ("src", "dst", "weight"))
        by_source = _covered_by_source(src, dst)
        keys = np.where(by_source, src, dst)
        order = np.lexsort((keys, by_source))
        by_source = by_source[order]
        keys = keys[order]
        weight = weight[order]
        first = np.append(
            True, (keys[1:] != keys[:-1]) | (by_source[1:] != by_source[:-1])
        )
        src_mask = first | ~by_source
        dst_mask = first | by_source
        yield sender, tile, "sources", to_byte_planes(src[order[src_mask]])
        yield sender, tile, "first_sources", np.packbits(first[src_mask])
        yield receiver, tile, "targets", to_byte_planes(dst[order[dst_mask]])
        yield receiver, tile, "first_targets", np.packbits(first[dst_mask])
        if (weight != 1).any():
            # A per-source message uses the largest absolute weight; each edge gets a fraction of it.
            max_weight = np.maximum.reduceat(abs(weight), np.flatnonzero(first))[
                first.cumsum() - 1
            ]
            ratios = np.ones(len(weight))
            np.divide(
                weight, max_weight, out=ratios, where=by_source & (max_weight > 0)
            )
            yield sender, tile, "weights", np.where(by_source, max_weight, weight)[
                src_mask
            ]
            yield receiver, tile, "parts", ratios[dst_mask]
        if (weight < 0).any():
            yield sender, tile, "signed", np.zeros(0)

    return lambda edges: _table(pack_tile(edges))


def make_index_task(n_walks: int, blocks: int) -> BlockTask:
    """Build a task that maps a block's vertex ids to local indices and normalises its weights.

    Each tile's sender and receiver also get a ``final`` mask, which marks the messages whose only
    target is a dangling vertex.
    """

    def build_layout(vertices: pa.Table, packed: _ArrayLookup) -> Iterator[ArrayRecord]:
        vertices, block = vertices.sort_by("id"), vertices["block"][0].as_py()
        ids = vertices["id"].to_numpy()
        out_weight = vertices["out_weight"].to_numpy()

        def get_local_indices(name: str, tile: int) -> np.ndarray:
            vertex_ids = from_byte_planes(packed.read(name, tile, np.uint8), np.int64)
            return ids.searchsorted(vertex_ids).astype(np.int32)

        yield block, _WHOLE_BLOCK, "out_weight", out_weight
        for name in ("scores", "resets"):
            columns = [vertices[f"{name}_{walk}"].to_numpy() for walk in range(n_walks)]
            yield block, _WHOLE_BLOCK, name, np.column_stack(columns)
        for name in ("first_sources", "first_targets", "parts", "signed"):
            for tile in packed.tiles(name):
                yield block, tile, name, packed.read(name, tile, np.uint8)
        for tile in packed.tiles("sources"):
            yield block, tile, "sources", (
                sources := get_local_indices("sources", tile)
            )
            if len(weights := packed.read("weights", tile)):
                with np.errstate(divide="raise", invalid="raise"):
                    shares = weights / out_weight[sources]
                yield block, tile, "shares", shares
        for tile in packed.tiles("targets"):
            yield block, tile, "targets", (
                targets := get_local_indices("targets", tile)
            )
            first = packed.flags("first_targets", tile, len(targets))
            to_dangling = np.append(first[1:], True)[first] & (
                out_weight[targets[first]] == 0
            )
            for endpoint in set(_get_tile_blocks(tile, blocks)):
                yield endpoint, tile, "final", np.packbits(to_dangling)

    return lambda vertices, packed: _table(build_layout(vertices, _ArrayLookup(packed)))


def make_step_task(
    n_walks: int, blocks: int, rules: dict[int, tuple[float, float]]
) -> BlockTask:
    """Build a task that updates a block's scores from incoming messages and propagates them.

    ``rules`` maps each active walk to its damping factor and per-vertex reset score. If it is
    empty, the scores are propagated unchanged. If all walks are active, ``sums`` alone determines
    the new scores of all non-dangling vertices, and therefore all new messages.
    """

    def run_step(layout_table: pa.Table, messages: pa.Table) -> pa.Table:
        block = layout_table["block"][0].as_py()
        layout = _ArrayLookup(layout_table)
        incoming = _ArrayLookup(messages)
        resets = layout.read("resets", dtype=bool).reshape(-1, n_walks)
        prev_scores = (
            incoming.read("scores")
            if incoming.tiles("scores")
            else np.zeros(resets.size)
        )
        prev_scores = prev_scores.reshape(resets.shape)
        scores = prev_scores.copy()
        dangling_inflow = np.zeros(n_walks)
        received = (
            _sum_incoming_messages(layout, incoming, *prev_scores.shape)
            if rules
            else None
        )
        for walk, (damping, reset) in rules.items():
            scores[:, walk] = damping * received[walk] + reset * resets[:, walk]

        def emit_state() -> Iterator[ArrayRecord]:
            yield block, _WHOLE_BLOCK, "scores", scores
            for tile, sums in _iter_outgoing_messages(layout, scores):
                to_dangling = layout.flags("final", tile, len(sums))
                dangling_inflow[:] += sums[to_dangling].sum(axis=0)
                for name, mask in (
                    ("sums", ~to_dangling),
                    ("dead_end_sums", to_dangling),
                ):
                    if mask.any():
                        yield _get_tile_blocks(tile, blocks)[1], tile, name, squeeze(
                            sums[mask]
                        )

        arrays = _table(emit_state())
        is_dangling = layout.read("out_weight") == 0
        metrics = [
            float(np.sum(values))
            for before, after, inflow in zip(prev_scores.T, scores.T, dangling_inflow)
            for values in (
                np.abs(after - before),
                after,
                after[is_dangling],
                inflow,
                len(after) if layout.tiles("signed") else ~(after <= before),
            )
        ]
        metrics = pa.array(
            [metrics] + [[]] * (arrays.num_rows - 1), pa.list_(pa.float64())
        )
        return arrays.append_column("figures", metrics)

    return run_step


def make_unpack_task(score_cols: list[str]) -> BlockTask:
    """Build a task that unpacks a block's scores into ``score_cols`` of its vertex table."""

    def unpack(vertices: pa.Table, state: pa.Table) -> pa.Table:
        vertices = vertices.drop_columns("block").sort_by("id")
        scores = _ArrayLookup(state).read("scores").reshape(-1, len(score_cols)).T
        vertex_columns = dict(zip(vertices.column_names, vertices.columns))
        return pa.table(vertex_columns | dict(zip(score_cols, scores)))

    return unpack


def _covered_by_source(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a mask of the edges grouped into messages by source rather than by destination.

    The messages form a small vertex cover. If a vertex has only one uncovered edge, its neighbor
    is chosen, which is never worse. Remaining edges are covered by the side with fewer vertices.
    """
    rows, columns = (np.unique(ids, return_inverse=True)[1] for ids in (src, dst))
    pairs = np.sort(rows * len(src) + columns)
    left, right = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(src))
    src_cover, dst_cover = np.zeros((2, len(src)), bool)
    for _ in range(_COVER_PASSES):
        dst_cover[right[np.bincount(left)[left] == 1]] = True
        left = left[~dst_cover[right]]
        right = right[~dst_cover[right]]
        src_cover[left[np.bincount(right)[right] == 1]] = True
        left, right = left[~src_cover[left]], right[~src_cover[left]]
    src_cover[left] = np.count_nonzero(np.bincount(left)) < np.count_nonzero(
        np.bincount(right)
    )
    return src_cover[rows]


def _sum_incoming_messages(
    layout: _ArrayLookup, incoming: _ArrayLookup, n_vertices: int, n_walks: int
) -> np.ndarray:
    """Sum the in-edge contributions to each vertex, per walk."""
    received = np.zeros((n_walks, n_vertices))
    for tile in layout.tiles("targets"):
        targets = layout.read("targets", tile, np.int32)
        ratios = layout.read("parts", tile)
        msg_idx = layout.flags("first_targets", tile, len(targets)).cumsum() - 1
        to_dangling = layout.flags("final", tile, msg_idx[-1] + 1)
        sums = np.zeros((n_walks, len(to_dangling)))
        for name, mask in (("sums", ~to_dangling), ("dead_end_sums", to_dangling)):
            if len(content := incoming.read(name, tile, np.uint8)):
                values = decompress_doubles(
                    content, np.empty(np.count_nonzero(mask) * n_walks)
                )
                sums[:, mask] = values.reshape(-1, n_walks).T
        for totals, values in zip(received, sums):
            np.add.at(
                totals,
                targets,
                values[msg_idx] * ratios if len(ratios) else values[msg_idx],
            )
    return received


def _iter_outgoing_messages(
    layout: _ArrayLookup, scores: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the messages of each outgoing tile. Tiles without ``shares`` have unit weights."""
    out_weight = layout.read("out_weight")[:, None]
    with np.errstate(all="ignore"):
        unit_contribs = scores / out_weight
    for tile in layout.tiles("sources"):
        sources = layout.read("sources", tile, np.int32)
        shares = layout.read("shares", tile)
        if len(shares):
            contribs = scores.take(sources, axis=0) * shares[:, None]
        else:
            contribs = unit_contribs.take(sources, axis=0)
        starts = np.flatnonzero(layout.flags("first_sources", tile, len(sources)))
        yield tile, np.add.reduceat(contribs, starts)


def _get_tile_blocks(tile: int, blocks: int) -> tuple[int, int]:
    """Return the sender and receiver blocks of a tile."""
    return tile % blocks, tile // blocks % blocks


def _table(records: Iterable[ArrayRecord]) -> pa.Table:
    keys = []

    def iter_arrays() -> Iterator[np.ndarray]:
        for *key, values in records:
            keys.append(key)
            yield values

    content = arrays_to_binary(iter_arrays())
    blocks, tiles, names = zip(*keys)
    return pa.table(
        {
            "block": np.int32(blocks),
            "tile": np.int64(tiles),
            "name": names,
            "content": content,
        }
    )


register_module_by_value(__name__)
