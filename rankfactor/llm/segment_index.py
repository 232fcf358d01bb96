"""In-memory edit-distance similarity join over lines, for any edit threshold.

Each line is split into more segments than its edit threshold. An edit changes at most one segment,
so a similar line contains the surplus segments unchanged and near their original positions (based
on Li, Deng, Wang and Feng, *Pass-Join: A Partition-based Method for Similarity Joins*, 2011). A few
surplus segments are selective enough, so a line's most frequent segments are not indexed. All
segments in an index have the same width, so a line needs one probe per character at any threshold.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankfactor.llm.edit_distance import are_within

Pairs = tuple[np.ndarray, np.ndarray]

# Odd base for the polynomial substring hash. A collision only adds a candidate.
_BASE = np.uint32(0x9E3779B1)
# Number of characters packed into one integer to initialize the hash.
_WORD = 4
# Batch size in characters, matches or pairs, chosen to fit the CPU cache.
_STEP = 1 << 18
# Batch size, in characters, for vectorized pair verification.
_VERIFIED_STEP = 1 << 18
# A line with more matches per character than this is "hot" and is checked against a sample first.
_CROWDED = 8
_FIRST_TRIES = 8
# Slots with at most this many entries are scanned in full, without skipping any cluster.
_FEW_ENTRIES = 16


class Segmentation(NamedTuple):
    """Edit threshold and the segmentation scheme that finds all pairs of lines within it."""

    max_edits: int | None
    chars_per_edit: int

    def edits(self, shorter_len: np.ndarray | int) -> np.ndarray | int:
        """Return the edit threshold for a pair of lines, given the length of the shorter one."""
        edits = shorter_len // self.chars_per_edit
        return edits if self.max_edits is None else np.minimum(edits, self.max_edits)

    def spare(self, shorter_len: np.ndarray) -> np.ndarray:
        """Return how many surplus segments to index: more than typically match by chance."""
        edits = self.edits(shorter_len)
        return np.clip(edits, 1, 2) + edits // 64

    def width(self, lengths: np.ndarray) -> int:
        """Return a width that gives every line its surplus segments, and long lines some extra."""
        edits = self.edits(lengths)
        return max(
            1, int((lengths // (edits + self.spare(lengths) + edits // 32)).min())
        )

    def in_place(
        self,
        shorter_len: np.ndarray,
        longer_len: np.ndarray,
        width: int,
        i: np.ndarray,
        pos: np.ndarray,
    ) -> np.ndarray:
        """Check whether segment ``i`` of the shorter line may match at ``pos`` in the longer one.

        Enough unchanged segments have no more edits than segments on either side of them, which
        bounds their shift from both ends.
        """
        shift = pos - i * width
        left_shift = abs(shift)
        right_shift = abs(longer_len - shorter_len - shift)
        allowed = (shorter_len <= longer_len) & (
            left_shift + right_shift <= self.edits(shorter_len)
        )
        return allowed & (left_shift <= i) & (right_shift < shorter_len // width - i)


class SegmentIndex:
    """Inverted segment index over the ``indexed`` subset of distinct lines, identified by row.

    Positions are bucketed into zones relative to the line's midpoint, and a segment gets one key
    per zone it can shift into. A rank bitmap maps the keys in use to consecutive slots.
    """

    def __init__(
        self, texts: pa.Array, indexed: np.ndarray, segmentation: Segmentation
    ):
        self._texts = texts
        self._segmentation = segmentation
        self._lengths = pc.utf8_length(texts).to_numpy().astype(np.int32)
        self._classes = np.arange(len(texts))
        self._members = {}

        self._indexed = indexed[np.argsort(self._lengths[indexed], kind="stable")]
        self._indexed_lengths = lengths = self._lengths[self._indexed]
        self._reaches = lengths + segmentation.edits(lengths)
        self._width = segmentation.width(lengths)
        self._zone = 2 * int(segmentation.edits(lengths.max())) + 1
        # An entry is encoded as: line's rank by length * stride + segment index.
        self._stride = int(lengths.max()) // self._width + 1
        if len(indexed) * self._stride >= 1 << 31:
            raise ValueError("too many segments for one index")
        self._bits = min(32, int(16 * (lengths // self._width).sum() + 32).bit_length())
        self._entries, keys = self._sorted_entries()
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        self._table = _build_rank_bitmap(keys, self._bits)
        del keys
        self._bounds = np.arange(len(is_boundary), dtype=np.uint32)[is_boundary]

    def links(self, probe_lines: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield edges connecting each probe line to all similar indexed lines up to its length.

        Near-duplicates are not compared pairwise: each links to a few, then skips its own cluster.
        """
        hot_lines = [probe_lines[:0]]
        yield from self._verified(self._first_candidates(probe_lines, hot_lines))
        if len(lines := np.concatenate(hot_lines)):
            yield from self._verified(self._candidates_of_other_classes(lines))

    def _first_candidates(
        self, probe_lines: np.ndarray, hot_lines: list[np.ndarray]
    ) -> Iterator[Pairs]:
        """Yield candidate pairs. Hot lines get only a sample and are appended to ``hot_lines``."""
        rng = np.random.default_rng(0)
        for part in _iter_batch_slices(self._lengths[probe_lines]):
            lines = probe_lines[part]
            hit_counts, positions, slots = self._probes(lines)
            starts, sizes = self._runs(slots)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            ends = offsets[np.cumsum(hit_counts)]
            match_counts = np.diff(ends, prepend=0)
            if (is_hot := match_counts // _CROWDED > self._lengths[lines]).any():
                hot_lines.append(lines[is_hot])
                hot_rows = np.flatnonzero(is_hot).repeat(_FIRST_TRIES)
                sampled = ends[hot_rows] - 1 - rng.integers(match_counts[hot_rows])
                run = offsets.searchsorted(sampled, "right") - 1
                entries = self._entries[starts[run] + sampled - offsets[run]]
                yield lines[hot_rows], self._indexed[entries // self._stride]
                sizes[is_hot.repeat(hit_counts)] = 0
            yield from self._candidates(lines, hit_counts, positions, starts, sizes)

    def _candidates_of_other_classes(self, lines: np.ndarray) -> Iterator[Pairs]:
        keys = self._order_by_class()
        cluster_ids = self._classes.copy()
        for part in _iter_batch_slices(self._lengths[lines]):
            hit_counts, positions, slots = self._probes(lines[part])
            starts, sizes = self._runs(slots)
            own_keys = slots << 32 | cluster_ids[lines[part]].repeat(hit_counts)
            base = keys.searchsorted(slots << 32)
            skip_start = keys.searchsorted(own_keys) - base
            skip_end = keys.searchsorted(own_keys, "right") - base
            starts = np.column_stack([starts, starts + skip_end]).ravel()
            sizes = np.column_stack([skip_start, sizes - skip_end]).ravel()
            yield from self._candidates(
                lines[part], 2 * hit_counts, positions.repeat(2), starts, sizes
            )

    def _order_by_class(self) -> np.ndarray:
        """Sort each large slot's entries by cluster and return their (slot, cluster) keys."""
        slots = np.flatnonzero(np.diff(self._bounds) > _FEW_ENTRIES)
        starts, sizes = self._runs(slots)
        keys, offset = np.empty(sizes.sum(), np.int64), 0
        for part in _iter_batch_slices(sizes):
            indices = _concat_ranges(starts[part], sizes[part])
            entries = self._entries[indices]
            batch_keys = (slots[part] << 32).repeat(sizes[part])
            batch_keys |= self._classes[self._indexed[entries // self._stride]]
            order = np.argsort(batch_keys)
            self._entries[indices], keys[offset : offset + len(order)] = (
                entries[order],
                batch_keys[order],
            )
            offset += len(order)
        return keys

    def _hashes(self, lines: np.ndarray, width: int) -> np.ndarray:
        """Hash the substring of length ``width`` starting at each character of the lines."""
        is_contiguous = len(lines) and (np.diff(lines) == 1).all()
        texts = (
            self._texts.slice(lines[0], len(lines))
            if is_contiguous
            else self._texts.take(lines)
        )
        covered = min(width, _WORD)
        multiplier = int(_BASE)
        chars = _get_last_bytes(texts, max(width, _WORD) - 1)
        hashes = np.ndarray(len(chars) - _WORD + 1, "<u4", chars, strides=1).copy()
        if covered < _WORD:
            hashes &= (1 << 8 * covered) - 1
        while step := min(covered, width - covered):
            shifted = hashes[step:]
            hashes = hashes[:-step] * np.uint32(multiplier)
            hashes += shifted
            covered = covered + step
            multiplier = pow(multiplier, 2, 1 << 32)
        hashes *= _BASE
        return hashes

    def _keys(self, hashes: np.ndarray, mid_offsets: np.ndarray) -> np.ndarray:
        """Compute keys from substring hashes and offsets from the midpoint, in half characters.

        Keys for the same substring are adjacent, so frequent substrings stay in the CPU cache.
        """
        keys = (mid_offsets // self._zone).astype(np.uint32)
        keys += hashes >> 32 - self._bits
        keys &= (1 << self._bits) - 1
        return keys

    def _segments(self, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's row in a batch of indexed lines and its index within that line."""
        counts = self._indexed_lengths[part] // self._width
        return np.arange(len(counts)).repeat(counts), _concat_ranges(0, counts)

    def _filed(self) -> Iterator[np.ndarray]:
        """Yield the rarest segments of every indexed line, packed as ``key << 32 | entry``."""
        parts = list(_iter_batch_slices(self._indexed_lengths))
        hashes = []
        bucket_shift = 32 - (self._bits - 5)
        bucket_counts = np.zeros(1 << 32 - bucket_shift, np.int32)
        for part in parts:
            lengths, (row, i) = self._indexed_lengths[part], self._segments(part)
            starts = (np.cumsum(lengths) - lengths)[row] + i * self._width
            hashes.append(self._hashes(self._indexed[part], self._width)[starts])
            np.add.at(bucket_counts, hashes[-1] >> bucket_shift, np.int32(1))
        for part, batch_hashes in zip(parts, hashes):
            lengths, (row, i) = self._indexed_lengths[part], self._segments(part)
            edits = self._segmentation.edits(lengths)
            by_frequency = np.argsort(
                row << 32 | bucket_counts.take(batch_hashes >> bucket_shift)
            )
            selected = by_frequency[
                i < (edits + self._segmentation.spare(lengths))[row]
            ]
            row, i, batch_hashes = row[selected], i[selected], batch_hashes[selected]
            entries = (part.start + row) * self._stride + i
            # An edit shifts a segment by at most half a character relative to the line's midpoint.
            mid_offsets, edits = 2 * i * self._width - lengths[row], edits[row]
            low, high = (
                self._keys(batch_hashes, mid_offsets + shift)
                for shift in (-edits, edits)
            )
            yield low.astype(np.int64) << 32 | entries
            yield (high.astype(np.int64) << 32 | entries)[high != low]

    def _sorted_entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all entries and their keys, sorted by key."""
        packed = np.empty(2 * (self._indexed_lengths // self._width).sum(), np.uint64)
        offset = 0
        for batch in self._filed():
            packed[offset : offset + len(batch)] = batch
            offset += len(batch)
        packed = packed[:offset]
        packed.sort()
        entries = packed.astype(np.int32)
        packed >>= 32
        return entries, packed.astype(np.uint32)

    def _probes(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probe the index and return the hit count per line and each hit's position and slot."""
        lengths = self._lengths[lines]
        hashes = self._hashes(lines, self._width)
        ends = np.cumsum(lengths, dtype=np.int32)
        mid_offsets = np.arange(0, 2 * len(hashes), 2, np.int32)
        mid_offsets -= (2 * ends - lengths).repeat(lengths)
        keys = self._keys(hashes, mid_offsets)
        words = self._table.take(keys >> 5)
        prefix_bits = words.astype(np.uint32) << (~keys & 31)
        hits = np.flatnonzero(prefix_bits >= 1 << 31)
        slots = (words.take(hits) >> 32) + np.bitwise_count(prefix_bits.take(hits)) - 1
        hit_counts = np.diff(hits.searchsorted(ends), prepend=0)
        return (
            hit_counts,
            hits.astype(np.int32) - (ends - lengths).repeat(hit_counts),
            slots,
        )

    def _runs(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and entry count of each slot."""
        starts = self._bounds.take(slots).astype(np.int64)
        return starts, self._bounds[1:].take(slots) - starts

    def _in_reach(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per line, the range of entries whose lines are neither longer nor too short."""
        start = self._reaches.searchsorted(self._lengths[lines])
        stop = self._indexed_lengths.searchsorted(self._lengths[lines], "right")
        return (
            start.astype(np.int32) * self._stride,
            stop.astype(np.int32) * self._stride,
        )

    def _candidates(
        self,
        lines: np.ndarray,
        run_counts: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[Pairs]:
        """Scan each line's entry runs and yield pairs with enough aligned segments, best first.

        If a line continues into the next batch, its partial match counts are carried over.
        """
        run_lines, (lower, upper) = lines.repeat(run_counts), self._in_reach(lines)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        ends = offsets[np.cumsum(run_counts)]
        shifts = starts - offsets[:-1]
        carry_pairs = carry_counts = np.zeros(0, np.int64)
        for part in _iter_batch_slices(sizes):
            start = offsets[part.start]
            stop = offsets[part.stop]
            run = np.arange(part.start, part.stop).repeat(sizes[part])
            entries = self._entries.take(shifts.take(run) + np.arange(start, stop))
            match_counts = np.diff(ends.clip(start, stop), prepend=start)
            in_range = (entries >= lower.repeat(match_counts)) & (
                entries < upper.repeat(match_counts)
            )
            in_range = np.flatnonzero(in_range)
            run = run.take(in_range)
            entries = entries.take(in_range)
            probe = run_lines.take(run)
            candidate = entries // self._stride
            lengths = self._indexed_lengths.take(candidate), self._lengths.take(probe)
            locations = entries - candidate * self._stride, positions.take(run)
            aligned = np.flatnonzero(
                self._segmentation.in_place(*lengths, self._width, *locations)
            )
            new_pairs = probe.take(aligned) << 32 | candidate.take(aligned)
            pairs, pair_counts = np.unique(
                np.concatenate([carry_pairs, new_pairs]), return_counts=True
            )
            pair_counts[pairs.searchsorted(carry_pairs)] += carry_counts - 1
            probe, candidate = pairs >> 32, pairs & 0xFFFFFFFF
            is_partial = probe == (
                run_lines[part.stop] if part.stop < len(run_lines) else -1
            )
            carry_pairs = pairs[is_partial]
            carry_counts = pair_counts[is_partial]
            min_matches = self._segmentation.spare(
                self._indexed_lengths.take(candidate)
            )
            selected = np.flatnonzero((pair_counts >= min_matches) & ~is_partial)
            selected = selected[np.argsort(-pair_counts[selected])]
            yield probe[selected], self._indexed[candidate[selected]]

    def _verified(self, candidates: Iterable[Pairs]) -> Iterator[tuple[int, int]]:
        """Buffer candidate pairs, verify them in batches and yield the resulting edges."""
        buffer, n_buffered = [], 0
        for pairs in candidates:
            buffer.append(pairs)
            n_buffered += len(pairs[0])
            if n_buffered >= _STEP:
                yield from self._join(np.hstack(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield from self._join(np.hstack(buffer))

    def _join(self, pairs: np.ndarray) -> Iterator[tuple[int, int]]:
        """Verify pairs that span two clusters, and merge the clusters of those that match.

        The number of pairs tried per line doubles each round, as one edge often makes many redundant.
        """
        pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
        max_per_line = 1
        while (pairs := pairs[:, np.not_equal(*self._classes[pairs])]).size:
            is_selected = (
                np.arange(pairs.shape[1]) - pairs[0].searchsorted(pairs[0])
                < max_per_line
            )
            selected = pairs[:, is_selected]
            pairs = pairs[:, ~is_selected]
            max_per_line = 2 * max_per_line
            for part in _iter_batch_slices(self._lengths[selected[0]], _VERIFIED_STEP):
                batch = selected[:, part][
                    :, np.not_equal(*self._classes[selected[:, part]])
                ]
                max_edits = self._segmentation.edits(np.minimum(*self._lengths[batch]))
                # The q-gram count filter is much cheaper than verification and prunes most pairs.
                if len(max_edits):
                    passes_filter = self._share_enough(*batch, max_edits)
                    batch, max_edits = batch[:, passes_filter], max_edits[passes_filter]
                texts = list(
                    zip(*(self._texts.take(lines).to_pylist() for lines in batch))
                )
                for a, b in batch.T[are_within(texts, max_edits)].tolist():
                    if self._classes[a] != self._classes[b]:
                        self._merge(self._classes[a], self._classes[b])
                        yield a, b

    def _share_enough(
        self, probe: np.ndarray, other: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check that ``other`` lacks no more q-grams of ``probe`` than the edits could change."""
        q = self._segmentation.chars_per_edit // 2 + 1
        bits = min(26, int(16 * self._lengths[probe].mean()).bit_length())

        def hash_qgrams(lines: np.ndarray) -> np.ndarray:
            keys = (np.arange(len(lines)) << bits).repeat(self._lengths[lines])
            keys += self._hashes(lines, q) >> 32 - bits
            return keys

        seen = np.zeros(len(probe) << bits, bool)
        lengths = self._lengths[probe]
        seen[hash_qgrams(other)] = True
        n_shared = np.add.reduceat(
            seen.take(hash_qgrams(probe)), np.cumsum(lengths) - lengths, dtype=np.int32
        )
        return lengths - q + 1 - n_shared <= q * max_edits

    def _merge(self, *cluster_ids: int) -> None:
        smaller, larger = sorted(
            (self._members.pop(root, [root]) for root in cluster_ids), key=len
        )
        self._classes[smaller] = larger[0]
        larger.extend(smaller)
        self._members[larger[0]] = larger


def _get_last_bytes(texts: pa.Array, padding: int) -> np.ndarray:
    """Return each character's last byte, plus zero padding. Hashing these avoids decoding UTF-8."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    is_last = np.ones(len(data), bool)
    # Read as int8, UTF-8 continuation bytes are those below -64.
    np.greater_equal(data[1:].view(np.int8), -64, out=is_last[:-1])
    return np.concatenate([data[is_last], np.zeros(padding, np.uint8)])


def _iter_batch_slices(
    sizes: np.ndarray, batch_size: int | None = None
) -> Iterator[slice]:
    """Split items into contiguous slices whose sizes sum to about ``batch_size``."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    bounds = np.searchsorted(
        starts, np.arange(0, sizes.sum(), batch_size or _STEP)
    ).tolist()
    return (
        slice(start, stop)
        for start, stop in pairwise([*bounds, len(sizes)])
        if start < stop
    )


def _concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return (starts - (np.cumsum(sizes) - sizes)).repeat(sizes) + np.arange(sizes.sum())


def _build_rank_bitmap(keys: np.ndarray, bits: int) -> np.ndarray:
    """Build a bitmap of sorted keys, 32 per word, with the prefix popcount in each upper half."""
    words = np.zeros(1 << bits - 5, np.uint32)
    for offset in range(0, len(keys), _STEP):
        batch = keys[offset : offset + _STEP]
        word_idx = batch >> 5
        starts = np.flatnonzero(np.concatenate([[True], word_idx[1:] != word_idx[:-1]]))
        words[word_idx[starts]] |= np.bitwise_or.reduceat(1 << (batch & 31), starts)
    table = np.zeros(len(words), np.int64)
    table[1:] = np.bitwise_count(words[:-1])
    np.cumsum(table, out=table)
    table <<= 32
    table |= words
    return table
