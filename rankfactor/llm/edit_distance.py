"""Bounded edit distance, vectorized over batches of text pairs."""

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

TextPair = tuple[str, str]

# Edit limit of the initial band. Narrower bands are only marginally cheaper.
_NARROW_BAND_EDITS = 62
# Number of character comparisons per block.
_COMPARISONS = 1 << 20
# Width in bits of each lane's counter, which extends upward from the middle of the lane.
_COUNTER_BITS = 16


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text`` as an array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def are_within(pairs: Sequence[TextPair], limits: np.ndarray) -> np.ndarray:
    """Return whether each pair's edit distance is within its limit.

    The band is widened incrementally, so similar texts are cheap to check.
    """
    is_within, pending, band_edits = (
        np.zeros(len(pairs), bool),
        np.arange(len(pairs)),
        _NARROW_BAND_EDITS,
    )
    pending_pairs = pairs
    while len(pending):
        max_limit = int(limits[pending].max())
        is_within[pending] = (
            _compute_banded_costs(pending_pairs, min(band_edits, max_limit), max_limit)
            <= limits[pending]
        )
        pending, band_edits = (
            np.flatnonzero(~is_within & (limits > band_edits)),
            4 * band_edits,
        )
        pending_pairs = [_strip_common_affixes(*pairs[i]) for i in pending]
    return is_within


def is_within_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the edit distance between two texts is at most ``limit``."""
    return bool(are_within([(left, right)], np.array([limit]))[0])


def banded_distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance in code points, or ``limit + 1`` if it exceeds ``limit``."""
    return min(int(_compute_banded_costs([(left, right)], limit, limit)[0]), limit + 1)


def _strip_common_affixes(left: str, right: str) -> TextPair:
    for _ in range(2):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _compute_banded_costs(
    pairs: Sequence[TextPair], band_edits: int, limit: int
) -> np.ndarray:
    """Return an upper bound on each pair's edit distance, or a value above ``limit``.

    The result is exact for distances up to ``band_edits``, which requires only ``band_edits + 1``
    diagonals. Their vertical deltas are stored in two bit vectors that shift down one row per
    column (Hyyrö, *A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances*,
    2003). Each pair occupies one lane of these vectors, with a high guard bit that stops carries.

    As in the paper, ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and
    horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    if not pairs:
        return np.zeros(0, np.int64)
    lane_bits = max(2 * _COUNTER_BITS, (band_edits + 9) // 8 * 8)
    shorter, longer = zip(*(sorted(pair, key=len) for pair in pairs))
    length_diff = np.array(
        [len(long) - len(short) for short, long in zip(shorter, longer)]
    )
    costs = np.where(length_diff > band_edits, limit + 1, length_diff)
    length_diff = np.minimum(length_diff, band_edits)[:, None]
    target_diagonal = (lane_bits - 2 - length_diff) // 2
    main_diagonal = target_diagonal + length_diff

    # A common suffix does not change the distance, so all pairs can be padded to the same length.
    max_length = max(map(len, longer))
    left_padded = (
        "\n" * padding + text
        for padding, text in zip(main_diagonal.ravel().tolist(), shorter)
    )
    rows = code_points(
        "".join(text.ljust(max_length + lane_bits, "\n") for text in left_padded)
    )
    columns = code_points("".join(text.ljust(max_length, "\n") for text in longer))
    dtype = np.min_scalar_type(columns.max(initial=rows.max()))
    windows = sliding_window_view(
        rows.astype(dtype).reshape(len(pairs), -1), lane_bits, axis=1
    )
    columns = columns.astype(dtype).reshape(len(pairs), max_length, 1)

    bit_index = np.broadcast_to(np.arange(lane_bits), (len(pairs), lane_bits))
    band_mask, target_mask, vn = (
        int.from_bytes(np.packbits(bits, bitorder="little"), "little")
        for bits in (
            bit_index < lane_bits - 1,
            bit_index == target_diagonal,
            bit_index < main_diagonal,
        )
    )
    vp = band_mask ^ vn
    counter_offsets = np.arange(_COUNTER_BITS)
    block_size = min(max(1, _COMPARISONS // bit_index.size), (1 << _COUNTER_BITS) - 1)
    for start in range(0, max_length, block_size):
        # Once most pairs exceed the limit, it is cheaper to restart with only the remaining pairs.
        if 2 * len(remaining := np.flatnonzero(costs <= limit)) < len(pairs) * (
            1 - start / max_length
        ):
            costs[remaining] = _compute_banded_costs(
                [pairs[i] for i in remaining], band_edits, limit
            )
            break
        block = slice(start, min(start + block_size, max_length))
        packed_counts = 0
        match_bits = np.packbits(
            windows[:, block] == columns[:, block], bitorder="little"
        )
        for column in (
            match_bits.view(f"V{lane_bits // 8}").reshape(len(pairs), -1).T.copy()
        ):
            matches = int.from_bytes(column.tobytes(), "little")
            d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
            packed_counts += d0 & target_mask ^ target_mask
            hp = vn | band_mask ^ (d0 | vp)
            hn = d0 & vp
            d0 = d0 >> 1 & band_mask
            vp, vn = hn | band_mask ^ (d0 | hp), d0 & hp
        counters = np.frombuffer(
            packed_counts.to_bytes(bit_index.size // 8, "little"), np.uint8
        )
        counters = np.unpackbits(counters, bitorder="little").reshape(bit_index.shape)
        costs += np.take_along_axis(
            counters, target_diagonal + counter_offsets, axis=1
        ) @ (1 << counter_offsets)
    return costs
