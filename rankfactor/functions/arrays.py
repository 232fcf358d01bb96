"""Conversions between Arrow columns and NumPy arrays, for code that runs inside tasks."""

import math
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

_BYTE_PLANES_DTYPE = np.dtype(
    [("low", "<u4"), ("middle", "<u2"), ("high", "u1"), ("top", "u1")]
)
# The low-order bytes of a computed double are effectively random and do not compress.
_INCOMPRESSIBLE_BYTES = 6
_MIN_VALUES_TO_COMPRESS = 1024


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length vectors to a read-only matrix, skipping null vectors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialise an array to a binary column in which value i holds the next ``sizes[i]`` rows."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64) * row_bytes])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel().view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def arrays_to_binary(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Serialise each array to one value of a binary column.

    The arrays are streamed into a single buffer, so their data is held in memory only once.
    """
    sizes, buffer = [], bytearray()
    for values in arrays:
        sizes.append(values.nbytes)
        buffer += values.ravel().view(np.uint8).data
    return to_binary(np.frombuffer(buffer, np.uint8), np.array(sizes, np.int64))


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialise a column built by :func:`to_binary` into one flat, read-only array.

    This is zero-copy for a column with a single chunk.
    """
    views = []
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk := chunk.cast(pa.large_binary())):
            _, offsets, data = chunk.buffers()
            offsets = np.frombuffer(offsets, np.int64, len(chunk) + 1, 8 * chunk.offset)
            views.append(memoryview(data or b"")[offsets[0] : offsets[-1]].toreadonly())
    return np.frombuffer(views[0] if len(views) == 1 else b"".join(views), dtype)


def to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split 64-bit values into byte planes, grouping their bytes by significance.

    The high-order bytes vary little, so grouping them makes shuffle compression more effective.
    """
    parts = values.ravel().view(_BYTE_PLANES_DTYPE)
    return np.concatenate(
        [parts[name].copy().view(np.uint8) for name in _BYTE_PLANES_DTYPE.names]
    )


def from_byte_planes(planes: np.ndarray, dtype: type) -> np.ndarray:
    """Invert :func:`to_byte_planes`, returning the values as a flat array."""
    parts = np.empty(len(planes) // _BYTE_PLANES_DTYPE.itemsize, _BYTE_PLANES_DTYPE)
    for name, (field_dtype, offset) in _BYTE_PLANES_DTYPE.fields.items():
        parts[name] = np.frombuffer(
            planes, field_dtype, len(parts), offset * len(parts)
        )
    return parts.view(dtype)


def squeeze(values: np.ndarray) -> np.ndarray:
    """Compress doubles losslessly, using a bitmap for zeros and zstd for the exponent bytes.

    Return the raw bytes if there are too few values to benefit, or if compression saves no space.
    """
    bits = values.ravel().view(np.uint64)
    if len(bits) < _MIN_VALUES_TO_COMPRESS:
        return bits.view(np.uint8)
    nonzero = bits != 0
    planes = to_byte_planes(bits.compress(nonzero))
    count = np.int64([len(planes) // bits.itemsize])
    low, high = np.split(planes, _INCOMPRESSIBLE_BYTES * count)
    high = pa.compress(np.append(np.packbits(nonzero), high), "zstd")
    compressed = np.concatenate(
        [count.view(np.uint8), low, np.frombuffer(high, np.uint8)]
    )
    return min(bits.view(np.uint8), compressed, key=len)


def decompress_doubles(payload: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Decompress the output of :func:`squeeze` into the flat array ``out`` and return it."""
    if len(payload) == out.nbytes:
        out[:] = payload.view(np.float64)
        return out
    count = int(payload[:8].view(np.int64)[0])
    bitmap_size = math.ceil(len(out) / 8)
    low, high = np.split(payload[8:], [_INCOMPRESSIBLE_BYTES * count])
    high = np.frombuffer(
        pa.decompress(high, bitmap_size + 8 * count - len(low), "zstd"), np.uint8
    )
    nonzero = np.flatnonzero(np.unpackbits(high[:bitmap_size]).view(bool))
    out[:] = 0.0
    out[nonzero] = from_byte_planes(np.append(low, high[bitmap_size:]), np.float64)
    return out


def find_indices(lookup_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the index of each lookup id in ``ids``, where it must occur exactly once."""
    order = np.argsort(ids)
    return order[np.searchsorted(ids[order], lookup_ids)]


register_module_by_value(__name__)
