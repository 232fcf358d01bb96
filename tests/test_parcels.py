"""Factor vectors are compressed losslessly when shuffled between blocks."""

import numpy as np
import pyarrow as pa
import pytest

from rankfactor.functions import arrays
from rankfactor.functions.block_tasks import HOME_PHASE, Vectors

BLOCKS = 3


def make_shared_vectors(factors):
    """Build vectors owned by block 0 and read by the other blocks in phase 0."""
    n = len(factors)
    routes = np.int32([HOME_PHASE * BLOCKS, 1, 2])
    sides = np.full(n, ord("W"), np.uint8)
    n_routes = np.full(n, BLOCKS, np.int32)
    return Vectors(sides, np.arange(n), factors, n_routes, np.tile(routes, n))


@pytest.mark.parametrize("k", [8, 20, 50])
@pytest.mark.parametrize(
    "zeros, bytes_per_value", [(0.0, 7.0), (0.25, 5.4), (1.0, 0.1)]
)
def test_serialization_compresses_zeros_and_exponents(k, zeros, bytes_per_value):
    factors = np.maximum(np.random.default_rng(0).random((1000, k)) - zeros, 0.0)
    messages = make_shared_vectors(factors).to_parcels(0, BLOCKS)
    assert messages["factors"].nbytes < bytes_per_value * BLOCKS * factors.size
    assert (
        Vectors.of_parcels(messages, k).factors.tobytes() == factors.tobytes() * BLOCKS
    )


def test_mixed_size_and_empty_messages_round_trip():
    groups = [np.random.default_rng(n).random((n, 5)) for n in (2, 999, 0, 1)]
    messages = pa.concat_tables(
        make_shared_vectors(group).to_parcels(0, BLOCKS) for group in groups
    )
    expected = b"".join(group.tobytes() * BLOCKS for group in groups)
    assert Vectors.of_parcels(messages, 5).factors.tobytes() == expected
    assert Vectors.of_parcels(messages[:0], 5).factors.shape == (0, 5)


def test_compression_is_lossless_and_never_increases_size():
    special_values = np.tile(
        [0.0, -0.0, np.nan, np.inf, -np.inf, 5e-324, -1.7e308], 301
    )
    noise = np.frombuffer(np.random.default_rng(0).bytes(8 * 2000))
    for values in (special_values, noise):
        compressed = arrays.squeeze(values)
        assert len(compressed) <= values.nbytes
        assert (
            arrays.decompress_doubles(compressed, np.ones(len(values))).tobytes()
            == values.tobytes()
        )
