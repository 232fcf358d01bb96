"""Tests for the memory that NumPy tasks allocate in addition to their input."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rankfactor.functions import block_tasks
from rankfactor.functions.arrays import from_binary, squeeze, to_binary
from rankfactor.functions.block_tasks import Vectors
from rankfactor.functions.update_rules import GradientStep, LeastSquaresStep
from rankfactor.functions.union_find import local_roots
from rankfactor.operators import components
from rankfactor.plans.sizing import MAX_TASK_VALUES
from tests.support import session_settings

K, USERS = 20, 200_000
VECTOR_BYTES = 8 * K * USERS


def run_with_peak_memory(task, *tables):
    tracemalloc.start()
    try:
        return task(*tables), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_hot_item_block(factors):
    """Build the packed entries and vector messages for a block where every user rated item 0."""
    ids = np.arange(len(factors))
    zeros = np.zeros(USERS, np.int64)
    entries = pa.table(
        {"route": zeros, "own": zeros, "other": ids[1:], "weight": zeros + 0.5}
    )
    fields = b"H" + b"W" * USERS, ids, factors, np.int32(ids == 0), np.int32([-1])
    return block_tasks.pack(entries), pa.table(
        [[bytes(field)] for field in fields], Vectors._fields
    )


@pytest.mark.parametrize("rule", [GradientStep(K, 1e-7, 0.1), LeastSquaresStep(K, 0.1)])
def test_hot_item_entries_are_processed_in_chunks(rule):
    factors = np.random.default_rng(0).random((1 + USERS, K))
    task = block_tasks.make_update_task(rule, ("H", "W"), Vectors.to_rows)
    updated, peak_bytes = run_with_peak_memory(task, *make_hot_item_block(factors))
    sums = rule.sums(factors[:1], np.array([USERS]), factors[1:], np.full(USERS, 0.5))
    np.testing.assert_allclose(
        updated["factors"].to_pylist(), rule.update(factors[:1], sums)
    )
    assert peak_bytes < 3 * VECTOR_BYTES


def test_update_task_does_not_copy_read_only_vectors():
    task = block_tasks.make_update_task(
        GradientStep(K, 0.01, 0.1), ("H", "W"), Vectors.to_rows
    )
    _, peak_bytes = run_with_peak_memory(
        task, *make_hot_item_block(np.ones((1 + USERS, K)))
    )
    assert peak_bytes < VECTOR_BYTES / 2


def test_update_task_frees_input_vectors_before_building_output():
    factors = np.random.default_rng(0).random((1 + USERS, K))
    packed, messages = make_hot_item_block(factors)
    messages = messages.set_column(2, "factors", [[squeeze(factors).tobytes()]])
    task = block_tasks.make_update_task(
        GradientStep(K, 1e-7, 0.1),
        ("H", "W"),
        lambda _: tracemalloc.get_traced_memory()[0],
    )
    retained_bytes, _ = run_with_peak_memory(task, packed, messages)
    assert retained_bytes < VECTOR_BYTES / 100


def test_least_squares_sums_store_one_triangle_of_gram_matrix():
    rng = np.random.default_rng(0)
    rule = LeastSquaresStep(K, 0.1)
    fixed_factors = rng.random((7, K))
    weights = rng.random(7)
    sums = rule.sums(np.ones((1, K)), np.array([7]), fixed_factors, weights)
    assert sums.shape == (1, rule.n_sums) == (1, K * (K + 1) // 2 + K)
    np.testing.assert_allclose(
        rule.unfolded(sums),
        [[*fixed_factors.T @ fixed_factors, weights @ fixed_factors]],
    )


def test_from_binary_reads_sliced_and_chunked_arrays():
    encoded = to_binary(np.arange(6), np.array([2, 0, 3, 1]))
    assert list(from_binary(encoded[1:3], np.int64)) == [2, 3, 4]
    assert list(
        from_binary(pa.chunked_array([encoded[3:], encoded[:0], encoded[:1]]), int)
    ) == [5, 0, 1]
    assert (
        len(from_binary(encoded[1:2], np.int64))
        == len(from_binary(encoded[:0], np.int64))
        == 0
    )


def test_connected_components_block_fits_in_task_memory(spark):
    max_task_values, n_endpoints = 1_000_000, 10**8
    with session_settings(spark, {MAX_TASK_VALUES: str(max_task_values)}):
        ids = np.arange(
            n_endpoints // components._choose_block_count(spark, n_endpoints)
        )
    block = pa.table(
        {"id": ids, "neighbor": -1 - ids, "block": np.zeros(len(ids), np.int32)}
    )
    _, peak_bytes = run_with_peak_memory(local_roots, block)
    assert block.nbytes + peak_bytes < 8 * max_task_values
