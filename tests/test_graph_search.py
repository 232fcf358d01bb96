"""Test distances, rank traps, components and neighbor estimates on adversarial graph topologies."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankfactor.functions.cycles import local_cycles
from rankfactor.functions.union_find import local_roots
from rankfactor.operators import reach
from rankfactor.operators.components import connected_components
from rankfactor.operators.cycles import strong_components
from rankfactor.operators.graph import approx_distinct_neighbors
from rankfactor.plans.sizing import MAX_TASK_ROWS, MIN_TASK_ROWS
from tests import brute_force
from tests.support import edge_table, session_settings


def path_edges(first, last):
    return [(i, i + 1) for i in range(first, last)]


def assert_correct_distances(spark, edges, anchors):
    rows = [(anchor, topic) for topic, ids in anchors.items() for anchor in ids]
    result = reach.anchor_distances(
        edge_table(spark, edges), spark.createDataFrame(rows, "id long, topic string")
    )
    assert sorted(result.collect()) == sorted(
        (topic, vertex, *path_info)
        for topic, ids in anchors.items()
        for vertex, path_info in brute_force.bfs_distances(edges, ids).items()
    )


def test_search_on_long_path_converges_in_few_iterations(spark, monkeypatch):
    calls, original_step = [], reach._SearchState.step
    monkeypatch.setattr(
        reach._SearchState,
        "step",
        lambda *args: calls.append(1) or original_step(*args),
    )
    reverse_edges = [(dst, src) for src, dst in path_edges(100, 200)]
    alternate_path = [(-1, 1001), *path_edges(1001, 1149), (1149, 150)]
    assert_correct_distances(
        spark,
        path_edges(0, 400) + reverse_edges + alternate_path,
        {"a": [0, -1], "b": [180]},
    )
    assert len(calls) < 20


def test_distances_are_correct_when_shortcut_edges_exceed_row_limit(spark):
    layers = [range(4 * depth, 4 * depth + 4) for depth in range(15)]
    edges = [
        (src, dst)
        for layer, next_layer in zip(layers, layers[1:])
        for src in layer
        for dst in next_layer
    ]
    with session_settings(spark, {MAX_TASK_ROWS: "100"}):
        assert_correct_distances(spark, edges, {"a": [2, 1]})


def test_cycle_with_long_exit_path_is_not_a_rank_trap(spark):
    non_trap_edges = [(1, 0), *path_edges(0, 30)]
    trap_edges = [(0, 50), (0, 50), (50, 51), (51, 50), (52, 51), (60, 60)]
    traps = reach.rank_traps(edge_table(spark, non_trap_edges + trap_edges))
    assert sorted(traps.collect()) == [(50, 1, 2), (51, 1, 0), (52, 1, 0), (60, 1, 0)]


def test_connected_components_on_path_star_and_sparse_graphs(spark, tiny_tasks):
    rng = random.Random(1)
    edges = path_edges(0, 500) + [(1000, leaf) for leaf in range(600, 900)] + [(-7, -7)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    actual = connected_components(edge_table(spark, edges)).collect()
    assert {row.id: row[1:] for row in actual} == brute_force.components(edges)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), min_size=1))
def test_local_roots_labels_connected_components(edges):
    roots = local_roots(
        pa.table(dict(zip(["id", "neighbor"], np.array(edges).T)))
    ).to_pydict()
    expected = brute_force.components(edges)
    assert sorted(roots["id"]) == sorted(expected)
    assert [expected[key] for key in roots["id"]] == [
        expected[key] for key in roots["root"]
    ]
    assert len(set(roots["root"])) == len(set(expected.values()))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(-5, 5), st.integers(-5, 5)), min_size=1))
def test_local_cycles_labels_strongly_connected_components(edges):
    labels = local_cycles(
        pa.table(dict(zip(["src", "dst"], np.array(edges).T)))
    ).to_pydict()
    expected = brute_force.strong_components(edges)
    assert sorted(labels["id"]) == sorted(expected)
    assert [expected[key] for key in labels["id"]] == [
        expected[key] for key in labels["label"]
    ]
    assert len(set(labels["label"])) == len(set(expected.values()))


def test_largest_scc_need_not_contain_max_degree_vertex_or_fit_in_one_task(spark):
    clique = [(src, dst) for src in range(-4, 0) for dst in range(-4, 0)]
    two_cycles = path_edges(100, 130) + [(i + 1, i) for i in range(100, 130, 2)]
    edges = [
        *clique,
        (-1, 0),
        *path_edges(0, 40),
        (40, 0),
        (7, 100),
        *two_cycles,
        (200, 110),
        (300, 300),
    ]
    with session_settings(spark, {MIN_TASK_ROWS: "45"}):
        actual = strong_components(edge_table(spark, edges)).collect()
    assert {row.id: row[1:] for row in actual} == brute_force.strong_components(edges)


def test_hub_neighbor_estimate_is_accurate_and_ignores_duplicates_and_order(spark):
    edges = spark.range(1, 40_001).selectExpr("id AS src", "0L AS dst")
    baseline, with_duplicates = (
        approx_distinct_neighbors(df).filter("id = 0").first()
        for df in (edges.coalesce(1), edges.union(edges).repartition(7))
    )
    assert baseline == with_duplicates
    assert baseline[1:] == pytest.approx((40_000, 0), rel=0.05)
