"""Tests for exact and approximate maximum inner product search."""

from collections import defaultdict

import numpy as np
import pytest

from rankfactor.operators import nearest, recommend
from rankfactor.operators.tiles import Tiling, all_products, top_products
from rankfactor.plans.sizing import MAX_TASK_VALUES
from rankfactor.sources.tables import small_table
from tests import brute_force
from tests.support import make_model, session_settings, vector_table


def collect_ranked_lists(result):
    rankings = defaultdict(list)
    for query, rank, candidate, score in sorted(result.collect()):
        rankings[query].append((candidate, score))
        assert rank == len(rankings[query])
    return rankings


def pair_table(spark, pairs):
    return small_table(spark, pairs, "query BIGINT, candidate BIGINT")


@pytest.fixture
def small_tiles(spark):
    with session_settings(spark, {MAX_TASK_VALUES: "600"}):
        assert not Tiling(spark, (40, 50), k=3).is_one_strip
        yield


def test_top_products_handles_ties_and_exclusions_across_tiles(spark, small_tiles):
    rng = np.random.default_rng(0)
    queries = dict(enumerate(rng.integers(-1, 3, (40, 3))))
    candidates = dict(enumerate(rng.integers(-1, 3, (50, 3)), -25))
    excluded = [(0, key) for key in candidates] + [(1, key) for key in range(-23, 25)]
    excluded += [(key, -25) for key in queries] * 2 + [(77, 0), (2, 77), (None, 1)]
    tables = vector_table(spark, queries), vector_table(spark, candidates)
    result = top_products(*tables, k=3, n=5, barred=pair_table(spark, excluded))
    assert collect_ranked_lists(result) == brute_force.top_inner_products(
        queries, candidates, 5, excluded
    )


def test_every_pair_is_scored_once(spark, small_tiles):
    queries, candidates = ({key: [key, 1, 0] for key in range(n)} for n in (40, 50))
    result = all_products(
        vector_table(spark, queries), vector_table(spark, candidates), 3
    )
    assert sorted(result.collect()) == [
        (q, c, q * c + 1) for q in queries for c in candidates
    ]


def test_overflowing_product_is_not_clipped(spark):
    huge_vectors = vector_table(spark, {1: [1e200]})
    assert all_products(huge_vectors, huge_vectors, 1).collect() == [(1, 1, np.inf)]


def test_scores_tied_to_nine_decimals_are_ordered_by_id(spark):
    candidates = {1: [0.5], 2: [0.5 + 1e-12], 3: [0.5 + 2e-9], 4: [0.5 + 2e-12]}
    result = top_products(
        vector_table(spark, {0: [1]}), vector_table(spark, candidates), 1, 3
    )
    assert collect_ranked_lists(result) == {
        0: [(3, 0.5 + 2e-9), (1, 0.5), (2, 0.5 + 1e-12)]
    }


def test_clustered_and_duplicate_vectors_need_few_probes(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 8)).repeat(100, axis=0) + rng.normal(
        0, 0.1, (3000, 8)
    )
    points = np.vstack([points, points[:1].repeat(1500, axis=0)])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    probe_counts = []
    probes_needed = nearest.CellTree.probes_needed
    monkeypatch.setattr(
        nearest.CellTree,
        "probes_needed",
        lambda *args: probe_counts.append(probes_needed(*args)) or probe_counts[0],
    )
    table = vector_table(spark, dict(enumerate(points)))
    rankings = collect_ranked_lists(
        nearest.approx_top_products(table, table, 8, 10, 0.95, skip_self=True)
    )

    eleventh_best_with_self = np.sort(points @ points.T, axis=1)[:, -11]
    scores = np.array(
        [[score for _, score in rankings[query]] for query in range(len(points))]
    )
    assert np.mean(scores >= eleventh_best_with_self[:, None] - 1e-9) > 0.92
    assert probe_counts[0] <= 4


def test_large_unclustered_candidate_set_needs_few_probes(spark, monkeypatch):
    points = np.random.default_rng(3).normal(size=(30_000, 12))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    probe_counts = []
    probes_needed = nearest.CellTree.probes_needed
    monkeypatch.setattr(
        nearest.CellTree,
        "probes_needed",
        lambda *args: probe_counts.append(probes_needed(*args)) or probe_counts[0],
    )
    queries, candidates = points[:200], points[200:]
    tables = (
        vector_table(spark, dict(enumerate(vectors)))
        for vectors in (queries, candidates)
    )
    rankings = collect_ranked_lists(nearest.approx_top_products(*tables, 12, 10, 0.95))

    tenth_best = np.sort(queries @ candidates.T, axis=1)[:, [-10]]
    scores = np.array(
        [[score for _, score in rankings[query]] for query in range(len(queries))]
    )
    assert np.mean(scores >= tenth_best - 1e-9) >= 0.95
    assert probe_counts[0] <= 20


def test_large_tree_traversal_meets_recall_target(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_WORTH_A_VISIT", 16)
    points = np.random.default_rng(4).normal(size=(1200, 4))
    table = vector_table(spark, dict(enumerate(points)))
    rankings = collect_ranked_lists(
        nearest.approx_top_products(table, table, 4, 5, 0.95)
    )
    scores = np.array(
        [[score for _, score in rankings[query]] for query in range(len(points))]
    )
    assert np.mean(scores >= np.sort(points @ points.T, axis=1)[:, [-5]] - 1e-9) >= 0.95


def test_returns_full_top_n_when_probed_candidates_are_excluded(spark):
    rng = np.random.default_rng(2)
    candidates = dict(enumerate(rng.random((1500, 2))))
    queries = dict(enumerate(rng.random((100, 2))))
    excluded = [(0, key) for key, vector in candidates.items() if vector.sum() > 0.3]
    result = nearest.approx_top_products(
        vector_table(spark, queries),
        vector_table(spark, candidates),
        k=2,
        n=5,
        recall=0.9,
        barred=pair_table(spark, excluded),
    )
    rankings = collect_ranked_lists(result)
    exact = brute_force.top_inner_products(queries, candidates, 5, excluded)
    assert [len(rankings[query]) for query in queries] == [5] * 100
    assert [key for key, _ in rankings[0]] == [key for key, _ in exact[0]]


@pytest.mark.parametrize("needs_tree", [False, True])
def test_highest_norm_candidates_resolve_most_queries_exactly(
    spark, monkeypatch, needs_tree
):
    rng = np.random.default_rng(5)
    popularity = 1 / np.arange(1, 9001)[:, None]
    candidates = dict(enumerate((0.5 + rng.random((9000, 3))) * popularity))
    queries = dict(enumerate(rng.random((40, 3))))
    # Two queries have low-norm best matches: 0 excludes the high-norm candidates and 1 is negated.
    excluded, queries[1] = [(0, key) for key in range(4000)], -queries[1]
    probed_query_ids = []
    original_probe = nearest.CellTree.probe

    def probe_all_cells(tree, queries_df, _):
        probed_query_ids.extend(row.id for row in queries_df.collect())
        return original_probe(tree, queries_df, tree.max_cells)

    monkeypatch.setattr(nearest.CellTree, "probe", probe_all_cells)
    if needs_tree:
        monkeypatch.setattr(nearest, "_WORTH_A_VISIT", 1)
    tables = vector_table(spark, queries), vector_table(spark, candidates)
    result = nearest.approx_top_products(
        *tables, k=3, n=5, barred=pair_table(spark, excluded), cell_size=1000
    )
    rankings = collect_ranked_lists(result)
    exact = brute_force.top_inner_products(queries, candidates, 5, excluded)
    for query in queries:
        assert [key for key, _ in rankings[query]] == [key for key, _ in exact[query]]
    assert sorted(probed_query_ids) == ([0, 1] if needs_tree else [])


def test_recommendations_skip_cell_tree_for_many_items_with_varied_norms(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    users = 0.2 + rng.random((50, 6))
    items = rng.random((10_000, 6))
    monkeypatch.setattr(nearest, "CellTree", None)
    model = make_model(spark, dict(enumerate(users)), dict(enumerate(items)))
    rankings = collect_ranked_lists(recommend.approx_recommend_columns(model))
    recommended_ids = [[key for key, _ in rankings[user]] for user in range(len(users))]
    assert recommended_ids == np.argsort(-users @ items.T)[:, :10].tolist()
