"""Validate randomized and approximate queries against brute-force results and held-out accuracy."""

import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Row
from rankfactor.operators.nmf import init_factors
from rankfactor.queries import evaluation, graph, inputs_sql, models, ranking, training
from tests import brute_force
from tests.support import collect_by_id, edge_table, run_sql

LINK_ENTRIES = f"SELECT src, dst, weight FROM links WHERE {inputs_sql.IS_ENTRY}"
LINK_EDGES = f"SELECT src, dst FROM links WHERE {inputs_sql.IS_EDGE}"
RATING_ENTRIES = f"SELECT src, dst, weight FROM ratings WHERE {inputs_sql.IS_ENTRY}"


def parametrize_query(query):
    return pytest.mark.parametrize("query", [query])


def to_rows(result):
    return [Row(**row) for row in result.to_pylist()]


def fetch_tuples(data_dir, sql):
    return list(zip(*(column.to_pylist() for column in run_sql(data_dir, sql).columns)))


def read_text_entries(data_dir, split):
    return fetch_tuples(
        data_dir,
        f"WITH {inputs_sql.PARSED_MATRIX} SELECT src, dst, weight FROM parsed_matrix"
        f" WHERE well_formed AND split = '{split}'",
    )


def read_model_factors(data_dir, model=inputs_sql.STORED_MODEL):
    sides = (fetch_tuples(data_dir, f"WITH {model} FROM {side}") for side in "wh")
    return [{key: np.array(vector) for key, vector in side} for side in sides]


def endpoints(edges):
    return {vertex for edge in edges for vertex in edge[:2]}


def collect_vectors(result, column, k):
    """Build an ``{id: vector}`` mapping from a result with one row per (id, dim)."""
    result = result.sort_by([("id", "ascending"), ("dim", "ascending")])
    assert result["dim"].to_pylist() == list(range(k)) * (result.num_rows // k)
    return dict(
        zip(result["id"].to_pylist()[::k], result[column].to_numpy().reshape(-1, k))
    )


def assert_same_vectors(actual, expected):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in actual],
        [expected[key] for key in actual],
        rtol=1e-7,
        atol=1e-9,
    )


def train_reference_on_text(spark, data_dir, k):
    """Return reference factors computed with the training job's initial values and 40 iterations."""
    entries = read_text_entries(data_dir, "train")
    vectors = collect_by_id(init_factors(edge_table(spark, entries), k), "factors")
    brute_force.gradient_descent(entries, vectors, vectors, 40)
    return vectors


@parametrize_query(training.init_factors)
def test_init_factors_are_uniform_and_distinct(result, data_dir):
    vectors = collect_vectors(result, "factor", 20)
    assert vectors.keys() == endpoints(fetch_tuples(data_dir, RATING_ENTRIES))
    if vectors:
        values = np.array(list(vectors.values()))
        assert (
            len(np.unique(values)) == values.size
            and 0 <= values.min() <= values.max() < 1
        )
        for samples in (values.ravel(), *values.T):
            tol = 2 / math.sqrt(len(samples))
            assert samples.mean() == pytest.approx(0.5, abs=tol)
            assert np.histogram(samples, 10, (0, 1))[0] / len(samples) == pytest.approx(
                0.1, abs=tol
            )


@parametrize_query(training.nmf)
def test_nmf_matches_reference_with_same_seed(spark, result, data_dir):
    assert_same_vectors(
        dict(to_rows(result)), train_reference_on_text(spark, data_dir, 20)
    )


@parametrize_query(training.retrain_and_promote)
def test_candidate_is_promoted_on_lower_validation_rmse(
    spark, result, data_dir, tables
):
    trained = train_reference_on_text(spark, data_dir, 8)
    candidate = [
        {key: v for key, v in trained.items() if key * sign > 0} for sign in (1, -1)
    ]
    rows = {row.split: row for row in to_rows(result)}
    assert rows.keys() == {"validation", "test"}
    for split, row in rows.items():
        entries = list(enumerate(read_text_entries(data_dir, split)))
        old_errors, new_errors = (
            {
                i: w[src] @ h[dst] - x
                for i, (src, dst, x) in entries
                if src in w and dst in h
            }
            for w, h in (read_model_factors(data_dir, inputs_sql.TEXT_MODEL), candidate)
        )
        common = old_errors.keys() & new_errors.keys()
        rmse_stars = [
            5 * np.sqrt(np.mean([e[i] ** 2 for i in common]))
            for e in (old_errors, new_errors)
            if common
        ]
        assert row[1:3] == ((None, None) if tables == "empty" else (20, 8))
        assert row[3:6] == (
            len(common),
            len(old_errors) - len(common),
            len(new_errors) - len(common),
        )
        assert list(row[6:8]) == pytest.approx(rmse_stars or [None, None])
        current_rmse, candidate_rmse = rows["validation"][6:8]
        assert row.promoted == (
            current_rmse is not None and candidate_rmse < current_rmse
        )


@parametrize_query(graph.strong_components)
def test_strong_components_match_brute_force(result, data_dir):
    expected = brute_force.strong_components(fetch_tuples(data_dir, LINK_EDGES))
    assert sorted(to_rows(result)) == sorted(
        (key, *row) for key, row in expected.items()
    )


@parametrize_query(training.nmf_training_job)
def test_training_job_matches_reference(result, data_dir):
    entries = read_text_entries(data_dir, "train")
    expected = collect_vectors(result, "initial", 20)
    assert expected.keys() == endpoints(entries)
    brute_force.gradient_descent(entries, expected, expected, 40)
    assert_same_vectors(collect_vectors(result, "factor", 20), expected)
    for key, side in set(zip(result["id"].to_pylist(), result["side"].to_pylist())):
        assert side == ("W" if key > 0 else "H" if key < 0 else None)


@parametrize_query(training.nmf_shared_roles)
def test_shared_role_nmf_matches_reference(result, data_dir):
    entries = fetch_tuples(data_dir, LINK_ENTRIES)
    expected = collect_vectors(result, "initial", 50)
    assert expected.keys() == endpoints(entries)
    brute_force.gradient_descent(entries, expected, expected, 10)
    assert_same_vectors(collect_vectors(result, "factor", 50), expected)


@parametrize_query(training.nmf_two_role)
def test_dual_role_nmf_matches_reference(result, data_dir):
    entries = fetch_tuples(data_dir, LINK_ENTRIES)
    w = collect_vectors(result, "initial_w", 20)
    h = collect_vectors(result, "initial_h", 20)
    assert w.keys() == endpoints(entries)
    assert not any(np.array_equal(w[key], h[key]) for key in w)
    brute_force.gradient_descent(entries, w, h, 10)
    assert_same_vectors(collect_vectors(result, "w", 20), w)
    assert_same_vectors(collect_vectors(result, "h", 20), h)


@parametrize_query(training.train_save_evaluate)
def test_saved_model_beats_mean_baseline_on_training_set(result, data_dir, tables):
    rows = {row.split: row for row in to_rows(result)}
    assert rows.keys() == {"train", "validation", "test"}
    train_entries = read_text_entries(data_dir, "train")
    train_ids = endpoints(train_entries)
    for split, row in rows.items():
        entries = read_text_entries(data_dir, split)
        weights = [
            w
            for src, dst, w in entries
            if src > 0 > dst and src in train_ids and dst in train_ids
        ]
        assert (row.n_matched, row.n_unmatched) == (
            len(weights),
            len(entries) - len(weights),
        )
        if not weights:
            assert row[3:] == (None,) * 4
            continue
        residuals = np.array(weights) - np.mean(
            [weight for *_, weight in train_entries]
        )
        assert row.baseline_stars == pytest.approx(5 * math.sqrt(np.mean(residuals**2)))
        if tables == "sample":
            assert row.rmse_stars < (row.baseline_stars if split == "train" else 5)


@parametrize_query(training.fold_in_new_ids)
def test_fold_in_vectors_minimize_loss(result, data_dir):
    w, h = read_model_factors(data_dir)
    observations = defaultdict(list)
    for src, dst, weight in fetch_tuples(data_dir, RATING_ENTRIES):
        if src not in w and dst in h:
            observations["W", src].append((h[dst], weight))
        if dst not in h and src in w:
            observations["H", dst].append((w[src], weight))
    rows = to_rows(result)
    assert sorted((row.side, row.id) for row in rows) == sorted(observations)
    for row in rows:
        fixed_factors, weights = map(np.array, zip(*observations[row.side, row.id]))
        vector = np.array(row.factors)
        assert row.n_entries == len(weights) and vector.min() >= 0
        loss = np.sum((weights - fixed_factors @ vector) ** 2) + 0.1 * vector @ vector
        assert row.loss == pytest.approx(loss)
        assert loss == pytest.approx(
            brute_force.loss_lower_bound(fixed_factors, weights, vector, 0.1)
        )


@parametrize_query(training.nmf_skewed_ratings)
def test_least_squares_fits_skewed_ratings(result, data_dir, tables):
    rows = to_rows(result)
    counts = fetch_tuples(
        data_dir,
        f"SELECT 'W', src, count(*) FROM ({RATING_ENTRIES}) GROUP BY src"
        f" UNION ALL SELECT 'H', dst, count(*) FROM ({RATING_ENTRIES}) GROUP BY dst",
    )
    assert sorted(row[:3] for row in rows) == sorted(counts)
    vectors = {(row.side, row.id): np.array(row.factors) for row in rows}
    assert all(
        len(v) == 20 and 0 <= v.min() <= v.max() < math.inf for v in vectors.values()
    )
    if tables == "sample":
        entries = fetch_tuples(data_dir, RATING_ENTRIES)
        residuals = np.array(
            [w - vectors["W", src] @ vectors["H", dst] for src, dst, w in entries]
        )
        assert math.sqrt(np.mean(residuals**2)) < 0.6 * np.std(
            [weight for *_, weight in entries]
        )


@parametrize_query(training.nmf_grid_search)
def test_grid_search_selects_lowest_validation_rmse(result, data_dir, tables):
    rows = to_rows(result)
    assert [row[:2] for row in rows] == [
        (k, reg) for k in (5, 20, 50) for reg in (0.1, 1.0)
    ]
    (
        (n_train, n_validation, n_test, train_baseline_rmse, validation_baseline_rmse),
    ) = fetch_tuples(
        data_dir,
        f"""WITH t AS ({RATING_ENTRIES})
        SELECT (SELECT count(*) FROM t), count(*) FILTER (split = 'validation'),
               count(*) FILTER (split = 'test'), (SELECT stddev_pop(weight) FROM t),
               sqrt(avg(pow(weight - (SELECT avg(weight) FROM t), 2)) FILTER (split = 'validation'))
        FROM held_out
        WHERE isfinite(weight) AND src IN (SELECT src FROM t) AND dst IN (SELECT dst FROM t)""",
    )
    assert {row[2:5] for row in rows} == {(n_train, n_validation, n_test)}
    assert all((row.test_rmse is not None) == row.chosen for row in rows)
    chosen = [row for row in rows if row.chosen]
    assert chosen == (
        [min(rows, key=lambda row: row.validation_rmse)] if n_validation else []
    )
    if tables == "sample":
        assert max(row.train_rmse for row in rows) < train_baseline_rmse
        assert chosen[0].validation_rmse < validation_baseline_rmse


@parametrize_query(training.nmf_start_stability)
def test_start_stability_reports_every_dimension_per_initialization(result, tables):
    rows = to_rows(result)
    ks = [] if tables == "empty" else [4, 8, 20]
    expected_keys = [key for k in ks for key in product([k], range(3), range(k))]
    assert [row[:3] for row in rows] == expected_keys
    for row in rows:
        assert -1 <= row.min_correlation <= row.mean_correlation + 1e-12 <= 1 + 1e-9
        assert row.stable == (row.n_recurrences == 2)


@parametrize_query(training.link_weight_prediction)
def test_link_weight_prediction_beats_mean_baseline(result, data_dir, tables):
    rows = sorted(to_rows(result))
    expected = fetch_tuples(
        data_dir,
        f"""WITH e AS (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS day,
                              day = max(day) OVER () AS is_new
                       FROM links WHERE {inputs_sql.IS_ENTRY}),
        old AS (FROM e WHERE NOT is_new)
        SELECT src, dst, count(*), avg(weight), (SELECT avg(weight) FROM old) FROM e
        WHERE is_new AND src IN (SELECT src FROM old) AND dst IN (SELECT dst FROM old)
        GROUP BY src, dst ORDER BY src, dst""",
    )
    assert [row[:3] for row in rows] == [pair[:3] for pair in expected]
    assert [row.actual for row in rows] == pytest.approx([pair[3] for pair in expected])
    assert all(0 <= row.prediction < math.inf for row in rows)
    if tables == "sample":
        model_sse = sum((row.prediction - row.actual) ** 2 for row in rows)
        assert model_sse < 0.7 * sum(
            (actual - mean) ** 2 for *_, actual, mean in expected
        )


@parametrize_query(training.link_suggestions)
def test_link_suggestions_return_new_edges_for_every_vertex(result, data_dir):
    edges = set(fetch_tuples(data_dir, LINK_EDGES))
    suggestions_by_src = defaultdict(list)
    for row in sorted(to_rows(result)):
        assert row.src != row.dst and (row.src, row.dst) not in edges
        suggestions_by_src[row.src].append(row)
    assert suggestions_by_src.keys() == endpoints(edges)
    for rows in suggestions_by_src.values():
        assert [row.place for row in rows] == list(range(1, 11))
        assert len({row.dst for row in rows}) == 10
        assert np.diff([row.score for row in rows]).max() <= 1e-9


@parametrize_query(training.graph_communities)
def test_every_linked_vertex_has_one_main_community(result, data_dir):
    memberships = defaultdict(list)
    for row in to_rows(result):
        memberships[row.id].append(row)
    assert memberships.keys() == endpoints(fetch_tuples(data_dir, LINK_EDGES))
    for rows in memberships.values():
        if rows[0].community is None:
            assert [row[1:] for row in rows] == [(None, None, False)]
        else:
            (main_row,) = (row for row in rows if row.main)
            assert main_row.membership == max(row.membership for row in rows)
            assert sum(row.membership for row in rows) <= 1 + 1e-9


@parametrize_query(training.graph_communities)
@pytest.mark.parametrize("tables", ["sample"])
def test_communities_exceed_modularity_threshold(result, data_dir):
    community_by_id = {row.id: row.community for row in to_rows(result) if row.main}
    internal_weight, volumes = 0.0, np.zeros(20)
    for src, dst, weight in fetch_tuples(
        data_dir, f"{LINK_ENTRIES} AND weight > 0 AND src != dst"
    ):
        np.add.at(volumes, [community_by_id[src], community_by_id[dst]], weight)
        internal_weight += 2 * weight * (community_by_id[src] == community_by_id[dst])
    modularity = (
        internal_weight / volumes.sum() - np.square(volumes / volumes.sum()).sum()
    )
    assert modularity > 0.25


@parametrize_query(graph.approx_distinct_neighbors)
def test_approximate_neighbor_counts_are_within_tolerance(result, data_dir):
    in_neighbors = defaultdict(set)
    out_neighbors = defaultdict(set)
    for src, dst in fetch_tuples(data_dir, LINK_EDGES):
        in_neighbors[dst].add(src)
        out_neighbors[src].add(dst)
    rows = to_rows(result)
    assert sorted(row.id for row in rows) == sorted(
        in_neighbors.keys() | out_neighbors.keys()
    )
    for row in rows:
        assert row[1:] == pytest.approx(
            (len(in_neighbors[row.id]), len(out_neighbors[row.id])), rel=0.05
        )


@parametrize_query(evaluation.approx_residual_quantiles)
def test_residual_quantiles_are_within_rank_error_bound(result, data_dir):
    residuals = defaultdict(list)
    residuals_sql = (
        f"WITH {inputs_sql.SCORED_HELD_OUT} SELECT split, residual FROM matched"
    )
    for split, residual in fetch_tuples(data_dir, residuals_sql):
        residuals[split].append(residual)
    rows = to_rows(result)
    expected_keys = [
        (split, pct) for split in residuals for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected_keys)
    for split, pct, n, estimate in rows:
        values = np.array(residuals[split])
        assert n == len(values)
        assert np.sum(values < estimate - 1e-12) <= (pct / 100 + 0.001) * n + 1
        assert np.sum(values <= estimate + 1e-12) >= (pct / 100 - 0.001) * n - 1


@parametrize_query(ranking.approx_related_vertices)
def test_related_vertex_scores_approximate_random_walk_probabilities(result, data_dir):
    estimates, abs_errors = defaultdict(dict), []
    for anchor, vertex, estimate in to_rows(result):
        estimates[anchor][vertex] = estimate
    anchors = [
        anchor for (anchor,) in fetch_tuples(data_dir, "SELECT id FROM topic_anchors")
    ]
    for anchor, exact in brute_force.walk_endpoint_probabilities(
        fetch_tuples(data_dir, LINK_EDGES), anchors
    ):
        actual = estimates.pop(anchor)
        assert min(actual.values()) >= 0.02
        assert (
            {vertex for vertex, p in exact.items() if p >= 0.04}
            <= actual.keys()
            <= exact.keys()
        )
        abs_errors += [
            abs(estimate - exact[vertex]) for vertex, estimate in actual.items()
        ]
    assert not estimates
    assert max(abs_errors, default=0) < 0.02


def validate_and_compute_recall(result, queries, candidates, skip_self):
    """Assert that the top-k lists are complete, sorted and correctly scored, then return recall."""
    top_k_by_query, hits = defaultdict(list), []
    for query_id, *entry in sorted(to_rows(result)):
        top_k_by_query[query_id].append(entry)
    assert top_k_by_query.keys() == queries.keys()
    index_by_id = {key: i for i, key in enumerate(candidates)}
    candidate_matrix = np.array(list(candidates.values()))
    k = min(10, len(candidates) - skip_self)
    for query_id, entries in top_k_by_query.items():
        ranks, retrieved_ids, scores = zip(*entries)
        exact_scores = candidate_matrix @ queries[query_id]
        if skip_self:
            exact_scores[index_by_id[query_id]] = -math.inf
        assert ranks == tuple(range(1, k + 1)) and len(set(retrieved_ids)) == k
        assert scores == pytest.approx(
            exact_scores[[index_by_id[key] for key in retrieved_ids]]
        )
        assert np.diff(scores).max() <= 1e-9
        hits += list(np.array(scores) >= np.sort(exact_scores)[-k] - 1e-9)
    return np.mean(hits) if hits else 1.0


@parametrize_query(models.approx_recommendations)
def test_approximate_recommendations_find_most_of_the_best(result, data_dir):
    users, items = read_model_factors(data_dir, inputs_sql.TEXT_MODEL)
    assert validate_and_compute_recall(result, users, items, skip_self=False) >= 0.94


@parametrize_query(models.approx_similar_rows)
def test_approximate_neighbors_find_most_of_the_nearest(result, data_dir):
    users, _ = read_model_factors(data_dir)
    unit_vectors = {key: v / np.linalg.norm(v) for key, v in users.items() if v.any()}
    assert (
        validate_and_compute_recall(result, unit_vectors, unit_vectors, skip_self=True)
        >= 0.86
    )


def test_approximate_searches_maintain_recall_at_larger_scale(spark, sample_dir):
    data_dir = f"{sample_dir}/../sf0.1"
    for query, check_recall in (
        (
            models.approx_recommendations,
            test_approximate_recommendations_find_most_of_the_best,
        ),
        (
            models.approx_similar_rows,
            test_approximate_neighbors_find_most_of_the_nearest,
        ),
    ):
        check_recall(query(spark, data_dir).toArrow(), data_dir)
