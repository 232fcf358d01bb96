"""Tests for NMF training and evaluation on hand-computed cases and synthetic data with known factors."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankfactor import Model, evaluate_model, fit_least_squares, nmf
from rankfactor.functions.update_rules import solve_non_negative
from rankfactor.operators import evaluation, matrix, recommend, tuning
from rankfactor.operators.blocked import blocked
from rankfactor.operators.nmf import (
    TOLERANCE,
    Hyperparameters,
    fit_candidates,
    init_factors,
    nmf_update,
)
from tests import brute_force
from tests.support import (
    SMALL_TASK_CONF,
    collect_by_id,
    edge_table,
    make_model,
    session_settings,
    vector_table,
)

ENTRIES = [(1, -1, 0.8), (1, -2, 1.0), (2, -1, 0.2)]
ROWS = {1: [1, 0.5], 2: [0.5, 1]}
COLUMNS = {-1: [1, 0], -2: [0.5, 0.5]}


def approx_vectors(vectors, **tolerance):
    return {key: pytest.approx(vector, **tolerance) for key, vector in vectors.items()}


def test_single_iteration_on_bipartite_matrix(spark):
    init = vector_table(spark, ROWS | COLUMNS)
    trained = nmf(
        edge_table(spark, ENTRIES), k=2, max_iter=1, learn_rate=0.1, init=init
    )
    assert collect_by_id(trained, "factors") == approx_vectors(
        {
            1: [0.9825, 0.5075],
            2: [0.465, 0.99],
            -1: [0.959746875, 0],
            -2: [0.52005375, 0.50794125],
        }
    )


def test_vertex_in_both_roles_is_updated_twice(spark):
    init = vector_table(spark, {1: [1], 2: [0.5], 3: [1]})
    trained = nmf(
        edge_table(spark, [(1, 2), (2, 3)]), k=1, max_iter=1, learn_rate=0.1, init=init
    )
    expected = {1: [1.015], 2: [0.5849027375], 3: [1.0147975]}
    assert collect_by_id(trained, "factors") == approx_vectors(expected)


def test_separate_roles_update_once_and_leave_unused_vectors_unchanged(spark):
    init = {1: [1], 2: [0.5], 3: [1]}
    entries = edge_table(spark, [(1, 2), (2, 3)])
    model = make_model(spark, init, init)
    trained = Model.from_sides(nmf_update(entries, model, learn_rate=0.1), 1)
    assert collect_by_id(trained.rows, "factors") == approx_vectors(
        {1: [1.015], 2: [0.545], 3: [1]}
    )
    expected_columns = {1: [1], 2: [0.54498875], 3: [1.0147975]}
    assert collect_by_id(trained.columns, "factors") == approx_vectors(expected_columns)


def test_gradient_is_summed_per_row(spark):
    gradients = matrix.nmf_gradient(
        edge_table(spark, ENTRIES), make_model(spark, ROWS, COLUMNS)
    )
    expected = {1: [-0.075, 0.125], 2: [-0.3, 0]}
    assert collect_by_id(gradients.filter("side = 'W'"), "gradient") == approx_vectors(
        expected
    )


def test_evaluation_reports_unmatched_entries_and_empty_splits(spark):
    splits = {
        "test": edge_table(spark, [*ENTRIES, (9, -1, 0.4)]),
        "none": edge_table(spark, []),
    }
    empty_metrics, test_metrics = sorted(
        evaluate_model(make_model(spark, ROWS, COLUMNS), splits).collect()
    )
    assert test_metrics[1:] == pytest.approx(
        (3, 1, 1.266557013, 0.001767763, 0.3, -0.25), abs=1e-9
    )
    assert empty_metrics == ("none", 0, 0, None, None, None, None)


def test_join_keys_match_numerically_not_as_concatenated_strings(spark):
    model = make_model(spark, {1: [1], 12: [2]}, {23: [3], 3: [5]})
    scored = evaluation.compute_residuals(
        edge_table(spark, [(1, 23, 0.0), (12, 3, 0.0)]), model
    )
    assert sorted(row.prediction for row in scored.collect()) == [3, 10]


@pytest.mark.parametrize("k", [1, 28, 200])
def test_predictions_for_short_and_long_vectors(spark, k):
    model = make_model(spark, {1: range(k)}, {-1: [2] * k})
    predictions = matrix.predict(edge_table(spark, [(1, -1), (1, -2)]), model, "left")
    assert dict(predictions.select("dst", "prediction").collect()) == {
        -1: k * (k - 1),
        -2: None,
    }


def test_init_factors_depends_on_seed_but_not_partitioning(spark):
    entries = edge_table(spark, ENTRIES)
    baseline = collect_by_id(init_factors(entries, 3), "factors")
    assert collect_by_id(init_factors(entries.repartition(5), 3), "factors") == baseline
    assert collect_by_id(init_factors(entries, 3, seed=1), "factors") != baseline


@pytest.mark.parametrize("option", ["k", "max_iter", "learn_rate", "reg", "partitions"])
def test_options_must_be_positive(spark, option):
    with pytest.raises(ValueError, match=f"{option} must be above 0"):
        nmf(edge_table(spark, ENTRIES), **{option: 0})


def test_splitting_hot_keys_does_not_change_least_squares_fit(spark, monkeypatch):
    monkeypatch.setattr("rankfactor.operators.blocked._MERGED_AT_ONCE", 3)
    rng = random.Random(2)
    cells = [(0, -rng.randrange(40)) for _ in range(150)] + [(0, 0)] * 100
    cells += [
        (rng.randrange(60), rng.choice([0, -rng.randrange(40)])) for _ in range(300)
    ]
    entries = edge_table(spark, [(*cell, rng.random()) for cell in cells])

    def fit():
        return {
            row[:2]: row.factors for row in fit_least_squares(entries, 4, 2).collect()
        }

    with session_settings(spark, SMALL_TASK_CONF):
        split_key_factors = fit()
    assert split_key_factors == approx_vectors(fit(), abs=1e-9)


@settings(deadline=None, database=None)
@given(
    st.integers(0, 10_000),
    st.integers(1, 30),
    st.integers(1, 60),
    st.sampled_from([1, 1000]),
)
def test_non_negative_solver_minimizes_loss(seed, k, n, repeats):
    rng = np.random.default_rng(seed)
    fixed_factors = rng.uniform(-0.1, 1, (n, k)) * np.sqrt(repeats)
    weights = rng.uniform(-0.5, 1, n) * np.sqrt(repeats)
    gram = fixed_factors.T @ fixed_factors + 0.1 * np.eye(k)
    rhs = weights @ fixed_factors
    (vector,) = solve_non_negative(gram[None], rhs[None], rng.random((1, k)) < 0.5)
    loss = np.sum((weights - fixed_factors @ vector) ** 2) + 0.1 * vector @ vector
    assert vector.min() >= 0
    assert loss == pytest.approx(
        brute_force.loss_lower_bound(fixed_factors, weights, vector, 0.1)
    )


def test_least_squares_stops_when_improvement_falls_below_tolerance(spark):
    rng = np.random.default_rng(4)
    weights = rng.random((40, 3)) @ rng.random((3, 30))
    entries = edge_table(
        spark, [(*cell, weight) for cell, weight in np.ndenumerate(weights)]
    )
    with blocked(entries, 3) as layout:
        _, rmse_history = fit_candidates(layout, [Hyperparameters(3)], 40, TOLERANCE)
        _, extended_history = fit_candidates(
            layout, [Hyperparameters(3)], len(rmse_history) + 1, 0.0
        )
    improvements = -np.diff(np.ravel(extended_history)) / weights.mean()
    assert (
        len(rmse_history) > 2
        and improvements[:-2].min() >= TOLERANCE > improvements[-2:].max()
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_least_squares_computes_rmse_without_extra_pass(spark, monkeypatch):
    rng = random.Random(5)
    cells = [
        (row, rng.choice([-1, -rng.randint(2, 60)]), rng.random()) for row in range(200)
    ]
    with blocked(edge_table(spark, cells), 5) as layout:
        with monkeypatch.context() as patched:
            patched.setattr(layout, "errors", None)
            state, rmse_history = fit_candidates(
                layout, [Hyperparameters(2), Hyperparameters(3, 1.0)], 2, 0.0
            )
        measured = sorted(layout.errors(state, [2, 3]).collect())
    assert rmse_history[-1] == pytest.approx([row.rmse for row in measured], rel=1e-9)


def test_early_stopping_keeps_initial_model_if_validation_error_increases(spark):
    training, validation = (
        edge_table(spark, [(1, -1, weight)]) for weight in (2.0, 1.0)
    )
    initial_model = make_model(spark, {1: [1]}, {-1: [1]})
    selection = tuning.early_stopping(
        training, validation, initial_model, learn_rate=0.1
    )
    # The row factor becomes 0.99 + 0.1 = 1.09, then the column factor 0.99 + 0.091 * 1.09 = 1.08919.
    expected_errors = pytest.approx(0.8127829), pytest.approx(0.1872171)
    assert selection.report.collect() == [
        (0, 1.0, 0.0, True),
        (1, *expected_errors, False),
    ]
    assert collect_by_id(selection.best.sides(), "factors") == {1: [1], -1: [1]}


def test_ranking_quality_counts_only_recommendable_items(spark):
    model = make_model(spark, {1: [1]}, {-1: [4], -2: [3], -3: [2], -4: [1]})
    relevant = edge_table(spark, [(1, -1), (1, -3), (1, -4), (1, -9)])
    (row,) = recommend.ranking_quality(
        model, edge_table(spark, [(1, -1)]), relevant, n=2
    ).collect()
    # The top 2 are -2 and -3: one hit at rank 2, whereas the ideal ranking has hits at ranks 1 and 2.
    assert tuple(row) == pytest.approx((1, 2, 1, 0.5, 0.6309298 / 1.6309298))


def test_held_out_weights_do_not_leak_into_training(spark):
    training = edge_table(spark, ENTRIES)

    def run_grid_search(weight):
        held_out = edge_table(spark, [(2, -2, weight)])
        selection = tuning.grid_search(
            training, held_out, held_out, [2], [0.1], max_iter=1
        )
        return collect_by_id(selection.best.sides(), "factors")

    assert run_grid_search(0.1) == run_grid_search(0.9)


def planted_partition_edges(groups, size, density, seed=3):
    """Generate random edges within groups of consecutive ids."""
    rng = random.Random(seed)
    members = (range(group * size, (group + 1) * size) for group in range(groups))
    pairs = (pair for ids in members for pair in itertools.permutations(ids, 2))
    return [pair for pair in pairs if rng.random() < density]


def test_latent_dimensions_are_recovered_from_every_initialization(spark):
    cells = itertools.product(range(1, 31), range(-30, 0))
    entries = edge_table(
        spark, [(src, dst, float(src % 3 == dst % 3)) for src, dst in cells]
    )
    report = tuning.initialization_stability(entries, ks=[3], starts=3).collect()
    assert len(report) == 9 and all(
        row.stable and row.min_correlation > 0.95 for row in report
    )
