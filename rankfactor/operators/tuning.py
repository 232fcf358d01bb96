"""Hyperparameter tuning. Candidates are trained together, sharing each pass over the data."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.block_tasks import GRAM_SCHEMA, make_gram_task
from rankfactor.functions.update_rules import GradientStep, StackedRule
from rankfactor.model import COLUMNS, Model
from rankfactor.operators.blocked import BlockedMatrix, blocked
from rankfactor.operators.matrix import REG, matched_entries
from rankfactor.operators.nmf import (
    ITERATIONS,
    LEARN_RATE,
    SEED,
    TOLERANCE,
    Hyperparameters,
    fit_candidates,
    upsert_factors,
)
from rankfactor.options import require_positive
from rankfactor.plans.lineage import RollingCheckpointer
from rankfactor.sources.tables import small_table


@dataclass(frozen=True)
class TuningResult:
    """A ``report`` on all candidates, and the ``best`` model with its ``settings``, if any."""

    report: DataFrame
    best: Model | None
    settings: dict[str, float]


def learn_rate_sweep(
    entries: DataFrame,
    model: Model,
    rates: Sequence[float],
    iterations: int,
    reg: float = REG,
) -> DataFrame:
    """Run gradient descent from ``model`` with each learning rate.

    Returns ``learn_rate, iteration, train_rmse``, where iteration 0 is the initial model.
    """
    rule = StackedRule(tuple(GradientStep(model.k, rate, reg) for rate in rates))
    stacked_factors = F.flatten(F.array_repeat("factors", len(rates)))
    with blocked(matched_entries(entries, model), rule.k) as matrix:
        states = [
            matrix.start_from(model.sides()).withColumn("factors", stacked_factors)
        ]
        for _ in range(iterations):
            states.append(matrix.train(states[-1], rule, 1))
        metrics = _evaluate_models(
            matrix, [model.k] * len(rates), [(state, 0) for state in states]
        )
    return small_table(
        entries.sparkSession,
        [
            (rate, iteration, metrics[iteration][i].rmse)
            for i, rate in enumerate(rates)
            for iteration in range(iterations + 1)
        ],
        "learn_rate DOUBLE, iteration INT, train_rmse DOUBLE",
    )


def early_stopping(
    training: DataFrame,
    validation: DataFrame,
    model: Model,
    min_gain: float = 0.001,
    max_iter: int = ITERATIONS,
    learn_rate: float = LEARN_RATE,
    reg: float = REG,
) -> TuningResult:
    """Refine ``model`` until an iteration lowers the validation RMSE by less than ``min_gain``.

    The learning rate of a vector with ``n`` entries is capped at ``1 / n``. The report is the
    learning curve, ``iteration, train_rmse, validation_rmse, best``. It is empty if either
    dataset is empty.
    """
    require_positive(
        min_gain=min_gain, max_iter=max_iter, learn_rate=learn_rate, reg=reg
    )
    rule = GradientStep(model.k, learn_rate, reg, cap_rate=True)
    # Only the last iteration can fail to improve, so the best state is always one of the two
    # retained checkpoints.
    checkpointer = RollingCheckpointer()
    states = []
    curve = []
    with blocked(
        matched_entries(_union_with_part_index(training, validation), model), model.k
    ) as matrix:
        state = matrix.start_from(model.sides())
        for iteration in range(max_iter + 1):
            if iteration:
                state = checkpointer.add(matrix.iterate(state, rule))
            (train_metrics,), (val_metrics,) = _evaluate_models(
                matrix, [model.k], [(state, 0), (state, 1)]
            )
            if not (train_metrics.n and val_metrics.n):
                break
            states.append(state)
            curve.append((train_metrics.rmse, val_metrics.rmse))
            if iteration and not curve[-2][1] - val_metrics.rmse >= min_gain:
                break
    best_iter = min(range(len(curve)), key=lambda i: curve[i][1], default=None)
    report = small_table(
        training.sparkSession,
        [(i, *errors, i == best_iter) for i, errors in enumerate(curve)],
        "iteration INT, train_rmse DOUBLE, validation_rmse DOUBLE, best BOOLEAN",
    )
    if best_iter is None:
        return TuningResult(report, None, {})
    best_model = Model.from_sides(
        upsert_factors(model.sides(), states[best_iter]), model.k
    )
    return TuningResult(
        report,
        best_model,
        {"iterations": best_iter, "learn_rate": learn_rate, "reg": reg},
    )


def grid_search(
    training: DataFrame,
    validation: DataFrame,
    test: DataFrame,
    ks: Sequence[int],
    regs: Sequence[float],
    max_iter: int = ITERATIONS,
    seed: int = SEED,
    tol: float = TOLERANCE,
) -> TuningResult:
    """Fit least squares to convergence for each ``k`` and ``reg``, and select by validation RMSE.

    Ties go to the lower ``k``, then the lower ``reg``. The test error is reported only for the
    selected model, so that it remains an unbiased estimate. Held-out entries never affect the
    learned factors.
    """
    candidates = [
        Hyperparameters(k, float(reg), seed) for k in sorted(ks) for reg in sorted(regs)
    ]
    widths = [candidate.k for candidate in candidates]
    with blocked(
        training, sum(widths), n_sums=sum(candidate.n_sums for candidate in candidates)
    ) as matrix:
        state, curve = fit_candidates(matrix, candidates, max_iter, tol)
        (train_results,) = _evaluate_models(matrix, widths, [(state, 0)])
    vectors = state.drop("routes")
    held_out = matched_entries(
        _union_with_part_index(validation, test), Model.from_sides(vectors, sum(widths))
    )
    with blocked(held_out, sum(widths)) as matrix:
        state = matrix.start_from(vectors)
        val_results, test_results = _evaluate_models(
            matrix, widths, [(state, 0), (state, 1)]
        )

    scored_indices = [i for i, metrics in enumerate(val_results) if metrics.n]
    best_index = min(scored_indices, key=lambda i: val_results[i].rmse, default=None)
    report = small_table(
        training.sparkSession,
        [
            (
                candidate.k,
                candidate.reg,
                train_metrics.n,
                val_metrics.n,
                test_metrics.n,
                train_metrics.rmse,
                val_metrics.rmse,
            )
            + ((True, test_metrics.rmse) if i == best_index else (False, None))
            for i, (candidate, train_metrics, val_metrics, test_metrics) in enumerate(
                zip(candidates, train_results, val_results, test_results)
            )
        ],
        "k INT, reg DOUBLE, n_train BIGINT, n_validation BIGINT, n_test BIGINT,"
        " train_rmse DOUBLE, validation_rmse DOUBLE, chosen BOOLEAN, test_rmse DOUBLE",
    )
    if best_index is None:
        return TuningResult(report, None, {})
    best_params = candidates[best_index]
    slice_start = list(accumulate(widths, initial=1))[best_index]
    best_vectors = vectors.withColumn(
        "factors", F.slice("factors", slice_start, best_params.k)
    )
    settings = {"reg": best_params.reg, "iterations": len(curve), "seed": seed}
    return TuningResult(report, Model.from_sides(best_vectors, best_params.k), settings)


def initialization_stability(
    entries: DataFrame,
    ks: Sequence[int],
    starts: int = 3,
    max_iter: int = ITERATIONS,
    reg: float = REG,
    threshold: float = 0.6,
    tol: float = TOLERANCE,
) -> DataFrame:
    """Report which latent dimensions are stable across random initializations, for each ``k``.

    Dimensions are compared by the correlation of their values over the matrix columns, weighted
    by each column's entry count, and greedily matched one to one between runs. The result has one
    row per ``k``, ``start`` and ``dim``, with the ``mean_correlation`` and ``min_correlation`` of
    its matches, ``n_recurrences`` (matches that reach ``threshold``) and ``stable`` (whether all
    do). Few stable dimensions indicate that ``k`` is larger than the data supports.
    """
    if starts < 2:
        raise ValueError(f"starts must be 2 or more, not {starts}")
    width = starts * sum(ks)
    candidates = [
        Hyperparameters(k, reg, SEED + start) for k in ks for start in range(starts)
    ]
    with blocked(
        entries, width, n_sums=sum(candidate.n_sums for candidate in candidates)
    ) as matrix:
        state, _ = fit_candidates(matrix, candidates, max_iter, tol)
        column_factors = state.filter(f"side = '{COLUMNS}'").join(
            matrix.ids(), ["side", "id"]
        )
        # Append a constant so that the last row of the Gram matrix holds the weighted sums.
        weighted = F.expr(
            "transform(array_append(factors, 1D), x -> x * sqrt(n_entries))"
        )
        moments = _gram_matrix(
            column_factors.select(weighted.alias("factors")), width + 1
        )

    rows = []
    if matrix.n_entries:
        correlations = _correlations(moments)
        for k, offset in zip(ks, accumulate((starts * k for k in ks), initial=0)):
            dims = slice(offset, offset + starts * k)
            rows += _build_stability_rows(
                correlations[dims, dims].reshape(starts, k, starts, k), threshold
            )
    return small_table(
        entries.sparkSession,
        rows,
        "k INT, start INT, dim INT, mean_correlation DOUBLE, min_correlation DOUBLE,"
        " n_recurrences INT, stable BOOLEAN",
    )


@dataclass(frozen=True)
class _ErrorMetrics:
    n: int = 0
    rmse: float | None = None


def _union_with_part_index(*sets: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            df.selectExpr("src", "dst", "weight", f"{i} AS part")
            for i, df in enumerate(sets)
        ),
    )


def _evaluate_models(
    matrix: BlockedMatrix, widths: list[int], eval_pairs: list[tuple[DataFrame, int]]
) -> list[list[_ErrorMetrics]]:
    """Compute every model's error metrics for each ``(state, part)`` pair in a single job."""
    error_dfs = (
        matrix.errors(state, widths, part).withColumn("probe", F.lit(i))
        for i, (state, part) in enumerate(eval_pairs)
    )
    metrics = [[_ErrorMetrics()] * len(widths) for _ in eval_pairs]
    for row in reduce(DataFrame.union, error_dfs).collect():
        metrics[row.probe][row.model] = _ErrorMetrics(row.n, row.rmse)
    return metrics


def _gram_matrix(vectors: DataFrame, k: int) -> np.ndarray:
    """Compute the ``k`` by ``k`` Gram matrix of the ``factors`` column."""
    partial_sums = vectors.mapInArrow(make_gram_task(k), GRAM_SCHEMA)
    gram = np.zeros(k * k)
    for cell, value in partial_sums.groupBy("cell").agg(F.sum("value")).collect():
        gram[cell] = value
    return gram.reshape(k, k)


def _correlations(moments: np.ndarray) -> np.ndarray:
    """Compute correlations from a Gram matrix whose last variable is the constant 1.

    Variables with zero variance get a correlation of 0.
    """
    means = moments / moments[-1, -1]
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    stddev = np.sqrt(np.maximum(np.diag(covariance), 0.0))
    scale = np.outer(stddev, stddev)
    return np.divide(covariance, scale, out=np.zeros_like(scale), where=scale > 0).clip(
        -1.0, 1.0
    )


def _build_stability_rows(
    correlations: np.ndarray, threshold: float
) -> Iterator[tuple]:
    """Yield report rows for one ``k`` from ``correlations[start, dim, other_start, other_dim]``."""
    starts, k = correlations.shape[:2]
    for start in range(starts):
        other_starts = [other for other in range(starts) if other != start]
        match_scores = np.column_stack(
            [_match_greedily(correlations[start, :, other]) for other in other_starts]
        )
        for dim, scores in enumerate(match_scores.tolist()):
            n_recurrences = sum(score >= threshold for score in scores)
            yield k, start, dim, fmean(scores), min(
                scores
            ), n_recurrences, n_recurrences == len(other_starts)


def _match_greedily(similarity: np.ndarray) -> np.ndarray:
    """Greedily match rows to columns, and return each row's similarity to its matched column."""
    remaining = similarity.copy()
    match_scores = np.zeros(len(similarity))
    for _ in range(len(similarity)):
        row, column = np.unravel_index(remaining.argmax(), remaining.shape)
        match_scores[row] = remaining[row, column]
        remaining[row, :] = remaining[:, column] = -np.inf
    return match_scores
