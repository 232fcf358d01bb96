"""Vectorised update rules for factor vectors, applied in batches inside a task.

A rule first aggregates each vector's entries into sufficient statistics (``sums``), then computes
the new vector from them. The sums are additive, so a hot id can be split across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from rankfactor.functions.arrays import register_module_by_value

_BLOCK_EXCHANGES = 8
_EXCHANGES_PER_UNKNOWN = 100
_RELATIVE_TOLERANCE = 1e-13


class UpdateRule(Protocol):
    """Updates vectors of length ``k`` from ``n_sums`` additive statistics per vector."""

    k: int
    n_sums: int

    def sums(
        self,
        factors: np.ndarray,
        counts: np.ndarray,
        neighbors: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Aggregate entries; ``factors[i]`` has the next ``counts[i]`` neighbors and weights."""

    def update(self, factors: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return the updated vectors."""


@dataclass(frozen=True)
class GradientStep:
    """Projected gradient descent: apply weight decay, step along the summed gradient, clip at zero.

    With ``cap_rate``, the learning rate of a vector with ``n`` entries is capped at ``1 / n``, so
    that high-degree ids do not overshoot.
    """

    k: int
    learn_rate: float
    reg: float
    cap_rate: bool = False

    @property
    def n_sums(self) -> int:
        return self.k + 1

    def sums(self, factors, counts, neighbors, weights):
        errors = compute_entry_errors(factors, counts, neighbors, weights)
        gradient = np.add.reduceat(
            neighbors * errors[:, None], np.cumsum(counts) - counts
        )
        return np.column_stack([gradient, counts])

    def update(self, factors, sums):
        gradient, counts = sums[:, :-1], sums[:, -1:]
        rate = (
            np.minimum(self.learn_rate, 1 / counts)
            if self.cap_rate
            else self.learn_rate
        )
        return np.maximum((1 - rate * self.reg) * factors + rate * gradient, 0.0)


@dataclass(frozen=True)
class LeastSquaresStep:
    """Solve a non-negative least-squares problem for each vector; needs no learning rate.

    ``damping`` penalises the squared step length, so ids with few entries change slowly. The sums
    hold one triangle of the symmetric Gram matrix, which halves the shuffle size for a hot id.
    """

    k: int
    reg: float
    damping: float = 0.0

    @property
    def n_sums(self) -> int:
        return self.k * (self.k + 3) // 2

    def sums(self, factors, counts, neighbors, weights):
        # Bucket vectors by entry count and zero-pad them, so each bucket is one batched matmul.
        entries = np.vstack(
            [np.column_stack([neighbors, weights]), np.zeros(self.k + 1)]
        )
        starts = np.cumsum(counts) - counts
        padded = 1 << np.ceil(np.log2(counts)).astype(int)
        sums = np.empty((len(counts), self.n_sums))
        tril_indices = np.flatnonzero(np.tri(self.k + 1, self.k))
        for size in np.unique(padded):
            mask, offsets = padded == size, np.arange(size)
            rows = entries[
                np.where(offsets < counts[mask, None], starts[mask, None] + offsets, -1)
            ]
            sums[mask] = (
                (rows.mT @ rows[:, :, :-1])
                .reshape(len(rows), -1)
                .take(tril_indices, axis=1)
            )
        return sums

    def unfolded(self, sums: np.ndarray) -> np.ndarray:
        """Unpack each vector's sums into a full Gram matrix plus a row of weighted neighbor sums."""
        row, column = np.indices((self.k + 1, self.k))
        high = np.maximum(row, column)
        low = np.minimum(row, column)
        return sums.take(high * (high + 1) // 2 + low, axis=1)

    def update(self, factors, sums):
        sums = self.unfolded(sums)
        hessian = sums[:, :-1] + (self.reg + self.damping) * np.eye(self.k)
        return solve_non_negative(
            hessian, sums[:, -1] + self.damping * factors, factors > 0
        )


@dataclass(frozen=True)
class PoissonStep:
    """Allocate a vertex's positive edge weight to the groups that best explain its edges.

    Missing edges count as zeros. They are accounted for by ``totals``, the sum of all vectors on
    the opposite side, so only observed edges are scanned. ``prior`` is a smoothing weight,
    distributed in proportion to the totals, which keeps every value above zero.
    """

    totals: Sequence[float]
    prior: float

    @property
    def k(self) -> int:
        return len(self.totals)

    @property
    def n_sums(self) -> int:
        return self.k

    def sums(self, factors, counts, neighbors, weights):
        odds = np.repeat(
            _normalize_rows(factors / self.totals), counts, axis=0
        ) * _normalize_rows(neighbors)
        # Clamp near-zero weights so that they can still be allocated to the groups.
        weights = np.maximum(weights, _RELATIVE_TOLERANCE * self.prior)
        return np.add.reduceat(
            _normalize_rows(odds) * weights[:, None], np.cumsum(counts) - counts
        )

    def update(self, factors, sums):
        # Doubling the expectation-maximisation step roughly halves the iterations needed.
        memberships = _normalize_rows(
            np.square(_normalize_rows(sums)) / _normalize_rows(factors)
        )
        total_weight = sums.sum(axis=1, keepdims=True)
        prior_mean = np.divide(self.totals, sum(self.totals))
        return (
            _normalize_rows(total_weight * memberships + self.prior * prior_mean)
            * total_weight
        )


@dataclass(frozen=True)
class StackedRule:
    """Independent models whose vectors are concatenated, so that they share every shuffle."""

    rules: tuple[UpdateRule, ...]

    @property
    def k(self) -> int:
        return sum(rule.k for rule in self.rules)

    @property
    def n_sums(self) -> int:
        return sum(rule.n_sums for rule in self.rules)

    def sums(self, factors, counts, neighbors, weights):
        widths = [rule.k for rule in self.rules]
        models = zip(
            self.rules, split_columns(factors, widths), split_columns(neighbors, widths)
        )
        return np.hstack([rule.sums(f, counts, g, weights) for rule, f, g in models])

    def update(self, factors, sums):
        vectors = split_columns(factors, [rule.k for rule in self.rules])
        rule_sums = split_columns(sums, [rule.n_sums for rule in self.rules])
        return np.hstack(
            [rule.update(*args) for rule, *args in zip(self.rules, vectors, rule_sums)]
        )


@dataclass(frozen=True)
class ErrorTrackingRule:
    """Stacked least-squares models with one error column appended per model.

    The column holds the updated vector's squared error on its entries. It is derived from the
    sums, so evaluating a model needs no extra pass over the data.
    """

    models: StackedRule

    @property
    def k(self) -> int:
        return self.models.k + len(self.models.rules)

    @property
    def n_sums(self) -> int:
        return self.models.n_sums + 1

    def sums(self, factors, counts, neighbors, weights):
        width = self.models.k
        sums = self.models.sums(
            factors[:, :width], counts, neighbors[:, :width], weights
        )
        sum_squares = np.add.reduceat(np.square(weights), np.cumsum(counts) - counts)
        return np.column_stack([sums, sum_squares])

    def update(self, factors, sums):
        rules = self.models.rules
        sum_squares = sums[:, -1]
        sums = sums[:, :-1]
        updated = self.models.update(factors[:, : self.models.k], sums)
        errors = []
        vectors = split_columns(updated, [rule.k for rule in rules])
        rule_sums = split_columns(sums, [rule.n_sums for rule in rules])
        for rule, f, packed_sums in zip(rules, vectors, rule_sums):
            products = np.einsum("nij,nj->ni", rule.unfolded(packed_sums), f)
            errors.append(
                sum_squares - 2 * products[:, -1] + (products[:, :-1] * f).sum(axis=1)
            )
        return np.column_stack([updated, *np.maximum(errors, 0.0)])


@dataclass(frozen=True)
class GainTrackingRule:
    """A model with one column appended: the sum of the positive changes in the last update.

    Checking convergence then needs no join with the previous iteration.
    """

    model: UpdateRule

    @property
    def k(self) -> int:
        return self.model.k + 1

    @property
    def n_sums(self) -> int:
        return self.model.n_sums

    def sums(self, factors, counts, neighbors, weights):
        return self.model.sums(factors[:, :-1], counts, neighbors[:, :-1], weights)

    def update(self, factors, sums):
        updated = self.model.update(factors[:, :-1], sums)
        return np.column_stack(
            [updated, np.maximum(updated - factors[:, :-1], 0.0).sum(axis=1)]
        )


def split_columns(matrix: np.ndarray, widths: list[int]) -> list[np.ndarray]:
    """Split a matrix into consecutive column groups of the given widths."""
    return np.split(matrix, np.cumsum(widths)[:-1], axis=1)


def compute_entry_errors(
    factors: np.ndarray, counts: np.ndarray, neighbors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each entry's residual: its weight minus the dot product of its two vectors."""
    return weights - np.einsum(
        "ij,ij->i", np.repeat(factors, counts, axis=0), neighbors
    )


def solve_non_negative(
    hessian: np.ndarray, rhs: np.ndarray, init_free: np.ndarray
) -> np.ndarray:
    """For each ``i``, minimise ``x' hessian[i] x / 2 - rhs[i]' x`` over ``x >= 0``.

    Uses block principal pivoting (Kim and Park, 2011). ``init_free`` is an initial guess at which
    variables are positive. Problems that are slow to converge fall back to single pivots.
    """
    k = rhs.shape[1]
    free = init_free.copy()
    solution = np.zeros_like(rhs)
    unsolved = np.arange(len(rhs))
    for iteration in range(_EXCHANGES_PER_UNKNOWN * k):
        a = hessian[unsolved]
        b = rhs[unsolved]
        is_free = free[unsolved]
        system = a * (is_free[:, :, None] & is_free[:, None, :])
        diagonal = np.einsum("nii->ni", system)
        diagonal += np.where(is_free, _RELATIVE_TOLERANCE * diagonal, 1.0)
        x = np.linalg.solve(system, (b * is_free)[:, :, None])[:, :, 0]
        solution[unsolved] = np.maximum(x, 0.0)
        gradient = np.einsum("nij,nj->ni", a, x) - b
        infeasible = np.where(
            is_free, x < 0, gradient < -_RELATIVE_TOLERANCE * np.abs(b)
        )
        if iteration >= _BLOCK_EXCHANGES:
            infeasible &= np.cumsum(infeasible, axis=1) == 1
        free[unsolved] ^= infeasible
        unsolved = unsolved[infeasible.any(axis=1)]
        if not len(unsolved):
            break
    return solution


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


register_module_by_value(__name__)
