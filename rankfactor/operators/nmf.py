"""Non-negative factorisation of the observed cells of a sparse matrix.

Each iteration updates all source vectors at once, then all destination vectors from the new values.
The gradient trainers update a vector ``f`` to ``(1 - learn_rate * reg) f + learn_rate * sum((weight
- f.g) g)``, clipped at zero, where the sum is over its entries and ``g`` is the opposite vector.
Vectors without entries are unchanged. The gradient is summed rather than averaged, so a fixed
learning rate overshoots on ids with many entries; :func:`fit_least_squares` needs no learning rate
and is better suited to skewed matrices.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from operator import sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.update_rules import (
    GradientStep,
    LeastSquaresStep,
    StackedRule,
    ErrorTrackingRule,
)
from rankfactor.functions.vectors import random_vector, squared_norm
from rankfactor.model import COLUMNS, DEFAULT_K, ROWS, Model
from rankfactor.operators.blocked import BlockedMatrix, blocked
from rankfactor.operators.graph import graph_vertices
from rankfactor.operators.matrix import REG, matched_entries, predict
from rankfactor.options import require_non_negative, require_positive
from rankfactor.plans.lineage import RollingCheckpointer, materialize
from rankfactor.plans.skew import lookup_join

ITERATIONS = 40
LEARN_RATE = 0.01
SEED = 42
# Least squares stops once an iteration lowers RMSE by less than this fraction of a typical weight.
TOLERANCE = 0.005

# Damping pulls a vector towards its previous value with the weight of about this many typical
# entries.
_DAMPING_IN_ENTRIES = 1.5


@dataclass(frozen=True)
class Hyperparameters:
    """The hyperparameters of one least-squares model."""

    k: int = DEFAULT_K
    reg: float = REG
    seed: int = SEED

    def __post_init__(self) -> None:
        require_positive(k=self.k, reg=self.reg)

    @property
    def n_sums(self) -> int:
        """The number of sufficient statistics aggregated from each vector's entries."""
        return LeastSquaresStep(self.k, self.reg).n_sums


def initial_vector(k: int, seed: int, side_sql: str = f"'{ROWS}'") -> Column:
    """Return the uniform initial vector for gradient descent, keyed by ``side_sql`` and ``id``."""
    return random_vector(k, seed, side_sql, "id")


def init_factors(entries: DataFrame, k: int = DEFAULT_K, seed: int = SEED) -> DataFrame:
    """Return ``id, factors`` with ``k`` uniform values in [0, 1) per source or destination id."""
    require_positive(k=k)
    return graph_vertices(entries).select(
        "id", initial_vector(k, seed).alias("factors")
    )


def nmf(
    entries: DataFrame,
    k: int = DEFAULT_K,
    max_iter: int = ITERATIONS,
    learn_rate: float = LEARN_RATE,
    reg: float = REG,
    *,
    seed: int = SEED,
    init: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Fit ``id, factors`` by gradient descent, sharing one vector per id across both roles.

    Factors are initialised as in :func:`init_factors`, or from ``init`` if given. In that case,
    entries with an id missing from ``init`` are skipped.
    """
    require_positive(
        k=k, max_iter=max_iter, learn_rate=learn_rate, reg=reg, partitions=partitions
    )
    if init is not None:
        entries = matched_entries(entries, Model(init, init, k))
    with blocked(entries, k, shared_roles=True, partitions=partitions) as matrix:
        if init is None:
            state = matrix.start(initial_vector(k, seed))
        else:
            state = matrix.start_from(init.withColumn("side", F.lit(ROWS)))
        state = matrix.train(state, GradientStep(k, learn_rate, reg), max_iter)
    return state.select("id", "factors")


def nmf_dual_role(
    entries: DataFrame,
    k: int = DEFAULT_K,
    max_iter: int = ITERATIONS,
    learn_rate: float = LEARN_RATE,
    reg: float = REG,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Fit separate source (``w``) and destination (``h``) vectors for each id.

    Returns ``id, initial_w, initial_h, w, h``.
    """
    require_positive(k=k, max_iter=max_iter, learn_rate=learn_rate, reg=reg)
    with blocked(entries, k) as matrix:
        state = matrix.start(initial_vector(k, seed, "side"))
        state = matrix.train(state, GradientStep(k, learn_rate, reg), max_iter)
    model = Model.from_sides(state, k)
    return (
        model.rows.toDF("id", "w")
        .join(model.columns.toDF("id", "h"), "id", "full")
        .withColumn("initial_w", initial_vector(k, seed, f"'{ROWS}'"))
        .withColumn("initial_h", initial_vector(k, seed, f"'{COLUMNS}'"))
        .selectExpr(
            "id",
            "initial_w",
            "initial_h",
            "coalesce(w, initial_w) AS w",
            "coalesce(h, initial_h) AS h",
        )
    )


def nmf_update(
    entries: DataFrame,
    model: Model,
    iterations: int = 1,
    learn_rate: float = LEARN_RATE,
    reg: float = REG,
) -> DataFrame:
    """Update the model by gradient descent on its matched entries.

    Returns ``side, id, factors, moved``.
    """
    require_positive(iterations=iterations, learn_rate=learn_rate, reg=reg)
    with blocked(matched_entries(entries, model), model.k) as matrix:
        state = matrix.start_from(model.sides())
        state = matrix.train(state, GradientStep(model.k, learn_rate, reg), iterations)
    return upsert_factors(model.sides(), state)


def upsert_factors(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert trained vectors into the existing ones, keyed by ``side, id``.

    Returns ``side, id, factors, moved``, where ``moved`` flags the rows from ``updates``.
    """
    unchanged = existing.join(updates, ["side", "id"], "left_anti")
    return updates.selectExpr("side", "id", "factors", "true AS moved").union(
        unchanged.selectExpr("side", "id", "factors", "false AS moved")
    )


def fit_least_squares(
    entries: DataFrame,
    k: int = DEFAULT_K,
    max_iter: int = ITERATIONS,
    reg: float = REG,
    seed: int = SEED,
    tol: float = TOLERANCE,
) -> DataFrame:
    """Fit ``side, id, n_entries, factors`` by damped alternating non-negative least squares.

    Every half-step lowers the squared error plus ``reg`` times the squared norms, regardless of how
    many entries an id has. See :func:`fit_candidates` for the stopping criteria.
    """
    params = Hyperparameters(k, reg, seed)
    with blocked(entries, k, n_sums=params.n_sums) as matrix:
        state, _ = fit_candidates(matrix, [params], max_iter, tol)
    return matrix.ids().join(state.drop("routes"), ["side", "id"])


def fit_candidates(
    matrix: BlockedMatrix,
    candidates: Sequence[Hyperparameters],
    max_iter: int,
    tol: float,
) -> tuple[DataFrame, list[list[float]]]:
    """Fit several least-squares models together and return their state and per-iteration RMSEs.

    ``factors`` holds the models' concatenated vectors. Training stops when an iteration lowers no
    RMSE by at least ``tol`` times the mean absolute weight, or after ``max_iter`` iterations. Rows
    and columns must not share vectors.
    """
    require_positive(max_iter=max_iter)
    require_non_negative(tol=tol)
    init_vectors = []
    for candidate in candidates:
        # Initialising around this scale puts every initial prediction near a typical weight.
        scale = math.sqrt(matrix.typical_weight / candidate.k)
        bounds = {"low": 0.5 * scale, "high": 1.5 * scale}
        init_vectors.append(
            random_vector(candidate.k, candidate.seed, "side", "id", **bounds)
        )
    damping = _DAMPING_IN_ENTRIES * matrix.typical_weight
    rule = StackedRule(
        tuple(LeastSquaresStep(params.k, params.reg, damping) for params in candidates)
    )
    init_vectors.append(F.array_repeat(F.lit(0.0), len(candidates)))
    # Column vectors are updated last, so their errors reflect the completed iteration.
    errors = [
        F.expr(f"sum(IF(side = '{COLUMNS}', factors[{rule.k + i}], 0D))")
        for i in range(len(candidates))
    ]
    errors = F.array(errors).alias("errors")
    state = matrix.start(F.concat(*init_vectors))
    checkpointer = RollingCheckpointer()
    rmse_history = []
    while matrix.n_entries and len(rmse_history) < max_iter:
        state, metrics = checkpointer.add_and_measure(
            matrix.iterate(state, ErrorTrackingRule(rule)), errors
        )
        rmse_history.append(
            [math.sqrt(error / matrix.n_entries) for error in metrics["errors"]]
        )
        if (
            len(rmse_history) > 1
            and max(map(sub, *rmse_history[-2:])) < tol * matrix.typical_weight
        ):
            break
    return (
        matrix.hand_back(state.withColumn("factors", F.slice("factors", 1, rule.k))),
        rmse_history,
    )


def fold_in(entries: DataFrame, model: Model, reg: float = REG) -> DataFrame:
    """Fit a vector for each id missing from the model, keeping the existing vectors fixed.

    A new id is fitted on its entries whose other endpoint is in the model. Returns
    ``side, id, n_entries, factors, loss``, where ``loss`` is the squared error on those entries
    plus ``reg`` times the new vector's squared norm.
    """
    require_positive(reg=reg)
    known_ids = {
        "dst": model.columns.selectExpr("id AS dst", "true AS dst_known"),
        "src": model.rows.selectExpr("id AS src", "true AS src_known"),
    }
    row_part, column_part = 0, 1
    usable_entries = materialize(
        lookup_join(entries, known_ids, "left")
        .filter("(src_known IS NULL) != (dst_known IS NULL)")
        .selectExpr(
            "src",
            "dst",
            "weight",
            f"IF(dst_known, {row_part}, {column_part}) AS part",
            f"IF(dst_known, '{ROWS}', '{COLUMNS}') AS side",
            "IF(dst_known, src, dst) AS id",
        )
    )
    new_ids = usable_entries.select("side", "id").distinct()
    zero_vectors = new_ids.withColumn("factors", F.array_repeat(F.lit(0.0), model.k))
    rule = LeastSquaresStep(model.k, reg)
    with blocked(usable_entries, model.k, n_sums=rule.n_sums) as matrix:
        state = matrix.start_from(model.sides().union(zero_vectors))
        state = matrix.move(
            matrix.move(state, "src", rule, row_part), "dst", rule, column_part
        )
        fitted = materialize(
            state.join(new_ids, ["side", "id"], "left_semi").drop("routes")
        )
    fitted = matrix.hand_back(fitted)

    extended_model = Model.from_sides(model.sides().union(fitted), model.k)
    errors = (
        predict(usable_entries, extended_model)
        .withColumn("squared_error", F.expr("pow(weight - prediction, 2)"))
        .groupBy("side", "id")
        .agg(
            F.count("*").alias("n_entries"),
            F.sum("squared_error").alias("squared_error"),
        )
    )
    loss = F.col("squared_error") + reg * squared_norm("factors", model.k)
    with_errors = fitted.join(errors, ["side", "id"])
    return materialize(
        with_errors.select("side", "id", "n_entries", "factors", loss.alias("loss"))
    )
