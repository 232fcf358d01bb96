"""Expressions over factor vectors, which are ``array<double>`` columns of a known length.

Per-entry arithmetic is unrolled element by element, because indexed arithmetic stays inside
whole-stage code generation and ``aggregate(zip_with(...))`` does not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.scalars import double_sql, is_finite_sql, uniform_sql

# A longer dot product would generate a method too large for the JVM to compile.
_MAX_UNROLLED = 28


def is_valid_vector(vector: str, k: int) -> Column:
    """Return true if the vector has exactly ``k`` finite values, else false."""
    all_finite = f"forall({vector}, x -> {is_finite_sql('x')})"
    return F.expr(f"(size({vector}) = {k} AND {all_finite}) IS TRUE")


def sum_of_values(vector: str) -> Column:
    """Return the sum of a vector's elements."""
    return F.expr(f"aggregate({vector}, 0D, (total, x) -> total + x)")


def divide_elementwise(vector: str, divisors: Column) -> Column:
    """Divide two vectors element-wise, returning null where the divisor is 0."""
    return F.zip_with(vector, divisors, lambda x, divisor: F.try_divide(x, divisor))


def divide_by_scalar(vector: str, divisor: Column) -> Column:
    """Divide a vector by a scalar, which is evaluated only once."""
    return divide_elementwise(vector, F.array_repeat(divisor, F.array_size(vector)))


def shares(vector: str) -> Column:
    """Normalise a vector so that its elements sum to 1."""
    return divide_by_scalar(vector, sum_of_values(vector))


def dot(left: str, right: str, k: int) -> Column:
    """Return the dot product of two vectors, or null if either is null."""
    if not 0 < k <= _MAX_UNROLLED:
        return sum_of_values(f"zip_with({left}, {right}, (x, y) -> x * y)")
    return F.expr(
        " + ".join(f"get({left}, {dim}) * get({right}, {dim})" for dim in range(k))
    )


def squared_norm(vector: str, k: int) -> Column:
    """Return the squared L2 norm of a vector."""
    return dot(vector, vector, k)


def sum_vectors(vector: str, k: int, times: str = "1D") -> Column:
    """Sum ``times * vector`` element-wise across rows, with map-side partial aggregation."""
    sums = ", ".join(f"sum({times} * get({vector}, {dim}))" for dim in range(k))
    return F.expr(f"array({sums})")


def constant_vector(values: Sequence[float | None]) -> Column:
    """Build a vector literal, replacing ``None`` (such as the sum of no rows) with 0."""
    return F.expr(f"array({', '.join(double_sql(value or 0.0) for value in values)})")


def random_vector(
    k: int, seed: int, *keys: str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Draw ``k`` uniform values from ``[low, high)``, determined by the seed and key expressions."""
    hashes = f"array_repeat(xxhash64({seed}L, {', '.join(keys)}), {k})"
    sample = (
        f"{double_sql(low)} + {double_sql(high - low)} * {uniform_sql('hashed', 'dim')}"
    )
    return F.expr(f"transform({hashes}, (hashed, dim) -> {sample})")


def explode_dimensions(
    df: DataFrame, keep_cols: list[str], **vectors: str
) -> DataFrame:
    """Return one row per dimension: ``keep_cols``, ``dim`` and a column per ``name=vector``."""
    exploded = df.selectExpr(
        *keep_cols,
        f"posexplode(arrays_zip({', '.join(vectors.values())})) AS (dim, cell)",
    )
    return exploded.selectExpr(
        *keep_cols,
        "dim",
        *(f"cell.{vector} AS {name}" for name, vector in vectors.items()),
    )
