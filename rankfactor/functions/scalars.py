"""Scalar expressions for numbers and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_STARS = 5
_MANTISSA_BITS = 53
_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def double_sql(value: float) -> str:
    """Return SQL that represents this double exactly."""
    return f"double('{float(value)!r}')"


def per_step_literal_sql(literal: str) -> str:
    """Return SQL for a constant that changes on each iteration. Requires an ``id`` column.

    A plain literal is inlined in the generated code, forcing recompilation and JIT warm-up on every
    iteration. An array is passed by reference, so all iterations reuse one generated class.
    """
    return f"array({literal})[int(id & 0)]"


def is_finite_sql(value: str) -> str:
    """Return a SQL predicate that is true unless the value is null, infinite or NaN."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({value}) < double('inf')"


def is_finite(column: str) -> Column:
    """Return true for a finite number, and false or null otherwise."""
    return F.expr(is_finite_sql(column))


def uniform_sql(*keys: str) -> str:
    """Return SQL for a deterministic uniform value in [0, 1), hashed from the key expressions.

    Hashing makes the value independent of partitioning, so task retries reproduce it.
    """
    bits = f"shiftrightunsigned(xxhash64({', '.join(keys)}), {64 - _MANTISSA_BITS})"
    return f"({bits} * {double_sql(2.0**-_MANTISSA_BITS)})"


def to_star_rating(column: str) -> Column:
    """Convert a weight to an integer star rating, rounded half up and clamped to [1, 5]."""
    return F.expr(
        f"int(round(least(greatest({MAX_STARS} * {column}, 1D), {MAX_STARS}D)))"
    )


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    return F.expr(f"timestamp_micros({_floor_micros(column, _HOUR_MICROS)})")


def utc_day(column: str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    start = _floor_micros(column, _DAY_MICROS)
    return F.expr(f"date_from_unix_date(int({start} DIV {_DAY_MICROS}))")


def _floor_micros(column: str, unit: int) -> str:
    return f"(unix_micros({column}) - pmod(unix_micros({column}), {unit}))"
