"""Validation of the numeric options passed to operators and jobs."""

import math


def require_positive(**options: float | None) -> None:
    """Raise ``ValueError`` unless every option is a finite positive number or ``None``."""
    for name, value in options.items():
        if value is not None and not 0 < value < math.inf:
            raise ValueError(f"{name} must be above 0, not {value}")


def require_non_negative(**options: float) -> None:
    """Raise ``ValueError`` if any option is negative or NaN."""
    for name, value in options.items():
        if not value >= 0:
            raise ValueError(f"{name} must be 0 or more, not {value}")


def require_probability(**options: float) -> None:
    """Raise ``ValueError`` if any option is outside the range [0, 1]."""
    for name, value in options.items():
        if not 0 <= value <= 1:
            raise ValueError(f"{name} must be between 0 and 1, not {value}")
