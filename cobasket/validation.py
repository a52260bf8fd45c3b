"""Argument validation, run before any Spark job starts or any output is modified."""

from __future__ import annotations

from collections.abc import Collection
from numbers import Integral


def require_at_least(minimum: int, **values: int) -> None:
    """Raise ``ValueError`` unless every value is an integer of at least ``minimum``."""
    for name, value in values.items():
        if (
            isinstance(value, bool)
            or not isinstance(value, Integral)
            or value < minimum
        ):
            raise ValueError(
                f"{name} must be a whole number of at least {minimum}, not {value!r}"
            )


def require_fraction(**values: float) -> None:
    """Raise ``ValueError`` unless every value is in the range (0, 1]."""
    for name, value in values.items():
        if not 0 < value <= 1:
            raise ValueError(f"{name} must be above 0 and at most 1, not {value!r}")


def require_one_of(choices: Collection, **values: object) -> None:
    """Raise ``ValueError`` unless every value is in ``choices``."""
    for name, value in values.items():
        if value not in choices:
            raise ValueError(f"{name} must be one of {list(choices)}, not {value!r}")
