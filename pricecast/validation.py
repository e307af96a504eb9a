"""Argument validation that fails fast, before a job uses cluster time."""

from __future__ import annotations

import math
from collections.abc import Iterable
from numbers import Integral

from pyspark.sql import DataFrame


def require_positive_ints(**values: int) -> None:
    """Raise ``ValueError`` if any value is not a positive integer."""
    for name, value in values.items():
        if not isinstance(value, Integral) or value < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, got {value!r}"
            )


def require_valid_learning_rate(learning_rate: float) -> None:
    if not 0 < learning_rate < math.inf:
        raise ValueError(
            f"learning_rate must be positive and finite, got {learning_rate!r}"
        )


def require_choice(name: str, value: str, choices: Iterable[str]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {sorted(choices)}, got {value!r}")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` unless each column appears exactly once in ``df`` (case-sensitive)."""
    missing = [name for name in columns if df.columns.count(name) != 1]
    if missing:
        raise ValueError(f"missing column(s) {missing}; found {df.columns}")
