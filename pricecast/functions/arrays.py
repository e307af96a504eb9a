"""Small helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, explode, when


def filter_names(names: Iterable[str], predicate: Callable[[str], Column]) -> Column:
    """Return an array of the names that satisfy the predicate, preserving their order."""
    # array_compact would be simpler, but it disables code generation for the predicates.
    return array_remove(
        array(*[when(predicate(n), n).otherwise("") for n in names]), ""
    )


def optimization_barrier(value: Column) -> Column:
    """Return the value unchanged while preventing the optimizer from inlining it.

    The optimizer inlines an ordinary expression into the filters and projections that use it, but
    it never moves a generator.
    """
    return explode(array(value))
