"""Helpers for building aggregate expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def count_cells(
    columns: Iterable[str], predicate: Callable[[Column], Column]
) -> Column:
    """Count the values across the given columns that satisfy the predicate."""
    return reduce(
        add, (F.count_if(predicate(F.col(name))) for name in columns), F.lit(0)
    )


def label_of_largest(label: Column, value: Column) -> Column:
    """Return the label with the largest value (argmax), breaking ties by the smallest label."""
    return F.min(F.struct(-value, label.alias("label")))["label"]


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the conditions that are true, as an array sorted in ascending order."""
    return F.array_compact(
        F.array(*[F.when(conditions[name], name) for name in sorted(conditions)])
    )
