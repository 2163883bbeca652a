"""Null-safe predicates. Most optional fields are null, and SQL's three-valued logic would silently drop those rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def is_one_of(value: Column, *choices: Column | str | int) -> Column:
    """Check whether the value is in `choices`. Returns false instead of null, so the result is safe to negate."""
    return null_as_false(value.isin(*choices))
