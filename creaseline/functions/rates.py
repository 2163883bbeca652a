"""Rate expressions, always computed from additive totals rather than by averaging other rates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(30,0)"


def ratio(numerator: Column, denominator: Column, multiplier: int = 1) -> Column:
    """Return `multiplier * numerator / denominator`, or null on division by zero. Equal fractions give equal doubles."""
    return F.try_divide(numerator.cast("double") * multiplier, denominator)


def rounded_ratio(
    numerator: Column, denominator: Column, multiplier: int = 1
) -> Column:
    """Return a ratio of integers rounded half away from zero to two decimal places, or null on division by zero.

    Rounding uses integer arithmetic because doubles cannot exactly represent ties such as 6 * 247 / 80.
    """
    dividend = numerator.cast(WIDE_INTEGER)
    divisor = denominator.cast(WIDE_INTEGER)
    hundredths = F.call_function(
        "div", F.abs(dividend) * (200 * multiplier) + F.abs(divisor), F.abs(divisor) * 2
    )
    is_negative = (dividend < 0) != (divisor < 0)
    return F.when(divisor != 0, F.when(is_negative, -1).otherwise(1) * hundredths / 100)


@dataclass(frozen=True)
class Rate:
    """A rate defined by the names of two additive columns."""

    numerator: str
    denominator: str
    per: int = 1

    def exact(self) -> Column:
        """Return the unrounded row-level rate, or null if the denominator is zero."""
        return ratio(F.col(self.numerator), F.col(self.denominator), self.per)

    def guarded(self) -> Column:
        """Return the row-level rate, or null if the denominator is not positive."""
        return F.when(F.col(self.denominator) > 0, self.exact())

    def rounded(self) -> Column:
        """Return the row-level rate rounded to two decimal places."""
        return rounded_ratio(F.col(self.numerator), F.col(self.denominator), self.per)

    def weighted(self) -> Column:
        """Return an aggregate expression for the group's rate, computed as a ratio of sums."""
        return ratio(F.sum(self.numerator), F.sum(self.denominator), self.per)
