"""Column expressions for missing values, numeric parsing and ratios of counts."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Four groups of 12 decimal digits distinguish all fractions with denominators below 10^24.
_DIGIT_GROUP_BASE = 10**12
_NUM_DIGIT_GROUPS = 4


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, preserving the type. Spark would sort NaN above every number."""
    return F.when(~F.isnan(value), value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def parse_number(value: Column) -> Column:
    """Parse a finite number in decimal or scientific notation; return null for anything else."""
    text = value.cast("string")
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to ``decimal(38,0)`` so that products of counts stay exact."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def as_fraction(threshold: float | Fraction) -> Fraction:
    """Convert a threshold to an exact fraction: 0.3 becomes 3/10, not the nearest binary float."""
    return Fraction(str(threshold))


@dataclass(frozen=True, eq=False)
class Ratio:
    """A ratio of two integer columns that supports exact comparison and sorting.

    The denominator must be positive or null. Floating-point rounding could push a value that is
    exactly on a threshold to either side of it, and could break ranking ties arbitrarily.
    """

    numerator: Column
    denominator: Column

    def value(self) -> Column:
        return self.numerator.cast("double") / self.denominator.cast("double")

    def above(self, threshold: float | Fraction) -> Column:
        return self._excess(threshold) > 0

    def below(self, threshold: float | Fraction) -> Column:
        return self._excess(threshold) < 0

    def sort_key(self) -> Column:
        """Build a sort key from the integer part and fractional digits, using long division."""
        remainder = to_wide_decimal(self.numerator)
        divisor = to_wide_decimal(self.denominator)
        integer_part = (remainder - remainder % divisor) / divisor
        digit_groups = []
        for _ in range(_NUM_DIGIT_GROUPS):
            remainder = remainder % divisor * _DIGIT_GROUP_BASE
            digit_groups.append(F.call_function("div", remainder, divisor))
        return F.when(divisor.isNotNull(), F.struct(integer_part, *digit_groups))

    def _excess(self, threshold: float | Fraction) -> Column:
        num, denom = as_fraction(threshold).as_integer_ratio()
        return (
            to_wide_decimal(self.numerator) * denom
            - to_wide_decimal(self.denominator) * num
        )
