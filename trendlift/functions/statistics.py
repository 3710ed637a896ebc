"""Column expressions for lift, confidence intervals and significance tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlift.functions.numbers import Ratio, to_wide_decimal

# The 95th percentile of the chi-squared distribution for 1 to 10 degrees of freedom.
_CHI_SQUARED_95 = (
    3.841,
    5.991,
    7.815,
    9.488,
    11.070,
    12.592,
    14.067,
    15.507,
    16.919,
    18.307,
)
_NORMAL_95 = 1.644854


def lift_ratio(
    members: str = "members",
    cohort_size: str = "cohort_size",
    segment_size: str = "segment_size",
    population_size: str = "population_size",
) -> Ratio:
    """Compute P(segment | trend) / P(segment) from four count columns; 0 for an empty cohort."""
    return Ratio(
        to_wide_decimal(members) * to_wide_decimal(population_size),
        to_wide_decimal(F.greatest(cohort_size, F.lit(1)))
        * to_wide_decimal(segment_size),
    )


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval for a proportion."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    scale = trials + z * z
    return (
        F.when(successes == 0, 0.0).otherwise((centre - margin) / scale),
        (centre + margin) / scale,
    )


def chi_squared_critical(degrees: Column) -> Column:
    """Return the chi-squared critical value at the 5% level, or null for 0 degrees of freedom.

    Uses a lookup table up to 10 degrees of freedom and the Wilson-Hilferty approximation beyond.
    """
    variance = 2 / (9 * degrees)
    return F.when(
        degrees > len(_CHI_SQUARED_95),
        degrees * (1 - variance + _NORMAL_95 * F.sqrt(variance)) ** 3,
    ).otherwise(F.get(F.lit(list(_CHI_SQUARED_95)), degrees - 1))
