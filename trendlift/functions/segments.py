"""Author segmentation rules."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlift.settings import (
    COLLAB_SHARE,
    FOLLOWER_BOUNDS,
    FOLLOWER_SEGMENTS,
    SPORT_BOUNDS,
    SPORT_SEGMENTS,
)


def follower_segment(
    followers: Column, bounds: tuple[float, float] = FOLLOWER_BOUNDS
) -> Column:
    """Bucket a follower count using inclusive upper bounds. Returns null for a missing count."""
    small, medium, large = FOLLOWER_SEGMENTS
    return (
        F.when(followers <= bounds[0], small)
        .when(followers <= bounds[1], medium)
        .when(followers.isNotNull() & ~F.isnan(followers), large)
    )


def collab_segment(share: Column, minimum: float = COLLAB_SHARE) -> Column:
    """Return 1 if an author's share of sponsored images is at least ``minimum``, else 0."""
    return F.when(share >= minimum, 1).otherwise(0)


def sport_segment(share: Column, bounds: tuple[float, float] = SPORT_BOUNDS) -> Column:
    """Bucket an author's share of sport images. MEDIUM excludes both bounds."""
    none, low, medium, high = SPORT_SEGMENTS
    return (
        F.when(share == 0, none)
        .when(share <= bounds[0], low)
        .when(share >= bounds[1], high)
        .otherwise(medium)
    )


def normalize_country(country: Column) -> Column:
    """Trim and uppercase (ASCII only) a country code; return ``UNKNOWN`` if null or blank."""
    code = F.translate(F.trim(country), ascii_lowercase, ascii_uppercase)
    return F.when(code != "", code).otherwise("UNKNOWN")
