"""Detect trends in the prepared facts and evaluate stored trends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.jobs.prepare import AUTHORS, CLOTHING_FACTS, FACTS, read_prepared
from trendlift.operators.authors import with_content_segments
from trendlift.operators.cohorts import get_label_trend_members
from trendlift.operators.lift import (
    build_lift_report,
    compute_segment_lift,
    with_max_lift,
)
from trendlift.operators.seasonality import get_seasonal_trend_members
from trendlift.settings import (
    BASELINE,
    SEGMENT_VALUES,
    SEGMENTATIONS,
    STUDY_SEASONS,
    SeasonComparison,
)
from trendlift.sources import files
from trendlift.sources.tables import MissingTableError
from trendlift.sources.trend_store import read_trends, trend_folder, write_trends

SET_AND_TREND = ("trend_set", "trend_name")

# Sidecar file in each trend directory that records which prepared directory it was built from.
_LINEAGE_FILE = "_prepared"


def detect_seasonal(
    spark: SparkSession,
    prepared: str,
    store: str,
    label_type: str,
    test: SeasonComparison = STUDY_SEASONS,
) -> DataFrame:
    """Write one label type's seasonal trends and their members, overwriting previous results."""
    members = get_seasonal_trend_members(
        read_prepared(spark, prepared, FACTS, label_type), [label_type], test
    )
    return store_trends(members, prepared, store, label_type)


def detect_cohorts(
    spark: SparkSession, prepared: str, store: str, label_type: str
) -> DataFrame:
    """Write every fashion label of one type as a trend, overwriting that type's previous trends."""
    facts = read_prepared(spark, prepared, CLOTHING_FACTS, label_type)
    return store_trends(
        get_label_trend_members(facts, label_type), prepared, store, label_type
    )


def read_prepared_authors(spark: SparkSession, prepared: str) -> DataFrame:
    """Read the prepared authors, adding both content segmentations if the share columns exist."""
    authors = read_prepared(spark, prepared, AUTHORS)
    has_shares = "prop_sport_posts" in map(str.lower, authors.columns)
    return with_content_segments(authors) if has_shares else authors


def evaluate(
    spark: SparkSession,
    trends: str,
    authors: DataFrame | None = None,
    segment_column: str = BASELINE,
    segments: Sequence[object] | None = None,
    prepared: str | None = None,
) -> DataFrame:
    """Rank every trend in the ``trends`` directory by its maximum lift under one segmentation.

    ``authors`` is any table with ``authorid`` and the segment column. It defaults to the author
    table in ``prepared``, which in turn defaults to the directory the trends were built from.
    """
    members = read_trends(spark, trends)
    if authors is None:
        authors = read_prepared_authors(
            spark, prepared or _read_prepared_path(spark, trends)
        )
        segments = segments or SEGMENT_VALUES.get(segment_column.lower())
    return build_lift_report(members, authors, segment_column, segments)


def union_trend_sets(trend_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the members of several trend sets, tagging each row with its set name."""
    tagged_dfs = (
        members.select(F.lit(name).alias("trend_set"), "trend_name", "authorid")
        for name, members in trend_sets.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def compare_trend_lift(
    members: DataFrame, authors: DataFrame, segmentations: Sequence[str] = SEGMENTATIONS
) -> DataFrame:
    """Compute lift per trend and segmentation from `union_trend_sets` output, in long format."""
    lifts = compute_segment_lift(members, authors, segmentations, SET_AND_TREND)
    return with_max_lift(lifts, SET_AND_TREND).select(
        "trend_set",
        "segmentation",
        "trend_name",
        "segment",
        "members",
        "total",
        "trend_share",
        "lift",
        "max_lift",
    )


def store_trends(
    members: DataFrame, prepared: str, store: str, label_type: str
) -> DataFrame:
    """Write one label type's trends, and record the directory `evaluate` reads authors from."""
    spark = members.sparkSession
    stored = write_trends(members, store, label_type)
    lineage_path = files.join_path(trend_folder(store, label_type), _LINEAGE_FILE)
    files.write_text(spark, lineage_path, [files.qualify_path(spark, prepared)])
    return stored


def _read_prepared_path(spark: SparkSession, trends: str) -> str:
    lineage_path = files.join_path(trends, _LINEAGE_FILE)
    if not files.exists(spark, lineage_path):
        raise MissingTableError(
            f"{trends} names no prepared folder; give one, or an author table"
        )
    return files.read_text(spark, lineage_path)
