"""Access to the input tables and the intermediate DataFrames shared across queries."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from trendlift.jobs.trends import union_trend_sets
from trendlift.operators.authors import (
    aggregate_author_content,
    build_weighted_authors,
    merge_authors,
    with_content_segments,
    with_content_shares,
)
from trendlift.operators.cohorts import build_label_cohorts, get_label_trend_members
from trendlift.operators.facts import (
    build_weighted_facts,
    filter_fashion,
    filter_label_types,
)
from trendlift.operators.seasonality import get_seasonal_trend_members
from trendlift.session import run_concurrently, apply_runtime_defaults
from trendlift.sources import files, schemas
from trendlift.sources.scratch import materialize
from trendlift.sources.tables import read_input, table_path
from trendlift.sources.taxonomy import Taxonomy

T = TypeVar("T")


class Panel:
    """Lazily loaded input tables from ``data_dir``.

    The taxonomy is read from ``label_taxonomy.json`` if present, else ``label_taxonomy.parquet``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_runtime_defaults(spark)
        self.folder = str(data_dir)

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    @cached_property
    def posts(self) -> DataFrame:
        return self.table(schemas.POSTS)

    @cached_property
    def labels(self) -> DataFrame:
        return self.table(schemas.LABELS)

    @cached_property
    def taxonomy(self) -> Taxonomy:
        json_path = files.join_path(self.folder, f"{schemas.TAXONOMY}.json")
        if files.exists(self.spark, json_path):
            return Taxonomy.read(self.spark, json_path)
        return Taxonomy.read(self.spark, table_path(self.folder, schemas.TAXONOMY))

    def author_sources(self) -> tuple[DataFrame, DataFrame]:
        return self.table(schemas.AUTHORS), self.table(schemas.AUTHOR_SEGMENTATIONS)

    def author_rows(self) -> DataFrame:
        """Return every author row with its reconciled follower count and follower segment."""
        return merge_authors(*self.author_sources())

    @cached_property
    def authors(self) -> DataFrame:
        """`author_rows` pre-aggregated into weighted rows, for queries that only need counts."""
        return build_weighted_authors(*self.author_sources())

    def segmented(self, authors: DataFrame) -> DataFrame:
        """Return authors with their content shares and all three standard segmentations."""
        content_stats = aggregate_author_content(self.posts, self.labels, self.taxonomy)
        return with_content_segments(with_content_shares(authors, content_stats))

    def fashion_labels(self) -> DataFrame:
        return filter_fashion(self.labels, self.taxonomy)

    def fashion_facts(self) -> DataFrame:
        return build_weighted_facts(self.posts, self.fashion_labels())

    def facts_of(self, *label_types: str) -> DataFrame:
        return build_weighted_facts(
            self.posts, filter_label_types(self.labels, *label_types)
        )

    def cohorts(self) -> DataFrame:
        """Return the author cohort for each fashion label."""
        return build_label_cohorts(self.posts, self.fashion_labels())

    def seasonal_members(self, *label_types: str) -> DataFrame:
        """Return the seasonal trend members for the given label types."""
        return get_seasonal_trend_members(
            materialize(self.facts_of(*label_types)), label_types
        )

    def pattern_members(self) -> DataFrame:
        return self.seasonal_members("pattern")

    def brand_members(self) -> DataFrame:
        """Return the trend members for each shoe brand."""
        return get_label_trend_members(self.facts_of("shoe_brand"), "shoe_brand")

    def study_members(self) -> DataFrame:
        """Return the members of the study's two trend sets: seasonal patterns and shoe brands."""
        return union_trend_sets(
            {"pattern": self.pattern_members(), "shoe_brand": self.brand_members()}
        )

    def with_authors(self, compute: Callable[[], T]) -> tuple[T, DataFrame]:
        """Run ``compute`` and materialize `authors` concurrently, returning both results."""
        return tuple(
            run_concurrently(self.spark, [compute, lambda: materialize(self.authors)])
        )

    def with_segments(self, compute: Callable[[], T]) -> tuple[T, DataFrame]:
        """Run ``compute`` and materialize `segmented` authors concurrently, returning both results."""
        tasks = [compute, lambda: materialize(self.segmented(self.authors))]
        return tuple(run_concurrently(self.spark, tasks))
