"""Approximation and similarity search queries for results too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlift.operators import sketches
from trendlift.operators.cooccurrence import estimate_frequent_label_pairs
from trendlift.operators.lookalikes import find_lookalike_pairs
from trendlift.operators.neighbours import find_nearest_neighbours
from trendlift.operators.themes import find_closest_posts
from trendlift.plans.panel import Panel
from trendlift.sources import schemas
from trendlift.sources.scratch import new_scratch_path
from trendlift.sources.tables import write_table


def approx_label_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct authors per fashion label by month, year and overall from stored sketches."""
    sketches_df = sketches.build_reach_sketches(Panel(spark, data_dir).fashion_facts())
    stored_df = write_table(
        sketches_df, target or new_scratch_path(spark, "reach"), "reach_summaries"
    )
    return sketches.estimate_reach_by_span(stored_df)


def approx_author_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each author's median and 90th percentile of likes and of comments."""
    return sketches.estimate_author_quantiles(Panel(spark, data_dir).posts)


def approx_label_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate image counts for the most frequent label pairs, including object labels."""
    return estimate_frequent_label_pairs(Panel(spark, data_dir).labels)


def approx_cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of fashion labels."""
    return sketches.estimate_audience_overlap(Panel(spark, data_dir).cohorts())


def lookalike_author_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of authors whose fashion label sets have high Jaccard similarity."""
    return find_lookalike_pairs(Panel(spark, data_dir).cohorts())


def caption_similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 captions by embedding similarity to each theme anchor."""
    panel = Panel(spark, data_dir)
    return find_closest_posts(
        panel.table(schemas.CAPTION_EMBEDDINGS), panel.table(schemas.THEME_ANCHORS)
    )


def caption_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each post's five nearest neighbours by caption embedding."""
    return find_nearest_neighbours(
        Panel(spark, data_dir).table(schemas.CAPTION_EMBEDDINGS)
    )
