"""Queries that prepare the author and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlift.jobs.prepare import prepare_tables, report_unreadable_followers
from trendlift.operators.authors import (
    aggregate_author_content,
    aggregate_author_engagement,
    compute_content_shares,
)
from trendlift.operators.facts import (
    PUBLICATION_DATE_COLUMN,
    filter_clothing,
    flag_collabs,
    compute_image_flags,
    post_label_facts,
    filter_sport,
)
from trendlift.plans.panel import Panel
from trendlift.settings import LABEL, SEGMENTATIONS
from trendlift.sources import schemas
from trendlift.sources.scratch import new_scratch_path

_POST_FACT_COLUMNS = (
    "authorid",
    "post_id",
    "image_id",
    "nb_likes",
    "comment_count",
    PUBLICATION_DATE_COLUMN,
)


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six prepared tables and return the authors with their statistics and shares."""
    panel = Panel(spark, data_dir)
    return prepare_tables(
        spark, panel.folder, panel.taxonomy, new_scratch_path(spark, "prepared")
    )


def merge_author_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two sources of follower counts and assign the follower segment."""
    panel = Panel(spark, data_dir)
    report_unreadable_followers(panel.table(schemas.AUTHOR_SEGMENTATIONS))
    return panel.author_rows()


def segment_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign segments to each author row by follower count, sponsored share and sport share."""
    panel = Panel(spark, data_dir)
    return panel.segmented(panel.author_rows()).select("authorid", *SEGMENTATIONS)


def agg_author_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post engagement per author, including authors missing from the author table."""
    return aggregate_author_engagement(Panel(spark, data_dir).posts)


def agg_author_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct labelled, sponsored and sport images per author and derive content shares."""
    panel = Panel(spark, data_dir)
    return compute_content_shares(
        aggregate_author_content(panel.posts, panel.labels, panel.taxonomy)
    )


def flag_collab_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag post rows whose caption declares a paid collaboration."""
    flagged_posts = flag_collabs(Panel(spark, data_dir).posts)
    return flagged_posts.select("authorid", "post_id", "image_id", "is_collab")


def flag_sport_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the broad and strict (equipment only) sport flags for each labelled image."""
    panel = Panel(spark, data_dir)
    return compute_image_flags(
        panel.labels,
        has_sport_item=panel.taxonomy.suggests_sport(),
        has_sport_equipment=panel.taxonomy.suggests_sport(strict=True),
    )


def build_post_label_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join post rows to their image labels and add the collaboration and sport flags."""
    return _build_facts(Panel(spark, data_dir))


def filter_clothing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts, excluding non-clothing object detections."""
    panel = Panel(spark, data_dir)
    return filter_clothing(_build_facts(panel), panel.taxonomy)


def filter_sport_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts for images with the sport flag set."""
    return filter_sport(_build_facts(Panel(spark, data_dir)))


def _build_facts(panel: Panel) -> DataFrame:
    posts = flag_collabs(panel.posts).select(*_POST_FACT_COLUMNS, "is_collab")
    facts = post_label_facts(
        posts, panel.labels.select("image_id", *LABEL), panel.taxonomy
    )
    return facts.select(*_POST_FACT_COLUMNS, *LABEL, "is_collab", "has_sport_item")
