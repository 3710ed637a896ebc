"""Queries for author segmentations beyond the three standard ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.functions.numbers import safe_ratio
from trendlift.functions.segments import sport_segment
from trendlift.operators import panels
from trendlift.operators.authors import count_author_images
from trendlift.operators.lift import compute_segment_lift
from trendlift.operators.scoring import compute_composition_by_country
from trendlift.operators.themes import assign_author_themes
from trendlift.plans.panel import Panel
from trendlift.session import run_concurrently
from trendlift.settings import SEGMENTATIONS
from trendlift.sources import schemas
from trendlift.sources.scratch import materialize


def panel_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment distribution overall and per country to expose selection bias."""
    panel = Panel(spark, data_dir)
    return compute_composition_by_country(panel.segmented(panel.authors), SEGMENTATIONS)


def strict_sport_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's strict (equipment only) and broad sport segments."""
    panel = Panel(spark, data_dir)
    authors = panel.table(schemas.AUTHORS)
    return panels.build_sport_profiles(
        authors, panel.posts, panel.labels, panel.taxonomy
    )


def engagement_rate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket authors into tertiles by engagement rate (interactions per post per follower)."""
    panel = Panel(spark, data_dir)
    return panels.assign_engagement_segments(panel.authors, panel.posts)


def luxury_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors who posted images of luxury shoe or bag brands."""
    panel = Panel(spark, data_dir)
    return panels.find_luxury_authors(panel.posts, panel.labels, panel.taxonomy)


def caption_theme_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign author themes by cosine similarity between caption embeddings and theme anchors."""
    return _compute_author_themes(Panel(spark, data_dir))


def balanced_panel_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample the same number of authors per follower segment, weighted to the original sizes."""
    return panels.draw_balanced_sample(Panel(spark, data_dir).authors, seed)


def evaluate_new_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pattern trend lift by engagement, caption theme, strict sport and luxury segment."""
    panel = Panel(spark, data_dir)
    members, engagement, themes, image_counts = run_concurrently(
        spark,
        [
            panel.pattern_members,
            lambda: panels.assign_engagement_segments(panel.authors, panel.posts),
            lambda: materialize(_compute_author_themes(panel)),
            lambda: materialize(_count_sport_and_luxury_images(panel)),
        ],
    )
    authors = panels.get_distinct_author_ids(panel.table(schemas.AUTHORS))
    for features in (engagement, themes, image_counts):
        authors = authors.join(features, "authorid", "left")
    segments = materialize(
        authors.select(
            "authorid",
            F.col("engagement_segment").alias("engagement"),
            "theme",
            sport_segment(safe_ratio("sport_images", "images")).alias("strict_sport"),
            F.when(F.col("luxury_images") > 0, 1).otherwise(0).alias("luxury"),
        )
    )
    lifts = compute_segment_lift(members, segments, segments.columns[1:])
    return lifts.select(
        "segmentation", "trend_name", "segment", "segment_size", "members", "lift"
    )


def _compute_author_themes(panel: Panel) -> DataFrame:
    embeddings = panel.table(schemas.CAPTION_EMBEDDINGS)
    anchors = panel.table(schemas.THEME_ANCHORS)
    return assign_author_themes(panel.posts, embeddings, anchors)


def _count_sport_and_luxury_images(panel: Panel) -> DataFrame:
    return count_author_images(
        panel.posts,
        panel.labels,
        sport_images=panel.taxonomy.suggests_sport(strict=True),
        luxury_images=panel.taxonomy.is_luxury(),
    )
