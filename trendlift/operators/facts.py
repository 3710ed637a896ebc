"""Build and filter facts: post rows joined to label rows on ``image_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.functions.captions import declares_collab
from trendlift.functions.dates import month_start, parse_timestamp_ntz
from trendlift.functions.labels import is_named_label
from trendlift.settings import COLLAB_PHRASES, LABEL
from trendlift.skew import find_hot_join_keys, salted_join
from trendlift.sources.taxonomy import Taxonomy

PUBLICATION_DATE_COLUMN = "post_publication_date"


def published_at(df: DataFrame) -> Column:
    """Parse the publication time of posts or facts from a timestamp, date or string column."""
    return parse_timestamp_ntz(
        F.col(PUBLICATION_DATE_COLUMN), df.schema[PUBLICATION_DATE_COLUMN].dataType
    )


def flag_collabs(
    posts: DataFrame, phrases: Sequence[str] = COLLAB_PHRASES
) -> DataFrame:
    """Add ``is_collab``: 1 where the caption declares a paid collaboration."""
    return posts.withColumn(
        "is_collab", declares_collab(F.col("post_caption"), phrases)
    )


def collab_flag(posts: DataFrame) -> Column:
    """Return the ``is_collab`` flag, reusing the column if present to avoid reading captions."""
    if "is_collab" in posts.columns:
        return F.col("is_collab")
    return declares_collab(F.col("post_caption")).alias("is_collab")


def compute_image_flags(labels: DataFrame, **predicates: Column) -> DataFrame:
    """Return one row per labelled image, with a flag per predicate (1 if any label matches)."""
    flags = [
        F.max(predicate.cast("int")).alias(name)
        for name, predicate in predicates.items()
    ]
    return labels.filter(F.col("image_id").isNotNull()).groupBy("image_id").agg(*flags)


def post_label_facts(
    posts: DataFrame, labels: DataFrame, taxonomy: Taxonomy, strict_sport: bool = False
) -> DataFrame:
    """Join posts to labels on ``image_id`` and add ``has_sport_item``.

    Duplicates on either side fan out. All columns pass through, so drop unneeded ones first.
    Non-key columns present on both sides are prefixed with ``post_`` or ``label_``.
    """
    hot_post_keys, hot_label_keys = find_hot_join_keys(posts, labels, "image_id")
    sport_flags = compute_image_flags(
        labels, has_sport_item=taxonomy.suggests_sport(strict_sport)
    )
    shared_columns = set(posts.columns) & set(labels.columns) - {"image_id"}
    posts = posts.withColumnsRenamed({name: f"post_{name}" for name in shared_columns})
    labels = labels.withColumnsRenamed(
        {name: f"label_{name}" for name in shared_columns}
    )
    # Use a sort-merge join: a broadcast would fan out in the task reading posts, defeating salting.
    labels = labels.hint("merge")
    facts = salted_join(
        posts,
        labels,
        "image_id",
        hot_left=hot_post_keys,
        hot_right=hot_label_keys,
        per_key=sport_flags,
    )
    return facts.selectExpr("* EXCEPT (has_sport_item)", "has_sport_item")


def build_weighted_facts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Build facts with author, label and publication time, weighted by ``copies``.

    Keeps only what trend detection needs and shuffles each side once. Detections for hot images
    are pre-aggregated to one row per distinct label, which limits join fan-out when an image is a
    hot key on both sides.
    """
    hot_post_keys, hot_label_keys = find_hot_join_keys(posts, labels, "image_id")
    hot_images = {**hot_label_keys, **hot_post_keys}
    detections = labels.select(
        "image_id", *LABEL, F.lit(1).cast("long").alias("copies")
    )
    if hot_images:
        is_hot = F.col("image_id").isin(list(hot_images))
        hot_counts = labels.filter(is_hot).groupBy("image_id", *LABEL).count()
        detections = detections.filter(~is_hot).union(hot_counts)
    post_images = posts.select(
        "authorid", "image_id", published_at(posts).alias(PUBLICATION_DATE_COLUMN)
    )
    return salted_join(post_images, detections, "image_id", hot_left=hot_images)


def count_monthly_image_posts(posts: DataFrame) -> DataFrame:
    """Count posts per image and month as ``copies``, with dates truncated to the month start."""
    month = month_start(published_at(posts)).alias(PUBLICATION_DATE_COLUMN)
    return posts.groupBy("image_id", month).agg(F.count("*").alias("copies"))


def fact_count(facts: DataFrame) -> Column:
    """Return an aggregate expression that counts weighted or unweighted facts."""
    return (F.sum("copies") if "copies" in facts.columns else F.count("*")).alias(
        "fact_count"
    )


def filter_label_types(df: DataFrame, *label_types: str) -> DataFrame:
    """Keep facts or label rows of the given types."""
    return df.filter(F.col("label_type").isin(*label_types))


def filter_clothing(df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Drop non-clothing object detections. Rows with any other type, including null, are kept."""
    return df.filter(taxonomy.is_wearable())


def filter_fashion(df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Keep fashion labels: rows that pass `filter_clothing` and have both a type and a name."""
    return df.filter(is_named_label() & taxonomy.is_wearable())


def filter_sport(facts: DataFrame) -> DataFrame:
    """Keep all facts for images with the sport flag set."""
    return facts.filter(F.col("has_sport_item") == 1)
