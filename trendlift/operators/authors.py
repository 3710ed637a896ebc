"""The author table: follower counts, engagement, content shares and the standard segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.functions.numbers import nan_to_null, parse_number, safe_ratio
from trendlift.functions.segments import collab_segment, follower_segment, sport_segment
from trendlift.operators.facts import collab_flag, compute_image_flags
from trendlift.operators.windows import compute_exact_medians
from trendlift.settings import BASELINE, FOLLOWER_BOUNDS
from trendlift.skew import hot_keys, find_hot_join_keys, salted_join
from trendlift.sources.taxonomy import Taxonomy

# Maps each engagement metric to its source column in the posts table.
METRICS = {"likes": "nb_likes", "comments": "comment_count"}

ENGAGEMENT_COLUMNS = (
    "total_posts",
    *(
        f"{statistic}_{metric}"
        for metric in METRICS
        for statistic in ("mean", "median", "max")
    ),
    "total_collabs",
)


def merge_authors(
    authors: DataFrame,
    segmentations: DataFrame,
    bounds: tuple[float, float] = FOLLOWER_BOUNDS,
) -> DataFrame:
    """Fill missing follower counts from ``segmentations`` and assign the follower segment.

    Rows are not deduplicated: an author with two rows in either source counts twice in every
    share. Other columns present in both sources get a ``segmentation_`` prefix on the right side.
    """
    shared_columns = set(authors.columns) & set(segmentations.columns) - {"authorid"}
    secondary = segmentations.withColumnsRenamed(
        {name: f"segmentation_{name}" for name in shared_columns}
    )
    followers = F.coalesce(
        _parse_follower_count(), parse_number(F.col("segmentation_nb_followers"))
    )
    hot_left, hot_right = find_hot_join_keys(authors, secondary, "authorid")
    merged = salted_join(
        authors, secondary, "authorid", "left", hot_left=hot_left, hot_right=hot_right
    )
    other_columns = [
        c
        for c in merged.columns
        if c not in ("nb_followers", "segmentation_nb_followers")
    ]
    return merged.select(*other_columns, followers.alias("nb_followers")).withColumn(
        BASELINE, follower_segment(F.col("nb_followers"), bounds)
    )


def build_weighted_authors(authors: DataFrame, segmentations: DataFrame) -> DataFrame:
    """Build a pre-aggregated `merge_authors` for counting only, weighted by ``author_rows``.

    Rows with a follower count need only their number of join matches, and rows without one can be
    grouped. This avoids join fan-out even for an ID that is heavily duplicated in both sources.
    """
    primary = (
        authors.withColumn("nb_followers", _parse_follower_count())
        .groupBy(*authors.columns, F.col("nb_followers").isNull().alias("lacking"))
        .agg(F.count("*").alias("own_rows"))
    )
    fallback = F.when(F.col("lacking"), parse_number(F.col("nb_followers")))
    secondary = (
        segmentations.withColumn("lacking", F.explode(F.lit([False, True])))
        .groupBy("authorid", "lacking", fallback.alias("fallback"))
        .agg(F.count("*").alias("partners"))
    )
    return (
        primary.join(secondary, ["authorid", "lacking"], "left")
        .withColumn("nb_followers", F.coalesce("nb_followers", "fallback"))
        .select(
            *authors.columns,
            follower_segment(F.col("nb_followers")).alias(BASELINE),
            (F.col("own_rows") * F.coalesce("partners", F.lit(1))).alias("author_rows"),
        )
    )


def has_invalid_follower_count() -> Column:
    """Return a predicate matching follower counts that are non-null but not numeric."""
    return (
        F.col("nb_followers").isNotNull() & parse_number(F.col("nb_followers")).isNull()
    )


def get_max_followers(authors: DataFrame) -> DataFrame:
    """Return each author's maximum follower count and the corresponding segment."""
    return (
        authors.filter(F.col("authorid").isNotNull())
        .groupBy("authorid")
        .agg(F.max(nan_to_null(F.col("nb_followers"))).alias("nb_followers"))
        .withColumn(BASELINE, follower_segment(F.col("nb_followers")))
    )


def engagement_aggregates(posts: DataFrame) -> list[Column]:
    """Return the constant-memory engagement aggregates (all except the medians)."""
    aggregates = [F.count("post_id").alias("total_posts")]
    for metric, column in METRICS.items():
        value = nan_to_null(F.col(column))
        aggregates += [
            F.avg(value).alias(f"mean_{metric}"),
            F.max(value).alias(f"max_{metric}"),
        ]
    return [*aggregates, F.sum(collab_flag(posts)).alias("total_collabs")]


def aggregate_author_engagement(posts: DataFrame) -> DataFrame:
    """Compute post and sponsored row counts and mean, exact median and max engagement per author.

    Every row counts, so posts are weighted by their number of images. The built-in median buffers
    an author's distinct values in memory, so medians for hot keys are computed across tasks.
    """
    hot_authors = list(hot_keys(posts, "authorid"))
    is_hot = F.col("authorid").isin(hot_authors)
    median_inputs = {
        f"median_{metric}": nan_to_null(F.col(column)).cast("double")
        for metric, column in METRICS.items()
    }
    medians = [
        F.median(F.when(~is_hot, value)).alias(name)
        for name, value in median_inputs.items()
    ]
    valid_posts = posts.filter(F.col("authorid").isNotNull())
    stats = valid_posts.groupBy("authorid").agg(*engagement_aggregates(posts), *medians)
    if hot_authors:
        unpivoted = (
            valid_posts.filter(is_hot)
            .withColumns(median_inputs)
            .unpivot("authorid", list(median_inputs), "statistic", "value")
        )
        hot_medians = (
            compute_exact_medians(unpivoted, ["authorid", "statistic"], "value")
            .groupBy("authorid")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("statistic", "median"))
                ).alias("spread")
            )
        )
        stats = stats.join(hot_medians, "authorid", "left").withColumns(
            {name: F.coalesce(name, F.col("spread")[name]) for name in median_inputs}
        )
    return stats.select("authorid", *ENGAGEMENT_COLUMNS)


def count_flagged_images(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Count each author's distinct ``images``, and how many have each flag set on any row.

    Uses a two-stage aggregation because one distinct count per flag would multiply the rows.
    """
    return (
        df.dropna(subset=["authorid", "image_id"])
        .groupBy("authorid", "image_id")
        .agg(*(F.max(flag).alias(flag) for flag in flags))
        .groupBy("authorid")
        .agg(F.count("*").alias("images"), *(F.sum(flag).alias(flag) for flag in flags))
    )


def count_author_images(
    posts: DataFrame, labels: DataFrame, **predicates: Column
) -> DataFrame:
    """Count each author's labelled ``images``, and those with a label matching each predicate."""
    flagged_posts = salted_join(
        posts.select("authorid", "image_id"),
        compute_image_flags(labels, **predicates),
        "image_id",
        hot_left=hot_keys(posts, "image_id"),
    )
    return count_flagged_images(flagged_posts, list(predicates))


def aggregate_author_content(
    posts: DataFrame, labels: DataFrame, taxonomy: Taxonomy, strict_sport: bool = False
) -> DataFrame:
    """Count each author's labelled ``images`` and the ``collab_images``/``sport_images`` subsets.

    Labels are aggregated to one row per image before the join, which avoids building the facts.
    """
    flagged_posts = salted_join(
        posts.select("authorid", "image_id", collab_flag(posts).alias("collab_images")),
        compute_image_flags(labels, sport_images=taxonomy.suggests_sport(strict_sport)),
        "image_id",
        hot_left=hot_keys(posts, "image_id"),
    )
    return count_flagged_images(flagged_posts, ["collab_images", "sport_images"])


def compute_content_shares(content: DataFrame) -> DataFrame:
    """Add sponsored and sport shares to `aggregate_author_content` output (0 if no images)."""
    return content.withColumns(
        {
            "prop_collab_posts": safe_ratio("collab_images", "images"),
            "prop_sport_posts": safe_ratio("sport_images", "images"),
        }
    )


def with_content_shares(authors: DataFrame, content: DataFrame) -> DataFrame:
    """Add both content shares and any extra ``content`` columns to every author row."""
    joined = salted_join(
        authors, content, "authorid", "left", hot_left=hot_keys(authors, "authorid")
    )
    return compute_content_shares(joined).drop(
        "images", "collab_images", "sport_images"
    )


def with_content_segments(authors: DataFrame) -> DataFrame:
    """Add ``is_collab`` and ``is_sport``, derived from the existing content share columns."""
    return authors.withColumns(
        {
            "is_collab": collab_segment(F.col("prop_collab_posts")),
            "is_sport": sport_segment(F.col("prop_sport_posts")),
        }
    )


def _parse_follower_count() -> Column:
    return nan_to_null(F.col("nb_followers").try_cast("double"))
