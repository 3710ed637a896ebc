"""Additional author segmentations (engagement, luxury brands, sport) and stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.functions.numbers import is_finite, nan_to_null, safe_ratio
from trendlift.functions.segments import sport_segment
from trendlift.operators.authors import get_max_followers, count_author_images
from trendlift.operators.windows import with_row_index, with_prefix_sum
from trendlift.settings import BASELINE
from trendlift.skew import hot_keys, salted_join
from trendlift.sources.scratch import materialize
from trendlift.sources.taxonomy import Taxonomy


def get_distinct_author_ids(authors: DataFrame) -> DataFrame:
    """Return the distinct non-null author ids."""
    return authors.select("authorid").filter(F.col("authorid").isNotNull()).distinct()


def build_sport_profiles(
    authors: DataFrame, posts: DataFrame, labels: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Assign each author a sport segment under the broad and strict (equipment only) rules."""
    image_counts = count_author_images(
        posts,
        labels,
        broad_images=taxonomy.suggests_sport(),
        strict_images=taxonomy.suggests_sport(strict=True),
    )
    return (
        get_distinct_author_ids(authors)
        .join(image_counts, "authorid", "left")
        .fillna(0, ["images", "broad_images", "strict_images"])
        .withColumns(
            {
                f"{rule}_segment": sport_segment(safe_ratio(f"{rule}_images", "images"))
                for rule in ("broad", "strict")
            }
        )
    )


def compute_engagement_rates(authors: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute likes plus comments per post per follower, excluding posts with hidden likes."""
    followers = F.col("nb_followers")
    follower_counts = (
        get_max_followers(authors)
        .filter((followers > 0) & is_finite(followers))
        .select("authorid", followers.alias("followers"))
    )
    activity = (
        posts.dropna(subset=["authorid", "post_id"])
        .groupBy("authorid", "post_id")
        .agg(
            F.max(nan_to_null(F.col("nb_likes"))).alias("likes"),
            F.max(nan_to_null(F.col("comment_count"))).alias("comments"),
        )
        .filter(F.col("likes").isNotNull())
        .groupBy("authorid")
        .agg(
            F.count("*").alias("posts"),
            F.sum(F.col("likes") + F.zeroifnull("comments")).alias("interactions"),
        )
    )
    rate = F.col("interactions") / (F.col("posts") * F.col("followers"))
    return follower_counts.join(activity, "authorid").withColumn(
        "engagement_rate", rate
    )


def with_tertiles(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Bucket rows into exact LOW, MEDIUM and HIGH tertiles; tied values share a bucket."""
    df = materialize(df)
    value = F.col(value_col)
    cumulative_counts = with_prefix_sum(
        df.groupBy(value_col).count(), [], [value_col], F.col("count"), "below"
    )
    low_cutoff, medium_cutoff = cumulative_counts.agg(
        *(
            F.max(F.when(3 * F.col("below") < tertile * F.col("below_total"), value))
            for tertile in (1, 2)
        )
    ).first()
    bucket = F.when(value <= F.lit(low_cutoff), "LOW").when(
        value <= F.lit(medium_cutoff), "MEDIUM"
    )
    return df.withColumn(output_col, bucket.otherwise("HIGH"))


def assign_engagement_segments(authors: DataFrame, posts: DataFrame) -> DataFrame:
    """Return `compute_engagement_rates` with each author's tertile as ``engagement_segment``."""
    return with_tertiles(
        compute_engagement_rates(authors, posts),
        "engagement_rate",
        "engagement_segment",
    )


def find_luxury_authors(
    posts: DataFrame, labels: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Return authors who posted luxury brands, with their image share, brand count and top brand."""
    image_brands = labels.groupBy("image_id").agg(
        F.collect_set(F.when(taxonomy.is_luxury(), F.col("label_name"))).alias("brands")
    )
    author_images = posts.select("authorid", "image_id").dropna().distinct()
    # Count each image once per brand and once under a null brand, which holds the author's totals,
    # so that all metrics come from a single pass over the join.
    brand_counts = (
        salted_join(
            author_images,
            image_brands,
            "image_id",
            hot_left=hot_keys(posts, "image_id"),
        )
        .withColumn(
            "brand", F.explode(F.array_append("brands", F.lit(None).cast("string")))
        )
        .groupBy("authorid", "brand")
        .agg(
            F.count("*").alias("images"),
            F.count_if(F.size("brands") > 0).alias("luxury_images"),
        )
    )
    brand_sort_key = F.when(
        F.col("brand").isNotNull(), F.struct(-F.col("images"), "brand")
    )
    return (
        brand_counts.groupBy("authorid")
        .agg(
            F.max("luxury_images").alias("luxury_images"),
            (F.max("luxury_images") / F.max("images")).alias("luxury_share"),
            F.count("brand").alias("brands"),
            F.min_by("brand", brand_sort_key).alias("main_brand"),
        )
        .filter(F.col("brands") > 0)
    )


def draw_balanced_sample(authors: DataFrame, seed: int = 0) -> DataFrame:
    """Draw a stratified sample with the same number of authors from each follower segment.

    The sample size per segment is half the smallest segment, rounded up. Authors are ordered by a
    seeded hash of their id, so the sample does not depend on row order or partitioning.
    ``weight`` is the sampling weight that restores the true segment sizes.
    """
    candidates = get_max_followers(authors).select(
        "authorid", F.col(BASELINE).alias("segment")
    )
    hashed = candidates.dropna().withColumn(
        "ticket", F.xxhash64(F.lit(seed), "authorid")
    )
    ranked = with_row_index(hashed, ["ticket", "authorid"], "draw", ["segment"])
    sample_size = ranked.agg(F.ceil(F.min("draw_total") / 2)).first()[0] or 1
    return ranked.filter(F.col("draw") < sample_size).select(
        "authorid",
        "segment",
        F.col("draw_total").alias("segment_size"),
        (F.col("draw_total") / sample_size).alias("weight"),
    )
