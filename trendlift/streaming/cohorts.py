"""Incrementally update label cohorts and the lift of brand cohorts.

Memberships never expire. Tracking them in streaming state would duplicate the stored table and
grow without bound, so each batch is deduplicated and anti-joined against the table instead.
New memberships are appended with the batch ID as their version.

The static side of each join is prepared once at startup. A batch reads only the buckets of the
static and member tables that match its images and authors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlift.functions.statistics import lift_ratio
from trendlift.operators.cohorts import get_label_trend_members
from trendlift.operators.facts import filter_fashion
from trendlift.operators.lift import count_population_by, compute_segment_distribution
from trendlift.settings import BASELINE, LABEL
from trendlift.skew import hot_keys, join_distinct, salted_join
from trendlift.sources import files, schemas
from trendlift.sources.scratch import materialize, new_scratch_path, short_lived_tables
from trendlift.sources.taxonomy import Taxonomy
from trendlift.sources.versioned import VersionedTable
from trendlift.streaming.runtime import read_landing_stream, start


def member_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(
        spark, files.join_path(target, "members"), bucket_by="authorid"
    )


def lift_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, files.join_path(target, "lift"))


def start_cohort_stream(
    spark: SparkSession,
    post_landing: str,
    labels: DataFrame,
    taxonomy: Taxonomy,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Add an author to a fashion label's cohort when their first post with that label arrives."""
    fashion_labels = filter_fashion(labels, taxonomy).select("image_id", *LABEL)
    label_lookup = _build_static_join_table(
        fashion_labels.dropna().distinct(), "image_id"
    )
    members = member_table(spark, target)

    @short_lived_tables(spark)
    def append_new_members(posts: DataFrame, batch_id: int) -> None:
        image_authors = posts.select("authorid", "image_id").dropna()
        hot_images = hot_keys(image_authors, "image_id")
        facts = salted_join(
            image_authors,
            label_lookup.read(near=image_authors),
            "image_id",
            hot_left=hot_images,
        )
        members.merge(
            _filter_new_members(
                facts.select(*LABEL, "authorid").distinct(), members, batch_id
            ),
            batch_id,
        )

    stream = read_landing_stream(spark, post_landing, schemas.POSTS).select(
        "authorid", "image_id"
    )
    return start(stream.writeStream.foreachBatch(append_new_members), target, interval)


def start_lift_stream(
    spark: SparkSession,
    label_landing: str,
    posts: DataFrame,
    authors: DataFrame,
    target: str,
    interval: str | None = None,
    *,
    label_type: str = "shoe_brand",
    segment_column: str = BASELINE,
) -> StreamingQuery:
    """Update the lift of every label of ``label_type`` as detections arrive.

    Each batch counts only its new members and adds them to the previous version's counts.
    """
    segment = F.col(segment_column).cast("string").alias("segment")
    weights = _build_static_join_table(
        count_population_by(authors, "authorid", segment), "authorid"
    )
    population = materialize(compute_segment_distribution(weights.read(), ["segment"]))
    image_authors = _build_static_join_table(
        posts.select("image_id", "authorid").dropna().distinct(), "image_id"
    )
    hot_images = hot_keys(image_authors.read(), "image_id")
    members = member_table(spark, target)
    lifts = lift_table(spark, target)

    @short_lived_tables(spark)
    def update_lift(labels: DataFrame, batch_id: int) -> None:
        facts = join_distinct(
            image_authors.read(near=labels), labels, "image_id", hot_images
        )
        batch_members = get_label_trend_members(facts, label_type)
        new_members = materialize(_filter_new_members(batch_members, members, batch_id))
        members.merge(new_members, batch_id)
        counts = new_members.join(weights.read(near=new_members), "authorid").select(
            "trend_name", "segment", F.col("author_rows").alias("members")
        )
        if batch_id > 0:
            counts = counts.unionByName(lifts.read(batch_id - 1).drop("lift"))
        lifts.replace(
            counts.groupBy("trend_name", "segment")
            .agg(F.sum("members").alias("members"))
            .join(population, "segment")
            .withColumn(
                "cohort_size", F.sum("members").over(Window.partitionBy("trend_name"))
            )
            .select(
                "trend_name", "segment", "members", lift_ratio().value().alias("lift")
            ),
            batch_id,
        )

    stream = read_landing_stream(spark, label_landing, schemas.LABELS)
    filtered_stream = stream.filter(F.col("label_type") == label_type).select(
        "image_id", *LABEL
    )
    return start(
        filtered_stream.writeStream.foreachBatch(update_lift), target, interval
    )


def _filter_new_members(
    batch_members: DataFrame, members: VersionedTable, batch_id: int
) -> DataFrame:
    if batch_id == 0:
        return batch_members
    batch_members = materialize(batch_members)
    return batch_members.join(
        members.read(batch_id - 1, near=batch_members),
        batch_members.columns,
        "left_anti",
    )


def _build_static_join_table(df: DataFrame, join_key: str) -> VersionedTable:
    """Write the static side of a join to a scratch table bucketed by the join key."""
    spark = df.sparkSession
    table = VersionedTable(spark, new_scratch_path(spark, "fixed"), bucket_by=join_key)
    table.replace(df)
    return table
