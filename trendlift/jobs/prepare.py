"""Transform the four raw tables into the six prepared tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.operators.authors import (
    aggregate_author_content,
    aggregate_author_engagement,
    has_invalid_follower_count,
    merge_authors,
    with_content_shares,
)
from trendlift.operators.facts import (
    filter_clothing,
    flag_collabs,
    post_label_facts,
    filter_sport,
)
from trendlift.session import run_concurrently
from trendlift.sources import schemas
from trendlift.sources.tables import (
    read_input,
    read_partitioned_table,
    table_path,
    write_partitioned_table,
    write_table,
)
from trendlift.sources.taxonomy import Taxonomy

log = logging.getLogger(__name__)

# Prepared table names.
AUTHORS = "merged_authors_extended"
LABELS = "images_labels_extended"
POSTS = "images_of_posts_extended"
FACTS = "merged_posts_extended"
CLOTHING_FACTS = "filtered/merged_posts_extended_only_clothing"
SPORT_FACTS = "filtered/merged_posts_extended_only_clothing_and_sport"

TABLES = (AUTHORS, LABELS, POSTS, FACTS, CLOTHING_FACTS, SPORT_FACTS)


def prepare_tables(
    spark: SparkSession,
    raw_dir: str,
    taxonomy: Taxonomy,
    prepared: str,
    strict_sport: bool = False,
) -> DataFrame:
    """Build and overwrite the six prepared tables, and return the written author table.

    Later steps read earlier outputs, so the caption scan and the large join each run once. The
    three fact tables are partitioned by label type so that detection can prune partitions.
    Only the unfiltered fact table includes captions, which account for most of its size.
    """
    authors, segmentations, posts, labels = (
        read_input(spark, raw_dir, name) for name in schemas.WAREHOUSE_TABLES
    )
    merged_authors, flagged_posts, *_ = run_concurrently(
        spark,
        [
            partial(merge_authors, authors, segmentations),
            partial(write_table, flag_collabs(posts), prepared, POSTS),
            partial(write_table, labels, prepared, LABELS),
            partial(report_unreadable_followers, segmentations),
        ],
    )

    def write_author_table() -> DataFrame:
        content = aggregate_author_content(
            flagged_posts, labels, taxonomy, strict_sport
        )
        features = aggregate_author_engagement(flagged_posts).join(
            content, "authorid", "left"
        )
        return write_table(
            with_content_shares(merged_authors, features), prepared, AUTHORS
        )

    def write_fact_tables() -> None:
        write_facts(
            post_label_facts(flagged_posts, labels, taxonomy, strict_sport),
            prepared,
            FACTS,
        )
        facts = read_prepared(spark, prepared, FACTS).drop("post_caption")
        run_concurrently(
            spark,
            [
                partial(
                    write_facts,
                    filter_clothing(facts, taxonomy),
                    prepared,
                    CLOTHING_FACTS,
                ),
                partial(write_facts, filter_sport(facts), prepared, SPORT_FACTS),
            ],
        )

    return run_concurrently(spark, [write_author_table, write_fact_tables])[0]


def write_facts(facts: DataFrame, prepared: str, name: str) -> None:
    write_partitioned_table(facts, table_path(prepared, name), "label_type")


def read_prepared(
    spark: SparkSession, prepared: str, name: str, label_type: str | None = None
) -> DataFrame:
    """Read a prepared table, optionally limiting a fact table to one ``label_type`` partition."""
    return read_partitioned_table(
        spark, table_path(prepared, name), "label_type", label_type
    )


def report_unreadable_followers(segmentations: DataFrame) -> int:
    """Warn that invalid follower counts are treated as missing, and return how many there are."""
    num_invalid, min_value, max_value = (
        segmentations.filter(has_invalid_follower_count())
        .agg(F.count("*"), F.min("nb_followers"), F.max("nb_followers"))
        .first()
    )
    if num_invalid:
        log.warning(
            "%d unreadable follower counts, from %r to %r, count as missing",
            num_invalid,
            min_value,
            max_value,
        )
    return num_invalid
