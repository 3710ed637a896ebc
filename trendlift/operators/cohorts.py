"""Cohorts: the authors who have posted a label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.functions.labels import is_named_label
from trendlift.operators.facts import filter_label_types, published_at
from trendlift.settings import LABEL
from trendlift.skew import hot_keys, join_distinct


def get_label_trend_members(facts: DataFrame, label_type: str) -> DataFrame:
    """Return distinct (``trend_name``, ``authorid``) rows, one trend per named label of a type."""
    named_facts = filter_label_types(facts, label_type).filter(is_named_label())
    return named_facts.select(
        F.col("label_name").alias("trend_name"), "authorid"
    ).distinct()


def build_label_cohorts(
    posts: DataFrame, labels: DataFrame, **predicates: Column
) -> DataFrame:
    """Compute the distinct ``images`` count and ``first_posted`` per label and non-null author.

    Each keyword argument is a predicate on posts and adds a column that is true if any row matches.
    Both sides are deduplicated before the join, so the row count equals the distinct image count.
    """
    author_images = (
        posts.filter(F.col("authorid").isNotNull())
        .groupBy("authorid", "image_id")
        .agg(
            F.min(published_at(posts)).alias("first_posted"),
            *(
                F.bool_or(predicate).alias(name)
                for name, predicate in predicates.items()
            ),
        )
    )
    image_labels = labels.select("image_id", *LABEL)
    return (
        join_distinct(
            author_images, image_labels, "image_id", hot_keys(posts, "image_id")
        )
        .groupBy(*LABEL, "authorid")
        .agg(
            F.count("*").alias("images"),
            F.min("first_posted").alias("first_posted"),
            *(F.bool_or(name).alias(name) for name in predicates),
        )
    )
