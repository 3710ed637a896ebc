"""Queries that mine label itemsets and find connected components in co-occurrence graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.operators import cooccurrence, itemsets
from trendlift.operators.closed_sets import mine_closed_itemsets
from trendlift.operators.lift import compute_segment_lift
from trendlift.plans.panel import Panel


def frequent_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of fashion labels, treating each image as a basket."""
    _, frequent_itemsets = _mine_itemsets(Panel(spark, data_dir))
    return frequent_itemsets.drop("set_id")


def label_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate association rules from the frequent itemsets of fashion labels."""
    return itemsets.generate_association_rules(frequent_label_sets(spark, data_dir))


def seasonal_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent label pairs whose volume differs between summer and winter."""
    panel = Panel(spark, data_dir)
    baskets, frequent_itemsets = _mine_itemsets(panel, max_size=2)
    seasonal = itemsets.find_seasonal_itemsets(
        panel.posts, itemsets.match_itemsets_to_images(baskets, frequent_itemsets)
    )
    pair = F.col("label_set")
    return seasonal.join(frequent_itemsets, "set_id").select(
        pair[0].alias("item_a"), pair[1].alias("item_b"), "season", "diff", "authors"
    )


def label_set_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift by follower segment for each frequent label combination."""
    panel = Panel(spark, data_dir)
    baskets, frequent_itemsets = _mine_itemsets(panel)
    members = itemsets.get_itemset_authors(
        panel.posts, itemsets.match_itemsets_to_images(baskets, frequent_itemsets)
    )
    return (
        compute_segment_lift(members, panel.authors, trend=["set_id"])
        .filter("cohort_size > 0")
        .join(frequent_itemsets, "set_id")
        .select("label_set", "segment", "members", "cohort_size", "lift")
    )


def closed_macro_trends(
    spark: SparkSession, data_dir: str, min_support: float = 0.05, min_authors: int = 5
) -> DataFrame:
    """Mine closed itemsets of two or more seasonal trends, treating each author as a basket."""
    members = Panel(spark, data_dir).seasonal_members("pattern", "shoe")
    memberships = members.filter(F.col("authorid").isNotNull()).select(
        F.col("authorid").alias("basket"),
        F.concat_ws(":", "label_type", "trend_name").alias("item"),
    )
    closed_itemsets = mine_closed_itemsets(
        memberships, min_support, min_authors
    ).select(
        F.col("items").alias("trend_names"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("authors"),
        "support",
    )
    return closed_itemsets.filter(F.col("set_size") > 1)


def macro_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group strongly co-occurring fashion labels into styles using connected components."""
    return cooccurrence.group_cooccurring_labels(
        Panel(spark, data_dir).fashion_labels()
    )


def mirror_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that repost each other's images, inflating trend counts."""
    return cooccurrence.find_mirror_accounts(Panel(spark, data_dir).posts)


def _mine_itemsets(
    panel: Panel, max_size: int | None = None
) -> tuple[DataFrame, DataFrame]:
    baskets = itemsets.build_image_baskets(panel.fashion_labels())
    return baskets, itemsets.mine_frequent_itemsets(baskets, max_size=max_size)
