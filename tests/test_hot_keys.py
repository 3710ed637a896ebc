"""Hot key detection and skew mitigation at realistic data sizes with default settings."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, largest_task_share, collect_rows
from trendlift.operators.authors import merge_authors
from trendlift.operators.facts import post_label_facts
from trendlift.plans import ingestion
from trendlift.plans.panel import Panel
from trendlift.skew import hot_keys, find_hot_join_keys
from trendlift.sources.warehouse import FolderWarehouse


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def create_skewed_df(spark, key_col, num_rows, num_hot_rows, partitions=8):
    """Create a DataFrame where the first `num_hot_rows` rows have key -1; other keys are unique."""
    key = F.when(F.col("id") < num_hot_rows, -1).otherwise(F.col("id") - num_hot_rows)
    return spark.range(num_rows, numPartitions=partitions).withColumn(key_col, key)


def test_detects_hot_image_key_for_any_partition_count(spark):
    for partitions in range(1, 11):
        posts = create_skewed_df(spark, "image_id", 115_000, 15_000, partitions)
        labels = create_skewed_df(spark, "image_id", 100_100, 100, partitions)
        assert [
            list(side) for side in find_hot_join_keys(posts, labels, "image_id")
        ] == [[-1], []]


def test_hot_key_estimates_are_deterministic(spark):
    estimates = [
        dict(hot_keys(create_skewed_df(spark, "key", 90_000, 30_000), "key", 1000))
        for _ in range(4)
    ]
    assert estimates[0] and estimates == estimates[:1] * 4


@pytest.mark.parametrize(("hot_posts", "hot_labels"), [(15_000, 100), (100, 15_000)])
def test_fact_join_is_balanced_and_shuffles_labels_once(
    spark, golden_dir, hot_posts, hot_labels
):
    posts = create_skewed_df(spark, "image_id", 100_000 + hot_posts, hot_posts)
    labels = create_skewed_df(
        spark, "image_id", 100_000 + hot_labels, hot_labels
    ).selectExpr("image_id", "'shoe' AS label_type", "string(id) AS label_name")
    facts = post_label_facts(posts, labels, Panel(spark, golden_dir).taxonomy)
    assert collect_rows(facts.agg(F.sum("has_sport_item"))) == [(1_600_000,)]
    assert largest_task_share(facts) < 1 / 3
    # Expect four shuffles: posts, labels, and the flags before and after aggregation.
    assert (
        get_executed_plan(facts.filter("label_name = '200'")).count("Exchange hash")
        == 4
    )


def test_fact_join_is_balanced_when_labels_are_broadcastable(
    spark, golden_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    posts = create_skewed_df(spark, "image_id", 16_000, 15_000, partitions=2)
    labels = create_skewed_df(spark, "image_id", 1_100, 100).selectExpr(
        "image_id", "'shoe' AS label_type", "string(id) AS label_name"
    )
    facts = post_label_facts(posts, labels, Panel(spark, golden_dir).taxonomy)
    assert largest_task_share(facts) < 1 / 3


@pytest.mark.parametrize(
    ("in_first", "in_second"), [(400_000, 1), (1, 400_000), (700, 900)]
)
def test_hot_author_key_is_salted_on_larger_side(spark, in_first, in_second):
    left_df = create_skewed_df(spark, "authorid", 50_000 + in_first, in_first).toDF(
        "nb_followers", "authorid"
    )
    right_df = create_skewed_df(spark, "authorid", 40_000 + in_second, in_second).toDF(
        *left_df.columns
    )
    hot_keys_by_side = [
        list(side) for side in find_hot_join_keys(left_df, right_df, "authorid")
    ]
    assert hot_keys_by_side == ([[-1], []] if in_first > in_second else [[], [-1]])
    merged = merge_authors(left_df, right_df)
    assert merged.count() == 50_000 + in_first * in_second
    assert largest_task_share(merged) < 1 / 3


def test_key_coverage_query_has_no_join(spark, golden_dir):
    coverage = FolderWarehouse(golden_dir).query(spark, ingestion.KEY_COVERAGE)
    assert "Join" not in get_executed_plan(coverage)
    assert {("author", 2, 1, 1, 2, 0), ("image", 400, 0, 0, 1, 3)} <= set(
        collect_rows(coverage)
    )
