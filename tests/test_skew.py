"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    largest_task_share,
    collect_rows,
)
from trendlift.operators import windows
from trendlift.operators.authors import build_weighted_authors
from trendlift.operators.facts import build_weighted_facts, fact_count
from trendlift.operators.lift import compute_segment_distribution
from trendlift.skew import (
    hot_keys,
    find_hot_join_keys,
    join_distinct,
    salted_join,
    cross_join_options,
)
from trendlift.sources import scratch

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    rows = [
        (
            7 if rng.random() < 0.5 else rng.randrange(200),
            step,
            rng.choice([None, rng.randrange(99)]),
        )
        for step in range(1200)
    ]
    return spark.createDataFrame(rows, "key long, step long, value long")


def test_hot_keys_returns_only_frequent_non_null_keys(spark, skewed):
    assert list(hot_keys(skewed, "key")) == [7]
    assert not hot_keys(skewed, "step")
    assert not hot_keys(spark.range(500).selectExpr("CAST(NULL AS long) AS key"), "key")


def test_hot_join_keys_are_detected_by_join_output_size(spark):
    left = spark.createDataFrame([(1,)] * 15 + [(2,)] * 9 + [(3,)] * 15, "key long")
    right = spark.createDataFrame([(1,)] * 9 + [(2,)] * 15, "key long")
    assert [list(side) for side in find_hot_join_keys(left, right, "key")] == [[1], [2]]


def test_weighted_authors_count_duplicates_without_join_explosion(spark):
    left = spark.range(200_000).selectExpr(
        "7L AS authorid", "if(id < 5, 1d, NULL) AS nb_followers"
    )
    right = spark.range(100_000).selectExpr(
        "7L AS authorid", "string(50000 + id) AS nb_followers"
    )
    sizes = compute_segment_distribution(
        build_weighted_authors(left, right), ["baseline_segmentation"]
    )
    expected = [("MAINSTREAM", 5 * 100_000), ("EDGY", 199_995 * 100_000)]
    assert_same_rows(sizes.select("segment", "segment_size"), expected)


@pytest.mark.parametrize(("limit", "broadcast"), [(1 << 20, True), (100, False)])
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, skewed, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", limit)
    lookup = scratch.materialize(
        spark.range(100).selectExpr("int(id) AS key", "-id AS tag")
    )
    joined = scratch.lookup_join(skewed, lookup, "key")
    assert_same_rows(joined, skewed.join(lookup, "key"))
    assert ("Broadcast" if broadcast else "_left_salt") in get_executed_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right = spark.createDataFrame(
        [(7, "a"), (7, "a"), (3, "b"), (None, "c")], "key long, tag string"
    )
    hot_right = {7: 3, 3: 2} if how in ("inner", "left") else None
    salted = salted_join(
        skewed, right, "key", how, hot_left={7: 5, 9: 2}, hot_right=hot_right
    )
    assert_same_rows(salted, skewed.join(right, "key", how))


@pytest.mark.parametrize("hot", [{}, {7: 3}])
def test_join_distinct_shuffles_each_side_once(spark, skewed, hot):
    rows = [(7, "a"), (7, "a"), (7, None), (3, "b"), (None, "c")]
    right = spark.createDataFrame(rows, "key long, tag string")
    joined = join_distinct(skewed, right, "key", hot)
    assert_same_rows(joined, skewed.join(right.distinct(), "key"))
    assert get_executed_plan(joined).count("Exchange hashpartitioning") == 2


def test_weighted_facts_avoid_join_explosion_when_both_sides_are_skewed(spark):
    df = spark.range(100_000).selectExpr("id AS authorid", "id DIV 100000 AS image_id")
    posts = df.selectExpr("*", "DATE'2023-06-01' AS post_publication_date")
    labels = df.selectExpr("image_id", "'shoe' AS label_type", "'clog' AS label_name")
    facts = build_weighted_facts(posts, labels)
    assert collect_rows(facts.agg(F.count("*"), fact_count(facts))) == [(10**5, 10**10)]


def test_salting_distributes_duplicate_rows_across_tasks(spark):
    duplicates = spark.range(4000, numPartitions=40).selectExpr("id DIV 4000 AS key")
    right = spark.range(3).toDF("key")
    assert largest_task_share(duplicates.join(right, "key")) == 1
    assert (
        largest_task_share(
            salted_join(duplicates, right, "key", hot_left=hot_keys(duplicates, "key"))
        )
        < 0.6
    )


def test_salted_semi_join_rejects_left_side_replication(skewed):
    with pytest.raises(ValueError, match="replicated"):
        salted_join(skewed, skewed, "key", "left_semi", hot_right={7: 2})


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (2, False)])
def test_cross_join_options_broadcasts_only_within_row_limit(spark, limit, broadcast):
    joined = cross_join_options(
        spark.range(50), spark.range(3).toDF("option"), "id", broadcast_rows=limit
    )
    assert_same_rows(
        joined, [(row, option) for row in range(50) for option in range(3)]
    )
    assert ("Broadcast" in get_executed_plan(joined)) == broadcast


def test_prefix_sums_match_window_sums(skewed):
    preceding = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = windows.with_prefix_sum(skewed, ["key"], ["step"], F.col("value"), "sum")
    expected = skewed.select(
        "step",
        F.zeroifnull(F.sum("value").over(preceding)),
        F.sum("value").over(Window.partitionBy("key")),
    )
    assert_same_rows(actual.select("step", "sum", "sum_total"), expected)


def test_previous_non_null_forward_fills_across_all_null_slices(skewed):
    sparse_value = F.when(F.col("step") > 1150, F.col("value"))
    args = (skewed, "key", [F.desc("step")], sparse_value, "last")
    assert_same_rows(
        windows.with_previous_non_null(*args, {7: 4}),
        windows.with_previous_non_null(*args, {}),
    )


def test_medians_are_exact(skewed):
    groups = defaultdict(list)
    for key, value in collect_rows(skewed.dropna(), "key", "value"):
        groups[key].append(value)
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(windows.compute_exact_medians(skewed, ["key"], "value"), expected)


def test_top_k_drops_rows_before_shuffle(skewed):
    actual = windows.top_k(skewed, ["key"], [F.desc("step")], 3, "place")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("step")))
    assert_same_rows(
        actual, skewed.withColumn("place", row_number).filter("place <= 3")
    )
    assert "row_number(), 3, Partial" in get_executed_plan(actual)
