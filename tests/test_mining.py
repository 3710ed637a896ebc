"""Itemset mining and connected components on adversarial inputs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_input_df, collect_rows
from trendlift.operators.closed_sets import mine_closed_itemsets
from trendlift.operators.components import connected_components
from trendlift.operators.cooccurrence import find_mirror_accounts
from trendlift.operators.itemsets import mine_frequent_itemsets
from trendlift.sources import schemas


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket long, item string")


def test_closed_itemsets_match_brute_force_search(spark):
    rng = random.Random(3)
    baskets = [{"all", *rng.sample("abcdef", rng.randint(1, 5))} for _ in range(25)]
    expected = []
    for size in range(1, 8):
        for items in combinations(sorted(set.union(*baskets)), size):
            supersets = [basket for basket in baskets if basket >= set(items)]
            if len(supersets) >= 3 and set.intersection(*supersets) == set(items):
                expected.append((list(items), len(supersets), len(supersets) / 25))
    assert_same_rows(
        mine_closed_itemsets(create_basket_items_df(spark, baskets), 0.12, 1), expected
    )


def test_large_baskets_do_not_cause_combinatorial_explosion(spark):
    all_items = [f"t{i:03d}" for i in range(150)]
    baskets = [all_items] * 5 + [all_items[:70]] * 5
    itemsets = mine_closed_itemsets(create_basket_items_df(spark, baskets), 0.05, 5)
    assert_same_rows(itemsets, [(all_items, 5, 0.5), (all_items[:70], 10, 1.0)])


def test_min_support_threshold_is_inclusive(spark):
    rows = [(["a", "b"],)] * 7 + [(["c"],)] * 6 + [([f"own{n}"],) for n in range(87)]
    itemsets = mine_frequent_itemsets(
        spark.createDataFrame(rows, "items array<string>"), 0.07, 5
    )
    assert sorted(collect_rows(itemsets, "label_set")) == [
        (["a"],),
        (["a", "b"],),
        (["b"],),
    ]


def test_duplicate_large_baskets_are_mined_once(spark):
    duplicate_baskets = spark.range(100_000).select(
        F.lit(list("abcdefghijkl")).alias("items")
    )
    itemsets = mine_frequent_itemsets(duplicate_baskets)
    assert collect_rows(itemsets.groupBy("images").count()) == [(100_000, 2**12 - 1)]


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_merge_long_chains_and_hubs_across_tasks(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    edges_df = spark.createDataFrame(rng.sample(edges, len(edges)), "a long, b long")
    expected = [(node, 0) for node in chain] + [
        (n, 1000) for n in [*range(1000, 1100), 2000]
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_mirror_detection_ignores_stock_images_with_over_twenty_authors(spark):
    shared_posts = [(author, 0, image) for image in (1, 2, 3) for author in range(20)]
    stock_posts = [
        (author, 0, image) for image in (4, 5, 6) for author in range(100, 121)
    ]
    groups = find_mirror_accounts(
        create_input_df(spark, schemas.POSTS, shared_posts * 2 + stock_posts)
    )
    assert_same_rows(groups, [(author, 0, 20, 19) for author in range(20)])
