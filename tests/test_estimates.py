"""Test approximate aggregations, similarity search and sampling against exact results."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    collect_rows,
)
from trendlift.operators import cooccurrence, lookalikes, panels, sketches, themes
from trendlift.operators.neighbours import find_nearest_neighbours
from trendlift.plans import estimation, estimation_sql, segmentation
from trendlift.plans.detection_sql import LABEL_COHORTS
from trendlift.plans.panel import Panel
from trendlift.plans.preparation_sql import MERGED_AUTHORS, follower_segment_sql
from trendlift.plans.segmentation_sql import select_valid_embeddings
from trendlift.sources import schemas


def run_reference_sql(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def test_approx_reach_is_within_tolerance(spark, data_dir):
    expected = {
        row[:3]: row[3:]
        for row in run_reference_sql(data_dir, estimation_sql.EXACT_REACH)
    }
    actual = collect_rows(estimation.approx_label_reach(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for *key, fact_count, approx_authors in actual:
        exact_fact_count, exact_authors = expected[tuple(key)]
        assert fact_count == exact_fact_count
        assert approx_authors >= 1 and abs(approx_authors - exact_authors) <= max(
            2, 0.05 * exact_authors
        )


def test_reach_deduplicates_authors_across_months(spark):
    facts_df = spark.range(300_000).selectExpr(
        "'shoe' AS label_type",
        "'clog' AS label_name",
        "id DIV 3 AS authorid",
        "make_date(2023, 1 + id % 3, 9) AS post_publication_date",
    )
    sketches_df = sketches.build_reach_sketches(facts_df)
    reach = sketches.estimate_reach_between(
        sketches_df, date(2023, 2, 1), date(2023, 3, 1)
    ).first()
    assert reach.fact_count == 200_000
    assert reach.approx_authors == pytest.approx(100_000, rel=0.03)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    posts_sql = "SELECT authorid, nb_likes, comment_count FROM mart_images_of_posts"
    for author, *counts in run_reference_sql(data_dir, posts_sql):
        for metric, count in zip(("likes", "comments"), counts):
            if author is not None and count is not None:
                values[author, metric].append(count)
    actual = collect_rows(estimation.approx_author_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(v)) for key, v in values.items()
    )
    for author, metric, _, *estimates in actual:
        author_values = np.array(values[author, metric])
        for q, estimate in zip((0.5, 0.9), estimates):
            assert estimate in author_values
            assert (author_values < estimate).mean() <= q + 0.01 and (
                author_values <= estimate
            ).mean() >= q - 0.01


@pytest.mark.parametrize(
    "error", [0.001, 1e-9], ids=["usual error", "very many sketches"]
)
def test_approx_pair_counts_are_within_error_bound(spark, data_dir, error):
    rows = run_reference_sql(data_dir, estimation_sql.EXACT_PAIR_COUNTS)
    expected = {row[:2]: row[2] for row in rows}
    total_images = rows[0][3]
    if error == 0.001:
        actual = collect_rows(estimation.approx_label_pair_counts(spark, data_dir))
    else:
        actual = collect_rows(
            cooccurrence.estimate_frequent_label_pairs(
                Panel(spark, data_dir).labels, error=error
            )
        )
    assert {row[:2] for row in actual} >= {
        pair for pair, n in expected.items() if n >= 0.004 * total_images
    }
    for a, b, estimate, image_count in actual:
        assert image_count == total_images and expected[a, b] >= 0.002 * total_images
        assert abs(estimate - expected[a, b]) <= error * total_images


def test_finds_frequent_pairs_when_sketch_capacity_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "_SKETCH_ROOM", 100)
    rng = random.Random(0)
    baskets = [
        {*rng.sample(range(2, 90), 3), *range(2 * (n % 8 == 0))} for n in range(4000)
    ]
    rows = [
        (image_id, "t", str(name))
        for image_id, names in enumerate(baskets)
        for name in names
    ]
    labels_df = spark.createDataFrame(rows, ["image_id", "label_type", "label_name"])
    actual = collect_rows(
        cooccurrence.estimate_frequent_label_pairs(
            labels_df, min_support=0.03, error=0.02
        )
    )
    assert [row[:2] for row in actual] == [("t:0", "t:1")] and abs(
        actual[0][2] - 500
    ) <= 80


def test_approx_overlap_is_within_tolerance(spark, data_dir):
    cohorts_sql = f"SELECT label_type, label_name FROM ({LABEL_COHORTS})"
    cohort_sizes = Counter(run_reference_sql(data_dir, cohorts_sql))
    intersection_sizes = {
        row[:4]: row[4]
        for row in run_reference_sql(data_dir, estimation_sql.EXACT_SHARED_AUDIENCES)
    }
    actual = {
        row[:4]: row[4:]
        for row in collect_rows(estimation.approx_cohort_overlap(spark, data_dir))
    }
    assert len(actual) == math.comb(len(cohort_sizes), 2)
    for a, b in combinations(sorted(cohort_sizes), 2):
        intersection = intersection_sizes.get(a + b, 0)
        jaccard = intersection / (cohort_sizes[a] + cohort_sizes[b] - intersection)
        assert actual[a + b] == (
            cohort_sizes[a],
            cohort_sizes[b],
            pytest.approx(jaccard, abs=0.03),
        )


def test_estimates_overlap_when_sketch_capacity_is_exceeded(spark):
    cohorts_df = spark.range(300_000).selectExpr(
        "'shoe' AS label_type",
        "explode(array(if(id < 200000, 'a', NULL), if(id >= 100000, 'b', NULL))) AS label_name",
        "id AS authorid",
    )
    overlap = sketches.estimate_audience_overlap(cohorts_df.dropna()).first()
    assert overlap.approx_jaccard == pytest.approx(1 / 3, abs=0.02)


@pytest.mark.usefixtures("as_if_large")
def test_sketch_comparison_shuffles_only_by_block_pair(spark, awkward_dir):
    plan = get_executed_plan(estimation.approx_cohort_overlap(spark, awkward_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)#", plan) == [
        ("block_a", "block_b")
    ] * plan.count("Exchange ")


def test_lookalike_precision_and_recall(spark, data_dir):
    expected = set(run_reference_sql(data_dir, estimation_sql.EXACT_LOOKALIKES))
    actual = collect_rows(estimation.lookalike_author_pairs(spark, data_dir))
    missing = expected - set(actual)
    assert expected and len(actual) == len(expected) - len(missing)
    assert len(missing) <= math.ceil(0.05 * len(expected))
    assert all(jaccard < 1 for *_, jaccard in missing)


def test_finds_lookalikes_at_threshold_and_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "_ROWS_PER_TILE", 10)
    labels_by_author = {author: range(12) for author in range(40)} | {
        99: range(15),
        98: range(9),
    }
    for pair in range(1, 101):
        labels_by_author[1000 + pair] = range(100 * pair, 100 * pair + 15)
        labels_by_author[2000 + pair] = range(100 * pair, 100 * pair + 12)
    rows = [
        ("shoe", str(label), author)
        for author, labels in labels_by_author.items()
        for label in labels
    ]
    cohorts_df = spark.createDataFrame(rows, ["label_type", "label_name", "authorid"])
    actual = collect_rows(lookalikes.find_lookalike_pairs(cohorts_df))
    identical_pairs = [(a, b, 12, 1.0) for a, b in combinations(range(40), 2)]
    assert_same_rows(
        [row for row in actual if row[1] < 100],
        identical_pairs + [(a, 99, 12, 0.8) for a in range(40)],
    )
    assert len([row for row in actual if row[1] > 100]) >= 97


@pytest.mark.parametrize(
    "cell_size", [None, 2], ids=["usual cells", "cells divided again"]
)
def test_nearest_neighbour_ranking_and_recall(spark, data_dir, cell_size):
    ids, vectors = zip(
        *run_reference_sql(data_dir, select_valid_embeddings("caption_embeddings"))
    )
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    top5_cutoffs = np.sort(cosines, axis=1)[:, -5]
    index_by_id = {post_id: row for row, post_id in enumerate(ids)}

    if cell_size:
        embeddings_df = Panel(spark, data_dir).table(schemas.CAPTION_EMBEDDINGS)
        neighbours_df = find_nearest_neighbours(embeddings_df, cell_size=cell_size)
    else:
        neighbours_df = estimation.caption_nearest_neighbours(spark, data_dir)
    neighbours_by_post, hits = defaultdict(list), 0
    for post_id, neighbour_id, rank, similarity in collect_rows(neighbours_df):
        assert (
            abs(similarity - cosines[index_by_id[post_id], index_by_id[neighbour_id]])
            < 1e-12
        )
        hits += similarity >= top5_cutoffs[index_by_id[post_id]] - 1e-6
        neighbours_by_post[post_id].append((-similarity, neighbour_id, rank))
    for neighbours in neighbours_by_post.values():
        assert (
            len({neighbour_id for _, neighbour_id, _ in neighbours})
            == len(neighbours)
            <= 5
        )
        assert [rank for *_, rank in sorted(neighbours)] == list(
            range(1, len(neighbours) + 1)
        )
    assert hits >= 0.8 * 5 * len(ids)


def test_similarity_search_matches_reference_with_many_themes(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(themes, "_MATRIX_THEMES", 2)
    actual_df = estimation.caption_similarity_search(spark, awkward_dir)
    assert_same_rows(
        actual_df, run_reference_sql(awkward_dir, estimation_sql.CLOSEST_CAPTIONS)
    )


def test_balanced_sample_draws_equally_from_each_segment(spark, data_dir):
    candidates = defaultdict(list)
    sql = f"""SELECT {follower_segment_sql("max(nb_followers)")}, authorid FROM ({MERGED_AUTHORS})
              WHERE authorid IS NOT NULL AND nb_followers IS NOT NULL
              GROUP BY authorid ORDER BY 2"""
    for segment, author in run_reference_sql(data_dir, sql):
        candidates[segment].append(author)
    k = math.ceil(min(map(len, candidates.values())) / 2)
    sample = collect_rows(segmentation.balanced_panel_sample(spark, data_dir))
    assert len(sample) == k * len(candidates)
    for segment, authors in candidates.items():
        sampled_ids = {
            row[0]
            for row in sample
            if row[1:] == (segment, len(authors), len(authors) / k)
        }
        assert len(sampled_ids) == k and sampled_ids <= set(authors)
        first_half_fraction = len(sampled_ids & set(authors[: len(authors) // 2])) / k
        assert abs(first_half_fraction - 0.5) <= 2.5 / math.sqrt(k)


def test_sample_depends_on_seed_not_row_order(spark, sample_dir):
    authors_df = Panel(spark, sample_dir).authors
    shuffled_df = authors_df.orderBy(F.rand(random.randrange(99))).repartition(5)
    sample = set(collect_rows(panels.draw_balanced_sample(authors_df, seed=1)))
    assert sample == set(collect_rows(panels.draw_balanced_sample(shuffled_df, seed=1)))
    assert sample != set(collect_rows(panels.draw_balanced_sample(authors_df, seed=2)))
