"""Partitioning and shuffle volume of the nearest neighbour search."""

from collections import Counter

import numpy as np

from tests.support import assert_same_rows, collect_rows, measure_shuffle_bytes
from trendlift.operators import neighbours


def embeddings(spark, vectors):
    rows = list(enumerate(vectors.tolist()))
    return spark.createDataFrame(rows, "post_id long, embedding array<float>")


def test_vectors_are_materialized_once_and_shuffled_once_per_probe_at_any_depth(
    spark, monkeypatch
):
    materialized_columns = []
    materialize = neighbours.materialize

    def spy_materialize(df):
        materialized_columns.append(df.columns)
        return materialize(df)

    monkeypatch.setattr(neighbours, "materialize", spy_materialize)
    num_posts, probes, k = 6_000, 6, 5
    vectors = embeddings(spark, np.random.default_rng(0).normal(size=(num_posts, 32)))
    result = neighbours.find_nearest_neighbours(
        vectors, k, cell_size=16, probes=probes, max_pivots=12
    )
    assert 0 < measure_shuffle_bytes(result) < num_posts * probes * (32 * 4 + k * 14)
    assert (
        len(materialized_columns) > 3
        and sum("embedding" in columns for columns in materialized_columns) == 1
    )


def test_splitting_skewed_cells_preserves_neighbours(spark, monkeypatch):
    vectors = embeddings(spark, np.random.default_rng(1).normal(size=(1_000, 32)))
    expected = collect_rows(neighbours.find_nearest_neighbours(vectors, cell_size=40))
    monkeypatch.setattr(neighbours, "_VISITS_PER_GROUP", 50)
    assert_same_rows(
        neighbours.find_nearest_neighbours(vectors, cell_size=40), expected
    )


def test_identical_vectors_are_partitioned_and_each_gets_five_neighbours(spark):
    vectors = embeddings(spark, np.ones((2_000, 32)))
    result = collect_rows(
        neighbours.find_nearest_neighbours(vectors, cell_size=16, max_pivots=8)
    )
    pairs = {(post, neighbour) for post, neighbour, *_ in result if post != neighbour}
    assert len(result) == len(pairs)
    assert Counter(post for post, _ in pairs) == dict.fromkeys(range(2_000), 5)
    assert np.allclose([similarity for *_, similarity in result], 1)


def test_multilevel_partitioning_maintains_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_LARGE_TABLE", 16 * 16)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4_000, 8)) @ rng.normal(size=(8, 32))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    kth_similarity = np.sort(unit_vectors @ unit_vectors.T, axis=1)[:, -6]
    result = neighbours.find_nearest_neighbours(
        embeddings(spark, vectors), cell_size=16, max_pivots=16
    )
    hits = sum(
        similarity >= kth_similarity[post] - 1e-6
        for post, *_, similarity in collect_rows(result)
    )
    assert hits >= 0.9 * 5 * len(vectors)
