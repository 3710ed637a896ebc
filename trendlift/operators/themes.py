"""Cosine similarity between caption embeddings and a small set of theme embeddings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.functions.numbers import is_finite
from trendlift.functions.vectors import as_matrix, dot, l2_norm
from trendlift.operators.windows import top_k
from trendlift.settings import EMBEDDING_SIZE
from trendlift.skew import hot_keys, salted_join, cross_join_options

# Up to this many themes are sent as one matrix in the task closure; larger sets use a cross join.
_MATRIX_THEMES = 256


def filter_valid_embeddings(rows: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Keep rows whose ``embedding`` is a non-zero vector of ``size`` finite values."""
    return rows.filter(
        (F.size("embedding") == size) & is_finite(F.log(l2_norm("embedding")))
    )


def compute_cosine_similarity(
    rows: DataFrame, anchors: DataFrame, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Compute the cosine ``similarity`` of each valid ``embedding`` to each anchor embedding."""
    left = filter_valid_embeddings(rows, size).withColumn(
        "_length", l2_norm("embedding")
    )
    right = filter_valid_embeddings(anchors, size).withColumnRenamed(
        "embedding", "_anchor"
    )
    cosine = dot("embedding", "_anchor") / (F.col("_length") * F.col("_anchor_length"))
    return (
        cross_join_options(
            left,
            right.withColumn("_anchor_length", l2_norm("_anchor")),
            left.columns[0],
        )
        .withColumn("similarity", cosine)
        .drop("embedding", "_length", "_anchor", "_anchor_length")
    )


def find_closest_posts(
    embeddings: DataFrame, anchors: DataFrame, k: int = 100, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Return the ``k`` posts most similar to each theme, breaking ties by lowest post id."""

    def top_k_posts_mask(scores: np.ndarray) -> np.ndarray:
        return scores >= np.sort(scores, axis=0)[-min(k, len(scores))]

    candidates = _find_candidate_pairs(embeddings, anchors, size, top_k_posts_mask)
    top_matches = top_k(
        candidates, ["theme"], [F.desc("similarity"), "post_id"], k, "match_rank"
    )
    return top_matches.select("theme", "match_rank", "post_id", "similarity")


def assign_author_themes(
    posts: DataFrame,
    embeddings: DataFrame,
    anchors: DataFrame,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Assign each post its nearest theme, and each author their most frequent post theme."""

    def nearest_theme_mask(scores: np.ndarray) -> np.ndarray:
        return scores == scores.max(axis=1, keepdims=True)

    post_themes = (
        _find_candidate_pairs(embeddings, anchors, size, nearest_theme_mask)
        .groupBy("post_id")
        .agg(F.min_by("theme", F.struct(-F.col("similarity"), "theme")).alias("theme"))
    )
    author_posts = posts.select("authorid", "post_id").dropna().distinct()
    return (
        salted_join(
            author_posts, post_themes, "post_id", hot_left=hot_keys(posts, "post_id")
        )
        .groupBy("authorid", "theme")
        .count()
        .groupBy("authorid")
        .agg(
            F.min_by("theme", F.struct(-F.col("count"), "theme")).alias("theme"),
            F.max("count").alias("theme_posts"),
            F.sum("count").alias("themed_posts"),
        )
    )


def _find_candidate_pairs(
    embeddings: DataFrame,
    anchors: DataFrame,
    size: int,
    mask_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return ``post_id``, ``theme`` and ``similarity`` for a superset of the top-scoring pairs.

    ``mask_fn`` selects the candidates in each batch's post-by-theme similarity matrix, so other
    pairs are pruned before any rows are emitted.
    """
    posts = embeddings.select("post_id", "embedding")
    themes = anchors.select("theme", "embedding")
    theme_rows = filter_valid_embeddings(themes, size).take(_MATRIX_THEMES + 1)
    if not 0 < len(theme_rows) <= _MATRIX_THEMES:
        return compute_cosine_similarity(posts, themes, size)
    theme_names = [row.theme for row in theme_rows]
    theme_matrix = np.array([row.embedding for row in theme_rows])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _cosine_matrix(as_matrix(batch["embedding"], size), theme_matrix)
            valid_idx = np.flatnonzero(np.isfinite(scores[:, 0]))
            if len(valid_idx):
                rows, columns = np.nonzero(mask_fn(scores[valid_idx]))
                yield pa.record_batch(
                    {
                        "post_id": batch["post_id"].take(valid_idx[rows]),
                        "theme": pa.array(theme_names).take(columns),
                        "similarity": scores[valid_idx[rows], columns],
                    }
                )

    schema = f"post_id {posts.dtypes[0][1]}, theme string, similarity double"
    return posts.filter(F.size("embedding") == size).mapInArrow(score_batches, schema)


def _cosine_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Sum one dimension at a time so equal vectors get equal scores; matmul does not guarantee this.
    with np.errstate(invalid="ignore"):
        dot_products = sum(np.outer(x, y) for x, y in zip(left.T, right.T))
        return dot_products / np.outer(
            *(np.sqrt(sum(x * x for x in matrix.T)) for matrix in (left, right))
        )
