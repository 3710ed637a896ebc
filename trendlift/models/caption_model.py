"""Latent semantic analysis (LSA) text embeddings trained on the panel's captions.

Words that occur in similar captions get similar vectors, and a text's embedding is the normalised
sum of its word vectors. The model is stored as a table, so the vocabulary has no size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.functions.captions import distinct_words
from trendlift.functions.vectors import unit_vector
from trendlift.models.factorization import (
    factorize_blocks,
    count_column_entries,
    build_row_blocks,
    project_rows,
)
from trendlift.settings import EMBEDDING_SIZE
from trendlift.skew import estimate_num_partitions
from trendlift.sources.scratch import materialize, drop_materialized

# Target number of texts per task, since each task aggregates their words in memory.
_TEXTS_PER_TASK = 200_000


def tokenize_texts(texts: DataFrame, key: str, text_column: str) -> DataFrame:
    """Return one row per ``key`` with the distinct ``words`` across all its texts."""
    text_df = texts.filter(F.col(key).isNotNull()).select(
        key, F.col(text_column).alias("_text")
    )
    return materialize(
        text_df.repartition(
            estimate_num_partitions(text_df, text_df.count(), _TEXTS_PER_TASK), key
        )
        .distinct()
        .select(key, F.explode_outer(distinct_words(F.col("_text"))).alias("word"))
        .groupBy(key)
        .agg(F.collect_set("word").alias("words"))
    )


def train_word_vectors(
    words: DataFrame,
    key: str,
    size: int = EMBEDDING_SIZE,
    min_doc_freq: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Train a ``vector`` for each word in at least ``min_doc_freq`` rows from `tokenize_texts`."""
    blocks = _build_word_blocks(words, key)
    idf_weights = (
        count_column_entries(blocks)
        .filter(F.col("count") >= min_doc_freq)
        .select("column", F.log((words.count() + 1) / F.col("count")).alias("weight"))
    )
    # L2-normalise each text so that a few very long captions cannot dominate the model.
    factors = factorize_blocks(blocks, idf_weights, size, seed=seed, unit_rows=True)
    drop_materialized(blocks)
    weighted = F.transform("vector", lambda x: x * F.col("weight"))
    return materialize(
        factors.select(F.col("column").alias("word"), weighted.alias("vector"))
    )


def embed_words(
    words: DataFrame, key: str, model: DataFrame, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each key in the output of `tokenize_texts`.

    The embedding is null if none of the key's words are in the vocabulary.
    """
    factors = model.select(F.col("word").alias("column"), "vector")
    sums = project_rows(_build_word_blocks(words, key), factors, size)
    return sums.select(
        F.col("row").alias(key), unit_vector(F.col("vector")).alias("embedding")
    )


def _build_word_blocks(words: DataFrame, key: str) -> DataFrame:
    return build_row_blocks(words.select(key, "words").toDF("row", "columns"))
