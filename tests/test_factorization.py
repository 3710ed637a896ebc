"""Test block matrix factorization for independence from block boundaries and low shuffle volume.

The captions are synthetic.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_rows, measure_shuffle_bytes
from trendlift.functions.batches import rebatch
from trendlift.models import caption_model, factorization


def make_captions(spark, num_posts):
    rng = random.Random(0)
    vocabulary = [f"word{i}" for i in range(40)]
    rows = [
        (post_id, " ".join(rng.sample(vocabulary, rng.randint(1, 15))))
        for post_id in range(num_posts)
    ]
    return rows, spark.createDataFrame(rows, ["post_id", "text"])


def test_embedding_shuffles_far_less_than_one_vector_per_text(spark):
    num_posts, vector_size = 10_000, 32
    words_df = caption_model.tokenize_texts(
        make_captions(spark, num_posts)[1], "post_id", "text"
    )
    model = caption_model.train_word_vectors(words_df, "post_id", vector_size)
    shuffle_bytes = measure_shuffle_bytes(
        caption_model.embed_words(words_df, "post_id", model, vector_size)
    )
    assert 0 < shuffle_bytes < num_posts * vector_size * 8 / 4


@pytest.mark.usefixtures("as_if_large")
def test_block_factorization_matches_svd_of_idf_weighted_matrix(spark, monkeypatch):
    monkeypatch.setattr(factorization, "_ENTRIES_PER_BLOCK", 100)
    rows, texts_df = make_captions(spark, 200)
    words_df = caption_model.tokenize_texts(texts_df, "post_id", "text")
    model = caption_model.train_word_vectors(words_df, "post_id", size=40)
    vocabulary, vectors = zip(*sorted(collect_rows(model)))
    doc_term_matrix = np.array(
        [[word in text.split() for word in vocabulary] for _, text in rows]
    )
    idf = np.log((len(rows) + 1) / doc_term_matrix.sum(axis=0))
    weighted_matrix = (
        doc_term_matrix
        * idf
        / np.linalg.norm(doc_term_matrix * idf, axis=1, keepdims=True)
    )
    inner_products = np.linalg.svd(weighted_matrix)[2] @ (
        np.array(vectors) / idf[:, None]
    )
    assert np.allclose(np.abs(inner_products), np.eye(40), atol=1e-6)

    embeddings = sorted(
        collect_rows(caption_model.embed_words(words_df, "post_id", model, size=40))
    )
    vector_sums = doc_term_matrix @ np.array(vectors)
    expected = vector_sums / np.linalg.norm(vector_sums, axis=1, keepdims=True)
    assert np.allclose([vector for _, vector in embeddings], expected, atol=1e-6)
    assert factorization.build_row_blocks(words_df.toDF("row", "columns")).count() > 20


def test_tokenize_texts_collects_distinct_words_per_key(spark):
    rows = [
        (1, "red hat"),
        (1, "red hat"),
        (1, "Red scarf"),
        (1, None),
        (2, None),
        (None, "hat"),
    ]
    texts_df = spark.createDataFrame(rows, ["post_id", "text"])
    actual = collect_rows(caption_model.tokenize_texts(texts_df, "post_id", "text"))
    assert sorted((post_id, sorted(words)) for post_id, words in actual) == [
        (1, ["hat", "red", "scarf"]),
        (2, []),
    ]


def test_rebatch_splits_at_cost_limit():
    costs = [[1, 2], [], [1, 1, 9, 5], [4], [0, 1, 3]]
    batches = [
        pa.record_batch({"cost": pa.array(batch_costs, pa.int64())})
        for batch_costs in costs
    ]
    tables = rebatch(batches, 5, lambda batch: batch["cost"].to_numpy())
    assert [table["cost"].to_pylist() for table in tables] == [
        [1, 2, 1, 1],
        [9],
        [5],
        [4, 0, 1],
        [3],
    ]
