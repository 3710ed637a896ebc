"""Test that every block receives the correct corpus-wide counts, directly or through relays."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import assert_same_rows
from trendlift.llm import blocks
from trendlift.llm.language_model import score_documents
from trendlift.llm.similarity_join import link_documents
from trendlift.llm.words import to_list_array

ROWS = [
    (n, generate_text(random.Random(n % 50), 60)) for n in range(60)
] + make_edge_case_rows(100)


@pytest.mark.parametrize("blocks_per_region", [1, 5, blocks.BLOCKS_PER_REGION])
def test_blocks_receive_global_word_counts(spark, monkeypatch, blocks_per_region):
    monkeypatch.setattr(blocks, "BLOCKS_PER_REGION", blocks_per_region)

    def count_words(block):
        return np.unique(block.vocabulary[block.ids], return_counts=True)

    def lookup_word_counts(block, totals):
        key_indices = np.unique(block.vocabulary[block.ids], return_inverse=True)[1]
        return pa.table(
            {
                "doc_id": block.tags,
                "counts": to_list_array(totals[0][key_indices], block.offsets),
            }
        )

    blocks_df = blocks.materialize_blocks(
        create_corpus_df(spark, ROWS), F.col("doc_id"), block_bytes=1000
    )
    totals = blocks.count_keys(blocks_df, count_words)
    schema = StructType.fromDDL("doc_id long, counts array<long>")
    expected_counts = Counter(word for _, text in ROWS for word in tokenize(text))
    assert blocks_df.count() > 20
    assert blocks.corpus_totals(totals) == (
        expected_counts.total(),
        len(expected_counts),
    )
    assert_same_rows(
        blocks.map_blocks(blocks_df, [totals], lookup_word_counts, schema),
        [
            (doc_id, [expected_counts[word] for word in tokenize(text)])
            for doc_id, text in ROWS
        ],
    )


@pytest.mark.parametrize(
    "operator",
    [link_documents, lambda docs: score_documents(docs, F.col("doc_id") % 3 > 0)],
    ids=["similarity join", "language model"],
)
def test_relayed_and_direct_results_match(spark, monkeypatch, operator):
    direct_df = operator(create_corpus_df(spark, ROWS))
    monkeypatch.setattr(blocks, "BLOCKS_PER_REGION", 1)
    assert_same_rows(operator(create_corpus_df(spark, ROWS)), direct_df)
