"""Test the n-gram automaton's probabilities against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows
from trendlift.llm.language_model import Smoothing, score_documents

START, END = object(), object()


class ReferenceModel:
    def __init__(self, texts, order, smoothing):
        self.order, self.smoothing = order, smoothing
        self.events, self.histories = Counter(), Counter()
        for history, token in (ngram for text in texts for ngram in self.steps(text)):
            for start in range(len(history) + 1):
                self.events[history[start:], token] += 1
                self.histories[history[start:]] += 1
        self.vocabulary = {token for history, token in self.events if not history}

    def steps(self, text):
        tokens = (START, *tokenize(text), END)
        return [
            (tokens[max(i + 1 - self.order, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        count = self.events[history, token]
        total = self.histories[history]
        if not history:
            return (count + 0.5) / (total + 0.5 * (len(self.vocabulary) + 1))
        backoff = (1 + total / self.smoothing.strength) ** -self.smoothing.decay
        return (1 - backoff) * count / max(total, 1) + backoff * self.probability(
            history[1:], token
        )

    def row(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(token in self.vocabulary for _, token in ngrams),
            self.histories[()],
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def corpus():
    rng = random.Random(0)
    word_pool = (
        ["the"] * 20 + ["A", "a", "b", "c"] * 5 + [f"rare{n}" for n in range(40)]
    )
    rows = [
        (n, " ".join(rng.choices(word_pool, k=rng.choice([0, 1, 2, 30, 700]))))
        for n in range(60)
    ]
    return rows + make_edge_case_rows(100)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_block_boundaries(spark, order):
    rows = corpus()
    smoothing = Smoothing(strength=3, decay=0.5)
    model = ReferenceModel(
        [text for n, text in rows if n is not None and n % 3], order, smoothing
    )
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    scores = score_documents(
        docs, F.col("doc_id") % 3 > 0, order, smoothing, block_bytes=3000
    )
    assert_same_rows(
        scores.drop("perplexity"), [(n, *model.row(text)) for n, text in rows]
    )


def test_reference_probabilities_sum_to_one_for_each_history():
    model = ReferenceModel([text for _, text in corpus()], 3, Smoothing())
    for history in [
        (),
        (START,),
        (START, "the"),
        ("the", "a"),
        ("unseen", "b"),
        ("b", "unseen"),
    ]:
        total = sum(
            model.probability(history, token) for token in [*model.vocabulary, "unseen"]
        )
        assert total == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    scores = score_documents(
        create_corpus_df(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert_same_rows(scores, [(1, 3, 0, 0, 0.0, 0.0, 1.0), (2, 1, 0, 0, 0.0, 0.0, 1.0)])
