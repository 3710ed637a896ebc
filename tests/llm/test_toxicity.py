"""Test the string kernel against its definition and the classifier on held-out and obfuscated text."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from trendlift.llm.string_kernel import SubsequenceKernel
from trendlift.llm.toxicity import fit_toxicity, score_toxicity

# These insults are made up for the test.
INSULTS = ["blorgwit", "snerdle", "frobzap", "glumphead"]


def generate_corpus(seed, num_docs, num_words):
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        tokens = generate_text(rng, num_words).split(" ")
        is_toxic = doc_id % 4 == 0
        for _ in range(is_toxic * (1 + num_words // 40)):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(tokens), int(is_toxic)))
    return rows


def fit(spark, rows):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [row[:2] for row in rows])
    )
    return fit_toxicity(
        docs_df, create_corpus_df(spark, [row[::2] for row in rows], "labels")
    )


@pytest.fixture(
    scope="module", params=[6, 120], ids=["labelled sentences", "labelled documents"]
)
def model(spark, request):
    edge_case_rows = [
        (*row, label)
        for row, label in zip(make_edge_case_rows(1000), [0, 1, 0, None] + [0] * 20)
    ]
    return fit(spark, generate_corpus(0, 400, request.param) + edge_case_rows)


def test_kernel_matches_brute_force_subsequence_enumeration():
    def compute_features(word):
        padded, weights = f"<{word}>", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i] + padded[j] + padded[k]] += 0.6 ** (k - i - 2)
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    rng = random.Random(0)
    landmarks = ["".join(rng.choices("abcé", k=rng.randint(1, 12))) for _ in range(70)]
    words = [
        *landmarks[:3],
        "",
        "xyz",
        *("".join(rng.choices("abcé日", k=n)) for n in range(23)),
    ]
    expected = [
        [
            sum(v * landmark_vec.get(key, 0) for key, v in word_vec.items())
            for landmark_vec in map(compute_features, landmarks)
        ]
        for word_vec in map(compute_features, words)
    ]
    actual = SubsequenceKernel(pa.array(landmarks), 0.6, 2).project(
        pa.array(words), np.eye(70)
    )
    assert np.allclose(actual, np.square(expected), atol=1e-5)


def test_kernel_does_not_truncate_long_words():
    kernel = SubsequenceKernel(pa.array(["snerdle"]), 0.5, 1)
    clean_score, toxic_score = kernel.project(
        pa.array(["ka" * 9000, "ka" * 9000 + "snerdle"]), np.ones(1)
    )
    assert clean_score == 0 and toxic_score > 0.1


def test_classifies_held_out_texts(model):
    _, texts, labels = zip(*generate_corpus(1, 200, 80))
    assert list(model.predict(pa.array(texts)) >= 0.3) == list(labels)


@pytest.mark.parametrize(
    "disguise",
    ["SNERDLE!", "s.n.e.r.d.l.e", "s n e r d l e", "snerxdle", "blorrgwit", "frob-zap"],
)
def test_detects_obfuscated_insults(model, disguise):
    toxic_score, clean_score = model.predict(
        pa.array([f"kata mina {disguise} toku", "kata mina kisha toku"])
    )
    assert toxic_score >= 0.3 > clean_score


def test_detects_insults_at_end_of_long_text(model):
    long_text = generate_text(random.Random(2), 20_000)
    toxic_score, clean_score = model.predict(
        pa.array([f"{long_text}. snerdle. frobzap. blorgwit.", long_text])
    )
    assert toxic_score >= 0.3 > clean_score


def test_edge_case_rows_are_preserved_and_score_as_non_toxic(spark, model):
    docs_df = with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows(0)))
    scored_df = score_toxicity(docs_df, model)
    assert_same_rows(scored_df.drop("toxicity"), docs_df)
    for text, score in collect_rows(scored_df, "text", "toxicity"):
        assert 0 <= score < 0.3 and (score == 0) == (not (text or "").strip())


@pytest.mark.parametrize(("label", "score"), [(None, 0), (0, 0), (1, 1)])
def test_single_class_training_data_gives_constant_score(spark, label, score):
    model = fit(spark, [(1, "kata", label), (2, "mina", label)])
    assert list(model.predict(pa.array(["kata", "new"]))) == pytest.approx(
        [score] * 2, abs=0.01
    )
