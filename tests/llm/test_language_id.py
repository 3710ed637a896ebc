"""Test held-out accuracy, calibration and rejection on three synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from trendlift.llm.language_id import drop_rejected, fit_language_id, identify_language
from trendlift.llm.sampling import sample_labelled_texts


def generate_corpus(seed, n_docs, n_words):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [10, 3, 1], k=n_docs)
    return [
        (n, generate_text(rng, n_words, language), language)
        for n, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_id(
        create_corpus_df(
            spark, generate_corpus(0, 300, 60) + make_edge_case_rows(1000)
        ),
        steps=300,
    )


def test_unseen_texts_are_identified_and_accepted(spark, model):
    predictions_df = identify_language(
        create_corpus_df(spark, generate_corpus(1, 200, 6)), model
    )
    assert (
        predictions_df.filter(
            "lang_pred = lang AND score > 0.9 AND NOT rejected"
        ).count()
        == 200
    )


def test_prediction_uses_full_text(model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 20_000, 'ka')} {generate_text(rng, 60_000, 'or')}"
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "or"


def test_unknown_language_gets_known_label_but_is_rejected(model):
    predictions = model.predict(
        pa.array(["καλημέρα σας φίλοι", "これは文です", "fyzzy quqq wyx"])
    )
    assert all(
        p["rejected"] and p["lang_pred"] in SYLLABLES for p in predictions.to_pylist()
    )


def test_ambiguous_text_has_low_confidence_and_is_rejected(spark):
    rng = random.Random(3)

    def make_text(language):
        return " ".join(
            generate_text(rng, 1, rng.choice(["ka", "ka", language])) for _ in range(60)
        )

    rows = [
        (n, make_text(language), language)
        for n, language in enumerate(["or", "ру"] * 100)
    ]
    mixed_model = fit_language_id(create_corpus_df(spark, rows), steps=300)
    ambiguous, unambiguous = mixed_model.predict(
        pa.array(["kata mi", make_text("or")])
    ).to_pylist()
    assert (
        ambiguous["rejected"]
        and ambiguous["score"] < 0.75
        and ambiguous["familiarity"] == 1
    )
    assert not unambiguous["rejected"] and unambiguous["score"] > 0.95


def test_unambiguous_texts_are_accepted_despite_label_noise(spark):
    rows = [
        (n, text, "or" if n % 12 == 0 else lang)
        for n, text, lang in generate_corpus(6, 300, 60)
    ]
    noisy_model = fit_language_id(create_corpus_df(spark, rows), steps=300)
    assert (
        drop_rejected(
            create_corpus_df(spark, generate_corpus(7, 100, 60)), noisy_model
        ).count()
        == 100
    )


def test_edge_case_rows_preserve_columns_and_get_predictions(spark, model):
    docs = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_rows(0) + generate_corpus(4, 3, 9))
    )
    predictions_df = identify_language(docs, model)
    assert_same_rows(
        predictions_df.drop("lang_pred", "score", "familiarity", "rejected"), docs
    )
    predictions = collect_rows(predictions_df, "text", "lang_pred", "score", "rejected")
    for text, language, score, rejected in predictions:
        assert (
            (language == "und")
            == (not any(map(str.isalpha, text or "")))
            == (score == 0)
        )
        assert 0 <= score <= 1 and (rejected or language != "und")
    accepted = [
        row[: len(docs.columns)]
        for row in collect_rows(predictions_df.filter("NOT rejected"))
    ]
    assert_same_rows(drop_rejected(docs, model), accepted)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([(1, "kata", None), (2, "12", "ka")], "und"), ([(1, "kata", "ka")], "ka")],
    ids=["nothing to learn from", "one example"],
)
def test_fit_handles_minimal_training_data(spark, rows, expected):
    model = fit_language_id(create_corpus_df(spark, rows), steps=5)
    assert model.predict(pa.array(["kata"]))[0]["lang_pred"].as_py() == expected


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = create_corpus_df(
        spark, generate_corpus(5, 2000, 5) + [(-1, "ka " * 9000, "huge")]
    )
    labels = docs.selectExpr("doc_id", "lang AS label")
    sample = sample_labelled_texts(docs, labels, max_rows=150, max_bytes=20_000)
    assert sample == sample_labelled_texts(docs.repartition(7), labels, 150, 20_000)
    languages, counts = np.unique(sample["label"], return_counts=True)
    assert (
        list(languages) == sorted(SYLLABLES)
        and counts.min() >= 30
        and counts.sum() <= 150
    )
    small_sample = sample_labelled_texts(docs, labels, 150, max_bytes=500)[
        "text"
    ].to_pylist()
    assert 400 < len("".join(small_sample).encode()) <= 500
