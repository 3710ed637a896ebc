"""Language identification from hashed character n-grams.

A text is represented by the mean of its subword embeddings, and a linear softmax classifier
predicts its language (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017). Both
are trained by stochastic gradient descent on short passages from a bounded sample.

A text is rejected if it is ambiguous between known languages or appears to be in none of them. A
fifth of the sample is held out to calibrate both checks: it sets the softmax temperature, which may
decrease with text length, and the fraction of in-vocabulary subwords expected of a known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.llm.columns import row_struct
from trendlift.llm.sampling import sample_labelled_texts
from trendlift.llm.words import (
    Words,
    hash_ngrams,
    letters_only,
    encode_with_boundaries,
    lengths_to_offsets,
    run_ids,
    positions_in_run,
    remaining_in_run,
    run_sums,
    split_words,
    slice_texts_by_bytes,
)

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_NUM_BUCKETS = 1 << 21
_BATCH_SIZE = 64
_LEARNING_RATE = 12.0
_MAX_PASSAGE_WORDS = 48
_CALIBRATION_PASSAGES = 8000

# Documents quote other languages, so roughly this fraction of passages is mislabelled.
_OUTLIER_FRACTION = 0.02

# Subwords take roughly 100x the memory of their words, so words are processed in chunks this size.
_VOCABULARY_BYTES = 1 << 16

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, familiarity double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. Its size is bounded by the number of hash buckets times the dimensions.

    ``rows`` maps each hash bucket to its embedding row. Row 0 is all zeros and represents every
    out-of-vocabulary subword.
    """

    languages: np.ndarray
    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_exponent: float = 0.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        logits, n_subwords, familiarity = self.read(letters_only(split_words(texts)))
        probabilities = self.chances(logits, n_subwords)
        determined = (n_subwords > 0) & (self.languages[0] != UNDETERMINED)
        score = probabilities.max(axis=1) * determined
        low_confidence = (score < self.min_score) | (familiarity < self.min_familiarity)
        predictions = {
            "lang_pred": np.where(
                determined, self.languages[logits.argmax(axis=1)], UNDETERMINED
            ),
            "score": score,
            "familiarity": familiarity,
            "rejected": ~determined | low_confidence,
        }
        return pa.record_batch(predictions).to_struct_array()

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count, and fraction of subwords seen in training."""
        embeddings_t = np.ascontiguousarray(self.embeddings.T)
        word_features = np.zeros((2 + len(embeddings_t), len(words.vocabulary)))
        for chunk in slice_texts_by_bytes(words.vocabulary, _VOCABULARY_BYTES):
            buckets, offsets = _hash_subwords(words.vocabulary[chunk])
            rows = self.rows[buckets]
            word_features[:2, chunk] = np.diff(offsets), run_sums(
                rows > 0, offsets, np.int64
            )
            word_features[2:, chunk] = [
                run_sums(values.take(rows), offsets) for values in embeddings_t
            ]
        ids = words.ids.astype(np.int64)
        n_subwords, n_known, *sums = (
            run_sums(row.take(ids), words.offsets) for row in word_features
        )
        divisor = np.maximum(n_subwords, 1)
        return (
            np.transpose(sums / divisor) @ self.weights,
            n_subwords,
            n_known / divisor,
        )

    def chances(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * self.sharpness * n_subwords[:, None] ** self.length_exponent
        )


def fit_language_id(
    docs: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    dimensions: int = 16,
    steps: int = 1000,
    min_score: float = 0.6,
    seed: int = 0,
) -> LanguageIdentifier:
    """Fit a model to the ``lang`` labels, using at most ``max_rows`` texts and ``max_bytes`` total.

    The model rejects texts whose calibrated probability is below ``min_score``. Rows with no
    language or no letters are ignored; if no rows remain, the model labels every text as
    undetermined.
    """
    labels_df = docs.select(
        "doc_id", F.nullif("lang", F.lit(UNDETERMINED)).alias("label")
    )
    sample = sample_labelled_texts(docs, labels_df, max_rows, max_bytes)
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    rows = np.zeros(_NUM_BUCKETS, np.int32)
    if not len(sample):
        zeros = np.zeros((1, 1))
        return LanguageIdentifier(np.array([UNDETERMINED]), rows, zeros, zeros)
    rng = np.random.default_rng(seed)
    sample = sample.sort_by("label")
    words = letters_only(split_words(sample["text"].combine_chunks()))
    languages, class_sizes = np.unique(
        sample["label"].to_numpy().astype(str), return_counts=True
    )
    labels = run_ids(lengths_to_offsets(class_sizes))
    is_holdout = positions_in_run(lengths_to_offsets(class_sizes)) % 5 == 4

    in_training = np.zeros(len(words.vocabulary), bool)
    in_training[words.ids[np.repeat(~is_holdout, np.diff(words.offsets))]] = True
    vocabulary = words.vocabulary.filter(in_training)
    for chunk in slice_texts_by_bytes(vocabulary, _VOCABULARY_BYTES):
        rows[_hash_subwords(vocabulary[chunk])[0]] = 1
    rows *= np.cumsum(rows, dtype=np.int32)
    embeddings = np.zeros((rows.max() + 1, dimensions), np.float32)
    weights = rng.normal(size=(dimensions, len(languages))).astype(np.float32)
    for step in range(steps):
        text_ids, passages = _sample_passages(
            words, np.flatnonzero(~is_holdout), _BATCH_SIZE, rng
        )
        buckets, word_offsets = _hash_subwords(passages.vocabulary.take(passages.ids))
        passage_ids = run_ids(word_offsets[passages.offsets])
        _apply_gradient_step(
            embeddings,
            weights,
            rows[buckets],
            passage_ids,
            labels[text_ids],
            1 - step / steps,
        )

    model = LanguageIdentifier(
        languages, rows, embeddings, weights, min_score=min_score
    )
    if not is_holdout.any():
        return model
    text_ids, passages = _sample_passages(
        words, np.flatnonzero(is_holdout), _CALIBRATION_PASSAGES, rng
    )
    return _calibrate(model, passages, labels[text_ids])


def identify_language(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``familiarity`` and ``rejected`` columns to the documents.

    ``lang_pred`` is the most probable language, even if rejected, with ties broken alphabetically.
    ``score`` is its calibrated probability. A text that is null or has no letters is labelled
    ``und``, scores 0 and is rejected. Prediction uses only ``text``, without truncation.
    """
    scored = docs.select(row_struct(), _predict_language(model))
    row = F.col("row")
    for name in scored.schema["verdict"].dataType.names:
        row = row.withField(name, F.col("verdict")[name])
    return scored.select(row.alias("row")).select("row.*")


def drop_rejected(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Drop the rows that the model rejects, leaving the rest unchanged."""
    return docs.filter(~_predict_language(model).rejected)


def _predict_language(model: LanguageIdentifier) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[chunk]) for chunk in slice_texts_by_bytes(texts)]
        )

    return predict(F.make_valid_utf8("text")).alias("verdict")


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all words' character n-grams, and each word's offset into them."""
    characters, offsets = encode_with_boundaries(vocabulary)
    remaining = remaining_in_run(offsets)
    lengths = np.diff(offsets)
    remaining[np.repeat(lengths == 2, lengths)] = 0
    buckets = np.full((len(characters), _MAX_SUBWORD_LENGTH), -1, np.int32)
    for length in range(1, _MAX_SUBWORD_LENGTH + 1):
        starts = np.flatnonzero(remaining >= length)
        buckets[starts, length - 1] = (
            hash_ngrams(characters, length)[starts] % _NUM_BUCKETS
        )
    # Word boundary markers do not count as subwords on their own.
    buckets[offsets[:-1], 0] = buckets[offsets[1:] - 1, 0] = -1
    return (
        buckets[buckets >= 0],
        lengths_to_offsets((buckets >= 0).sum(axis=1))[offsets],
    )


def _sample_passages(
    words: Words, candidate_ids: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[np.ndarray, Words]:
    """Sample passages of log-uniform length; return their source text indices and the passages."""
    text_ids = rng.choice(candidate_ids, count)
    text_lengths = np.diff(words.offsets)[text_ids]
    lengths = np.minimum(
        (_MAX_PASSAGE_WORDS ** rng.random(count)).astype(int), text_lengths
    )
    starts = words.offsets[text_ids] + rng.integers(text_lengths - lengths + 1)
    offsets = lengths_to_offsets(lengths)
    sampled_ids = words.ids[np.repeat(starts, lengths) + positions_in_run(offsets)]
    unique_ids, ids = np.unique(sampled_ids, return_inverse=True)
    return text_ids, Words(words.vocabulary.take(unique_ids), ids, offsets)


def _apply_gradient_step(
    embeddings: np.ndarray,
    weights: np.ndarray,
    subword_rows: np.ndarray,
    passage_ids: np.ndarray,
    labels: np.ndarray,
    lr_scale: float,
) -> None:
    """Take one SGD step on a batch's cross-entropy loss, skipping embeddings it does not use."""
    active_rows, column = np.unique(subword_rows, return_inverse=True)
    shape = (len(labels), len(active_rows))
    counts = np.bincount(
        passage_ids * shape[1] + column, minlength=np.prod(shape)
    ).reshape(shape)
    freqs = counts.astype(np.float32) / np.maximum(
        counts.sum(axis=1, keepdims=True), 1, dtype="f"
    )
    hidden = freqs @ embeddings[active_rows]
    grad_logits = _softmax(hidden @ weights)
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits *= lr_scale / len(labels)
    embeddings[active_rows] -= _LEARNING_RATE * (freqs.T @ (grad_logits @ weights.T))
    weights -= hidden.T @ grad_logits


def _calibrate(
    model: LanguageIdentifier, passages: Words, labels: np.ndarray
) -> LanguageIdentifier:
    logits, n_subwords, familiarity = model.read(passages)
    has_subwords = n_subwords > 0
    logits, n_subwords, familiarity, labels = (
        values[has_subwords] for values in (logits, n_subwords, familiarity, labels)
    )
    if not len(labels):
        return model

    def log_loss(candidate: LanguageIdentifier) -> float:
        label_probs = candidate.chances(logits, n_subwords)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + _OUTLIER_FRACTION / len(model.languages)).mean()

    # Unknown subwords can collide with trained buckets. Set the threshold halfway between that
    # collision rate and a low quantile of the familiarity of passages in known languages.
    collision_rate = np.count_nonzero(model.rows) / _NUM_BUCKETS
    threshold = float(collision_rate + np.quantile(familiarity, _OUTLIER_FRACTION)) / 2
    return replace(
        min(_generate_temperature_candidates(model), key=log_loss),
        min_familiarity=threshold,
    )


def _generate_temperature_candidates(
    model: LanguageIdentifier,
) -> Iterator[LanguageIdentifier]:
    for inverse_temperature, exponent in product(
        np.geomspace(0.03, 8, 17), (0.0, 0.25, 0.5, 0.75)
    ):
        yield replace(
            model, sharpness=float(inverse_temperature), length_exponent=exponent
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
