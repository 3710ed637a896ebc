"""Toxicity scoring with a sentence-level support vector machine and a subsequence string kernel.

The kernel between two sentences is the sum of the string kernel over their distinct words.
Non-letters are stripped and runs of single letters are also joined into a word, so ``i.d.i.o.t``
and ``i d i o t`` match the original insult and ``idiiot`` is close to it.

The kernel is approximated with the Nystroem method. Its landmarks are the words most associated
with toxic texts and the clean words most easily confused with them. The SVM is linear in the
resulting features, so scoring needs one kernel evaluation per distinct word in a batch and no
shuffle.

Labels may apply to sentences or to longer texts. All sentences of a clean text are treated as
clean. A first-pass SVM trained on all sentences identifies the toxic ones within each toxic text.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.llm.sampling import sample_labelled_texts
from trendlift.llm.string_kernel import PIECE_LENGTH, SubsequenceKernel
from trendlift.llm.words import (
    Words,
    distinct_per_list,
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

# Text without sentence-ending punctuation is split into sentences of this many words.
_MAX_SENTENCE_WORDS = 40

_MIN_SPELLED_OUT = 4

# Minimum log-likelihood ratio for a word to count as associated with toxic texts.
_MIN_ASSOCIATION = 4.5
_STEM_LENGTHS = (5, 6, 7, 8)

# Clean sentences have a margin of -1 or below. Any margin above the first threshold adds to the
# offence score, and a margin between the second threshold and 0 counts as a near miss.
_OFFENCE_THRESHOLD = -0.5
_NEAR_MISS_THRESHOLD = -0.8

_SENTENCES_PER_BATCH = 4096


@dataclass(frozen=True)
class _Sentences:
    """Sentences as sets of words, and the offsets of each text's sentences."""

    words: Words
    per_text: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> _Sentences:
        tokens = split_words(texts)
        is_end = pc.match_substring_regex(tokens.vocabulary, r"[^.!?]{2}[.!?]+['\")]*$")
        words = _join_spelled_out(letters_only(tokens))
        is_start = np.append(True, is_end.to_numpy(zero_copy_only=False)[tokens.ids])
        is_start[tokens.offsets] = True
        is_start[:-1] |= (
            positions_in_run(np.flatnonzero(is_start)) % _MAX_SENTENCE_WORDS == 0
        )
        offsets = np.flatnonzero(is_start)
        word_sets = Words(words.vocabulary, *distinct_per_list(words.ids, offsets))
        return _Sentences(word_sets, np.searchsorted(offsets, tokens.offsets))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return run_sums(word_values[self.words.ids], self.words.offsets)

    def first_occurrences(self, labels: np.ndarray) -> np.ndarray:
        """Return a mask selecting the first sentence with each word set and label."""
        digests = self.sums(self.words.vocabulary_hashes()) + labels
        return (
            np.bincount(np.unique(digests, return_index=True)[1], minlength=len(labels))
            > 0
        )

    def texts_of(self, mask: np.ndarray) -> Words:
        """Return the words of the sentences selected by ``mask``, grouped by text."""
        lengths = np.diff(self.words.offsets)
        ids = self.words.ids[np.repeat(mask, lengths)]
        return Words(
            self.words.vocabulary,
            ids,
            lengths_to_offsets(lengths * mask)[self.per_text],
        )


@dataclass(frozen=True)
class _SentenceSVM:
    """Sentence classifier: the margin is ``bias`` plus each word's weighted landmark similarity."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float

    def margins(self, sentences: _Sentences) -> np.ndarray:
        word_scores = self.kernel.project(sentences.words.vocabulary, self.weights)
        return sentences.sums(word_scores.astype(np.float64)) + self.bias


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM and the logistic weights (``link``) mapping a text's margins to a probability.

    Offence scores are summed over sentences rather than averaged, so long texts do not dilute them.
    Near misses may lower the probability: a language whose ordinary words resemble insults produces
    many near misses, along with occasional false positives.
    """

    machine: _SentenceSVM | None
    link: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        sentences = _Sentences.of(texts)
        default_margins = np.full(sentences.per_text[-1], -1.0)
        margins = self.machine.margins(sentences) if self.machine else default_margins
        has_words = np.diff(sentences.per_text) > 0
        return (
            _sigmoid(_aggregate_margins(margins, sentences.per_text) @ self.link)
            * has_words
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 6 << 20,
    landmarks: int = 192,
    decay: float = 0.5,
    degree: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_rows`` labelled texts and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null for unlabelled). Only texts that contain
    letters are used. If either class is missing, the model predicts the sample's base rate, or
    about 0 for an empty sample.
    """
    bool_labels = labels.select("doc_id", F.col("toxic").cast("boolean").alias("label"))
    sample = sample_labelled_texts(docs, bool_labels, max_rows, max_bytes)
    return _fit_model(sample, landmarks, decay, degree, np.random.default_rng(seed))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed over all sentences of ``text``.

    A null or blank text scores 0.
    """

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.predict(texts[batch]) for batch in slice_texts_by_bytes(texts)]
            )
        )

    return docs.withColumn("toxicity", predict(F.make_valid_utf8("text")))


def _fit_model(
    sample: pa.Table,
    n_landmarks: int,
    decay: float,
    degree: int,
    rng: np.random.Generator,
) -> ToxicityModel:
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    is_toxic = sample["label"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        odds = (is_toxic.sum() + 1e-6) / ((~is_toxic).sum() + 1e-3)
        return ToxicityModel(None, np.array([np.log(odds), 0, 0]))
    sentences = _Sentences.of(sample["text"].combine_chunks())
    in_toxic_text = is_toxic[run_ids(sentences.per_text)]
    # Deduplicate sentences per label, or ordinary words in a heavily copied text would look toxic.
    is_first = sentences.first_occurrences(in_toxic_text)
    landmarks = _select_landmarks(
        sentences.texts_of(is_first), is_toxic, n_landmarks, decay, degree
    )
    kernel = SubsequenceKernel(landmarks, decay, degree)
    svm, margins, augmented_margins = _fit_sentence_svm(
        kernel, sentences, in_toxic_text, is_first, rng
    )
    original, augmented = (
        _aggregate_margins(m, sentences.per_text) for m in (margins, augmented_margins)
    )
    features = np.vstack([original, augmented[is_toxic]])
    return ToxicityModel(
        svm, _fit_logistic_regression(features, np.append(is_toxic, is_toxic[is_toxic]))
    )


def _fit_sentence_svm(
    kernel: SubsequenceKernel,
    sentences: _Sentences,
    in_toxic_text: np.ndarray,
    is_first: np.ndarray,
    rng: np.random.Generator,
) -> tuple[_SentenceSVM, np.ndarray, np.ndarray]:
    """Fit the SVM and return it with its margins on the original and the obfuscated sentences."""
    words = sentences.words
    whitening = _inverse_sqrt(
        kernel.project(kernel.landmarks, np.eye(len(kernel.landmarks)))
    )
    word_features = kernel.project(words.vocabulary, whitening)
    features = _build_sentence_features(word_features, words)

    # Most sentences in a toxic text are harmless, so give them less total weight than clean ones.
    pos_weight = min(
        1.0, 0.25 * is_first[~in_toxic_text].sum() / is_first[in_toxic_text].sum()
    )
    initial_weights = _fit_linear_svm(
        features, in_toxic_text, np.where(in_toxic_text, pos_weight, 1.0) * is_first
    )
    margins = features @ initial_weights
    max_margins = np.maximum.reduceat(margins, sentences.per_text[:-1])[
        run_ids(sentences.per_text)
    ]
    is_toxic = is_first & in_toxic_text & ((margins > 0) | (margins == max_margins))

    # Data augmentation: copy each toxic sentence and insert a letter into its top-scoring word.
    word_scores = word_features @ initial_weights[:-1]
    sentence_words = (
        words.ids[words.offsets[i] : words.offsets[i + 1]]
        for i in np.flatnonzero(is_toxic)
    )
    top_word_ids = np.array([ids[word_scores[ids].argmax()] for ids in sentence_words])
    obfuscated_words = _obfuscate_words(words.vocabulary.take(top_word_ids), rng)
    augmented = features[is_toxic]
    augmented[:, :-1] += (
        kernel.project(obfuscated_words, whitening) - word_features[top_word_ids]
    )
    del word_features
    train_mask = is_toxic | (is_first & ~in_toxic_text)
    augmented_labels = np.ones(len(augmented), bool)
    examples = np.vstack([features[train_mask], augmented])
    labels = np.append(is_toxic[train_mask], augmented_labels)
    weights = _fit_linear_svm(examples, labels, np.ones(len(labels)))

    final_margins = features @ weights
    augmented_margins = final_margins.copy()
    augmented_margins[is_toxic] = augmented @ weights
    return (
        _SentenceSVM(kernel, whitening @ weights[:-1], weights[-1]),
        final_margins,
        augmented_margins,
    )


def _join_spelled_out(words: Words) -> Words:
    """Replace the first token in a long enough run of single letters with the word they spell."""
    is_single_letter = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.ids]
    continues_run = np.append(False, is_single_letter) & np.append(
        is_single_letter, False
    )
    continues_run[words.offsets] = False
    starts = np.flatnonzero(continues_run[1:] & ~continues_run[:-1])
    ends = np.flatnonzero(continues_run[:-1] & ~continues_run[1:]) + 1
    runs = [
        (start, end)
        for start, end in zip(starts, ends)
        if end - start >= _MIN_SPELLED_OUT
    ]
    joined_words = [
        "".join(words.vocabulary.take(words.ids[a:b]).to_pylist()) for a, b in runs
    ]
    ids = words.ids.copy()
    ids[[start for start, _ in runs]] = len(words.vocabulary) + np.arange(len(runs))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array(joined_words, words.vocabulary.type)]
    )
    encoded = pc.dictionary_encode(vocabulary)
    return Words(encoded.dictionary, encoded.indices.to_numpy()[ids], words.offsets)


def _select_landmarks(
    words: Words, is_toxic: np.ndarray, n_landmarks: int, decay: float, degree: int
) -> pa.Array:
    """Select the words most associated with toxic texts, plus similar frequent clean words.

    Toxic words make up at most two thirds of ``n_landmarks``. A rare word can also qualify through
    a character n-gram that it shares with other words, such as a stem.
    """
    ids, offsets = distinct_per_list(words.ids, words.offsets)
    in_toxic = is_toxic[run_ids(offsets)]
    n_toxic, n_clean = (
        np.bincount(ids, mask, len(words.vocabulary)) for mask in (in_toxic, ~in_toxic)
    )
    word_llr = _log_likelihood_ratio(n_toxic, n_clean, in_toxic.mean())
    stem_llr = word_llr.copy()
    code_points, char_offsets = encode_with_boundaries(words.vocabulary)
    for length in _STEM_LENGTHS:
        starts = np.flatnonzero(remaining_in_run(char_offsets) >= length)
        stem_ids = np.unique(
            hash_ngrams(code_points, length)[starts], return_inverse=True
        )[1]
        word_ids = run_ids(char_offsets)[starts]
        stem_counts = (
            np.bincount(stem_ids, counts[word_ids]) for counts in (n_toxic, n_clean)
        )
        np.maximum.at(
            stem_llr,
            word_ids,
            _log_likelihood_ratio(*stem_counts, in_toxic.mean())[stem_ids],
        )
    association = np.where(np.diff(char_offsets) > 2, np.sqrt(word_llr * stem_llr), -1)
    ranked = np.argsort(-association, kind="stable")[: 2 * n_landmarks // 3]
    toxic_ids = ranked[
        association[ranked] >= min(_MIN_ASSOCIATION, association.max() / 2)
    ]

    truncated_words = pc.utf8_slice_codeunits(words.vocabulary, 0, PIECE_LENGTH - 2)
    toxic_kernel = SubsequenceKernel(truncated_words.take(toxic_ids), decay, 2 * degree)
    confusion = toxic_kernel.project(
        words.vocabulary, np.ones(len(toxic_ids))
    ) * np.sqrt(n_clean)
    confusion[toxic_ids] = 0
    hard_negatives = np.argsort(-confusion, kind="stable")[
        : n_landmarks - len(toxic_ids)
    ]
    return truncated_words.take(
        np.append(toxic_ids, hard_negatives[confusion[hard_negatives] > 0])
    )


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio for a toxic rate above ``base_rate``, and 0 otherwise."""
    rate = np.clip(n_toxic / np.maximum(n_toxic + n_clean, 1), base_rate, 1 - 1e-9)
    return np.maximum(
        n_toxic * np.log(rate / base_rate)
        + n_clean * np.log((1 - rate) / (1 - base_rate)),
        0,
    )


def _obfuscate_words(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    originals = words.to_pylist()
    letters = rng.choice(list(string.ascii_lowercase), len(originals))
    positions = rng.integers(1, [max(len(word), 2) for word in originals])
    return pa.array(
        [
            word[:i] + letter + word[i:]
            for word, i, letter in zip(originals, positions, letters)
        ]
    )


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )


def _build_sentence_features(word_features: np.ndarray, word_sets: Words) -> np.ndarray:
    """Sum the word features of each sentence and append a column of ones for the bias."""
    features = np.ones(
        (len(word_sets.offsets) - 1, word_features.shape[1] + 1), np.float32
    )
    for start in range(0, len(features), _SENTENCES_PER_BATCH):
        offsets = word_sets.offsets[start : start + _SENTENCES_PER_BATCH + 1]
        sums = run_sums(
            word_features[word_sets.ids[offsets[0] : offsets[-1]]], offsets - offsets[0]
        )
        features[start : start + _SENTENCES_PER_BATCH, :-1] = sums
    return features


def _aggregate_margins(margins: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept, and log1p of offence score and near-miss count."""
    offence = np.maximum(margins - _OFFENCE_THRESHOLD, 0)
    is_near_miss = (margins > _NEAR_MISS_THRESHOLD) & (margins < 0)
    totals = [
        run_sums(values, text_offsets, np.float64) for values in (offence, is_near_miss)
    ]
    return np.column_stack([np.ones(len(text_offsets) - 1), *np.log1p(totals)])


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM in the primal with squared hinge loss."""
    sign = np.where(labels, 1.0, -1.0)

    def loss(margins: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - sign * margins, 0)
        return cost @ slack**2, -2 * cost * sign * slack, 2 * cost * (slack > 0)

    return _minimize_newton(features, loss)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    def loss(logits: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        probs = _sigmoid(logits)
        log_loss = np.logaddexp(0, np.where(labels, -logits, logits)).sum()
        return log_loss, probs - labels, probs * (1 - probs)

    return _minimize_newton(features, loss)


def _minimize_newton(
    features: np.ndarray,
    loss: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Minimize an L2-regularized ``loss``, which returns its value and first two derivatives."""
    weights = np.zeros(features.shape[1], features.dtype)

    def objective(candidate: np.ndarray) -> float:
        return loss(features @ candidate)[0] + candidate @ candidate / 2

    for _ in range(50):
        _, gradient, curvature = loss(features @ weights)
        hessian = np.eye(len(weights))
        active_rows = np.flatnonzero(curvature)
        for rows in np.array_split(
            active_rows, 1 + len(active_rows) // _SENTENCES_PER_BATCH
        ):
            scaled = features[rows] * np.sqrt(curvature[rows, None])
            hessian += scaled.T @ scaled
        step = np.linalg.solve(
            hessian, weights + gradient.astype(features.dtype) @ features
        )
        candidates = ((weights - step / 2**i).astype(features.dtype) for i in range(6))
        next_weights = min(candidates, key=objective)
        if objective(next_weights) > objective(weights) * (1 - 1e-4):
            break
        weights = next_weights
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
