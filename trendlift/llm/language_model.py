"""Document scoring with a word n-gram model, represented as a weighted backoff automaton.

Each context seen in training is a state. An arc consumes a word observed after that context and
carries its smoothed log-probability. Any other word follows the failure arc, which applies the
backoff weight and drops the oldest word from the context. The root has an arc for every word.

The model retains every training n-gram, so it is as large as the corpus and is never collected on
one node. Each block of documents receives the corpus-wide counts for its own n-grams and builds
only the part of the automaton reachable from its text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlift.llm import blocks
from trendlift.llm.blocks import Block
from trendlift.llm.words import (
    hash_ngrams,
    lengths_to_offsets,
    positions_in_run,
    run_sums,
)
from trendlift.sources.scratch import stored_result

_ROOT_STATE = 0

# Sentinel hash for the end token, which also serves as the context at the start of a document.
_END_HASH = np.uint64(0)

# Tokens per chunk. All chunks of a block are scored together, one vectorised step per position.
_STRETCH = 256


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating a context's counts with the next lower-order estimate.

    ``P(w | h) = (1 - b) * count(h w) / count(h) + b * P(w | shorter h)``. The backoff weight
    ``b = (strength / (strength + count(h))) ** decay`` approximates the probability that a
    Pitman-Yor process emits a new word after ``count(h)`` draws. At the root, ``pseudocount`` is
    added to the count of each training word and of a single out-of-vocabulary class.
    """

    strength: float = 20.0
    decay: float = 0.15
    pseudocount: float = 0.5

    def backoff(self, context_counts: np.ndarray) -> np.ndarray:
        return (self.strength / (self.strength + context_counts)) ** self.decay

    def unigram(self, counts: np.ndarray, tokens: int, vocabulary: int) -> np.ndarray:
        return (counts + self.pseudocount) / (
            tokens + self.pseudocount * (vocabulary + 1)
        )


@stored_result
def score_documents(
    docs: DataFrame,
    learn_from: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Score every document with a model trained on the rows where ``learn_from`` is true.

    To score one corpus against another, pass their union. Text is split on ASCII whitespace, A to Z
    are lower-cased, and an end token is appended. Null or empty text yields only the end token.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (log10 probability), ``base_score`` (unigram-only score) and
    ``perplexity``. Training rows are not deduplicated. If the training set is empty, every token
    is out of vocabulary and the scores are 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    tag = F.struct("doc_id", F.coalesce(learn_from, F.lit(False)).alias("learn"))
    stored_blocks = blocks.materialize_blocks(docs, tag, block_bytes)
    ngram_counts = [
        blocks.count_keys(stored_blocks, partial(_count_ngrams, length=n + 1))
        for n in range(order)
    ]
    total_tokens, vocab_size = blocks.corpus_totals(ngram_counts[0])
    schema = StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double"
    )
    schema.add("doc_id", docs.schema["doc_id"].dataType)
    score_fn = partial(
        _score_block, smoothing=smoothing, tokens=total_tokens, vocabulary=vocab_size
    )
    return blocks.map_blocks(stored_blocks, ngram_counts, score_fn, schema).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


class _Tokens:
    """A block's documents as one circular token sequence, each preceded by an end token."""

    def __init__(self, block: Block):
        self.end = len(block.vocabulary)
        self.ids = np.insert(block.ids, block.offsets[1:], self.end)
        self.offsets = lengths_to_offsets(np.diff(block.offsets) + 1)
        self._hashes = np.append(block.vocabulary, _END_HASH)[self.ids]

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys, and each occurrence's end position and key index."""
        padded_hashes = np.pad(self._hashes, (length - 1, 0), "wrap")
        end_positions = np.flatnonzero(positions_in_run(self.offsets) >= length - 2)
        keys, key_indices = np.unique(
            hash_ngrams(padded_hashes, length)[end_positions], return_inverse=True
        )
        return keys, end_positions, key_indices


class _Automaton:
    """The states and arcs of the backoff automaton reachable from one block.

    Each n-gram in the block has a 1-based id, which identifies both the arc that consumes its last
    word and the state that has the n-gram as its context.
    """

    def __init__(
        self,
        text: _Tokens,
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self._order = len(counts)
        self._labels = text.end + 1
        ngram_counts = np.concatenate([[0], *counts])
        backoff = smoothing.backoff(ngram_counts)
        probs = np.ones(len(ngram_counts))
        source, label, self._target, self._failure = np.zeros(
            (4, len(ngram_counts)), np.int32
        )
        lower_order_ids = np.full(len(text.ids), _ROOT_STATE)
        next_id = 1
        for length in range(1, self._order + 1):
            keys, end_positions, key_indices = text.ngrams(length)
            arcs = np.arange(next_id, next_id + len(keys))
            positions = np.empty(len(keys), np.int64)
            positions[key_indices] = end_positions
            context = lower_order_ids[positions - 1]
            suffix = lower_order_ids[positions]
            source[arcs], label[arcs], self._failure[arcs] = (
                context,
                text.ids[positions],
                suffix,
            )
            discounted = (
                (1 - backoff[context])
                * ngram_counts[arcs]
                / np.maximum(ngram_counts[context], 1)
            )
            interpolated = discounted + backoff[context] * probs[suffix]
            probs[arcs] = unigram_probs if length == 1 else interpolated
            # An end token resets the context, and highest-order n-grams drop their oldest word.
            is_extendable = (length == 1) | (label[arcs] != text.end)
            is_state = (ngram_counts[arcs] > 0) & is_extendable & (length < self._order)
            self._target[arcs] = np.where(is_state, arcs, self._target[suffix])
            lower_order_ids[end_positions] = arcs[key_indices]
            next_id += len(keys)
        self._weight = np.log10(probs)
        self._failure_weight = np.log10(backoff)
        self._arcs = 1 + np.flatnonzero(
            ((ngram_counts > 0) | (source == _ROOT_STATE))[1:]
        )
        self._index = pd.Index(self._arc_keys(source[self._arcs], label[self._arcs]))

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in the circular sequence, in order.

        A state depends only on the last ``order - 1`` tokens, so replaying those before each chunk
        produces the same starting state as a sequential traversal.
        """
        chunk_starts = np.arange(0, len(tokens), _STRETCH)
        states = np.full(len(chunk_starts), _ROOT_STATE)
        steps = range(1 - self._order, min(_STRETCH, len(tokens)))
        weights = [
            self._step(states, tokens.take(chunk_starts + step, mode="wrap"))
            for step in steps
        ]
        return np.transpose(weights[self._order - 1 :]).ravel()[: len(tokens)]

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place, backing off until its token matches, and return weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_indices = self._index.get_indexer(
                self._arc_keys(states[pending], tokens[pending])
            )
            matched = pending[arc_indices >= 0]
            arcs = self._arcs[arc_indices[arc_indices >= 0]]
            weights[matched] += self._weight[arcs]
            states[matched] = self._target[arcs]
            pending = pending[arc_indices < 0]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure[states[pending]]
        return weights

    def _arc_keys(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._labels + tokens


def _count_ngrams(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    text = _Tokens(block)
    keys, end_positions, key_indices = text.ngrams(length)
    is_train_doc = block.tags.field("learn").to_numpy(zero_copy_only=False)
    is_train_ngram = np.repeat(is_train_doc, np.diff(text.offsets))[end_positions]
    return keys, np.bincount(key_indices[is_train_ngram], minlength=len(keys))


def _score_block(
    block: Block,
    counts: list[np.ndarray],
    smoothing: Smoothing,
    tokens: int,
    vocabulary: int,
) -> pa.Table:
    text = _Tokens(block)
    unigram_probs = smoothing.unigram(counts[0], tokens, vocabulary)
    log_probs = _Automaton(text, counts, unigram_probs, smoothing).read(text.ids)
    unigram_indices = text.ngrams(1)[2]
    return pa.table(
        {
            "n_tokens": np.diff(text.offsets),
            "n_known": run_sums(
                (counts[0] > 0)[unigram_indices], text.offsets, np.int64
            ),
            "base_score": run_sums(
                np.log10(unigram_probs)[unigram_indices], text.offsets
            ),
            "score": run_sums(log_probs, text.offsets),
            "doc_id": block.tags.field("doc_id"),
        }
    )
