"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a small set of landmarks.

Similarity is based on shared subsequences of three characters, with word boundary markers counting
as characters. Each skipped character multiplies a subsequence's weight by ``decay``, so an inserted
letter weakens a match without eliminating it.

A shared subsequence consists of a matching middle character, a match to its left and a match to its
right. The kernel is therefore a sum, over matching characters, of the product of two dot products
between decayed character counts, so subsequences never need to be enumerated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

from trendlift.llm.words import (
    encode_with_boundaries,
    lengths_to_offsets,
    run_ids,
    positions_in_run,
)

# Longer words are split into pieces of this length with 50% overlap, and the results are summed.
PIECE_LENGTH = 24

_WORDS_PER_BATCH = 1024
_LANDMARKS_PER_BATCH = 64


class SubsequenceKernel:
    """Normalized subsequence kernel against fixed landmarks, raised to the power ``degree``.

    Identical words score 1. The power keeps the kernel valid and suppresses the weak similarity
    between unrelated words.
    """

    def __init__(self, landmarks: pa.Array, decay: float, degree: int):
        self.landmarks, self._degree = landmarks, degree
        gaps = np.subtract.outer(np.arange(PIECE_LENGTH), np.arange(PIECE_LENGTH)) - 1
        self._fading = np.where(gaps >= 0, decay ** np.abs(gaps), 0).astype(np.float32)
        self._alphabet = np.unique(encode_with_boundaries(landmarks)[0])
        self._middles = defaultdict(list)
        for start in range(0, len(landmarks), _LANDMARKS_PER_BATCH):
            columns = slice(start, start + _LANDMARKS_PER_BATCH)
            char_ids, *features = self._describe(landmarks[columns])
            for char_id in np.unique(char_ids):
                self._middles[char_id].append(
                    [columns, *(f[char_ids == char_id] for f in features)]
                )

    def project(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark similarity matrix by a weight matrix or vector."""
        weights = weights.astype(np.float32)
        projected = np.zeros((len(words), *weights.shape[1:]), np.float32)
        for word_idx, code_points in _batch_pieces_by_length(words):
            piece_projections = self._similarities(code_points) @ weights
            if len(code_points) < PIECE_LENGTH:
                projected[word_idx] = piece_projections
            else:
                np.add.at(projected, word_idx, piece_projections)
        return projected

    def _describe(self, landmarks: pa.Array) -> Iterator[np.ndarray]:
        """Return the contexts of the landmarks' characters and their weights in each landmark."""
        batches = []
        for word_idx, code_points in _batch_pieces_by_length(landmarks):
            weights = np.eye(len(landmarks), dtype=np.float32)[word_idx] / self._norms(
                code_points
            )
            batches.append(
                (
                    *self._contexts(code_points),
                    np.tile(weights, (len(code_points) - 2, 1)),
                )
            )
        return map(np.concatenate, zip(*batches))

    def _similarities(self, code_points: np.ndarray) -> np.ndarray:
        char_ids, left, right = self._contexts(code_points)
        position_scores = np.zeros((len(char_ids), len(self.landmarks)), np.float32)
        for char_id, batches in self._middles.items():
            positions = np.flatnonzero(char_ids == char_id)
            word_left = left.take(positions, axis=0)
            word_right = right.take(positions, axis=0)
            for columns, landmark_left, landmark_right, weights in batches:
                matches = word_left @ landmark_left.T
                matches *= word_right @ landmark_right.T
                position_scores[positions, columns] = matches @ weights
        scores = position_scores.reshape(
            -1, code_points.shape[1], len(self.landmarks)
        ).sum(axis=0)
        return reduce(np.multiply, [scores / self._norms(code_points)] * self._degree)

    def _contexts(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each inner character's alphabet index and its decayed left and right counts.

        Characters absent from all landmarks get an out-of-vocabulary index and are not counted.
        """
        size = len(self._alphabet)
        length = len(code_points)
        char_ids = np.searchsorted(self._alphabet, code_points)
        char_ids[self._alphabet.take(char_ids, mode="clip") != code_points] = size
        one_hot = (
            np.eye(size + 1, size, dtype=np.float32)
            .take(char_ids, axis=0)
            .reshape(length, -1)
        )
        gap_weights = self._fading[:length, :length]
        left, right = (w[1:-1].copy() @ one_hot for w in (gap_weights, gap_weights.T))
        return char_ids[1:-1].ravel(), left.reshape(-1, size), right.reshape(-1, size)

    def _norms(self, code_points: np.ndarray) -> np.ndarray:
        gap_weights = self._fading[: len(code_points), : len(code_points)]
        matches = (code_points[:, None] == code_points).astype(np.float32)
        left, right = (
            w @ np.tensordot(w, matches, 1)
            for w in (gap_weights.copy(), gap_weights.T.copy())
        )
        return np.sqrt(np.maximum((matches * left * right).sum(axis=(0, 1)), 1))[
            :, None
        ]


def _batch_pieces_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length pieces as word indices and code points (a column per piece)."""
    code_points, offsets = encode_with_boundaries(words)
    stride = PIECE_LENGTH // 2
    piece_offsets = lengths_to_offsets(
        np.maximum(-(-np.diff(offsets) // stride) - 1, 1)
    )
    word_idx = run_ids(piece_offsets)
    lengths = np.minimum(np.diff(offsets), PIECE_LENGTH)[word_idx]
    starts = offsets[word_idx] + stride * positions_in_run(piece_offsets)
    starts = np.minimum(starts, offsets[word_idx + 1] - lengths)
    for length in np.unique(lengths):
        piece_idx = np.flatnonzero(lengths == length)
        for batch in np.array_split(piece_idx, -(-len(piece_idx) // _WORDS_PER_BATCH)):
            yield word_idx[batch], code_points[
                starts[batch] + np.arange(length)[:, None]
            ]
