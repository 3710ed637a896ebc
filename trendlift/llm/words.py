"""Vectorised tokenisation and hashing of the texts in an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once. Its working memory is a small multiple of this.
CHUNK_BYTES = 8 << 20

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Odd multipliers taken from the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, deterministic across tasks."""
        tokens = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pd.util.hash_array(tokens, categorize=False)


def split_words(texts: pa.Array, at_punctuation: bool = False) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace.

    With ``at_punctuation``, split on every non-alphanumeric ASCII character.
    """
    lowered = pc.ascii_lower(texts.fill_null(""))
    if at_punctuation:
        _, offsets, data = lowered.buffers()
        translated = pa.py_buffer(bytes(data or b"").translate(_PUNCTUATION_TO_SPACE))
        buffers = [None, offsets, translated]
        lowered = pa.Array.from_buffers(
            lowered.type, len(lowered), buffers, offset=lowered.offset
        )
    trimmed = pc.ascii_trim_whitespace(lowered)
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = pc.dictionary_encode(tokens.flatten())
    lengths = pc.list_value_length(tokens).fill_null(0).to_numpy()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def letters_only(words: Words) -> Words:
    """Lowercase each word and keep only its Unicode letters, which may leave it empty."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"\PL+", "")
    encoded = pc.dictionary_encode(letters)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[words.ids], words.offsets
    )


def encode_with_boundaries(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in ``<`` and ``>``, and return the code points and word offsets."""
    tokens = vocabulary.to_numpy(zero_copy_only=False)
    joined = f"<{'><'.join(tokens)}>" if len(tokens) else ""
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        lengths
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` consecutive values, indexed by start position."""
    num_ngrams = max(len(hashes) - length + 1, 0)
    ngram_hashes = np.full(num_ngrams, length, np.uint64)
    for offset in range(length):
        ngram_hashes *= _STEP
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return permute_hashes(ngram_hashes)


def permute_hashes(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded pseudorandom permutation of the 64-bit integers to each value."""
    mixed = values + np.uint64(seed)
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_run(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def remaining_in_run(offsets: np.ndarray) -> np.ndarray:
    """Return the number of elements left in the run at each position, including that one."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def distinct_per_list(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the ids within each run, and return them with the new offsets."""
    pairs = np.sort(run_ids(offsets) << 32 | ids)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(len(offsets)) << 32)


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of roughly ``max_bytes``. A single text is never split, however long."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    yield from map(slice, starts, [*starts[1:], len(texts)])
    release_unused_memory()


def release_unused_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS so idle Python workers don't retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with roughly ``max_bytes`` in their ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert runs of 64-bit hashes to an Arrow array matching Spark's ``array<long>``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))
