"""Detect benchmark contamination in training documents using winnowing.

In each sliding window of ``window`` words, the k-gram with the minimum hash is selected as a
fingerprint (Schleimer, Wilkerson and Aiken, 2003). Selection depends only on the window's contents,
so a document and a benchmark item that share a window select the same k-gram. Fingerprints are
joined, and each match is extended word by word in both directions. Every shared span of ``window``
words is found, and shorter spans are not reported.

A Bloom filter of the benchmark's fingerprints prunes most document fingerprints before the join.
Its size is capped, and saturation only adds false positives, so the benchmark can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlift.llm.columns import bind, document_key, row_struct
from trendlift.llm.words import (
    split_batches_by_bytes,
    hash_ngrams,
    to_list_array,
    remaining_in_run,
    permute_hashes,
    split_words,
)
from trendlift.sources.scratch import lookup_join, materialize, stored_result

WINDOW_WORDS = 10
KGRAM_SIZE = 7

# Maximum number of 64-bit slots in the Bloom filter (32 MB).
_MAX_SLOTS = 1 << 22

_FINGERPRINTS_SCHEMA = (
    "n_words long, marks array<struct<fingerprint:long, span:long, position:long, "
    "before:array<long>, onward:array<long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = KGRAM_SIZE,
) -> DataFrame:
    """Find where each document shares ``window`` consecutive words with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased. An item shorter than the window must match in
    full, and an item with no words matches nothing. An item with a null id still produces matches
    but is omitted from ``items``.

    Returns one row per input row: ``doc_id``, ``n_words`` (0 for null), ``n_hit`` (matched words),
    ``spans`` (those words as half-open ``start``, ``end`` ranges), and ``items`` (sorted item ids).
    """
    return _find_benchmark_matches(docs, benchmark, window, gram).select(
        "key.doc_id", "n_words", "n_hit", "spans", "items"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = KGRAM_SIZE,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, leaving the rest unchanged."""
    contaminated = materialize(
        _find_benchmark_matches(docs, benchmark, window, gram)
        .filter("n_hit > 0")
        .select("key")
    )
    rows = docs.select(row_struct(), document_key())
    return lookup_join(rows, contaminated, "key", "left_anti").select("row.*")


@stored_result
def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    if not 1 <= gram <= window:
        raise ValueError("gram must be from 1 to the window's length")
    items = _winnow(
        benchmark.select(F.col("item_id").alias("key"), "text"), window, gram, None
    )
    item_fingerprints = materialize(
        items.select(F.col("key").alias("item_id"), F.inline("marks"))
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
        .drop("position")
        .distinct()
    )
    texts = docs.select(document_key(), "text")
    doc_fingerprints = materialize(
        _winnow(texts, window, gram, _BenchmarkFilter.of(item_fingerprints))
    )
    n_backward = _common_prefix_length("before", "item_before", window - gram)
    n_forward = _common_prefix_length("onward", "item_onward", window)
    positions = F.sequence(
        F.col("position") - n_backward, F.col("position") + n_forward - 1
    )
    matches = (
        lookup_join(
            doc_fingerprints.select("key", F.inline("marks")),
            item_fingerprints,
            ["fingerprint", "span"],
        )
        .filter(n_backward + n_forward >= F.col("span"))
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(positions)))).alias(
                "words"
            ),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
        .select(
            "key",
            F.size("words").alias("n_hit"),
            _positions_to_ranges("words").alias("spans"),
            "items",
        )
    )
    return lookup_join(
        doc_fingerprints.drop("marks"), materialize(matches), "key", "left"
    ).withColumns(
        {
            "n_hit": F.zeroifnull("n_hit").cast("long"),
            "spans": F.coalesce("spans", F.array()),
            "items": F.coalesce("items", F.array()),
        }
    )


def _common_prefix_length(left: str, right: str, length: int) -> Column:
    """Return the length of the common prefix of two array columns of size ``length``."""
    mismatches = (F.when(F.col(left)[i] != F.col(right)[i], i) for i in range(length))
    return F.coalesce(*mismatches, F.lit(length))


def _positions_to_ranges(positions_col: str) -> Column:
    """Collapse sorted positions into half-open ranges of consecutive values."""

    def build_ranges(positions: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                positions, lambda p, i: ~F.get(positions, i + step).eqNullSafe(p + step)
            )

        def make_range(first: Column, last: Column) -> Column:
            return F.struct(first.alias("start"), (last + 1).alias("end"))

        return F.zip_with(find_boundaries(-1), find_boundaries(1), make_range)

    return bind(F.col(positions_col), build_ranges)


@dataclass(frozen=True)
class _BenchmarkFilter:
    """The span lengths used by the benchmark, and a Bloom filter of its fingerprints."""

    spans: Sequence[int]
    slots: np.ndarray

    @staticmethod
    def of(item_fingerprints: DataFrame) -> _BenchmarkFilter:
        count, spans = item_fingerprints.agg(
            F.count("*"), F.collect_set("span")
        ).first()
        slots = np.zeros(min(1 << (4 * count).bit_length(), _MAX_SLOTS), np.int64)
        one = F.lit(1).cast("long")
        bits = (
            F.shiftright("fingerprint", shift).bitwiseAND(63).cast("int")
            for shift in (0, 6)
        )
        mask_a, mask_b = (F.call_function("shiftleft", one, bit) for bit in bits)
        slot = F.shiftright("fingerprint", 12).bitwiseAND(len(slots) - 1)
        masks = (
            item_fingerprints.groupBy(slot)
            .agg(F.bit_or(mask_a.bitwiseOR(mask_b)))
            .toArrow()
        )
        slots[masks[0].to_numpy()] = masks[1].to_numpy()
        return _BenchmarkFilter(sorted(spans), slots.view(np.uint64))

    def admits(self, fingerprints: np.ndarray) -> np.ndarray:
        slot = self.slots[(fingerprints >> 12) & (len(self.slots) - 1)]
        return (slot >> (fingerprints & 63)) & (
            slot >> (fingerprints >> 6 & 63)
        ) & 1 == 1


def _winnow(
    texts: DataFrame, window: int, gram: int, screen: _BenchmarkFilter | None
) -> DataFrame:
    """Compute each text's fingerprints and their context words.

    If ``screen`` is None, the texts are benchmark items, each winnowed with a span of ``window`` or
    its own length, whichever is smaller. Documents are winnowed for every span in ``screen``.
    """
    schema = StructType.fromDDL(_FINGERPRINTS_SCHEMA).add(texts.schema["key"])
    return texts.mapInArrow(
        partial(_fingerprint_batches, window=window, gram=gram, screen=screen), schema
    )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch],
    window: int,
    gram: int,
    screen: _BenchmarkFilter | None,
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_by_bytes(batches, 1 << 20):
        words = split_words(chunk["text"], at_punctuation=True)
        hashes = words.vocabulary_hashes()[words.ids]
        lengths = np.diff(words.offsets)
        remaining = remaining_in_run(words.offsets)
        selected = [np.empty((3, 0), np.int64)]
        for span in screen.spans if screen else range(1, window + 1):
            is_window_start = remaining >= span
            if not screen:
                is_window_start &= np.repeat(
                    np.minimum(lengths, window) == span, lengths
                )
            indices, fingerprints = _select_min_kgrams(
                hashes, is_window_start, span, min(gram, span)
            )
            mask = screen.admits(fingerprints) if screen else slice(None)
            selected.append(
                np.stack(
                    [indices, fingerprints.view(np.int64), np.full(len(indices), span)]
                )[:, mask]
            )
        selected = np.hstack(selected)
        indices, fingerprints, spans = selected[:, np.argsort(selected[0])]
        text_offsets = np.searchsorted(indices, words.offsets)
        positions = indices - np.repeat(words.offsets[:-1], np.diff(text_offsets))
        # Pad documents with 0 and items with 1 so that no match extends past the bounds of either.
        get_context = partial(_extract_context_words, hashes, beyond=0 if screen else 1)
        fields = {
            "fingerprint": fingerprints,
            "span": spans,
            "position": positions,
            "before": get_context(indices - 1, -1, window - gram, positions),
            "onward": get_context(indices, 1, window, remaining[indices]),
        }
        per_text = pa.ListArray.from_arrays(
            text_offsets, pa.record_batch(fields).to_struct_array()
        )
        yield pa.record_batch(
            {"n_words": lengths, "marks": per_text, "key": chunk["key"]}
        )


def _select_min_kgrams(
    hashes: np.ndarray, is_window_start: np.ndarray, span: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and fingerprint of each window's minimum-hash k-gram, rightmost on ties."""
    kgram_hashes = hash_ngrams(hashes, gram)
    n_windows = max(len(hashes) - span + 1, 0)
    min_hashes = kgram_hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, span - gram + 1):
        candidates = kgram_hashes[offset : offset + n_windows]
        min_offsets = np.where(candidates <= min_hashes, np.int32(offset), min_offsets)
        min_hashes = np.minimum(min_hashes, candidates)
    starts = np.flatnonzero(is_window_start)
    indices = starts + min_offsets[starts]
    indices = indices[np.diff(indices, prepend=-1) > 0]
    # Minimum hashes are skewed towards small values; rehash them for a uniform distribution.
    return indices, permute_hashes(kgram_hashes[indices])


def _extract_context_words(
    hashes: np.ndarray,
    at: np.ndarray,
    direction: int,
    count: int,
    room: np.ndarray,
    beyond: int,
) -> pa.ListArray:
    steps = np.arange(count)
    context = hashes.take(at[:, None] + direction * steps, mode="clip")
    padded = np.where(steps < room[:, None], context, np.uint64(beyond))
    return to_list_array(padded.ravel(), count * np.arange(len(at) + 1))
