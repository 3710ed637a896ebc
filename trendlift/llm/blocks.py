"""Exact corpus-wide n-gram counts, returned to the documents that contain them.

Shuffling one row per n-gram and joining back would move many times the size of the corpus. Instead,
documents are tokenized once and stored in blocks of a few megabytes. Each block pre-aggregates its
n-grams and sends one packed request to each shard of the hash range. The shard sums the counts and
responds to each request with just the totals, in the order of the requested keys.

Nothing is broadcast. The number of shards scales with the corpus, so a shard gets about a million
keys. A hot n-gram still adds one key per block to its shard, and messages get smaller as the shard
count grows. A corpus with many blocks is therefore split into regions and aggregated in two stages:
relays combine their region's requests, forward them to the shards, and return the totals to the
blocks. At 100 TB, the fan-in of any task is at most a few thousand senders.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from trendlift.llm.words import (
    split_batches_by_bytes,
    lengths_to_offsets,
    release_unused_memory,
    split_words,
)
from trendlift.skew import get_shuffle_partitions
from trendlift.sources.scratch import materialize, drop_materialized

BLOCK_BYTES = 4 << 20

BLOCKS_PER_REGION = 8192

_KEYS_PER_SHARD = 1 << 20

# A sender is a block or a relay. The last two response columns sum to the corpus totals.
_REQUEST_SCHEMA = "sender long, shard int, narrow binary, wide binary, keys binary"
_RESPONSE_SCHEMA = (
    "sender long, shard int, narrow binary, wide binary, occurrences long, seen long"
)

# Counts are encoded as single bytes. This value means the actual count is in the `wide` column.
_OVERFLOW_SENTINEL = 255


@dataclass(frozen=True)
class Block:
    """A batch of tagged documents, tokenized as in `Words` but with a hashed vocabulary."""

    tags: pa.Array
    vocabulary: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


# Returns a block's distinct 64-bit keys in ascending order, and the count of each.
KeyCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def materialize_blocks(
    docs: DataFrame, tag: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize the documents and materialize them in numbered blocks, with a ``tag`` per document.

    Materializing ensures that a retried task sees the same blocks.
    """
    tagged = docs.select(tag.alias("tag"), "text")
    schema = StructType.fromDDL(
        "n_words long, vocabulary binary, ids binary, offsets binary"
    )
    schema.add("tags", ArrayType(tagged.schema["tag"].dataType))
    blocks = tagged.mapInArrow(partial(_encode_blocks, block_bytes=block_bytes), schema)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def count_keys(blocks: DataFrame, counter: KeyCounter) -> DataFrame:
    """Materialize the corpus-wide count of each block's keys, for use with `map_blocks`."""
    n_blocks, n_words = blocks.agg(
        F.count("*"), F.sum(F.col("n_words") + F.size("tags"))
    ).first()
    regions = max(math.ceil(n_blocks / BLOCKS_PER_REGION), 1)
    shards = max(
        math.ceil((n_words or 0) / regions / _KEYS_PER_SHARD),
        get_shuffle_partitions(blocks),
    )
    requests = blocks.mapInArrow(
        partial(_generate_requests, counter=counter, shards=shards), _REQUEST_SCHEMA
    )
    return (
        _aggregate_direct(requests)
        if regions == 1
        else _aggregate_via_relays(requests, regions, shards)
    )


def corpus_totals(totals: DataFrame) -> tuple[int, int]:
    """Return the sum of a `count_keys` result and the number of keys with a nonzero count."""
    return tuple(
        totals.agg(*(F.zeroifnull(F.sum(n)) for n in ("occurrences", "seen"))).first()
    )


def map_blocks(
    blocks: DataFrame,
    totals: Sequence[DataFrame],
    function: Callable[[Block, list[np.ndarray]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply a function to each block and its corpus-wide counts, which are given in key order."""
    numbered = [
        df.withColumn("counter", F.lit(index)) for index, df in enumerate(totals)
    ]
    responses_df = reduce(DataFrame.union, numbered).drop("occurrences", "seen")
    counter_ids = range(len(totals))

    def apply(encoded: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        counts = [
            _unpack_counts(responses.filter(pc.field("counter") == i))
            for i in counter_ids
        ]
        return function(_decode_block(encoded, 0), counts)

    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("sender"))
        .applyInArrow(apply, schema)
    )


def _aggregate_direct(requests: DataFrame) -> DataFrame:
    by_shard = requests.repartitionById(
        get_shuffle_partitions(requests), "shard"
    ).groupBy("shard")
    return materialize(by_shard.applyInArrow(_process_requests, _RESPONSE_SCHEMA))


def _aggregate_via_relays(requests: DataFrame, regions: int, shards: int) -> DataFrame:
    """Compute the same responses as `_aggregate_direct` via one relay per region and hash range."""
    region = F.pmod(F.xxhash64("sender"), F.lit(regions))
    by_relay = requests.withColumn("relay", region * shards + F.col("shard")).groupBy(
        "relay"
    )

    def forward_requests(asked: pa.Table) -> pa.Table:
        keys, counts, _ = _sum_counts_by_key(asked)
        return pa.table(
            _build_requests(asked["relay"][0], keys, counts, regions * shards)
        )

    def route_responses(asked: pa.Table, responses: pa.Table) -> pa.Table:
        totals, (_, _, inverse) = _unpack_counts(
            responses.sort_by("shard")
        ), _sum_counts_by_key(asked)
        occurrences, seen = (
            pc.sum(responses[name]).as_py() for name in ("occurrences", "seen")
        )
        return _build_responses(asked, totals[inverse], occurrences, seen)

    relay_responses = _aggregate_direct(
        by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA)
    )
    cogrouped = by_relay.cogroup(relay_responses.groupBy("sender"))
    block_responses = materialize(
        cogrouped.applyInArrow(route_responses, _RESPONSE_SCHEMA)
    )
    drop_materialized(relay_responses)
    return block_responses


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_by_bytes(batches, block_bytes):
        words = split_words(chunk["text"])
        yield pa.record_batch(
            {
                "n_words": [len(words.ids)],
                "vocabulary": [words.vocabulary_hashes().tobytes()],
                "ids": [pa.compress(words.ids.tobytes(), "zstd", asbytes=True)],
                "offsets": [words.offsets.tobytes()],
                "tags": pa.ListArray.from_arrays([0, len(chunk)], chunk["tag"]),
            }
        )


def _decode_block(encoded: pa.Table | pa.RecordBatch, row: int) -> Block:
    release_unused_memory()
    size = 4 * encoded["n_words"][row].as_py()
    return Block(
        tags=encoded["tags"][row].values,
        vocabulary=np.frombuffer(encoded["vocabulary"][row].as_py(), np.uint64),
        ids=np.frombuffer(
            pa.decompress(encoded["ids"][row].as_buffer(), size, "zstd"), np.int32
        ),
        offsets=np.frombuffer(encoded["offsets"][row].as_py(), np.int64),
    )


def _generate_requests(
    batches: Iterator[pa.RecordBatch], counter: KeyCounter, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            yield _build_requests(
                batch["block"][row], *counter(_decode_block(batch, row)), shards
            )


def _process_requests(asked: pa.Table) -> pa.Table:
    _, totals, inverse = _sum_counts_by_key(asked)
    return _build_responses(
        asked, totals[inverse], totals.sum(), np.count_nonzero(totals)
    )


def _sum_counts_by_key(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each requested key's index among them."""
    keys, inverse = np.unique(_unpack(asked["keys"], np.uint64), return_inverse=True)
    return keys, np.bincount(inverse, _unpack_counts(asked)).astype(np.int64), inverse


def _build_requests(
    sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Build one request per shard that owns any of the keys, which must be sorted ascending."""
    shard = ((keys >> 32) * shards >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {
            "sender": pa.repeat(sender, len(starts)),
            "shard": shard[starts],
            **_pack_counts(counts, offsets),
            "keys": _pack(keys, offsets),
        }
    )


def _build_responses(
    asked: pa.Table, totals: np.ndarray, occurrences: int, seen: int
) -> pa.Table:
    """Build one response per request, given the totals of all their keys in request order."""
    offsets = lengths_to_offsets(pc.binary_length(asked["narrow"]).to_numpy())
    is_first = np.arange(len(asked)) == 0
    return pa.table(
        {
            "sender": asked["sender"],
            "shard": asked["shard"],
            **_pack_counts(totals, offsets),
            "occurrences": is_first * occurrences,
            "seen": is_first * seen,
        }
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflows = np.flatnonzero(counts >= _OVERFLOW_SENTINEL)
    return {
        "narrow": _pack(
            np.minimum(counts, _OVERFLOW_SENTINEL).astype(np.uint8), offsets
        ),
        "wide": _pack(
            counts[overflows].astype(np.int64), np.searchsorted(overflows, offsets)
        ),
    }


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    counts = _unpack(messages["narrow"], np.uint8).astype(np.int64)
    counts[counts == _OVERFLOW_SENTINEL] = _unpack(messages["wide"], np.int64)
    return counts
