"""Find authors with near-identical label sets using MinHash LSH and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.functions.batches import rebatch
from trendlift.functions.labels import label_key
from trendlift.functions.numbers import Ratio
from trendlift.functions.vectors import as_lists
from trendlift.skew import hot_keys, salted_join
from trendlift.sources.scratch import materialize

# Pair counts are quadratic in group size, so hot keys are salted at a much lower threshold.
_ROWS_PER_TILE = 500

# Approximate cap on hashes held by a Python worker, regardless of the number of sets and bands.
_HASHES_PER_SLICE = 500_000


def find_lookalike_pairs(
    cohorts: DataFrame,
    min_jaccard: float = 0.8,
    min_labels: int = 10,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Find author pairs whose label sets have a Jaccard similarity of at least ``min_jaccard``.

    All returned metrics are exact. The false negative rate is ``miss_rate`` at the threshold, far
    lower for more similar pairs, and zero for identical sets. Label sets are deduplicated before
    the search, so duplicates cost only the rows they add to the output.
    """
    authors = materialize(
        cohorts.groupBy("authorid")
        .agg(F.sort_array(F.collect_set(label_key())).alias("labels"))
        .filter(F.size("labels") >= min_labels)
        .withColumn("style", F.md5(F.col("labels").cast("string")))
    )
    label_sets = materialize(
        authors.groupBy("style").agg(
            F.first("labels").alias("labels"), F.count("*").alias("authors")
        )
    )
    exact_matches = label_sets.filter("authors > 1").select(
        "style", "style", F.size("labels"), F.lit(1.0)
    )
    pairs = _find_similar_label_sets(label_sets, min_jaccard, miss_rate).union(
        exact_matches
    )
    hot_styles = hot_keys(authors, "style", _ROWS_PER_TILE)
    for side in "ab":
        style_authors = authors.select("style", "authorid").toDF(f"style_{side}", side)
        pairs = salted_join(style_authors, pairs, f"style_{side}", hot_left=hot_styles)
    return pairs.filter("style_a != style_b OR a < b").select(
        F.least("a", "b").alias("author_a"),
        F.greatest("a", "b").alias("author_b"),
        "shared_labels",
        "jaccard",
    )


def _choose_lsh_params(
    num_sets: int, min_jaccard: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Popular labels are widely shared, so unrelated sets collide at a constant rate for a fixed band
    size. Band size therefore grows logarithmically with the number of sets to keep random
    collisions per set stable, and the number of bands is chosen to meet ``miss_rate``.
    """
    band_size = 1 + math.ceil(math.log(max(num_sets, 2)))
    collision_prob = min_jaccard**band_size
    num_bands = (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )
    return num_bands, band_size


def _find_similar_label_sets(
    label_sets: DataFrame, min_jaccard: float, miss_rate: float
) -> DataFrame:
    """Find similar pairs among distinct label sets that collide in at least one band.

    Sets are shuffled only to buckets shared with other sets, and are compared within the self-join
    on the bucket, so rejected pairs are never shuffled.
    """
    compute_keys = partial(
        _compute_band_keys,
        shape=_choose_lsh_params(label_sets.count(), min_jaccard, miss_rate),
    )
    band_keys = label_sets.select("style", "labels").mapInArrow(
        compute_keys, "style string, keys array<long>"
    )
    buckets = materialize(band_keys.select("style", F.explode("keys").alias("bucket")))
    hot_buckets = hot_keys(buckets, "bucket", _ROWS_PER_TILE)
    shared_buckets = buckets.groupBy("bucket").count().filter("count > 1")
    candidates = materialize(
        salted_join(
            buckets, shared_buckets, "bucket", "left_semi", hot_left=hot_buckets
        )
        .join(label_sets, "style")
        .select("bucket", "style", "labels")
    )
    left, right = (
        candidates.toDF("bucket", f"style_{side}", f"labels_{side}") for side in "ab"
    )
    sizes = F.size("labels_a"), F.size("labels_b")
    intersection_size = F.size(F.array_intersect("labels_a", "labels_b"))
    jaccard = Ratio(intersection_size, sum(sizes) - intersection_size)
    size_filter = ~Ratio(F.least(*sizes), F.greatest(*sizes)).below(min_jaccard)
    return (
        salted_join(left, right, "bucket", hot_left=hot_buckets)
        .filter(
            (F.col("style_a") < F.col("style_b"))
            & size_filter
            & ~jaccard.below(min_jaccard)
        )
        .select("style_a", "style_b", intersection_size, jaccard.value())
        .toDF("style_a", "style_b", "shared_labels", "jaccard")
        .distinct()
    )


def _compute_band_keys(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield each ``style`` with the LSH bucket ``keys`` of its ``labels``, one per band."""
    seeds = np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64)
    num_bands, band_size = shape

    def count_labels(label_sets: pa.RecordBatch | pa.Table) -> np.ndarray:
        return pc.list_value_length(label_sets["labels"]).to_numpy().astype(np.int64)

    for label_sets in rebatch(
        batches,
        _HASHES_PER_SLICE,
        lambda batch: count_labels(batch) * band_size + num_bands,
    ):
        offsets = np.cumsum(count_labels(label_sets)) - count_labels(label_sets)
        labels = pc.list_flatten(label_sets["labels"]).to_numpy()
        vocabulary, codes = np.unique(labels, return_inverse=True)
        keys = np.empty((len(label_sets), num_bands), dtype=np.uint64)
        for band, band_seeds in enumerate(seeds):
            hashes = _splitmix64(vocabulary.view(np.uint64) ^ band_seeds[:, None])
            min_hashes = np.minimum.reduceat(
                hashes.take(codes, axis=1), offsets, axis=1
            )
            keys[:, band] = _splitmix64(min_hashes).sum(axis=0)
        yield pa.record_batch(
            {
                "style": label_sets["style"].combine_chunks(),
                "keys": as_lists(keys.view(np.int64)),
            }
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
