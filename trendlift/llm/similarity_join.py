"""Exact Jaccard similarity self-join on word shingles, using multiple prefix filters.

Under any global ordering of the shingles, two sets that meet the threshold have overlapping
prefixes. This must hold under every ordering, so each additional ordering prunes more false
candidates before the full sets are compared (Rong et al., "Efficient and Scalable Processing of
String Similarity Join", 2013).

1. Compute each shingle's document frequency. Every ordering starts with the shingles unique to one
   document, so most documents have no shared shingle in their prefix and are pruned here.
2. Collapse documents of the same size that differ only in unique shingles into one node, since
   they have the same links. This covers exact duplicates and templates filled in with ids or
   timestamps.
3. Pick a leader for each shingle: the smallest node that has it in its rarest-first prefix. Assign
   each node to one cell per distinct leader, rather than to one bucket per shingle.
4. Split large cells into slices. Each pair of slices is a tile, the unit of work in which the
   prefix filters are applied and the remaining candidates verified.
5. Return per-node link counts and a spanning forest from each tile, never the pairs themselves.
   Merge the forests with connected components.

Counting links requires comparing every pair of slices in a cell. Deduplication needs only the
components, so it skips comparisons between nodes already connected by an initial linear pass.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlift.functions.numbers import Ratio
from trendlift.llm import blocks
from trendlift.llm.blocks import Block
from trendlift.llm.columns import document_key, row_struct
from trendlift.llm.words import (
    distinct_per_list,
    hash_ngrams,
    to_list_array,
    lengths_to_offsets,
    run_ids,
    positions_in_run,
    run_sums,
    permute_hashes,
)
from trendlift.operators.components import (
    connected_components,
    local_connected_components,
)
from trendlift.skew import get_shuffle_partitions
from trendlift.sources.scratch import (
    lookup_join,
    materialize,
    drop_materialized,
    stored_result,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
NUM_ORDERINGS = 3

# Target number of nodes per slice. Slices are smaller when the shingle sets are large.
SLICE_NODES = 256
_SHINGLES_PER_SLICE = 500_000

# Up to this many slices, comparing all pairs is cheaper than working out which can be skipped.
_FEW_SLICES = 4

# Sets are intersected as bitsets, in batches of this many 64-bit words.
_WORDS_PER_BATCH = 1 << 20

# Grouping key for collapsing documents into a node: set size and a 128-bit shared-shingle digest.
_SET_KEY_COLUMNS = ("n_shingles", "digest_high", "digest_low")

# Maps (nodes, threshold, number of orderings) to rows of ``node``, ``root`` and ``links``.
_LinkSearch = Callable[[DataFrame, Fraction, int], DataFrame]


def link_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle yields
    one shingle; a null or blank text yields none and is never linked.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component; null only if all its ids are null), ``component_size`` and ``n_links``
    (the number of other rows linked directly). Repeated rows count as duplicates of one another.
    """
    return _assign_components(
        docs, shingle_words, threshold, orders, _find_all_links
    ).select(
        "key.doc_id",
        "n_shingles",
        F.col("head.doc_id").alias("component_id"),
        "component_size",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Keep the row with the smallest id in each component found by `link_documents`.

    Null and blank texts are kept, rows with the same id and text are deduplicated, and all input
    columns are preserved.
    """
    components = _assign_components(
        docs, shingle_words, threshold, orders, _find_connecting_links
    )
    canonical_keys = components.filter("key = head").select("key")
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("key.text_hash"))
    deduped = (
        docs.select(row_struct(), document_key())
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    return deduped.join(canonical_keys.distinct(), "key", "left_semi").select("row.*")


@stored_result
def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    orders: int,
    search: _LinkSearch,
) -> DataFrame:
    """Return each row's ``key`` with the smallest key in its component as ``head``."""
    if shingle_words < 1 or orders < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words and orders must be positive, and threshold in (0, 1]"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    profiles = _build_profiles(docs, shingle_words, exact_threshold, orders)
    nulls_last = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    doc_groups = materialize(
        profiles.filter(F.col("n_shared") > 0)
        .groupBy(*_SET_KEY_COLUMNS, "n_shared")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            F.min(nulls_last).alias("first"),
        )
    )
    nodes = profiles.drop("key", *_SET_KEY_COLUMNS[1:]).join(
        doc_groups.select("node", "copies"), "node"
    )
    forests = search(_with_leaders(nodes), exact_threshold, orders)
    in_group_jaccard = Ratio(
        F.col("n_shared"), 2 * F.col("n_shingles") - F.col("n_shared")
    )
    in_group_links = F.when(in_group_jaccard.below(exact_threshold), 0).otherwise(
        F.col("copies") - 1
    )
    linked_groups = materialize(
        doc_groups.join(
            connected_components(forests.select("node", "root")), "node", "left"
        )
        .join(
            forests.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", in_group_links + F.zeroifnull("links"))
        .filter("n_links > 0")
    )
    components = linked_groups.groupBy("root").agg(
        F.min("first").key.alias("head"), F.sum("copies").alias("component_size")
    )
    assignments = lookup_join(linked_groups, materialize(components), "root")
    assignments = materialize(
        assignments.select(*_SET_KEY_COLUMNS, "head", "component_size", "n_links")
    )
    doc_keys = profiles.select("key", "n_shared", *_SET_KEY_COLUMNS)
    candidates = lookup_join(
        doc_keys.filter("n_shared > 0"), assignments, _SET_KEY_COLUMNS, "left"
    )
    return candidates.unionByName(
        doc_keys.filter("n_shared = 0"), allowMissingColumns=True
    ).select(
        "key",
        "n_shingles",
        F.coalesce("head", "key").alias("head"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _build_profiles(
    docs: DataFrame, shingle_words: int, bar: Fraction, orders: int
) -> DataFrame:
    """Compute each row's set size, plus shared shingles, digest and prefixes for candidates."""
    doc_blocks = blocks.materialize_blocks(docs, document_key())
    frequencies = blocks.count_keys(
        doc_blocks, partial(_count_document_frequencies, length=shingle_words)
    )
    prefix_ddl = "".join(f", prefix_{order} array<long>" for order in range(orders))
    schema = StructType.fromDDL(
        "n_shingles long, digest_high long, digest_low long, n_shared long, shared array<long>"
        + prefix_ddl
    ).add("key", doc_blocks.schema["tags"].dataType.elementType)
    profile_block = partial(_describe, length=shingle_words, bar=bar, orders=orders)
    raw_profiles = blocks.map_blocks(doc_blocks, [frequencies], profile_block, schema)
    profiles = materialize(
        raw_profiles.withColumn("node", F.monotonically_increasing_id())
    )
    drop_materialized(doc_blocks, frequencies)
    return profiles


def _build_shingle_sets(
    block: Block, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles, each document's indices into them, and the offsets."""
    word_counts = np.diff(block.offsets)
    padded_offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, length), 0)
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[
        np.repeat(padded_offsets[:-1], word_counts) + positions_in_run(block.offsets)
    ] = block.vocabulary[block.ids]
    offsets = lengths_to_offsets(np.maximum(np.diff(padded_offsets) - length + 1, 0))
    starts = np.repeat(padded_offsets[:-1], np.diff(offsets)) + positions_in_run(
        offsets
    )
    shingles, shingle_ids = np.unique(
        hash_ngrams(hashes, length)[starts], return_inverse=True
    )
    return shingles, *distinct_per_list(shingle_ids, offsets)


def _count_document_frequencies(
    block: Block, length: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, shingle_ids, _ = _build_shingle_sets(block, length)
    return shingles, np.bincount(shingle_ids)


def _describe(
    block: Block, totals: list[np.ndarray], length: int, bar: Fraction, orders: int
) -> pa.Table:
    shingles, shingle_ids, offsets = _build_shingle_sets(block, length)
    hashes = shingles[shingle_ids]
    doc_freq = totals[0][shingle_ids]
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * bar.numerator // bar.denominator)
    # The prefix is all but the last min_overlap - 1 shingles, excluding any unique to the document.
    prefix_len = np.maximum(
        run_sums(doc_freq > 1, offsets, np.int64) - min_overlap + 1, 0
    )
    prefix_len = np.minimum(prefix_len, sizes)
    is_shared = (doc_freq > 1) & np.repeat(prefix_len > 0, sizes)
    shared = hashes[is_shared]
    doc_freq = doc_freq[is_shared]
    shared_offsets = lengths_to_offsets(run_sums(is_shared, offsets, np.int64))
    columns = {
        "n_shingles": sizes,
        "digest_high": run_sums(shared, shared_offsets).view(np.int64),
        "digest_low": run_sums(permute_hashes(shared), shared_offsets).view(np.int64),
        "n_shared": np.diff(shared_offsets),
        "shared": to_list_array(shared, shared_offsets),
    }
    doc_idx = run_ids(shared_offsets)
    in_prefix = positions_in_run(shared_offsets) < prefix_len[doc_idx]
    for order in range(orders):
        # The first ordering is by frequency. The rest permute within increasingly wide bands.
        freq_band = np.frexp(doc_freq)[1] // (2 * order) if order else doc_freq
        sort_idx = np.lexsort((permute_hashes(shared, order), freq_band, doc_idx))
        columns[f"prefix_{order}"] = to_list_array(
            shared[sort_idx[in_prefix]], lengths_to_offsets(prefix_len)
        )
    return pa.table({**columns, "key": block.tags})


def _with_leaders(nodes: DataFrame) -> DataFrame:
    """Materialize the nodes that share a first-prefix shingle, with those shingles' leaders."""
    postings = materialize(nodes.select("node", F.explode("prefix_0").alias("shingle")))
    buckets = materialize(
        postings.groupBy("shingle")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .filter("leader < last")
        .drop("last")
    )
    postings_with_leader = lookup_join(postings, buckets, "shingle")
    leaders = postings_with_leader.groupBy("node").agg(
        F.collect_set("leader").alias("leaders")
    )
    return materialize(nodes.join(leaders, "node"))


def _find_all_links(nodes: DataFrame, bar: Fraction, orders: int) -> DataFrame:
    """Return spanning forests with exact link counts, counting every link once."""
    members = _assign_slices(nodes, _find_large_cells(nodes))
    return _verify(members, _slices_below(F.col("slices")), bar, orders)


def _find_connecting_links(nodes: DataFrame, bar: Fraction, orders: int) -> DataFrame:
    """Return spanning forests with the same components as `_find_all_links`.

    Link counts are not exact and only indicate that a node is linked.

    In a skewed cell, each slice is first compared only with itself and slice 0, which connects most
    of a near-duplicate cluster. Nodes still outside the cell's largest component are then compared
    with the whole cell.
    """
    cells = _find_large_cells(nodes)
    is_skewed = F.col("slices") > _FEW_SLICES
    members = _assign_slices(nodes, cells)
    initial_slices = F.when(
        is_skewed & (F.col("slice") > 0), F.array(F.lit(0), "slice")
    )
    forests = _verify(
        members, initial_slices.otherwise(_slices_below(F.col("slices"))), bar, orders
    )
    if cells.filter(is_skewed).isEmpty():
        return forests
    roots = connected_components(forests.select("node", "root"))
    resliced = _reslice_by_component(members.filter(is_skewed), roots)
    if resliced.isEmpty():
        return forests
    other_slices = _slices_below(F.col("reach"))
    return forests.union(
        _verify(nodes.join(resliced, "node"), other_slices, bar, orders)
    )


def _find_large_cells(nodes: DataFrame) -> DataFrame:
    """Materialize the cells that need more than one slice, with the count in ``slices``."""
    slices = _slice_count(F.count("*"), F.sum("n_shared")).alias("slices")
    cells = (
        nodes.select(F.explode("leaders").alias("cell"), "n_shared")
        .groupBy("cell")
        .agg(slices)
    )
    return materialize(cells.filter("slices > 1"))


def _assign_slices(nodes: DataFrame, large_cells: DataFrame) -> DataFrame:
    """Return one row per node and ``cell``, hashed to a ``slice`` out of the cell's ``slices``."""
    return (
        lookup_join(
            nodes.withColumn("cell", F.explode("leaders")), large_cells, "cell", "left"
        )
        .fillna({"slices": 1})
        .withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
    )


def _reslice_by_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Reassign slices in cells with multiple components, putting the largest component last.

    Each node must be compared with the slices below its ``reach``. For a node outside the largest
    component that is every slice; for a node inside it, only the slices of the other components.
    """
    members_with_root = materialize(
        members.select("node", "cell", "n_shared")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    n_nodes = F.col("nodes")
    n_shingles = F.col("shingles")
    largest = F.col("largest")
    cells = (
        members_with_root.groupBy("cell", "root")
        .agg(F.count("*").alias("nodes"), F.sum("n_shared").alias("shingles"))
        .groupBy("cell")
        .agg(
            F.max(F.struct(n_nodes, n_shingles, "root")).alias("largest"),
            F.sum(n_nodes).alias("nodes"),
            F.sum(n_shingles).alias("shingles"),
        )
        .filter(n_nodes > largest.nodes)
    )
    minor_slices = _slice_count(n_nodes - largest.nodes, n_shingles - largest.shingles)
    main_slices = _slice_count(largest.nodes, largest.shingles)
    is_minor = F.col("root") != largest.root
    node_hash = F.xxhash64("node")
    slice_id = F.when(is_minor, F.pmod(node_hash, minor_slices)).otherwise(
        minor_slices + F.pmod(node_hash, main_slices)
    )
    slice_limit = F.when(is_minor, minor_slices + main_slices).otherwise(minor_slices)
    return lookup_join(members_with_root, materialize(cells), "cell").select(
        "node", "cell", slice_id.alias("slice"), slice_limit.alias("reach")
    )


def _slice_count(nodes: Column, shingles: Column) -> Column:
    return F.least(
        F.ceil(F.greatest(nodes / SLICE_NODES, shingles / _SHINGLES_PER_SLICE)), nodes
    )


def _slices_below(end: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), end - 1)


def _verify(
    members: DataFrame, others: Column, bar: Fraction, orders: int
) -> DataFrame:
    """Compare each member's slice with those in ``others`` and materialize each tile's forest."""
    n_partitions = get_shuffle_partitions(members)
    low = F.least("slice", "other")
    high = F.greatest("slice", "other")
    tiles = (
        members.withColumn("other", F.explode(others))
        .withColumn("tile", F.shiftright(high * (high + 1), 1) + low)
        # Distribute each cell's tiles round-robin across partitions.
        .withColumn(
            "task",
            F.pmod(F.hash("cell") + F.col("tile"), F.lit(n_partitions)).cast("int"),
        )
        .repartitionById(n_partitions, "task")
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _build_forest(tile, _find_tile_links(tile, bar, orders))

    by_tile = tiles.groupBy("task", "cell", "tile")
    return materialize(
        by_tile.applyInArrow(verify_tile, "node long, root long, links long")
    )


def _find_tile_links(tile: pa.Table, bar: Fraction, orders: int) -> np.ndarray:
    """Return the tile's pairs that meet the threshold, as a (2, n) array of row indices."""
    sizes = tile["n_shingles"].to_numpy()
    slice_ids = tile["slice"].to_numpy()
    slice_matches = slice_ids[:, None] == tile["other"].to_numpy()
    size_filter = sizes[:, None] * bar.denominator >= sizes * bar.numerator
    pairs = np.array(
        np.nonzero(np.triu(slice_matches & size_filter & size_filter.T, 1))
    )
    # A pair can occur in several cells. Verify it only in the cell of its smallest common leader.
    pairs = pairs[
        :, _count_overlaps(tile["leaders"], pairs, below=tile["cell"][0].as_py()) == 0
    ]
    for order in range(orders):
        pairs = pairs[:, _count_overlaps(tile[f"prefix_{order}"], pairs) > 0]
    intersection = _count_overlaps(tile["shared"], pairs)
    union = sizes[pairs].sum(axis=0) - intersection
    return pairs[:, intersection * bar.denominator >= union * bar.numerator]


def _count_overlaps(
    sets: pa.ChunkedArray, pairs: np.ndarray, below: int | None = None
) -> np.ndarray:
    """Return each pair's intersection size, counting only values less than ``below`` if given."""
    if not pairs.size:
        return np.zeros(0, np.int64)
    lists = sets.combine_chunks()
    values = lists.flatten().to_numpy()
    row_idx = lists.value_parent_indices().to_numpy()
    is_selected = np.bincount(pairs.ravel(), minlength=len(lists))[row_idx] > 0
    if below is not None:
        is_selected &= values < below
    _, value_ids, value_counts = np.unique(
        values[is_selected], return_inverse=True, return_counts=True
    )
    is_shared = (value_counts > 1)[value_ids]
    bit_idx = (np.cumsum(value_counts > 1) - 1)[value_ids[is_shared]]
    bitsets = np.zeros((len(lists), bit_idx.max(initial=0) // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    np.bitwise_or.at(bitsets, (row_idx[is_selected][is_shared], bit_idx // 64), masks)
    batches = np.array_split(
        pairs, 1 + pairs.shape[1] * bitsets.shape[1] // _WORDS_PER_BATCH, axis=1
    )
    counts = [
        np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=np.int64)
        for a, b in batches
    ]
    return np.concatenate(counts)


def _build_forest(tile: pa.Table, links: np.ndarray) -> pa.Table:
    """Return each linked node's ``root`` within the tile and its number of linked documents."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(links.ravel(), copies[links[::-1].ravel()], len(tile)).astype(
        np.int64
    )
    roots = nodes[local_connected_components(len(tile), links)]
    is_linked = degrees > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "root": roots[is_linked],
            "links": degrees[is_linked],
        }
    )
