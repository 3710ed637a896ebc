"""Approximate nearest neighbour search over all caption embeddings.

Vectors are partitioned into cells around sampled pivots, and oversized cells are split
recursively, so index depth grows logarithmically with the number of posts. Each post is indexed in
one home cell and also probes a few nearby cells; it is compared only with posts indexed in them.

The pivots are a bounded sample and are broadcast, so cells are assigned map-side. The search takes
two shuffles regardless of depth: one to group vectors by cell, and one to group matches by post.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.functions.batches import rebatch
from trendlift.functions.parcels import (
    SHARD_PAYLOAD_SCHEMA,
    map_shards,
    serialize_by_shard,
    group_indices_by_value,
)
from trendlift.functions.vectors import as_matrix, unit_vector
from trendlift.operators.themes import filter_valid_embeddings
from trendlift.settings import EMBEDDING_SIZE
from trendlift.skew import estimate_num_partitions
from trendlift.sources.scratch import lookup_join, materialize

_POSTS_PER_BATCH = 32_768
_PROBES_PER_SHARD = 200_000

# Cells with more probes than this are spread over several shards. They are detected by sampling.
_VISITS_PER_GROUP = 32_768
_HOT_CELL_SAMPLE_HITS = 200

# Score this many probes at a time so that the score matrix stays in the CPU cache.
_PROBES_PER_BLOCK = 128

# Jitter breaks ties between equidistant pivots so that cells of duplicate vectors can be split.
_TIE_BREAK_JITTER = 1e-9

# If an index level would need more pivots than this, the cell size is increased instead.
_PIVOTS_PER_LEVEL = 500_000

# Above this many posts, cell size scales up and top-level pivots are refined to cell centroids.
_LARGE_TABLE = 786_432
_CENTROID_ITERATIONS = 4
_SAMPLES_PER_CENTROID = 48


class _IndexLevel(NamedTuple):
    """The ``pivots`` of one index level, sorted by parent cell; cell ids start at ``first``."""

    first: int
    pivots: pa.Table


def find_nearest_neighbours(
    embeddings: DataFrame,
    k: int = 5,
    size: int = EMBEDDING_SIZE,
    cell_size: int = 384,
    probes: int = 6,
    split_factor: int = 12,
    max_pivots: int = 2_048,
) -> DataFrame:
    """Find up to ``k`` neighbours per post, excluding itself, ranked by exact cosine similarity.

    Increasing ``probes`` (the number of cells searched per post) or ``cell_size`` improves recall.
    A cell with more than ``split_factor * cell_size`` posts is split into at most roughly
    ``max_pivots`` cells per step. Inputs below that threshold are searched exactly.

    Each additional split separates some true neighbours. On large tables, ``cell_size`` and
    ``max_pivots`` therefore scale with the square root of the post count, as does per-post cost.
    """
    valid_embeddings = materialize(
        filter_valid_embeddings(embeddings, size).select("post_id", "embedding")
    )
    posts = valid_embeddings.withColumn("seed", F.xxhash64("post_id"))
    total = valid_embeddings.count()
    scale_factor = math.sqrt(max(1.0, total / _LARGE_TABLE))
    cell_size = max(cell_size * scale_factor, total / _PIVOTS_PER_LEVEL)
    levels = _build_index(
        posts, total, size, cell_size, split_factor, max_pivots * scale_factor
    )
    shards = estimate_num_partitions(posts, total * probes, _PROBES_PER_SHARD)
    hot_cells = _find_hot_cells(posts, levels, probes, shards)

    def emit_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _POSTS_PER_BATCH):
            yield from _emit_probes(
                batch, _route_to_cells(batch, levels, probes), hot_cells, shards
            )

    id_type = posts.dtypes[0][1]
    output_schema = f"post_id {id_type}, neighbour_id {id_type}, neighbour_rank int, similarity double"
    probe_payloads = posts.mapInArrow(emit_probe_batches, SHARD_PAYLOAD_SCHEMA)
    matches = map_shards(
        probe_payloads,
        shards,
        lambda table: _search_shard(table, k),
        SHARD_PAYLOAD_SCHEMA,
    )
    return map_shards(
        matches, shards, lambda table: _merge_top_k(table, k), output_schema
    )


def _build_index(
    posts: DataFrame,
    total: int,
    size: int,
    cell_size: float,
    split_factor: int,
    max_pivots: float,
) -> list[Broadcast[_IndexLevel]]:
    """Build index levels by sampling pivots from oversized cells until none remain."""
    levels, first_cell_id = [], 1
    while total > split_factor * cell_size:
        cell_counts = _with_cells(posts, levels, 1).groupBy("cell").count()
        oversized_cells = materialize(
            cell_counts.filter(F.col("count") > split_factor * cell_size)
        )
        if oversized_cells.isEmpty():
            break
        sample_hash = _uniform_hash(len(levels))
        pivots = (
            _with_cells(
                posts.filter(sample_hash < 1 / cell_size), levels, 1, *posts.columns
            )
            .transform(lookup_join, oversized_cells, "cell")
            .filter(sample_hash < max_pivots / F.col("count"))
        )
        if total > _LARGE_TABLE and not levels:
            for iteration in range(_CENTROID_ITERATIONS):
                sample = posts.filter(
                    _uniform_hash(-1 - iteration) < _SAMPLES_PER_CENTROID / cell_size
                )
                pivots = _compute_centroids(
                    sample, _broadcast_level(pivots, first_cell_id), size
                )
        levels = [*levels, _broadcast_level(pivots, first_cell_id)]
        first_cell_id += len(levels[-1].value.pivots)
    return levels


def _uniform_hash(seed: int) -> Column:
    return F.xxhash64("post_id", F.lit(seed)) / 2.0**64 + 0.5


def _broadcast_level(pivots: DataFrame, first_cell_id: int) -> Broadcast[_IndexLevel]:
    table = pivots.select("cell", "seed", "embedding").toArrow()
    sorted_pivots = table.sort_by([("cell", "ascending"), ("seed", "ascending")])
    return pivots.sparkSession.sparkContext.broadcast(
        _IndexLevel(first_cell_id, sorted_pivots)
    )


def _compute_centroids(
    sample: DataFrame, top_level: Broadcast[_IndexLevel], size: int
) -> DataFrame:
    """Recompute the top-level pivots as the mean of the sampled unit vectors in each cell."""
    normalized = unit_vector(F.col("embedding").cast("array<double>"))
    mean = F.array(*(F.avg(F.col("direction")[i]) for i in range(size))).cast(
        "array<float>"
    )
    centroids = (
        _with_cells(sample, [top_level], 1, "embedding")
        .select("cell", normalized.alias("direction"))
        .groupBy("cell")
        .agg(mean.alias("embedding"))
        .select(F.lit(0).alias("cell"), F.xxhash64("cell").alias("seed"), "embedding")
    )
    return filter_valid_embeddings(centroids, size)


def _find_hot_cells(
    posts: DataFrame, levels: list[Broadcast[_IndexLevel]], probes: int, shards: int
) -> dict[int, int]:
    """Map each cell with too many probes for one task to the number of shards it should span."""
    fraction = min(1.0, _HOT_CELL_SAMPLE_HITS / _VISITS_PER_GROUP)
    shard_count = F.least(
        F.ceil(F.count("*") / fraction / _VISITS_PER_GROUP), F.lit(shards)
    )
    sampled_probes = _with_cells(
        posts.sample(fraction=fraction, seed=0), levels, probes
    )
    return dict(
        sampled_probes.groupBy("cell")
        .agg(shard_count.alias("groups"))
        .filter("groups > 1")
        .collect()
    )


def _with_cells(
    posts: DataFrame,
    levels: list[Broadcast[_IndexLevel]],
    probes: int,
    *keep_columns: str,
) -> DataFrame:
    """Return one row per post and probed ``cell``, passing through ``keep_columns``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _POSTS_PER_BATCH):
            probe_cells = _route_to_cells(batch, levels, probes)
            post_idx, probe_idx = np.nonzero(probe_cells >= 0)
            columns = {name: batch[name].take(post_idx) for name in keep_columns}
            yield from pa.table(
                {"cell": probe_cells[post_idx, probe_idx], **columns}
            ).to_batches()

    dtypes = dict(posts.dtypes)
    return posts.mapInArrow(
        assign_cells,
        ", ".join(["cell long", *(f"{n} {dtypes[n]}" for n in keep_columns)]),
    )


def _route_to_cells(
    posts: pa.Table, levels: list[Broadcast[_IndexLevel]], probes: int
) -> np.ndarray:
    """Return the cell ids to probe for each post, home cell first, padded with -1.

    At each level, a split cell is replaced by its nearest child cells. The nearest child of the
    home cell becomes the new home cell, and the nearest other candidates fill the remaining probes.
    """
    vectors = _to_jittered_matrix(posts)
    cells = np.full((len(posts), probes), -1)
    scores = np.full((len(posts), probes), -np.inf)
    cells[:, 0], scores[:, 0] = 0, 1.0
    for first_cell_id, pivots in (level.value for level in levels):
        parents = pivots["cell"].to_numpy()
        post_idx, probe_idx = np.nonzero(np.isin(cells, parents))
        split_cells = cells[post_idx, probe_idx]
        cells[post_idx, probe_idx], scores[post_idx, probe_idx] = -1, -np.inf
        for cell, indices in group_indices_by_value(split_cells):
            start, end = np.searchsorted(parents, [cell, cell + 1])
            rows = post_idx[indices]
            is_home = probe_idx[indices] == 0
            pivot_idx, candidate_scores = _top_k_inner_products(
                vectors[rows], _to_jittered_matrix(pivots[start:end]), probes
            )
            candidates = np.where(pivot_idx >= 0, first_cell_id + start + pivot_idx, -1)
            cells[rows[is_home], 0], scores[rows[is_home], 0] = (
                candidates[is_home, 0],
                candidate_scores[is_home, 0],
            )
            candidates[is_home, 0], candidate_scores[is_home, 0] = -1, -np.inf
            candidates = np.hstack([cells[rows, 1:], candidates])
            candidate_scores = np.hstack([scores[rows, 1:], candidate_scores])
            top_idx = np.argsort(-candidate_scores, axis=1, kind="stable")[
                :, : probes - 1
            ]
            cells[rows, 1:] = np.take_along_axis(candidates, top_idx, axis=1)
            scores[rows, 1:] = np.take_along_axis(candidate_scores, top_idx, axis=1)
    return cells


def _emit_probes(
    posts: pa.Table, probe_cells: np.ndarray, hot_cells: dict[int, int], shards: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each post to the shards of its probed cells.

    A post is a query (``asks``) in one shard per cell, and is replicated as a candidate (``home``)
    to every shard of its home cell.
    """
    post_idx, probe_idx = np.nonzero(probe_cells >= 0)
    unique_cells, inverse = np.unique(
        probe_cells[post_idx, probe_idx], return_inverse=True
    )
    shard_counts = np.array([hot_cells.get(cell, 1) for cell in unique_cells.tolist()])[
        inverse
    ]
    replica_counts = np.where(probe_idx == 0, shard_counts, 1)
    post_idx, probe_idx, shard_counts = (
        np.repeat(values, replica_counts)
        for values in (post_idx, probe_idx, shard_counts)
    )
    replica_idx = _concat_ranges(replica_counts)
    owner_shard = posts["seed"].to_numpy()[post_idx] % shards
    cells = probe_cells[post_idx, probe_idx]
    probe_table = pa.table(
        {
            "post_id": posts["post_id"].take(post_idx),
            "embedding": posts["embedding"].take(post_idx),
            "cell": cells.astype(np.int32),
            "owner": owner_shard.astype(np.int32),
            "home": probe_idx == 0,
            "asks": replica_idx == 0,
        }
    )
    return serialize_by_shard(
        probe_table, (cells + (owner_shard + replica_idx) % shard_counts) % shards
    )


def _search_shard(probe_table: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """Find each query's ``k`` nearest candidates per cell and emit them to its owner shard."""
    # Sorting makes task retries deterministic and breaks ties by the smaller id.
    probe_table = probe_table.sort_by("post_id")
    ids, is_home, is_query = (
        probe_table[name].to_numpy() for name in ("post_id", "home", "asks")
    )
    neighbour_idx = np.full((len(probe_table), k), -1)
    similarity = np.zeros((len(probe_table), k))
    for _, indices in group_indices_by_value(probe_table["cell"].to_numpy()):
        query_idx = indices[is_query[indices]]
        candidate_idx = indices[is_home[indices]]
        if len(query_idx) and len(candidate_idx):
            vectors = _to_normalized_matrix(probe_table["embedding"].take(indices))
            queries = vectors[is_query[indices]]
            candidates = vectors[is_home[indices]]
            top_idx, _ = _top_k_inner_products(
                queries, candidates, k, (ids[query_idx], ids[candidate_idx])
            )
            neighbour_idx[query_idx] = np.where(
                top_idx >= 0, candidate_idx[top_idx], -1
            )
            for rank in range(k):
                # Unlike matrix multiplication, this gives identical vectors identical scores.
                similarity[query_idx, rank] = (
                    queries * candidates[top_idx[:, rank]]
                ).sum(axis=1)
    row_idx, rank = np.nonzero(neighbour_idx >= 0)
    matches = pa.table(
        {
            "post_id": probe_table["post_id"].take(row_idx),
            "neighbour_id": probe_table["post_id"].take(neighbour_idx[row_idx, rank]),
            "similarity": similarity[row_idx, rank],
        }
    )
    return serialize_by_shard(matches, probe_table["owner"].to_numpy()[row_idx])


def _merge_top_k(matches: pa.Table, k: int) -> list[pa.RecordBatch]:
    """Return each post's top ``k`` matches across all its probed cells."""
    matches = matches.sort_by(
        [
            ("post_id", "ascending"),
            ("similarity", "descending"),
            ("neighbour_id", "ascending"),
        ]
    )
    ranks = 1 + _concat_ranges(
        matches["post_id"].value_counts().field("counts").to_numpy()
    )
    ranked = matches.add_column(2, "neighbour_rank", pa.array(ranks, pa.int32()))
    return ranked.filter(ranks <= k).to_batches()


def _top_k_inner_products(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    ids: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidate indices, padded with -1, and their inner products.

    If ``ids`` provides the query and candidate ids, self-matches are excluded.
    """
    top_idx = np.empty((len(queries), k), dtype=np.int64)
    top_scores = np.empty((len(queries), k))
    for start in range(0, len(queries), _PROBES_PER_BLOCK):
        block = slice(start, start + _PROBES_PER_BLOCK)
        scores = queries[block] @ candidates.T
        if ids:
            scores[ids[0][block, None] == ids[1]] = -np.inf
        rows = np.arange(len(scores))
        for rank in range(k):
            best_idx = scores.argmax(axis=1)
            top_idx[block, rank], top_scores[block, rank] = (
                best_idx,
                scores[rows, best_idx],
            )
            scores[rows, best_idx] = -np.inf
    return np.where(np.isfinite(top_scores), top_idx, -1), top_scores


def _concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def _to_jittered_matrix(posts: pa.Table) -> np.ndarray:
    """Return unit vectors with small jitter dimensions appended, derived from each post's seed."""
    jitter = posts["seed"].to_numpy().view(np.int8).reshape(-1, 8) + 0.5
    jitter *= np.sqrt(_TIE_BREAK_JITTER) / np.linalg.norm(jitter, axis=1, keepdims=True)
    return np.hstack([_to_normalized_matrix(posts["embedding"]), jitter])


def _to_normalized_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(vectors, len(vectors[0]))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
