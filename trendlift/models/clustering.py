"""K-means clustering of images and authors over sparse label vectors.

Centroids are stored as a table with one row per label and joined to the vectors, so the vocabulary
has no size limit. They are initialised from a bounded sample; each iteration then uses all vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.labels import is_named_label, label_key
from trendlift.skew import get_shuffle_partitions
from trendlift.sources.scratch import lookup_join, materialize, drop_materialized

_NUM_INIT_RUNS = 4
_INIT_ITERATIONS = 15


def cluster_images(labels: DataFrame, clusters: int = 16, seed: int = 0) -> DataFrame:
    """Cluster images by which labels are present on them."""
    entries = (
        labels.filter(F.col("image_id").isNotNull() & is_named_label())
        .select("image_id", label_key().alias("label"))
        .distinct()
        .withColumn("value", F.lit(1.0))
    )
    return describe_clusters(
        assign_clusters(entries, "image_id", clusters, seed), "image_id"
    )


def cluster_authors(cohorts: DataFrame, clusters: int = 8, seed: int = 0) -> DataFrame:
    """Cluster authors by label distribution, regardless of posting volume."""
    assignments = assign_clusters(
        build_style_features(cohorts), "authorid", clusters, seed
    )
    return describe_clusters(assignments, "authorid")


def build_style_features(cohorts: DataFrame) -> DataFrame:
    """Return each author's L2-normalised image counts per label."""
    images = F.col("images").cast("double")
    norm = F.sqrt(F.sum(images * images).over(Window.partitionBy("authorid")))
    return cohorts.select(
        "authorid", label_key().alias("label"), (images / norm).alias("value")
    )


def assign_clusters(
    entries: DataFrame,
    key: str,
    clusters: int,
    seed: int = 0,
    *,
    sample_size: int = 4096,
    tolerance: float = 0.002,
    max_iterations: int = 40,
) -> DataFrame:
    """Cluster sparse vectors given as rows of ``key``, ``label`` and ``value``.

    Returns ``key``, ``cluster_id`` and the vector's ``entries``. Identical vectors are deduplicated
    and weighted by count. Centroids are initialised from ``sample_size`` vectors sampled by hash,
    so the result is independent of input order. Iteration stops when the relative improvement in
    the explained sum of squares is at most ``tolerance``.
    """
    vectors = materialize(
        entries.groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct("label", "value"))).alias("entries"))
        .withColumn("vector", F.xxhash64("entries"))
    )
    sample_df = (
        vectors.orderBy(F.xxhash64(key, F.lit(seed)))
        .limit(sample_size)
        .select("entries")
    )
    sample = sample_df.toArrow()["entries"].combine_chunks()
    if len(sample) < 2 or clusters < 2:
        return vectors.drop("vector").withColumn("cluster_id", F.lit(0))

    labels, means = _init_centroids(sample, clusters, np.random.default_rng(seed))
    initial_centroids = pa.table({"label": labels, "sums": means.T.tolist()})
    centroids = materialize(entries.sparkSession.createDataFrame(initial_centroids))
    sizes = np.ones(len(means))
    sq_norms = (means**2).sum(axis=1)
    coordinates = (
        vectors.groupBy("vector", "entries")
        .count()
        .repartition(get_shuffle_partitions(vectors), "vector")
        .select("vector", "count", F.inline("entries"))
        .persist()
    )
    try:
        objective = 0.0
        for _ in range(max_iterations):
            prev_centroids, assignments = centroids, _assign_nearest_centroid(
                coordinates, centroids, sizes, sq_norms
            )
            centroids, sizes, sq_norms = _update_centroids(assignments, len(sizes))
            drop_materialized(prev_centroids)
            prev_objective, objective = (
                objective,
                (sq_norms / np.maximum(sizes, 1)).sum(),
            )
            if objective - prev_objective <= tolerance * objective:
                break
        nearest = _assign_nearest_centroid(
            coordinates, centroids, sizes, sq_norms
        ).select("vector", "cluster_id")
        return lookup_join(vectors, materialize(nearest), "vector").drop("vector")
    finally:
        coordinates.unpersist()


def describe_clusters(assignments: DataFrame, key: str) -> DataFrame:
    """Return each vector's ``label_count``, cluster and squared distance to its centroid."""
    coordinates = assignments.select(key, "cluster_id", F.inline("entries"))
    sizes = assignments.groupBy("cluster_id").count()
    centroids = materialize(
        coordinates.groupBy("cluster_id", "label")
        .agg(F.sum("value").alias("total"))
        .join(sizes, "cluster_id")
        .select("cluster_id", "label", (F.col("total") / F.col("count")).alias("mean"))
        .withColumn(
            "mean_norm",
            F.sum(F.col("mean") ** 2).over(Window.partitionBy("cluster_id")),
        )
    )
    # |x - m|^2 = |m|^2 + sum(x * (x - 2m)) over the nonzero coordinates of x.
    distance = F.max("mean_norm") + F.sum(
        F.col("value") * (F.col("value") - 2 * F.col("mean"))
    )
    return (
        lookup_join(coordinates, centroids, ["label", "cluster_id"])
        .groupBy(key, "cluster_id")
        .agg(
            F.count("*").cast("int").alias("label_count"),
            F.greatest(distance, F.lit(0.0)).alias("squared_distance"),
        )
        .select(key, "label_count", "cluster_id", "squared_distance")
    )


def _assign_nearest_centroid(
    coordinates: DataFrame,
    centroids: DataFrame,
    sizes: np.ndarray,
    sq_norms: np.ndarray,
) -> DataFrame:
    """Assign each vector to its nearest centroid (label ``sums`` divided by cluster size)."""
    distances = ", ".join(
        (
            f"round({sq_norm / size**2}D - 2 * coalesce(sum(value * sums[{cluster}]), 0) / {size}D, 9)"
            if size
            else "NULL"
        )
        for cluster, (size, sq_norm) in enumerate(zip(sizes, sq_norms))
    )
    return (
        lookup_join(coordinates, centroids, "label", "left")
        .groupBy("vector", "count")
        .agg(
            F.expr(f"array({distances}) AS distances"),
            F.collect_list(F.struct("label", "value")).alias("entries"),
        )
        .selectExpr(
            "*",
            "int(array_position(distances, array_min(distances))) - 1 AS cluster_id",
        )
    )


def _update_centroids(
    assignments: DataFrame, clusters: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return per-label ``sums`` by cluster, cluster sizes and each sum vector's squared norm."""

    def build_array_sql(template: str) -> str:
        return f"array({', '.join(template.format(cluster) for cluster in range(clusters))})"

    # Append a sentinel entry (null label, value 1) to each vector; its sums give the cluster sizes.
    entries_sql = "inline(array_append(entries, named_struct('label', bigint(NULL), 'value', 1D)))"
    centroids = materialize(
        assignments.selectExpr("cluster_id", "count", entries_sql)
        .groupBy("label")
        .agg(
            F.expr(build_array_sql("sum(if(cluster_id = {}, value * count, 0))")).alias(
                "sums"
            )
        )
    )
    totals = centroids.selectExpr(
        build_array_sql("sum(if(label IS NULL, sums[{}], 0))"),
        build_array_sql("sum(if(label IS NULL, 0, pow(sums[{}], 2)))"),
    )
    return centroids, *np.array(totals.first())


def _init_centroids(
    sample: pa.ListArray, clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's labels and the centroids (one per row) of its best k-means++ run."""
    rows = sample.value_parent_indices().to_numpy()
    entries = sample.flatten()
    labels, columns = np.unique(entries.field("label").to_numpy(), return_inverse=True)
    values = entries.field("value").to_numpy()

    def compute_centroid(members: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * members[rows], len(labels)) / members.sum()

    def compute_squared_distances(centroid: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, values * (values - 2 * centroid[columns]))
            + centroid @ centroid
        )

    def run_kmeans() -> tuple[float, np.ndarray]:
        centroids, min_distances = [], np.full(len(sample), 4 * values @ values)
        while len(centroids) < clusters and min_distances.max() > 1e-9:
            sampled_index = rng.choice(
                len(sample), p=min_distances / min_distances.sum()
            )
            centroids.append(compute_centroid(np.arange(len(sample)) == sampled_index))
            min_distances = np.clip(
                compute_squared_distances(centroids[-1]), 0, min_distances
            )
        for _ in range(_INIT_ITERATIONS):
            distances = np.array(
                [compute_squared_distances(centroid) for centroid in centroids]
            )
            nearest = distances.argmin(axis=0)
            centroids = [
                compute_centroid(nearest == cluster) for cluster in np.unique(nearest)
            ]
        return distances.min(axis=0).sum(), np.array(centroids)

    return (
        labels,
        min((run_kmeans() for _ in range(_NUM_INIT_RUNS)), key=lambda run: run[0])[1],
    )
