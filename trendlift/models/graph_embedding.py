"""Embed authors and labels in a shared vector space using their bipartite graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.labels import label_key
from trendlift.functions.vectors import unit_vector
from trendlift.models.factorization import (
    compute_column_factors,
    compute_column_vectors,
    compute_row_vectors,
)
from trendlift.operators.themes import compute_cosine_similarity
from trendlift.operators.windows import top_k
from trendlift.settings import LABEL
from trendlift.sources.scratch import lookup_join, materialize

NODE_VECTOR_SIZE = 16

# The first component is common to all nodes. Downweight it so it matters only for nodes whose
# other components are near zero.
_SHARED_AXIS_WEIGHT = 0.05


def embed_graph(
    cohorts: DataFrame, size: int = NODE_VECTOR_SIZE, iterations: int = 4, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return a unit-length ``embedding`` per author, and one per label with its ``authors`` count.

    Each cohort row is an edge aggregating the paths from an author through posts and images to a
    label. The vectors are the spectral embedding of this weighted graph (Dhillon, 2001): nodes
    connected by short random walks are close, so authors are near their typical labels.
    """
    edges = materialize(
        cohorts.select(
            "authorid", *LABEL, F.log1p("images").alias("strength")
        ).withColumn(
            "author_degree", F.sum("strength").over(Window.partitionBy("authorid"))
        )
    )
    labels = materialize(
        edges.groupBy(*LABEL)
        .agg(F.sum("strength").alias("label_degree"), F.count("*").alias("authors"))
        .withColumn("label", label_key())
    )
    # Regularise with the mean degree so a rare label and its only author can't take up a component.
    mean_degree = labels.agg(F.avg("label_degree")).first()[0] or 0.0
    weight = F.col("strength") / F.sqrt(
        F.col("author_degree") * (F.col("label_degree") + mean_degree)
    )
    entries = materialize(
        lookup_join(edges, labels, LABEL).select(
            "authorid", "label", weight.alias("weight")
        )
    )
    factors = compute_column_factors(
        entries, "authorid", "label", size, iterations, seed
    )
    author_vectors = materialize(
        compute_row_vectors(entries, factors, "authorid", "label", size)
    )
    label_vectors = compute_column_vectors(
        entries, author_vectors, "authorid", "label", size
    ).join(labels, "label")
    scaled = F.transform(
        "vector", lambda x, i: F.when(i == 0, x * _SHARED_AXIS_WEIGHT).otherwise(x)
    )
    embedding = unit_vector(scaled).alias("embedding")
    return author_vectors.select("authorid", embedding), label_vectors.select(
        *LABEL, "authors", embedding
    )


def find_signature_labels(
    author_vectors: DataFrame,
    label_vectors: DataFrame,
    segments: DataFrame,
    k: int = 10,
    size: int = NODE_VECTOR_SIZE,
    shrinkage: float = 50.0,
) -> DataFrame:
    """Return the ``k`` labels most similar to the centroid of each segment's author embeddings.

    ``segments`` has columns ``authorid``, ``segmentation`` and ``segment``. Labels with few authors
    have noisy embeddings, so ``score`` is ``similarity`` shrunk towards 0: by half at ``shrinkage``
    authors, and by less as the author count grows.
    """
    mean = F.array(*(F.avg(F.col("embedding")[i]) for i in range(size)))
    centroids = materialize(
        author_vectors.join(segments, "authorid")
        .groupBy("segmentation", "segment")
        .agg(mean.alias("embedding"))
    )
    score = F.col("similarity") * F.col("authors") / (F.col("authors") + shrinkage)
    scored = compute_cosine_similarity(label_vectors, centroids, size).select(
        "segmentation", "segment", *LABEL, "authors", "similarity", score.alias("score")
    )
    return top_k(
        scored, ["segmentation", "segment"], [F.desc("score"), *LABEL], k, "label_rank"
    )
