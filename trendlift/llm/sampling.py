"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.sources.scratch import lookup_join, materialize, short_lived_tables


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_rows`` untruncated texts totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``; the result has ``label`` and ``text``. The sample is
    class-balanced as far as each label's row count allows. Sampling uses a hash of the id and is
    independent of partitioning. Rows with a null id, label or text are dropped, and examples are
    deduplicated.

    Ids are sampled first, so the texts are scanned once and never shuffled.
    """
    with short_lived_tables(docs.sparkSession):
        valid_labels = labels.select("doc_id", "label").dropna().distinct()
        valid_labels = materialize(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
        sampled_ids = (
            lookup_join(
                valid_labels,
                materialize(valid_labels.groupBy("label").count()),
                "label",
            )
            .select("doc_id", "label", (uniform_hash * F.col("count")).alias("turn"))
            .filter(F.col("turn") < max_rows)
            .orderBy("turn", "label")
            .limit(max_rows)
        )
        examples = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_ids), "doc_id")
            .filter(F.col("text").isNotNull())
            .select("turn", "label", F.make_valid_utf8("text").alias("text"))
            .withColumn("example", F.xxhash64("label", "text"))
        )
        candidates = examples.groupBy("example", F.octet_length("text")).agg(
            F.min("turn").alias("turn")
        )
        selected_hashes, remaining_bytes = [], max_bytes
        for example_hash, size_bytes, _ in candidates.orderBy("turn", "example").take(
            max_rows
        ):
            if size_bytes <= remaining_bytes:
                selected_hashes.append(example_hash)
                remaining_bytes -= size_bytes
        selected_df = docs.sparkSession.createDataFrame(
            pa.table({"example": pa.array(selected_hashes, "int64")})
        )
        sample = (
            examples.join(F.broadcast(selected_df), "example")
            .drop("turn")
            .distinct()
            .toArrow()
        )
    return sample.sort_by("example").select(["label", "text"])
