"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. `run` materializes each stage's output as
Parquet before starting the next, so executor loss never causes earlier stages to be recomputed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.llm import (
    boilerplate,
    decontamination,
    language_id,
    mixing,
    similarity_join,
)
from trendlift.llm.columns import WHITESPACE, row_struct
from trendlift.llm.queries import read_corpus_table, plan_standard_mix
from trendlift.session import build_session
from trendlift.sources.scratch import materialize, drop_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the ``lang`` labels and drop the documents it rejects."""
    return language_id.drop_rejected(docs, language_id.fit_language_id(docs))


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip per-source boilerplate, drop boilerplate-only documents, and recompute ``n_chars``."""
    stripped = boilerplate.strip_boilerplate(
        docs.select(row_struct(), "source", "text"), "source"
    )
    is_boilerplate_only = (F.col("n_dropped") > 0) & (
        F.btrim("text", F.lit(WHITESPACE)) == ""
    )
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("long"))
    # Drop rows by exploding null: a filter would be pushed down and evaluate the stripping twice.
    return stripped.select(
        F.explode(F.when(~is_boilerplate_only, F.array(row))).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return similarity_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mix, returning one row per document for each ``epoch`` it is used in."""
    return mixing.sample_mix(
        docs, plan_standard_mix(mixing.compute_document_sizes(docs))
    ).drop("budget")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
