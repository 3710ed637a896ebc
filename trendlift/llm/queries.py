"""Queries that run the corpus operators with standard settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each query scans full
tables and returns one row per document or page. Queries that train a model exclude a deterministic
holdout set, flagged as ``held_out``, so the results can be evaluated on unseen text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.llm import (
    boilerplate,
    decontamination,
    language_id,
    language_model,
    mixing,
    personal_data,
    similarity_join,
    toxicity,
    url_filter,
)
from trendlift.llm.columns import url_host
from trendlift.session import apply_runtime_defaults
from trendlift.sources.scratch import materialize
from trendlift.sources.tables import read_table

# Standard mix settings: weights assigned to sources round-robin, the budget as a multiple of the
# corpus size, and the maximum number of epochs per source.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2

TOXICITY_THRESHOLD = 0.3

# Manually maintained URL allowlist and blocklist: (verdict, host, path prefix).
URL_LIST = (
    (url_filter.ALLOW, "org", "/"),
    (url_filter.BLOCK, "example.org", "/es/"),
    (url_filter.BLOCK, "example.org", "/en/1"),
    (url_filter.ALLOW, "com", "/fr/"),
    (url_filter.BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Apply the library's session defaults and read a corpus table."""
    return read_table(apply_runtime_defaults(spark), folder, table_name)


def plan_standard_mix(sizes: DataFrame) -> DataFrame:
    """Build the standard mix plan from the given document sizes."""
    weights = mixing.assign_cyclic_weights(sizes, MIX_WEIGHTS)
    return mixing.plan_mix(sizes, weights, [MIX_BUDGET], MIX_EPOCHS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count in the standard mix, with its source's target."""
    sizes = mixing.compute_document_sizes(read_corpus_table(spark, folder, "documents"))
    return mixing.mix_report(sizes, plan_standard_mix(sizes)).drop("budget")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 75% of the labels."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _is_held_out(2, of=4)
    model = toxicity.fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out,
        F.col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict languages and flag low-confidence results, training on two thirds of the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _is_held_out(1, of=3)
    predictions = language_id.identify_language(
        docs, language_id.fit_language_id(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def page_content(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's text, removing boilerplate lines repeated across its host."""
    pages = read_corpus_table(spark, folder, "pages").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        boilerplate.extract_visible_text(F.col("html")).alias("text"),
    )
    return boilerplate.strip_boilerplate(materialize(pages))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on an 80% split."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _is_held_out(1, of=5)
    scores = language_model.score_documents(docs, learn_from=~held_out)
    return scores.select("doc_id", held_out, *scores.columns[1:])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the plain spans, plus a list of all spans."""
    all_spans = F.col("personal_data")
    plain_spans = F.filter(all_spans, lambda span: ~span.disguised)

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_plain_spans(kind: str) -> Column:
        matching_spans = F.filter(plain_spans, lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return personal_data.find_personal_data(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *map(count_plain_spans, personal_data.KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
        (F.size(all_spans) - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return similarity_join.link_documents(docs, shingle_words=4, threshold=0.85)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL list, falling back to rules mined from its verdicts."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    entries = spark.createDataFrame(
        URL_LIST, "verdict string, host string, path string"
    )
    listed_verdicts = url_filter.listed_verdicts(pages, entries)
    mined_verdicts = url_filter.mined_verdicts(
        pages, url_filter.mine_rules(listed_verdicts)
    )
    classified_pages = url_filter.classify_urls(pages, listed_verdicts, mined_verdicts)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def _is_held_out(holdout_fold: int, of: int) -> Column:
    """Flag one of ``of`` folds, assigned by the CRC-32 of the id. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % of
    return fold.eqNullSafe(holdout_fold).alias("held_out")
