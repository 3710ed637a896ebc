"""Test the predefined corpus queries on sample, edge-case and empty tables."""

import zlib
from collections import defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, run_sql, write_corpus
from tests.support import assert_same_rows, collect_rows
from trendlift.llm import queries, queries_sql

QUERIES = [
    queries.source_mix,
    queries.toxicity_scores,
    queries.document_languages,
    queries.page_content,
    queries.benchmark_overlap,
    queries.language_model_scores,
    queries.personal_data_spans,
    queries.near_duplicate_groups,
    queries.url_verdicts,
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, id="overlap"
        ),
        pytest.param(
            queries.near_duplicate_groups,
            queries_sql.NEAR_DUPLICATE_GROUPS,
            id="groups",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, sql))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_input_row(spark, tmp_path, query, texts):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, [None, "ka"][n % 2]) for n, text in enumerate(texts)],
        labels=[(n, [None, 0, 1][n % 3]) for n in range(len(texts))],
        benchmark=enumerate(texts),
        pages=[(n, text, text) for n, text in enumerate(texts)],
    )
    assert sorted(row[0] for row in collect_rows(query(spark, corpus_dir))) == list(
        range(len(texts))
    )


def test_each_source_is_within_half_a_document_of_target(spark, sample_dir):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source, row.source_size, row.target].append(row)
    assert sum(t for *_, t in rows_by_source) == pytest.approx(
        1.5 * sum(size for _, size, _ in rows_by_source)
    )
    for (_, size, target), rows in rows_by_source.items():
        assert size == sum(row.size for row in rows) and target <= 2 * size
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )


def test_toxicity_f1_on_held_out_documents(spark, sample_dir):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    predictions_and_labels = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert (
        2 * predictions_and_labels.count((1, 1)) / sum(map(sum, predictions_and_labels))
        >= 0.8
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, sample_dir).where("held_out").collect()
    assert sum(
        r.lang_pred == labels[r.doc_id] and not r.rejected for r in rows
    ) >= 0.98 * len(rows)


def test_trigrams_outperform_unigrams_on_held_out_documents(spark, sample_dir):
    scores = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert scores.base_score.sum() < scores.score.sum() < 0
    assert (scores.score > scores.base_score).mean() >= 0.9
