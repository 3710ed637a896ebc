"""Test that winnowing finds the same spans as a brute-force comparison of all windows."""

import random

import pytest

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows
from trendlift.llm import decontamination
from trendlift.llm.decontamination import drop_contaminated, find_contamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text, WORD)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize(text, WORD)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            matched_ids
        )


def collect_contamination(spark, rows, items, **options):
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    contamination_df = find_contamination(
        docs, create_corpus_df(spark, items, "benchmark"), **options
    )
    for doc_id, n_words, n_hit, spans, item_ids in collect_rows(contamination_df):
        assert all(prev.end < curr.start for prev, curr in zip(spans, spans[1:]))
        yield doc_id, n_words, n_hit, [
            pos for span in spans for pos in range(*span)
        ], item_ids


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("window", "gram"), [(10, 7), (10, 1), (6, 6)])
def test_contamination_matches_brute_force_with_many_hash_ties(spark, window, gram):
    rng = random.Random(gram)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B,", "a-"], k=n_words))

    items = [(n, make_text(rng.randint(8, 25))) for n in range(8)]
    items += [
        (20, "ONE!"),
        (21, "again " * 12),
        (None, "12 34"),
        (22, None),
        (23, "?"),
        items[0],
    ]
    rows = [
        (n, make_text(rng.randrange(70))) for n in range(150)
    ] + make_edge_case_rows(1000)
    actual = collect_contamination(spark, rows, items, window=window, gram=gram)
    assert_same_rows(actual, brute_force(rows, items, window))


def test_match_requires_ten_consecutive_words_in_one_document(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_SLOTS", 1)
    words = [f"w{n}" for n in range(300)]
    texts = [
        words[5:14],
        words[:5],
        words[5:10],
        ["x"] * 50_000 + words[290:],
        words[3:30] * 2,
    ]
    docs = spark.createDataFrame(
        list(enumerate(map(" ".join, texts))), ["doc_id", "text"]
    )
    items = create_corpus_df(spark, [(7, " ".join(words))], "benchmark")
    actual = find_contamination(docs.coalesce(1), items).filter("n_hit > 0")
    assert sorted(collect_rows(actual, "doc_id", "spans")) == [
        (3, [(50_000, 50_010)]),
        (4, [(0, 54)]),
    ]


def test_drops_only_contaminated_rows_with_duplicate_ids(spark):
    docs = with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows(0)))
    clean_df = drop_contaminated(
        docs, create_corpus_df(spark, [(1, "one")], "benchmark")
    )
    assert_same_rows(clean_df, docs.filter("NOT lower(text) <=> 'one'"))
    assert_same_rows(
        drop_contaminated(docs, create_corpus_df(spark, [], "benchmark")), docs
    )
