"""Test that the filtered similarity join links the same pairs as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows
from trendlift.llm import similarity_join
from trendlift.llm.similarity_join import drop_near_duplicates, link_documents


def brute_force(rows, length, threshold):
    def get_shingles(words):
        return {
            tuple(words[i : i + length]) for i in range(max(len(words) - length, 0) + 1)
        } - {()}

    shingle_sets = [get_shingles(tokenize(text)) for _, text in rows]
    min_jaccard = Fraction(str(threshold))
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= min_jaccard * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        component_id = min({rows[j][0] for j in visited} - {None}, default=None)
        yield doc_id, len(shingle_sets[i]), component_id, len(visited), len(
            neighbors[i]
        )


def generate_near_duplicates(rng):
    """Generate clusters with a common header, each variant a small edit of an earlier member."""
    texts = []
    for cluster in range(14):
        members = [
            ["same", "header", "on", "all"] + rng.choices("abcdefgh", k=3 + 6 * cluster)
        ]
        for _ in range(90 if cluster == 9 else rng.randrange(12)):
            variant = list(rng.choice(members))
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randrange(2)] = rng.choice(
                [[], ["a"], [str(rng.random())]]
            )
            members.append(variant)
        texts += map(" ".join, members)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("length", "threshold", "orders"), [(4, 0.85, 3), (2, 0.5, 1), (5, 1, 2)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, length, threshold, orders
):
    monkeypatch.setattr(similarity_join, "SLICE_NODES", 12)
    rows = generate_near_duplicates(random.Random(length)) + make_edge_case_rows(1000)
    actual = link_documents(
        with_conflicting_columns(create_corpus_df(spark, rows)),
        length,
        threshold,
        orders,
    )
    assert_same_rows(actual, brute_force(rows, length, threshold))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    rows = list(
        enumerate(
            [
                make_text("a", 20),
                make_text("a", 23),
                make_text("b", 19),
                make_text("b", 22),
            ]
        )
    )
    actual = link_documents(create_corpus_df(spark, rows), 4, 0.85)
    assert sorted(collect_rows(actual, "n_shingles", "component_id")) == [
        (16, 2),
        (17, 0),
        (19, 3),
        (20, 0),
    ]


def test_links_many_templated_documents_without_pairwise_comparison(spark):
    template = " ".join(f"word{n}" for n in range(40))
    docs = spark.range(120_000).selectExpr(
        "id AS doc_id",
        f"concat(if(id % 2 = 0, '{template}', 'one two three four '), id) AS text",
    )
    actual = link_documents(docs).groupBy("n_links", "component_size").count()
    assert_same_rows(actual, [(59_999, 60_000, 60_000), (0, 1, 60_000)])


def test_variants_are_connected_only_through_their_base_text(spark):
    def make_variants(prefix, suffixes):
        return [
            " ".join([*(f"{prefix}{n}" for n in range(9)), suffix])
            for suffix in suffixes
        ]

    rows = list(
        enumerate(make_variants("a", ["p", "q", ""]) + make_variants("b", ["r", "s"]))
    )
    actual = link_documents(create_corpus_df(spark, rows), 1, 0.9).orderBy("doc_id")
    assert collect_rows(actual, "component_id", "n_links") == [
        (0, 1),
        (0, 1),
        (0, 2),
        (3, 0),
        (4, 0),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(map(str, range(30_000)))
    rows = [
        (None, "one"),
        (5, "ONE"),
        (5, "ONE"),
        (5, "other"),
        (7, long_text),
        (6, f"{long_text} more"),
    ]
    docs = with_conflicting_columns(
        create_corpus_df(spark, rows + [(8, None), (9, ""), (None, "alone")])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df, docs.filter("NOT (text <=> 'one' OR doc_id <=> 7)").distinct()
    )


@pytest.fixture
def rows_verified(monkeypatch):
    """Record the number of rows sent for verification in each pass."""
    row_counts = []
    original_verify = similarity_join._verify

    def verify_spy(members, others, *args):
        row_counts.append(members.agg(F.sum(F.size(others))).first()[0])
        return original_verify(members, others, *args)

    monkeypatch.setattr(similarity_join, "_verify", verify_spy)
    return row_counts


def test_deduplication_finds_links_missed_by_first_pass(
    spark, monkeypatch, rows_verified
):
    monkeypatch.setattr(similarity_join, "SLICE_NODES", 12)
    rng = random.Random(0)
    # A small vocabulary puts many sets in the same cells, but few candidate pairs actually match.
    rows = [(n, " ".join(rng.sample("abcdefghijklmnopqr", 9))) for n in range(400)]
    expected_ids = {
        (component_id,) for _, _, component_id, _, _ in brute_force(rows, 1, 0.8)
    }
    assert_same_rows(
        drop_near_duplicates(create_corpus_df(spark, rows), 1, 0.8).select("doc_id"),
        expected_ids,
    )
    assert len(rows_verified) == 2 and 100 < len(expected_ids) < 350


def test_deduplication_is_linear_on_non_collapsible_near_duplicates(
    spark, monkeypatch, rows_verified
):
    monkeypatch.setattr(similarity_join, "SLICE_NODES", 12)
    body = " ".join(f"word{n}" for n in range(60))
    rows = list(
        enumerate(f"{body} tag{a} tag{b}" for a, b in combinations(range(60), 2))
    )
    assert collect_rows(
        drop_near_duplicates(create_corpus_df(spark, rows), 1, 0.8), "doc_id"
    ) == [(0,)]
    # Each document is in 3 cells, ~3 tiles per cell; pairing all slices would need over 140 tiles.
    assert sum(rows_verified) < 15 * len(rows)
