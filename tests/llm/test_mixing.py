"""Test per-source budget allocation, and threshold sampling against a sort by sample hash."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from trendlift.llm import mixing


def create_sizes_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def create_weights_df(spark, weights):
    return spark.createDataFrame(list(weights), "source string, weight double")


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = create_sizes_df(
        spark, [(1, "a", 10), (2, "b", 100), (3, "c", 890), (4, "unweighted", 0)]
    )
    weights = create_weights_df(
        spark, [("a", 2.0), ("b", 1.0), ("c", 2.0), ("c", 1.0), ("absent", 9.0)]
    )
    plan = mixing.plan_mix(sizes, weights, budgets=[0.03, 1, 5], max_epochs=2)
    targets = mixing.mix_report(sizes, plan).select("budget", "source", "target")
    expected = {0.03: (10, 5, 15, 0), 1.0: (20, 200, 780, 0), 5.0: (20, 200, 1780, 0)}
    sources = ("a", "b", "c", "unweighted")
    assert_same_rows(
        targets,
        [
            (b, source, float(t))
            for b, row in expected.items()
            for source, t in zip(sources, row)
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_thresholds_match_optimal_sorted_cutoff_and_samples_are_nested(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice(["hot", "hot", "b", None]), rng.randrange(300))
        for n in range(9000)
    ]
    sizes = create_sizes_df(spark, rows + rows[:40] + [(None, "b", 7), (None, "b", 9)])
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, (1, 2)), [0.2, 0.7, 1.5], seed=3
    )
    report = mixing.mix_report(sizes, plan).withColumn(
        "draw", mixing._sample_hash(F.lit(3))
    )
    rows_by_target = defaultdict(list)
    copies_by_doc = defaultdict(dict)
    for row in report.collect():
        rows_by_target[
            row.source, row.budget, row.source_size, round(row.target)
        ].append(row)
        copies_by_doc[row.doc_id][row.budget] = row.copies
    assert len(rows_by_target) == 9
    for (_, _, source_size, target), group_rows in rows_by_target.items():
        size_by_hash = Counter()
        for row in group_rows:
            size_by_hash[row.draw] += row.size
        cumulative_sizes = accumulate(
            (size_by_hash[h] for h in sorted(size_by_hash)),
            initial=target // source_size * source_size,
        )
        assert abs(sum(row.taken for row in group_rows) - target) == min(
            abs(c - target) for c in cumulative_sizes
        )
    assert all(0 <= c[0.2] <= c[0.7] <= c[1.5] <= 2 for c in copies_by_doc.values())


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sizes = create_sizes_df(
        spark, [(0, source, 1) for source in (None, "é", "b", "B", "", "b", "🧵", "ｚ")]
    )
    assert_same_rows(
        mixing.assign_cyclic_weights(sizes, (3, 1, 2)),
        zip(("", "B", "b", "é", "ｚ", "🧵", None), (3.0, 1.0, 2.0, 3.0, 1.0, 2.0, 3.0)),
    )


def test_edge_case_rows_are_sized_and_sampled_with_all_columns_and_no_shuffle(spark):
    rows = make_edge_case_rows(0)
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    sizes = mixing.compute_document_sizes(docs)
    assert_same_rows(
        sizes, [(doc_id, None, len(tokenize(text))) for doc_id, text in rows]
    )
    mix = mixing.sample_mix(
        docs, mixing.plan_mix(sizes, create_weights_df(spark, [(None, 1.0)]), [2])
    )
    assert mix.columns == [*docs.columns, "budget", "epoch"]
    assert_same_rows(
        mix, [(*row, 2.0, epoch) for row in collect_rows(docs) for epoch in (1, 2)]
    )
    assert not any(
        node in get_executed_plan(mix)
        for node in ("Sort", "Python", "hashpartitioning")
    )


def test_negative_budget_raises(spark):
    with pytest.raises(ValueError, match="budgets"):
        mixing.plan_mix(create_sizes_df(spark, []), create_weights_df(spark, []), [-1])
