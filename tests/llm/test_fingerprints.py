"""Test that the peeling decoder recovers exactly the paragraphs that differ between versions."""

import random

from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import get_executed_plan, collect_rows
from trendlift.llm.columns import WHITESPACE, line_digests
from trendlift.llm.fingerprints import (
    WIDTH,
    fingerprint,
    fingerprint_difference,
    version_difference,
)


def create_versions_df(spark, pairs):
    return spark.createDataFrame(pairs, "old string, new string")


def make_paragraph_text(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def extract_paragraphs(text):
    return {line.strip(WHITESPACE) for line in (text or "").split("\n")} - {""}


def test_version_difference_matches_set_difference_across_sizes(spark):
    rng = random.Random(0)
    sizes = [*range(60), 200, 1000, 20_000]
    pairs = [
        tuple(make_paragraph_text(rng.sample(range(2 * n), n)) for _ in "ab")
        for n in sizes
    ]
    df = create_versions_df(
        spark,
        pairs
        + [(old, new) for old in EDGE_CASE_TEXTS[:9] for new in EDGE_CASE_TEXTS[:9]],
    )
    old = line_digests(df.old)
    new = line_digests(df.new)
    diff_df = df.select(
        "*",
        version_difference(df.old, df.new),
        F.sort_array(F.array_except(old, new)),
        F.sort_array(F.array_except(new, old)),
    )
    widths = set()
    for old_text, new_text, difference, removed, added in collect_rows(diff_df):
        a = extract_paragraphs(old_text)
        b = extract_paragraphs(new_text)
        assert (difference.removed, difference.added) == (removed, added)
        assert (len(removed), len(added)) == (len(a - b), len(b - a))
        assert difference.likeness == (len(a & b) / len(a | b) if a | b else 1.0)
        widths.add(difference.width)
    assert WIDTH in widths and len(widths) >= 4
    assert not any(
        node in get_executed_plan(diff_df) for node in ("Python", "Exchange")
    )


def test_stored_fingerprints_of_long_texts_decode_only_small_diffs(spark):
    long_text = make_paragraph_text(range(5000))
    df = create_versions_df(
        spark,
        [
            (long_text, make_paragraph_text(range(3, 5002))),
            (long_text, make_paragraph_text(range(500, 5000))),
        ],
    )
    stored = create_versions_df(
        spark, collect_rows(df.select(fingerprint(df.old), fingerprint(df.new)))
    )
    assert all(len(old.split()) <= 1 + 3 * WIDTH for old, _ in collect_rows(stored))
    (small_diff,), (large_diff,) = collect_rows(
        stored.select(fingerprint_difference(stored.old, stored.new))
    )
    assert small_diff == df.select(version_difference(df.old, df.new)).first()[0]
    assert (len(small_diff.removed), len(small_diff.added), small_diff.likeness) == (
        3,
        2,
        4997 / 5002,
    )
    assert large_diff is None


def test_fingerprint_ignores_order_duplicates_and_surrounding_whitespace(spark):
    df = create_versions_df(
        spark, [("a\nb", " b\r\n\na\na"), (None, ""), ("a\nb", "a\nB"), ("a b", "a")]
    )
    actual = df.select(fingerprint(df.old) == fingerprint(df.new))
    assert collect_rows(actual) == [(True,), (True,), (False,), (False,)]


def test_fingerprint_difference_is_null_for_mismatched_widths(spark):
    df = create_versions_df(spark, [("a", "a")])
    narrow = fingerprint(df.old, 4)
    wide = fingerprint(df.new, 8)
    assert collect_rows(df.select(fingerprint_difference(narrow, wide))) == [(None,)]
