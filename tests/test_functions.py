"""Test column expressions on edge cases. The captions and malformed strings are synthetic."""

from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.panels import INF, NAN
from trendlift.functions import captions, dates, numbers, segments, statistics, vectors


def check(spark, data_type, column_fn, cases):
    df = spark.createDataFrame([(value,) for value, _ in cases], f"value {data_type}")
    results = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
    assert list(zip([value for value, _ in cases], results)) == cases


def test_collab_phrases_match_as_case_insensitive_substrings(spark):
    matching = [
        "unsponsored",
        "a\nSPONSOR",
        "ſponſor",
        "commercıal partner",
        "x" * 50_000 + "sponsor",
    ]
    non_matching = [
        None,
        "",
        "#ad",
        "commercial  partner",
        "commercial partner",
        "spónsor",
        "ｓponsor",
    ]
    check(
        spark,
        "string",
        captions.declares_collab,
        [(c, 1) for c in matching] + [(c, 0) for c in non_matching],
    )


def test_custom_phrases_are_not_treated_as_regex(spark):
    cases = [("(AD) x", 1), ("ad", 0)]
    check(spark, "string", lambda c: captions.declares_collab(c, ["(ad)"]), cases)


def test_extracts_distinct_words(spark):
    cases = [
        ("#Look, look🧵 été 時装", ["look", "🧵", "été", "時", "装"]),
        (" !", []),
        (None, None),
    ]
    check(spark, "string", captions.distinct_words, cases)


def test_parses_only_plain_finite_numbers(spark):
    valid_cases = [
        ("530", 530.0),
        (" 5.300e+02 ", 530.0),
        ("-1", -1.0),
        ("+.5", 0.5),
        ("7.", 7.0),
    ]
    invalid_inputs = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,250",
        "3.4k",
        "7d",
        "0x1p3",
        "9\n",
        "\t9",
        "٣",
    ]
    check(
        spark,
        "string",
        numbers.parse_number,
        valid_cases + [(text, None) for text in invalid_inputs],
    )
    check(spark, "double", numbers.parse_number, [(1e7, 1e7), (INF, None)])


def test_follower_segments(spark):
    cases = [
        (-1.0, "MAINSTREAM"),
        (12000.0, "MAINSTREAM"),
        (12000.5, "TRENDY"),
        (40000.0, "TRENDY"),
    ]
    cases += [(40001.0, "EDGY"), (INF, "EDGY"), (NAN, None), (None, None)]
    check(spark, "double", segments.follower_segment, cases)


def test_sport_and_collab_segment_boundaries(spark):
    sport_cases = [
        (0.0, "NONE"),
        (7 / 21, "LOW"),
        (0.5, "MEDIUM"),
        (14 / 21, "HIGH"),
        (None, "MEDIUM"),
    ]
    check(spark, "double", segments.sport_segment, sport_cases)
    check(
        spark, "double", segments.collab_segment, [(19 / 20, 1), (0.94, 0), (None, 0)]
    )


def test_parses_and_validates_date_strings(spark):
    check(
        spark,
        "string",
        dates.parse_timestamp,
        [
            (" 2023-03-12 02:30:00 ", datetime(2023, 3, 12, 2, 30)),
            ("2024-02-29T23:59:59.000001", datetime(2024, 2, 29, 23, 59, 59, 1)),
            ("1582-10-10", datetime(1582, 10, 10)),
        ],
    )
    invalid_inputs = [
        "2023-02-29",
        "0000-01-01",
        "2023-6-1",
        "2023-06-01 10:00",
        "2023-06-01 10:00:60",
    ]
    invalid_inputs += [
        "2023-06-01T10:00:00Z",
        "2023-06-01 10:00:00.1234567",
        "2023-06-01\n",
        "now",
        "２０２３-06-01",
    ]
    cases = [(None, "missing"), ("  ", "missing"), ("9999-12-31", "ok")] + [
        (t, "bad") for t in invalid_inputs
    ]
    check(spark, "string", dates.date_status, cases)


@pytest.mark.parametrize(
    "literal",
    [
        "'2023-07-01 00:30:00'",
        "DATE'2023-07-01'",
        "TIMESTAMP_NTZ'2023-07-01 00:30:00'",
        "TIMESTAMP'2023-07-01 00:30:00Z'",
    ],
)
def test_month_start_is_consistent_across_date_types(spark, literal):
    df = spark.sql(f"SELECT {literal} AS value")
    timestamp = dates.parse_timestamp_ntz(F.col("value"), df.schema["value"].dataType)
    assert df.select(dates.month_start(timestamp)).first()[0] == date(2023, 7, 1)


def test_unparseable_stored_date_raises(spark):
    df = spark.createDataFrame([("soon",)], "value string")
    with pytest.raises(PySparkException, match="unreadable date: soon"):
        df.select(
            dates.parse_timestamp_ntz(F.col("value"), df.schema["value"].dataType)
        ).collect()


def test_event_time_ignores_daylight_saving(spark):
    before, after = (
        F.unix_micros(dates.to_event_time(F.lit(day).cast("timestamp_ntz")))
        for day in ("2023-03-10", "2023-03-17")
    )
    assert spark.range(1).select(after - before).first()[0] == 168 * 3600 * 10**6


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**22), 10**22), st.integers(1, 10**22)), max_size=30
    )
)
def test_ratios_sort_and_compare_like_fractions(spark, pairs):
    pairs = [*pairs, (3, 10), (9, 30), (3 * 10**20 + 1, 10**21), (-3, 10), (0, 7)]
    df = spark.createDataFrame(
        [(str(n), str(d)) for n, d in pairs], "n string, d string"
    )
    ratio = numbers.Ratio(F.col("n"), F.col("d"))
    rows = df.select("n", "d", ratio.above(0.3)).orderBy(ratio.sort_key()).collect()
    actual = [(Fraction(int(n), int(d)), is_above) for n, d, is_above in rows]
    assert actual == sorted(
        (Fraction(*pair), Fraction(*pair) > Fraction(3, 10)) for pair in pairs
    )


def test_chi_squared_critical_values(spark):
    cases = [(0, None), (1, 3.841), (3, 7.815), (30, pytest.approx(43.773, abs=0.02))]
    check(spark, "int", statistics.chi_squared_critical, cases)


def test_unit_vectors(spark):
    cases = [([0.0, -2.0], [0.0, -1.0]), ([0.0, 0.0], None), (None, None)]
    check(spark, "array<double>", vectors.unit_vector, cases)
