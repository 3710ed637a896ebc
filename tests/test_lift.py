"""Lift calculation with duplicate authors, unmatched authors, and custom segment columns."""

import pytest
from pyspark.sql import functions as F

from tests.panels import GOLDEN_TABLES, NAN
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    write_input_tables,
)
from trendlift.functions.statistics import lift_ratio
from trendlift.operators import lift
from trendlift.plans import evaluation, evaluation_sql
from trendlift.sources import schemas
from trendlift.sources.schemas import MissingColumnError


def create_members_df(spark, *rows):
    return spark.createDataFrame(list(rows), "trend_name string, authorid string")


def test_duplicate_authors_add_weight_and_unmatched_authors_count_only_in_total(spark):
    rows = [("a", "X"), ("a", "X"), ("b", "Y"), ("c", None), (None, "Y")]
    authors = spark.createDataFrame(rows, "authorid string, tier string")
    cohort = create_members_df(
        spark, ("t", "a"), ("t", "c"), ("t", "stranger"), ("t", None)
    )
    assert_same_rows(
        lift.compute_segment_lift(cohort, authors, ["tier"]).select(
            "segment", "members", "total", "lift"
        ),
        [("X", 2, 5, 2.0), ("Y", 0, 5, 0.0)],
    )


def test_report_derives_column_names_from_numeric_segments(spark):
    rows = [("a", 1.0), ("b", 0.0), ("c", NAN), ("d", None)]
    authors = spark.createDataFrame(rows, "AUTHORID string, IS_COLLAB double")
    report = lift.build_lift_report(
        create_members_df(spark, ("t", "a")), authors, "IS_COLLAB"
    )
    assert report.first().asDict() == {
        "trend_name": "t",
        "segment_0_0_share": 0.0,
        "segment_0_0_lift": 0.0,
        "segment_1_0_share": 1.0,
        "segment_1_0_lift": 2.0,
        "total": 1,
        "max_lift": 2.0,
        "trend_rank": 1,
    }


@pytest.mark.parametrize(
    "column", ["segment", "members", "total", "price tier", "tier.v2"]
)
def test_report_supports_arbitrary_segment_column_names_and_values(spark, column):
    values = ["max", "a b", "A-B", "", "é"]
    authors = spark.createDataFrame(list(zip("abcde", values)), ["authorid", column])
    report = lift.build_lift_report(
        create_members_df(spark, ("t", "a")), authors, column
    )
    assert len(set(report.columns)) == 2 * len(values) + 4
    assert collect_rows(report, "max_lift", "segment_max_lift") == [(5.0, 5.0)]


def test_no_trends_returns_empty_report_with_full_schema(spark):
    authors = spark.createDataFrame([("a", "X")], "authorid string, tier string")
    report = lift.build_lift_report(create_members_df(spark), authors, "tier")
    assert report.columns == [
        "trend_name",
        "x_share",
        "x_lift",
        "total",
        "max_lift",
        "trend_rank",
    ]
    assert report.isEmpty()


@pytest.mark.parametrize(
    "authors", [[(n, None) for n in range(7)], []], ids=["all null", "empty"]
)
def test_report_retains_trends_when_no_author_has_a_segment(spark, tmp_path, authors):
    tables = GOLDEN_TABLES | {
        schemas.AUTHORS: authors,
        schemas.AUTHOR_SEGMENTATIONS: [],
    }
    input_dir = write_input_tables(tmp_path, tables)
    report = evaluation.evaluate_pattern_trends(spark, input_dir)
    zeros = [0.0] * 6
    assert collect_rows(report) == [
        ("23S_linen", *zeros, 2, None, 1),
        ("23W_fur", *zeros, 4, None, 2),
    ]
    assert_matches_sql(report, input_dir, evaluation_sql.PATTERNS_BY_FOLLOWERS)
    custom_report = evaluation.evaluate_custom_segmentation(spark, input_dir)
    assert sorted(collect_rows(custom_report, "trend_name", "total")) == [
        ("stride", 1),
        ("velo", 1),
    ]


@pytest.mark.parametrize(
    ("kind", "segments"),
    [
        ("boolean", [True, False]),
        ("double", ["1", "0"]),
        ("float", [1, 0]),
        ("int", ["1", "x"]),
    ],
)
def test_explicit_segments_are_cast_to_column_type(spark, kind, segments):
    authors = spark.range(3).selectExpr(
        "string(id) AS authorid", f"{kind}(id < 2) AS flag"
    )
    report = lift.build_lift_report(
        create_members_df(spark, ("t", "0")), authors, "flag", segments
    )
    assert collect_rows(report) == [("t", 1.0, 1.5, 0.0, 0.0, 1, 1.5, 1)]


def test_report_rejects_missing_column_and_enforces_optional_segment_limit(spark):
    authors = spark.range(300).selectExpr("string(id) AS authorid", "id AS tier")
    with pytest.raises(MissingColumnError, match="rank"):
        lift.build_lift_report(create_members_df(spark), authors, "rank")
    with pytest.raises(ValueError, match="use segment_lift"):
        lift.build_lift_report(
            create_members_df(spark), authors, "tier", max_segments=250
        )
    assert (
        len(
            lift.build_lift_report(
                create_members_df(spark, ("t", "7")), authors, "tier"
            ).first()
        )
        == 604
    )


def test_lift_ratio_does_not_overflow_on_large_counts(spark):
    columns = ["members", "cohort_size", "segment_size", "population_size"]
    counts = spark.createDataFrame(
        [(3 * 10**10, 4 * 10**10, 10**11, 4 * 10**11)], columns
    )
    assert collect_rows(counts.select(lift_ratio().value(), lift_ratio().above(3))) == [
        (3.0, False)
    ]


def test_population_weighted_mean_lift_is_one(spark, awkward_dir):
    lifts = evaluation.cohort_segment_lift(spark, awkward_dir)
    means = lifts.groupBy("label_type", "label_name").agg(
        F.sum(lifts.overall_share * lifts.lift)
    )
    assert {round(row[2], 9) for row in means.collect()} == {1.0}
