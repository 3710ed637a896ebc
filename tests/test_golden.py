"""Test the core pipeline against hand-computed results on the golden panel."""

import pytest

from tests.support import assert_same_rows, collect_rows
from trendlift.jobs import prepare, trends
from trendlift.operators.lift import compute_cohort_lift
from trendlift.plans import detection
from trendlift.plans.panel import Panel
from trendlift.sources.tables import MissingTableError
from trendlift.sources.trend_store import read_trends, trend_folder, write_trends


@pytest.fixture(scope="module")
def prepared(spark, golden_dir, tmp_path_factory):
    prepared_dir = str(tmp_path_factory.mktemp("prepared"))
    prepare.prepare_tables(
        spark, golden_dir, Panel(spark, golden_dir).taxonomy, prepared_dir
    )
    return prepared_dir


@pytest.fixture(scope="module")
def store(spark, prepared, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("trends"))
    trends.detect_seasonal(spark, prepared, store_dir, "pattern")
    trends.detect_cohorts(spark, prepared, store_dir, "shoe_brand")
    return store_dir


def test_prepare_writes_six_tables(spark, prepared):
    counts = [
        prepare.read_prepared(spark, prepared, name).count() for name in prepare.TABLES
    ]
    assert counts == [6, 14, 9, 13, 11, 12]
    tables_with_caption = [
        name
        for name in prepare.TABLES
        if "post_caption" in prepare.read_prepared(spark, prepared, name).columns
    ]
    assert tables_with_caption == [prepare.POSTS, prepare.FACTS]


def test_engagement_counts_rows_and_skips_nulls(spark, prepared):
    authors_df = trends.read_prepared_authors(spark, prepared)
    assert_same_rows(
        authors_df.select("authorid", *authors_df.columns[4:12]),
        [
            (1, 3, 20.0, 10.0, 40, 2.0, 1.0, 4, 2),
            (2, 2, 15.0, 15.0, 20, 2.0, 2.0, 2, 1),
            (3, 1, 5.0, 5.0, 5, 0.0, 0.0, 0, 1),
            (4, 2, 8.0, 8.0, 8, 4.0, 4.0, 5, 1),
            (5, 1, 7.0, 7.0, 7, 7.0, 7.0, 7, 0),
            (6, *[None] * 8),
        ],
    )


def test_post_proportions_and_author_segments(spark, prepared):
    columns = (
        "baseline_segmentation",
        "prop_collab_posts",
        "is_collab",
        "prop_sport_posts",
        "is_sport",
    )
    assert_same_rows(
        trends.read_prepared_authors(spark, prepared).select("authorid", *columns),
        [
            (1, "MAINSTREAM", 2 / 3, 0, 2 / 3, "HIGH"),
            (2, "TRENDY", 1 / 2, 0, 1.0, "HIGH"),
            (3, "TRENDY", 1.0, 1, 1.0, "HIGH"),
            (4, "EDGY", 0.0, 0, 1.0, "HIGH"),
            (5, None, 0.0, 0, 1.0, "HIGH"),
            (6, "MAINSTREAM", 0.0, 0, 0.0, "NONE"),
        ],
    )


def test_strict_sport_rerun_overwrites_existing_tables(spark, golden_dir, tmp_path):
    taxonomy = Panel(spark, golden_dir).taxonomy
    prepare.prepare_tables(spark, golden_dir, taxonomy, str(tmp_path))
    authors_df = prepare.prepare_tables(
        spark, golden_dir, taxonomy, str(tmp_path), strict_sport=True
    )
    assert collect_rows(
        authors_df.filter("prop_sport_posts > 0"), "authorid", "prop_sport_posts"
    ) == [(3, 1.0)]
    counts = [
        prepare.read_prepared(spark, str(tmp_path), name).count()
        for name in prepare.TABLES
    ]
    assert counts == [6, 14, 9, 13, 11, 2]


def test_seasonal_scores(spark, golden_dir):
    patterns_df = detection.rank_seasonal_labels(spark, golden_dir).filter(
        "label_type = 'pattern'"
    )
    assert_same_rows(
        patterns_df.select("label_name", "diff", "season", "label_rank"),
        [("linen", -1.0, "23S", 1), ("fur", 2 / 3, "23W", 2)],
    )


def test_pattern_lift(spark, store):
    assert_same_rows(
        trends.evaluate(spark, trend_folder(store, "pattern")),
        [
            ("23W_fur", 0.0, 0.0, 2 / 3, 5 / 3, 1 / 3, 5 / 3, 4, 5 / 3, 1),
            ("23S_linen", 1 / 2, 5 / 4, 1 / 2, 5 / 4, 0.0, 0.0, 2, 5 / 4, 2),
        ],
    )


def test_trend_without_segmented_members_ranks_last(spark, store):
    report_df = trends.evaluate(spark, trend_folder(store, "shoe_brand"))
    assert collect_rows(report_df, "trend_name", "total", "max_lift") == [
        ("stride", 1, 5.0),
        ("velo", 1, None),
    ]


def test_externally_written_trends_require_explicit_prepared_dir(
    spark, prepared, tmp_path
):
    members_df = spark.createDataFrame([("own", 4)], ["trend_name", "authorid"])
    write_trends(members_df, str(tmp_path), "shoe")
    trend_dir = trend_folder(str(tmp_path), "shoe")
    with pytest.raises(MissingTableError, match="names no prepared folder"):
        trends.evaluate(spark, trend_dir)
    assert collect_rows(
        trends.evaluate(spark, trend_dir, prepared=prepared), "edgy_lift"
    ) == [(5.0,)]


def test_single_cohort_lift_reports_percentages(spark, prepared, store):
    cohort_df = read_trends(spark, trend_folder(store, "pattern"), "23W_fur")
    assert_same_rows(
        compute_cohort_lift(
            cohort_df, trends.read_prepared_authors(spark, prepared)
        ).drop("trend_name"),
        [
            ("EDGY", 100 / 3, 20.0, 5 / 3, 1),
            ("TRENDY", 200 / 3, 40.0, 5 / 3, 2),
            ("MAINSTREAM", 0.0, 40.0, 0.0, 3),
        ],
    )
