"""Tests for statistical queries against hand-computed values on a synthetic five-author panel."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, write_input_tables
from trendlift.plans import evaluation, learning, mining, segmentation
from trendlift.sources import schemas

# Three of the five authors are MAINSTREAM, author 3 is TRENDY and author 4 is EDGY.
# Authors 1, 2 and 3 wear velo; authors 3 and 4 wear stride. Image IDs >= 900 have no matching post.
PANEL = {
    schemas.AUTHORS: [
        (1, 1000, "US"),
        (2, 2000, "us "),
        (3, 20000, "US"),
        (4, 50000, "FR"),
        (5, 4000, "FR"),
    ],
    schemas.POSTS: [
        (1, 10, 100, "", 90, 10, "2023-01-01"),
        (2, 20, 200, "", 100, None, "2023-01-11"),
        (3, 30, 300, "", 150, 50, "2023-01-31"),
        (3, 31, 301, "", 200, 0, "2023-03-01"),
        (4, 40, 400, "", 100, 0, "2023-02-01"),
    ],
    schemas.LABELS: [
        *((image_id, "shoe_brand", "velo") for image_id in (100, 200, 300)),
        *((image_id, "shoe_brand", "stride") for image_id in (301, 400)),
        *((image_id, "pattern", "fur") for image_id in range(900, 906)),
        *((image_id, "shoe", "boot") for image_id in range(901, 911)),
    ],
    schemas.FOLLOWER_UPDATES: [
        (1, 1, 1000, "2022-12-01"),
        (2, 2, 2000, "2023-02-01"),
        (3, 3, 10000, "2023-01-31"),
        (4, 3, 20000, "2023-02-15"),
        (6, 4, 50000, "2023-01-01"),
        (5, 4, 100, "2023-01-01"),
    ],
    schemas.EXPERT_TAGS: [(1, "luxury"), (2, "luxury"), (4, "sportswear")],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("worked"), PANEL)


def test_chi_squared(spark, folder):
    actual = evaluation.trend_chi_squared(spark, folder)
    assert_same_rows(
        actual.filter("segmentation = 'baseline_segmentation'").drop(
            "trend_set", "segmentation"
        ),
        [
            ("velo", 3, 0.2**2 / 1.8 + 0.4**2 / 0.6 + 0.6**2 / 0.6, 2, 0.6, False),
            ("stride", 2, 1.2**2 / 1.2 + 2 * 0.6**2 / 0.4, 2, 0.4, False),
        ],
    )


def test_lift_with_wilson_interval(spark, folder):
    lift_cols = (F.round(name, 3) for name in ("lift_low", "lift", "lift_high"))
    assert_same_rows(
        evaluation.cohort_segment_lift(spark, folder).select(
            "label_name", "segment", *lift_cols
        ),
        [
            ("velo", "MAINSTREAM", 0.346, 1.111, 1.564),
            ("velo", "TRENDY", 0.307, 1.667, 3.962),
            ("velo", "EDGY", 0.0, 0.0, 2.808),
            ("stride", "MAINSTREAM", 0.0, 0.0, 1.096),
            ("stride", "TRENDY", 0.473, 2.5, 4.527),
            ("stride", "EDGY", 0.473, 2.5, 4.527),
        ],
    )


def test_country_adjustment_removes_lift_of_us_only_brand(spark, folder):
    assert_same_rows(
        evaluation.country_adjusted_lift(spark, folder).drop("label_type"),
        [
            ("velo", "MAINSTREAM", 2, 2.0, 1.0),
            ("velo", "TRENDY", 1, 1.0, 1.0),
            ("velo", "EDGY", 0, 0.0, None),
            ("stride", "MAINSTREAM", 0, 2 / 3 + 1 / 2, 0.0),
            ("stride", "TRENDY", 1, 1 / 3, 3.0),
            ("stride", "EDGY", 1, 1 / 2, 2.0),
        ],
    )


def test_lift_uses_latest_follower_count_as_of_posting_time(spark, folder):
    assert_same_rows(
        evaluation.lift_at_posting_time(spark, folder).drop("label_type"),
        [
            ("velo", "MAINSTREAM", 2, 2.0),
            ("stride", "TRENDY", 1, 2.0),
            ("stride", "EDGY", 1, 2.0),
        ],
    )


def test_adoption_dates_and_lags(spark, folder):
    assert_same_rows(
        evaluation.segment_adoption_timing(spark, folder).drop("label_type"),
        [
            ("velo", "MAINSTREAM", 2, date(2023, 1, 1), date(2023, 1, 1), 0),
            ("velo", "TRENDY", 1, date(2023, 1, 31), date(2023, 1, 31), 30),
            ("stride", "TRENDY", 1, date(2023, 3, 1), date(2023, 3, 1), 28),
            ("stride", "EDGY", 1, date(2023, 2, 1), date(2023, 2, 1), 0),
        ],
    )


def test_association_rule_confidence_threshold_is_inclusive(spark, folder):
    assert_same_rows(
        mining.label_association_rules(spark, folder),
        [
            (["pattern:fur"], "shoe:boot", 5, 5 / 16, 5 / 6, 4 / 3),
            (["shoe:boot"], "pattern:fur", 5, 5 / 16, 1 / 2, 4 / 3),
        ],
    )


def test_engagement_rates_and_tertiles(spark, folder):
    assert_same_rows(
        segmentation.engagement_rate_segments(spark, folder),
        [
            (1, 1000.0, 1, 100, 0.1, "HIGH"),
            (2, 2000.0, 1, 100, 0.05, "MEDIUM"),
            (3, 20000.0, 2, 400, 0.01, "LOW"),
            (4, 50000.0, 1, 100, 0.002, "LOW"),
        ],
    )


def test_label_propagation_approaches_fixed_point_for_untagged_author(spark, folder):
    # Each iteration updates author 3's luxury score x to ((2 + x) / 3 + x / 2) / 2.
    luxury_score = 4 / 7 + (1 / 2 - 4 / 7) * (5 / 12) ** 10
    assert_same_rows(
        learning.propagate_expert_categories(spark, folder).filter("authorid >= 3"),
        [
            (3, "luxury", luxury_score, 1.0, False),
            (3, "sportswear", 1 - luxury_score, 1.0, False),
            (4, "luxury", 0.0, None, True),
            (4, "sportswear", 1.0, None, True),
        ],
    )
