"""Seasonality scoring on synthetic monthly counts."""

from datetime import date

import pytest

from tests.support import create_input_df, collect_rows
from trendlift.operators import seasonality
from trendlift.operators.facts import build_weighted_facts
from trendlift.settings import STUDY_SEASONS, SeasonComparison
from trendlift.sources import schemas

MONTHS = [*STUDY_SEASONS.summer.months, *STUDY_SEASONS.winter.months, date(2022, 3, 1)]


def create_monthly_counts_df(spark, counts):
    rows = [
        ("pattern", "x", month, n) for month, n in zip(MONTHS, counts) if n is not None
    ]
    return spark.createDataFrame(
        rows, "label_type string, label_name string, month_start date, fact_count long"
    )


@pytest.mark.parametrize(
    ("series", "diff", "season"),
    [
        pytest.param([4, 4, 4, 4, 4, 4], 0.0, None, id="constant"),
        pytest.param(
            [1, 1, 1, 2, 2, 2, 101],
            0.01,
            None,
            id="scaled by a peak outside the seasons",
        ),
        pytest.param(
            [0, 0, 0, 3, 3, 3, 10], 0.3, None, id="exactly on the upper bound"
        ),
        pytest.param(
            [4, 4, 4, 1, 2, 0, 10], -0.3, None, id="exactly on the lower bound"
        ),
        pytest.param([0, 0, 0, 3, 3, 4, 10], 1 / 3, "23W", id="just past the bound"),
        pytest.param(
            [8, None, 4, 0, 0, 0], -0.75, "23S", id="a month without data is left out"
        ),
        pytest.param(
            [None, None, None, 1, 5, 9], None, None, id="a season without data"
        ),
    ],
)
def test_seasonal_difference(spark, series, diff, season):
    scores = seasonality.score_seasonality(create_monthly_counts_df(spark, series))
    assert collect_rows(scores, "diff", "season") == [(diff, season)]


def test_swapping_seasons_negates_difference(spark):
    swapped = SeasonComparison(STUDY_SEASONS.winter, STUDY_SEASONS.summer)
    monthly_counts = create_monthly_counts_df(spark, [1, 7, 3, 9, 4, 8, 2])
    assert (
        seasonality.score_seasonality(monthly_counts, swapped).first()["diff"]
        == -10 / 24
    )
    assert seasonality.score_seasonality(monthly_counts).first()["diff"] == 10 / 24


@pytest.mark.parametrize("stored_as", ["timestamp_ntz", "date", "string"])
def test_membership_includes_authors_who_posted_out_of_season(spark, stored_as):
    days = {
        1: "2023-12-01",
        2: "2023-12-02",
        None: "2023-12-03",
        4: "2023-07-01",
        5: None,
    }
    posts = create_input_df(
        spark, schemas.POSTS, [(a, 1, 1, "", 0, 0, day) for a, day in days.items()]
    )
    facts = build_weighted_facts(
        posts, create_input_df(spark, schemas.LABELS, [(1, "pattern", "fur")])
    )
    facts = facts.withColumn(
        "post_publication_date", facts.post_publication_date.cast(stored_as)
    )
    members = seasonality.get_seasonal_trend_members(facts, ["pattern"]).filter(
        "trend_name = '23W_fur'"
    )
    in_season_by_author = dict(collect_rows(members, "authorid", "posted_in_season"))
    assert in_season_by_author == {1: True, 2: True, None: True, 4: False, 5: False}
