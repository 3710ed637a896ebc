"""Monthly forecasts of cumulative label adoption by author segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.dates import month_start
from trendlift.operators.adoption import count_adoptions, get_known_segment_members
from trendlift.settings import BASELINE, LABEL
from trendlift.skew import cross_join_options
from trendlift.sources.scratch import materialize

_RECENT_MONTHS = 6

# Pseudo-counts that shrink a rare label's growth towards the overall growth, and a segment's recent
# share of a label's adoptions towards its all-time share.
_GROWTH_PRIOR = 200.0
_SHARE_PRIOR = 40.0


def forecast_adoption(
    cohorts: DataFrame,
    authors: DataFrame,
    cutoff: date | str,
    horizon_months: int = 4,
    segment_column: str = BASELINE,
) -> DataFrame:
    """Forecast cumulative month-end adopters per label and segment, from the ``cutoff`` month on.

    Only adoptions before that month are used. A label's new adopters are forecast as its count in
    the same month a year earlier, times its year-over-year growth. Labels with too little history
    use their recent monthly average. New adopters are allocated to segments by their recent share.
    """
    if not 1 <= horizon_months <= 12:
        raise ValueError("the horizon must be from 1 to 12 months")
    start = F.trunc(F.lit(str(cutoff)).cast("date"), "month")
    month = (
        F.months_between(month_start(F.col("first_posted")), start)
        .cast("int")
        .alias("month")
    )
    segment_members = materialize(get_known_segment_members(authors, segment_column))
    history = materialize(
        count_adoptions(cohorts, segment_members, month).filter("month < 0")
    )

    def sum_adoptions(first_month: int, months: int) -> str:
        return f"sum(if(month >= {first_month} AND month < {first_month + months}, count, 0))"

    recent, year_ago = (
        sum_adoptions(-lag - _RECENT_MONTHS, _RECENT_MONTHS) for lag in (0, 12)
    )
    is_established = "min(month) < -12"
    overall_growth = (
        history.groupBy(*LABEL)
        .agg(
            F.expr(f"if({is_established}, array({recent}, {year_ago}), NULL) AS totals")
        )
        .selectExpr("coalesce(try_divide(sum(totals[0]), sum(totals[1])), 1)")
        .first()[0]
    )
    growth = f"({recent} + {_GROWTH_PRIOR * overall_growth}D) / ({year_ago} + {_GROWTH_PRIOR}D)"
    monthly_avg = f"{recent} / least(-min(month), {_RECENT_MONTHS})"
    monthly_gains = ", ".join(
        f"if({is_established}, {sum_adoptions(month_offset - 12, 1)} * {growth}, {monthly_avg})"
        for month_offset in range(horizon_months)
    )
    label_forecasts = history.groupBy(*LABEL).agg(
        F.expr(f"array({monthly_gains}) AS gains"),
        F.expr(f"{recent} AS all_recent"),
        F.expr("sum(count) AS all_past"),
    )
    segment_adoptions = history.groupBy(*LABEL, "segment").agg(
        F.expr(f"{recent} AS recent"), F.expr("sum(count) AS past_adopters")
    )
    segment_sizes = segment_members.groupBy("segment").agg(
        F.count("*").alias("segment_size")
    )
    prior = _SHARE_PRIOR * F.col("past_adopters") / F.col("all_past")
    share = (F.col("recent") + prior) / (F.col("all_recent") + _SHARE_PRIOR)
    cumulative_gain = F.sum("gain").over(
        Window.partitionBy(*LABEL, "segment").orderBy("ahead")
    )
    forecast_adopters = F.least(
        F.col("past_adopters") + cumulative_gain * share, "segment_size"
    )
    return (
        cross_join_options(label_forecasts, segment_sizes, "label_name")
        .join(segment_adoptions, [*LABEL, "segment"], "left")
        .fillna({"recent": 0, "past_adopters": 0})
        .select("*", F.posexplode("gains").alias("ahead", "gain"))
        .select(
            *LABEL,
            "segment",
            F.add_months(start, F.col("ahead")).alias("month_start"),
            "segment_size",
            "past_adopters",
            forecast_adopters.alias("forecast_adopters"),
            (forecast_adopters / F.col("segment_size")).alias("forecast_rate"),
        )
    )
