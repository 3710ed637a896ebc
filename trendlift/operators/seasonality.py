"""Monthly label volumes and the summer vs. winter comparison that detects seasonal trends.

The facts are aggregated once to one row per label and month. Downstream steps use that table,
whose size depends on label cardinality and the number of months, not on the size of the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.dates import in_season, month_start
from trendlift.functions.numbers import Ratio, as_fraction, safe_ratio, to_wide_decimal
from trendlift.operators.facts import fact_count, filter_label_types, published_at
from trendlift.settings import LABEL, STUDY_SEASONS, SeasonComparison
from trendlift.sources.scratch import lookup_join, materialize


def count_monthly_facts(facts: DataFrame) -> DataFrame:
    """Compute ``fact_count`` per label and ``month_start``, skipping null types, names and dates."""
    return (
        facts.withColumn("month_start", month_start(published_at(facts)))
        .filter(
            "label_type IS NOT NULL AND label_name IS NOT NULL AND month_start IS NOT NULL"
        )
        .groupBy(*LABEL, "month_start")
        .agg(fact_count(facts))
    )


def build_label_series(monthly_counts: DataFrame) -> DataFrame:
    """Zero-fill each label's monthly counts and min-max scale them to the range 0 to 1.

    Only months with at least one fact of the label's type are filled, so a detector outage is
    not treated as zero volume. ``scaled_count`` is ``rise / span``.
    """
    months = F.collect_set("month_start").over(Window.partitionBy("label_type"))
    counts_by_month = F.map_from_entries(
        F.collect_list(F.struct("month_start", "fact_count"))
    )
    label_window = Window.partitionBy(*LABEL)
    min_count = F.min("fact_count").over(label_window)
    max_count = F.max("fact_count").over(label_window)
    return (
        monthly_counts.withColumn("months", months)
        .groupBy(*LABEL)
        .agg(F.first("months").alias("months"), counts_by_month.alias("by_month"))
        .select(*LABEL, "by_month", F.explode("months").alias("month_start"))
        .withColumn(
            "fact_count", F.zeroifnull(F.try_element_at("by_month", "month_start"))
        )
        .drop("by_month")
        .withColumns(
            {
                "rise": F.col("fact_count") - min_count,
                "span": F.greatest(max_count - min_count, F.lit(1)),
            }
        )
        .withColumn("scaled_count", F.col("rise") / F.col("span"))
    )


def score_seasonality(
    monthly_counts: DataFrame, seasons: SeasonComparison = STUDY_SEASONS
) -> DataFrame:
    """Compute each label's mean scaled volume per season, their ``diff``, and any ``season``."""
    month = F.col("month_start")
    scores = _compute_seasonal_diff(
        build_label_series(monthly_counts),
        LABEL,
        in_season(month, seasons.summer),
        in_season(month, seasons.winter),
    )
    return scores.withColumn(
        "season",
        _classify_season(seasons.threshold, seasons.summer.name, seasons.winter.name),
    )


def rank_by_season(scores: DataFrame) -> DataFrame:
    """Rank labels within each type by ascending ``diff``, strongest summer seasonality first."""
    rank_window = Window.partitionBy("label_type").orderBy(
        _diff_ratio().sort_key().asc_nulls_last(), "label_name"
    )
    return scores.withColumn("label_rank", F.row_number().over(rank_window))


def find_seasonal_labels(
    monthly_counts: DataFrame, seasons: SeasonComparison = STUDY_SEASONS
) -> DataFrame:
    """Return the seasonal labels with their ``season``, ``diff`` and total ``fact_count``."""
    seasonal_labels = score_seasonality(monthly_counts, seasons).filter(
        F.col("season").isNotNull()
    )
    return seasonal_labels.select(*LABEL, "season", "diff", "fact_count")


def get_seasonal_trend_members(
    facts: DataFrame,
    label_types: Sequence[str],
    seasons: SeasonComparison = STUDY_SEASONS,
) -> DataFrame:
    """Return one row per seasonal label of the given types and author who posted it.

    Membership ignores the date: an author who posts a winter label once in July is a member.
    ``posted_in_season`` flags members who posted it during its season. The facts are read twice.
    """
    facts = filter_label_types(facts, *label_types)
    seasonal_labels = materialize(
        find_seasonal_labels(count_monthly_facts(facts), seasons).select(
            *LABEL, "season"
        )
    )
    published = published_at(facts)
    is_in_season = F.when(
        F.col("season") == seasons.summer.name, in_season(published, seasons.summer)
    )
    is_in_season = F.coalesce(
        is_in_season.otherwise(in_season(published, seasons.winter)), F.lit(False)
    )
    return (
        lookup_join(facts, seasonal_labels, LABEL)
        .groupBy(*LABEL, "season", "authorid")
        .agg(F.bool_or(is_in_season).alias("posted_in_season"))
        .select(F.concat("season", F.lit("_"), "label_name").alias("trend_name"), "*")
    )


def detect_yearly_seasons(
    monthly_counts: DataFrame, threshold: float = STUDY_SEASONS.threshold
) -> DataFrame:
    """Detect seasonal labels per year; ``recurring`` flags the same season in the previous year."""
    month = F.month("month_start")
    in_summer = month.isin([day.month for day in STUDY_SEASONS.summer.months])
    in_winter = month.isin([day.month for day in STUDY_SEASONS.winter.months])
    # January belongs to the winter that began in the previous year.
    series = build_label_series(monthly_counts).withColumn(
        "season_year", F.year(F.add_months("month_start", -1))
    )
    previous_season_year = F.lag("season_year").over(
        Window.partitionBy(*LABEL, "season").orderBy("season_year")
    )
    return (
        _compute_seasonal_diff(series, [*LABEL, "season_year"], in_summer, in_winter)
        .select(
            *LABEL,
            "season_year",
            _classify_season(threshold, "S", "W").alias("season"),
            "diff",
        )
        .filter(F.col("season").isNotNull())
        .withColumn(
            "recurring", previous_season_year.eqNullSafe(F.col("season_year") - 1)
        )
    )


def detect_seasons_by_author_share(
    facts: DataFrame, seasons: SeasonComparison = STUDY_SEASONS, min_ratio: float = 1.3
) -> DataFrame:
    """Detect seasonality from the share of a label type's active authors who post each label.

    Authors are counted once per season, so high-volume accounts and panel growth cannot create
    a trend. A label is seasonal if one season's share is at least ``min_ratio`` times the other's.
    """
    published = published_at(facts)
    periods = {
        "summer": in_season(published, seasons.summer),
        "winter": in_season(published, seasons.winter),
    }
    label_authors = materialize(
        facts.filter(
            F.col("authorid").isNotNull() & (periods["summer"] | periods["winter"])
        )
        .groupBy(*LABEL, "authorid")
        .agg(
            *(
                F.bool_or(in_period).alias(period)
                for period, in_period in periods.items()
            )
        )
    )
    active_author_counts = (
        label_authors.groupBy("label_type", "authorid")
        .agg(*(F.bool_or(period).alias(period) for period in periods))
        .groupBy("label_type")
        .agg(
            *(F.greatest(F.count_if(p), F.lit(1)).alias(f"{p}_active") for p in periods)
        )
    )
    numerator, denominator = as_fraction(min_ratio).as_integer_ratio()
    summer_scaled = to_wide_decimal("summer_authors") * to_wide_decimal("winter_active")
    winter_scaled = to_wide_decimal("winter_authors") * to_wide_decimal("summer_active")
    season = F.when(
        winter_scaled * denominator >= summer_scaled * numerator, seasons.winter.name
    ).when(
        summer_scaled * denominator >= winter_scaled * numerator, seasons.summer.name
    )
    return (
        label_authors.groupBy(*LABEL)
        .agg(*(F.count_if(period).alias(f"{period}_authors") for period in periods))
        .join(active_author_counts, "label_type")
        .select(
            *LABEL,
            *(f"{period}_authors" for period in periods),
            *(
                safe_ratio(f"{p}_authors", f"{p}_active").alias(f"{p}_share")
                for p in periods
            ),
            season.alias("season"),
        )
    )


def _compute_seasonal_diff(
    series: DataFrame, keys: Sequence[str], in_summer: Column, in_winter: Column
) -> DataFrame:
    """Compute winter mean minus summer mean as an integer ratio; null if a season has no months."""
    sums = series.groupBy(*keys, "span").agg(
        F.sum("fact_count").alias("fact_count"),
        F.sum(F.when(in_summer, F.col("rise"))).alias("summer_rise"),
        F.sum(F.when(in_winter, F.col("rise"))).alias("winter_rise"),
        F.sum(F.when(in_summer, 1)).alias("summer_months"),
        F.sum(F.when(in_winter, 1)).alias("winter_months"),
    )
    return sums.selectExpr(
        *keys,
        "fact_count",
        "summer_rise / (summer_months * span) AS summer_mean",
        "winter_rise / (winter_months * span) AS winter_mean",
        "winter_rise * summer_months - summer_rise * winter_months AS diff_numerator",
        "summer_months * winter_months * span AS diff_denominator",
    ).withColumn("diff", _diff_ratio().value())


def _diff_ratio() -> Ratio:
    return Ratio(F.col("diff_numerator"), F.col("diff_denominator"))


def _classify_season(threshold: float, summer_name: str, winter_name: str) -> Column:
    difference = _diff_ratio()
    return F.when(difference.above(threshold), winter_name).when(
        difference.below(-threshold), summer_name
    )
