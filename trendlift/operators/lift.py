"""Lift: how over-represented a segment is among a trend's authors, P(segment | trend) / P(segment).

``members`` has one row per trend and ``authorid``. ``authors`` is the population: every row
counts, including duplicates and authors without posts, weighted by ``author_rows`` if that column
is present. A segmentation is any low-cardinality column of ``authors``; null values belong to no
segment.

All trends and segmentations share a single join on ``authorid``. Both sides have only a few rows
per author, and downstream steps operate on aggregated counts.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.numbers import Ratio, safe_ratio
from trendlift.functions.statistics import lift_ratio
from trendlift.settings import BASELINE
from trendlift.sources.schemas import require_columns

TREND_KEY = ("trend_name",)

# Segment columns, optionally mapped to their output names.
Columns = Sequence[str] | Mapping[str, str]


def unpivot_segments(
    df: DataFrame, id_columns: Sequence[str], segmentations: Columns
) -> DataFrame:
    """Unpivot segment columns into ``segmentation`` and ``segment`` strings; NaN becomes null."""
    float_columns = {
        name.lower() for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    entries = []
    for column in segmentations:
        name = segmentations[column] if isinstance(segmentations, Mapping) else column
        value = (
            F.nanvl(column, F.lit(None))
            if column.lower() in float_columns
            else F.col(column)
        )
        entries.append(
            F.struct(
                F.lit(name).alias("segmentation"), value.cast("string").alias("segment")
            )
        )
    return df.select(*id_columns, F.inline(F.array(*entries)))


def with_author_weights(authors: DataFrame) -> DataFrame:
    """Add an ``author_rows`` weight of 1 unless the population is already aggregated."""
    if "author_rows" in authors.columns:
        return authors
    return authors.withColumn("author_rows", F.lit(1))


def count_population_by(authors: DataFrame, *columns: Column | str) -> DataFrame:
    """Sum ``author_rows`` grouped by the given columns."""
    return (
        with_author_weights(authors)
        .groupBy(*columns)
        .agg(F.sum("author_rows").alias("author_rows"))
    )


def get_segment_members(authors: DataFrame, segmentations: Columns) -> DataFrame:
    """Return each segment's distinct authors; conflicting rows put an author in several."""
    unpivoted = unpivot_segments(authors, ["authorid"], segmentations)
    return unpivoted.filter(F.col("segment").isNotNull()).distinct()


def compute_segment_distribution(
    authors: DataFrame, segmentations: Columns
) -> DataFrame:
    """Compute ``segment_size``, ``population_size`` and ``overall_share`` for each segment."""
    cell_counts = count_population_by(authors, *segmentations)
    population_size = F.sum("segment_size").over(Window.partitionBy("segmentation"))
    return (
        unpivot_segments(cell_counts, ["author_rows"], segmentations)
        .filter(F.col("segment").isNotNull())
        .groupBy("segmentation", "segment")
        .agg(F.sum("author_rows").alias("segment_size"))
        .withColumn("population_size", population_size)
        .withColumn("overall_share", F.col("segment_size") / F.col("population_size"))
    )


def join_member_segments(
    members: DataFrame, authors: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join segments and ``author_rows``; unmatched members get null segments and weight 1."""
    joined = members.join(
        count_population_by(authors, "authorid", *columns), "authorid", "left"
    )
    return joined.fillna({"author_rows": 1})


def count_members_by_cell(
    members: DataFrame,
    authors: DataFrame,
    columns: Sequence[str],
    trend: Sequence[str] = TREND_KEY,
) -> DataFrame:
    """Count ``members`` per trend and combination of values in the given author columns."""
    member_segments = join_member_segments(
        members.select(*trend, "authorid"), authors, columns
    )
    return member_segments.groupBy(*trend, *columns).agg(
        F.sum("author_rows").alias("members")
    )


def compute_segment_lift(
    members: DataFrame,
    authors: DataFrame,
    segmentations: Sequence[str] = (BASELINE,),
    trend: Sequence[str] = TREND_KEY,
) -> DataFrame:
    """Compute lift per trend, segmentation and population segment, even if it has no members.

    ``members`` counts the trend's members in the segment, ``cohort_size`` counts those in any
    segment, and ``total`` also includes unsegmented members. ``trend_share`` and ``lift`` are
    derived from these counts and the output of `compute_segment_distribution`.
    """
    population, columns = _alias_segment_columns(authors, segmentations)
    cell_counts = count_members_by_cell(members, population, list(columns), trend)
    return compute_lift_from_cells(cell_counts, population, columns, trend)


def compute_lift_from_cells(
    cell_counts: DataFrame,
    authors: DataFrame,
    segmentations: Columns,
    trend: Sequence[str] = TREND_KEY,
    keep_trends: bool = False,
) -> DataFrame:
    """Compute the `compute_segment_lift` result from the output of `count_members_by_cell`.

    If the population has no segments, ``keep_trends`` keeps one row per trend with a null segment.
    """
    has_segment = F.col("segment").isNotNull()
    trend_counts = (
        unpivot_segments(cell_counts, [*trend, "members"], segmentations)
        .groupBy(*trend, "segmentation", "segment")
        .agg(F.sum("members").alias("members"))
        .groupBy(*trend, "segmentation")
        .agg(
            F.sum("members").alias("total"),
            F.sum(F.when(has_segment, F.col("members")).otherwise(0)).alias(
                "cohort_size"
            ),
            F.map_from_entries(
                F.collect_list(F.when(has_segment, F.struct("segment", "members")))
            ).alias("by_segment"),
        )
    )
    distribution = compute_segment_distribution(authors, segmentations)
    return (
        trend_counts.join(
            distribution, "segmentation", "left" if keep_trends else "inner"
        )
        .withColumn("members", F.zeroifnull(F.try_element_at("by_segment", "segment")))
        .drop("by_segment")
        .withColumns(
            {
                "trend_share": safe_ratio("members", "cohort_size"),
                "lift": lift_ratio().value(),
            }
        )
    )


def with_max_lift(lifts: DataFrame, trend: Sequence[str] = TREND_KEY) -> DataFrame:
    """Add each trend's maximum lift per segmentation; null if no member has a segment."""
    max_lift = F.max(F.when(F.col("members") > 0, F.col("lift")))
    return lifts.withColumn(
        "max_lift", max_lift.over(Window.partitionBy(*trend, "segmentation"))
    )


def max_lift_ratio() -> Ratio:
    """Return the ``max_lift`` of a `summarize_trends` row as an exact fraction."""
    return Ratio(F.col("best.numerator"), F.col("best.denominator"))


def summarize_trends(lifts: DataFrame, trend: Sequence[str] = TREND_KEY) -> DataFrame:
    """Return ``total``, ``max_lift`` and ``trend_rank`` per trend and segmentation.

    The last ``trend`` column is the trend name; the others partition the ranking along with the
    segmentation. ``by_segment`` maps every segment to its share and lift.
    """
    lift = lift_ratio()
    exact_lift = F.struct(
        lift.sort_key().alias("key"),
        lift.numerator.alias("numerator"),
        lift.denominator.alias("denominator"),
    )
    measures = F.struct(F.col("trend_share").alias("share"), "lift")
    entry = F.when(F.col("segment").isNotNull(), F.struct("segment", measures))
    rank_window = Window.partitionBy(*trend[:-1], "segmentation").orderBy(
        F.col("best.key").desc_nulls_last(), trend[-1]
    )
    return (
        lifts.groupBy(*trend, "segmentation", "total")
        .agg(
            F.max(F.when(F.col("members") > 0, exact_lift)).alias("best"),
            F.map_from_entries(F.collect_list(entry)).alias("by_segment"),
        )
        .withColumns(
            {
                "max_lift": max_lift_ratio().value(),
                "trend_rank": F.row_number().over(rank_window),
            }
        )
    )


def build_lift_report(
    members: DataFrame,
    authors: DataFrame,
    segment_column: str = BASELINE,
    segments: Sequence[object] | None = None,
    max_segments: int | None = None,
) -> DataFrame:
    """Build a report of all trends ranked by maximum lift, with share and lift columns per segment.

    ``segments`` selects the segments to report, as native values or strings. It defaults to the
    population's sorted distinct values, in which case exceeding ``max_segments`` raises ValueError.
    """
    population, columns = _alias_segment_columns(authors, [segment_column])
    cell_counts = count_members_by_cell(members, population, list(columns))
    summary = summarize_trends(
        compute_lift_from_cells(cell_counts, population, columns, keep_trends=True)
    )
    if segments is None:
        segments = _collect_segment_values(population, columns, max_segments)
    segment_type = population.schema[-1].dataType
    keys = (
        F.lit(segment).try_cast(segment_type).cast("string") for segment in segments
    )
    measures = [
        F.coalesce(F.col("by_segment")[key][measure], F.lit(0.0)).alias(
            f"{prefix}_{measure}"
        )
        for key, prefix in zip(keys, _sanitize_segment_names(segments))
        for measure in ("share", "lift")
    ]
    report = summary.select("trend_name", *measures, "total", "max_lift", "trend_rank")
    return report.orderBy("trend_rank")


def compute_cohort_lift(
    members: DataFrame, authors: DataFrame, segment_column: str = BASELINE
) -> DataFrame:
    """Compare each trend's segment percentages with the population's and rank segments by lift."""
    rank_window = Window.partitionBy("trend_name").orderBy(
        lift_ratio().sort_key().desc(), "segment"
    )
    return compute_segment_lift(members, authors, [segment_column]).select(
        "trend_name",
        "segment",
        (100 * F.col("trend_share")).alias("trend_pct"),
        (100 * F.col("overall_share")).alias("overall_pct"),
        "lift",
        F.row_number().over(rank_window).alias("segment_rank"),
    )


def filter_largest_trend(members: DataFrame) -> DataFrame:
    """Return the members of the trend with the most non-null authors, breaking ties by name."""
    trend_sizes = members.groupBy("trend_name").agg(
        F.count("authorid").alias("authors")
    )
    largest_trend = trend_sizes.agg(
        F.min_by("trend_name", F.struct(-F.col("authors"), "trend_name"))
    )
    return members.filter(F.col("trend_name") == largest_trend.scalar())


def _alias_segment_columns(
    authors: DataFrame, segmentations: Sequence[str]
) -> tuple[DataFrame, Columns]:
    """Alias caller-supplied segment columns to avoid name collisions with internal columns."""
    require_columns(authors, ["authorid", *segmentations], "the author table")
    quoted = ["`" + name.replace("`", "``") + "`" for name in segmentations]
    aliases = [f"_segment_{index}" for index in range(len(quoted))]
    selected = with_author_weights(authors).select("authorid", "author_rows", *quoted)
    return selected.toDF("authorid", "author_rows", *aliases), dict(
        zip(aliases, segmentations)
    )


def _collect_segment_values(
    population: DataFrame, columns: Columns, max_segments: int | None
) -> list[str]:
    values = get_segment_members(population, columns).select("segment").distinct()
    rows = values.collect() if max_segments is None else values.take(max_segments + 1)
    if max_segments is not None and len(rows) > max_segments:
        raise ValueError(
            f"the segment column has more than {max_segments} values; use segment_lift"
        )
    return sorted(row.segment for row in rows)


def _sanitize_segment_names(segments: Sequence[object]) -> list[str]:
    """Convert segments to unique column prefixes; ``max`` is reserved for ``max_lift``."""
    prefixes: list[str] = []
    for segment in segments:
        prefix = re.sub(r"[^a-z0-9]+", "_", str(segment).lower()).strip("_")
        if not prefix[:1].isalpha() or prefix == "max":
            prefix = f"segment_{prefix}".rstrip("_")
        while prefix in prefixes:
            prefix = f"{prefix}_{len(prefixes)}"
        prefixes.append(prefix)
    return prefixes
