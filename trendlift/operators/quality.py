"""Column profiling, data quality checks and taxonomy drift detection for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.labels import is_named_label
from trendlift.functions.numbers import nan_to_null
from trendlift.operators.authors import has_invalid_follower_count
from trendlift.settings import LABEL
from trendlift.sources.schemas import AUTHOR_SEGMENTATIONS, AUTHORS, LABELS, POSTS
from trendlift.sources.taxonomy import Taxonomy


def column_profile(frame: DataFrame, table: str) -> DataFrame:
    """Return one row per column with the table's ``row_count`` and the column's ``null_count``."""
    positional_df = frame.toDF(*(f"c{index}" for index in range(len(frame.columns))))
    column_stats = [
        F.struct(
            F.lit(name.lower()).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(f"c{index}").isNull()).alias("null_count"),
        )
        for index, name in enumerate(frame.columns)
    ]
    profile = positional_df.agg(F.array(*column_stats).alias("columns"))
    return profile.select(F.lit(table.lower()).alias("table_name"), F.inline("columns"))


def check_raw_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows that preparation would drop, fan out or leave unsegmented, per table and check."""
    reports = [
        _check_rows(
            tables,
            AUTHORS,
            ["authorid"],
            missing_followers=nan_to_null(F.col("nb_followers")).isNull(),
        ),
        _check_rows(
            tables,
            AUTHOR_SEGMENTATIONS,
            ["authorid"],
            unreadable_followers=has_invalid_follower_count(),
        ),
        _check_rows(
            tables,
            POSTS,
            ["post_id", "image_id"],
            null_author=F.col("authorid").isNull(),
            missing_date=F.col("post_publication_date").isNull(),
        ),
        _check_rows(
            tables, LABELS, ["image_id", *LABEL], empty_label=F.col("label_name") == ""
        ),
        _check_referential_integrity(
            tables,
            "authorid",
            [
                (AUTHOR_SEGMENTATIONS, "unknown_author", AUTHORS),
                (POSTS, "unknown_author", AUTHORS),
            ],
        ),
        _check_referential_integrity(
            tables,
            "image_id",
            [(POSTS, "unlabelled_image", LABELS), (LABELS, "orphan_image", POSTS)],
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def label_catalog(labels: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Classify each label in the detections or the taxonomy as ``known``, ``new`` or ``unused``.

    Only taxonomy groups that match a detected label type are included; the others are label
    selections rather than types.
    """
    detected_labels = (
        labels.filter(is_named_label())
        .groupBy(*LABEL)
        .agg(
            F.count("*").alias("detections"),
            F.count_distinct("image_id").alias("images"),
        )
    )
    taxonomy_labels = (
        taxonomy.entries()
        .withColumnRenamed("label_group", "label_type")
        .filter(is_named_label())
    )
    status = F.when(F.col("detections").isNull(), "unused").when(
        F.col("times_listed").isNull(), "new"
    )
    return (
        detected_labels.join(taxonomy_labels, list(LABEL), "full")
        .withColumn(
            "type_detections",
            F.sum("detections").over(Window.partitionBy("label_type")),
        )
        .filter(F.col("type_detections") > 0)
        .select(
            *LABEL,
            "detections",
            "images",
            status.otherwise("known").alias("label_status"),
        )
        .fillna(0)
    )


def _check_rows(
    tables: Mapping[str, DataFrame],
    table: str,
    key_cols: Sequence[str],
    **checks: Column,
) -> DataFrame:
    """Run null-key, duplicate-key and row-level checks on a table in one aggregation by key."""
    per_key = (
        tables[table]
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(cond).alias(name) for name, cond in checks.items()),
        )
    )
    has_null_key = reduce(or_, (F.col(name).isNull() for name in key_cols))
    violations = {
        "null_key": F.when(has_null_key, F.col("rows")),
        "repeated_key": F.when(~has_null_key, F.col("rows") - 1),
        **{name: F.col(name) for name in checks},
    }
    return _build_check_report(
        per_key,
        [
            _check_result_struct(table, name, bad_rows, "rows")
            for name, bad_rows in violations.items()
        ],
    )


def _check_referential_integrity(
    tables: Mapping[str, DataFrame],
    key: str,
    references: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """For each (table, check, target), count the table's rows whose key is not in the target.

    Counting all tables' keys together takes one shuffle and aggregates each hot key to one row.
    """
    table_names = sorted(
        {name for table, _, target in references for name in (table, target)}
    )
    key_dfs = (
        tables[name].select(key, F.lit(index).alias("source"))
        for index, name in enumerate(table_names)
    )
    per_key = (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy(key)
        .agg(
            *(
                F.count_if(F.col("source") == index).alias(name)
                for index, name in enumerate(table_names)
            )
        )
    )
    check_results = [
        _check_result_struct(
            table,
            check_name,
            F.when(F.col(key).isNotNull() & (F.col(target) == 0), F.col(table)),
            table,
        )
        for table, check_name, target in references
    ]
    return _build_check_report(per_key, check_results)


def _check_result_struct(
    table: str, check_name: str, bad_rows: Column, row_count_col: str
) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check_name).alias("check_name"),
        F.coalesce(F.sum(bad_rows), F.lit(0)).alias("bad_rows"),
        F.coalesce(F.sum(row_count_col), F.lit(0)).alias("total_rows"),
    )


def _build_check_report(
    per_key: DataFrame, check_results: Sequence[Column]
) -> DataFrame:
    return per_key.agg(F.array(*check_results).alias("findings")).select(
        F.inline("findings")
    )
