"""Skew-resistant window computations that split large groups across tasks.

A standard window sorts each group on one executor. Here the rows are range-partitioned instead,
the window is computed within each partition, and one summary row per group and partition carries
state to later partitions. Group columns must not be null, and the sort key should be unique
within a group, since range partitioning cannot split tied rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendlift.skew import HotKeys
from trendlift.sources.scratch import materialize

Order = Sequence[Column | str]

_TEMP_COLUMNS = ("_value", "_slice", "_position", "_carried")
_TOP_K_SHARDS = 256


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the group's exclusive prefix sum of ``value``, and ``<output_col>_total``."""
    if not group_cols:
        single_group = df.withColumn("_whole", F.lit(0))
        return with_prefix_sum(
            single_group, ["_whole"], order_by, value, output_col
        ).drop("_whole")
    partitioned = _range_partition(df, group_cols, order_by, value)
    partition_offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(F.sum("_value").alias("_value"))
        .select(
            *group_cols,
            "_slice",
            F.sum("_value")
            .over(_preceding_rows_window(group_cols, ["_slice"]))
            .alias("_carried"),
            F.sum("_value")
            .over(Window.partitionBy(*group_cols))
            .alias(f"{output_col}_total"),
        )
    )
    local_sum = F.sum("_value").over(
        _preceding_rows_window([*group_cols, "_slice"], ["_position"])
    )
    return (
        partitioned.join(partition_offsets, [*group_cols, "_slice"])
        .withColumn(
            output_col, F.zeroifnull("_carried") + F.coalesce(local_sum, F.lit(0))
        )
        .drop(*_TEMP_COLUMNS)
    )


def with_row_index(
    df: DataFrame, order_by: Order, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, a zero-based index per group, and the group size ``<output_col>_total``."""
    return with_prefix_sum(df, group_cols, order_by, F.lit(1), output_col)


def with_previous_non_null(
    df: DataFrame,
    key: str,
    order_by: Order,
    value: Column,
    output_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value`` among the preceding rows with the same key.

    Only ``hot_keys`` are range-partitioned; other keys fit in one task and use a standard window.
    """
    previous_value = F.last(value, ignorenulls=True).over(
        _preceding_rows_window([key], order_by)
    )
    if not hot_keys:
        return df.withColumn(output_col, previous_value)
    df = materialize(df)
    is_hot = F.col(key).isin(list(hot_keys))
    partitioned = _range_partition(df.filter(is_hot), [key], order_by, value)
    last_non_null = F.last("_value", ignorenulls=True)
    non_null_position = F.when(F.col("_value").isNotNull(), F.col("_position"))
    carry_over = (
        partitioned.groupBy(key, "_slice")
        .agg(F.max_by("_value", non_null_position).alias("_value"))
        .select(
            key,
            "_slice",
            last_non_null.over(_preceding_rows_window([key], ["_slice"])).alias(
                "_carried"
            ),
        )
    )
    local_previous = last_non_null.over(
        _preceding_rows_window([key, "_slice"], ["_position"])
    )
    hot_df = partitioned.join(carry_over, [key, "_slice"]).withColumn(
        output_col, F.coalesce(local_previous, "_carried")
    )
    return (
        df.filter(~is_hot)
        .withColumn(output_col, previous_value)
        .unionByName(hot_df.drop(*_TEMP_COLUMNS))
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` at any cardinality, averaging the two middle values."""
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    cumulative_counts = with_prefix_sum(
        histogram, group_cols, [value_col], F.col("count"), "below"
    )
    count_below = F.col("below")
    total = F.col("below_total")
    is_middle_value = (2 * count_below <= total) & (
        2 * (count_below + F.col("count")) >= total
    )
    return (
        cumulative_counts.filter(is_middle_value)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``rank_col``.

    Spark keeps ``k`` rows per group in every input task. These partial results are first merged
    per shard, so the final task's input is bounded regardless of the number of input tasks.
    """
    shard_rank = F.row_number().over(
        Window.partitionBy(*group_cols, "_shard").orderBy(*order_by)
    )
    group_rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("_shard", F.spark_partition_id() % _TOP_K_SHARDS)
        .withColumn(rank_col, shard_rank)
        .filter(F.col(rank_col) <= k)
        .withColumn(rank_col, group_rank)
        .filter(F.col(rank_col) <= k)
        .drop("_shard")
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, value: Column
) -> DataFrame:
    # Range bounds are resampled on every evaluation, so materialize to keep the partitions stable.
    return materialize(
        df.withColumn("_value", value)
        .repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def _preceding_rows_window(group_cols: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
