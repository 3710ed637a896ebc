"""Read and write named Parquet tables stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.functions.labels import safe_partition_value
from trendlift.sources import files, schemas

# Derived partition column of a partitioned table. The source column is kept unchanged.
PART = "part"


class MissingTableError(FileNotFoundError):
    """Raised when an input table does not exist or its write did not complete."""


def table_path(folder: str, name: str) -> str:
    return files.join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table exactly as stored."""
    path = table_path(folder, name)
    if not files.exists(spark, path):
        raise MissingTableError(f"table {name} not found at {path}")
    return spark.read.parquet(path)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, normalising and validating its column names."""
    return schemas.conform_to_schema(read_table(spark, folder, name), name)


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table, overwriting any existing one with that name, and read it back."""
    path = table_path(folder, name)
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_partitioned_table(
    frame: DataFrame, path: str, partition_by: str, rebalance: bool = False
) -> None:
    """Write a table partitioned by a column, replacing all existing partitions.

    Use ``rebalance`` for high-cardinality columns. At the cost of a shuffle, small partitions get
    one file each while large ones are still written by multiple tasks.
    """
    partitioned = frame.withColumn(PART, safe_partition_value(F.col(partition_by)))
    if rebalance:
        partitioned = partitioned.hint("rebalance", PART)
    write_partitioned_parquet(partitioned, path, PART, mode="overwrite")


def write_partitioned_parquet(
    frame: DataFrame, path: str, partition_by: str, mode: str = "error"
) -> None:
    """Write Parquet partitioned by a column. The output is readable even if it has no rows."""
    writer = frame.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(partition_by).parquet(path)
    if not files.glob_paths(frame.sparkSession, path, f"{partition_by}=*"):
        # An empty partitioned write creates no data files, so add one to preserve the schema.
        frame.filter(F.lit(False)).write.mode("append").parquet(path)


def read_partitioned_table(
    spark: SparkSession, path: str, column: str, value: str | None = None
) -> DataFrame:
    """Read a table written by `write_partitioned_table`, or an unpartitioned one.

    If ``value`` is given, return only the rows where ``column`` equals it.
    """
    if not files.exists(spark, path):
        raise MissingTableError(f"no table at {path}")
    frame = spark.read.parquet(path)
    if value is not None:
        frame = frame.filter(F.col(column) == value)
        if PART in frame.columns:
            frame = frame.filter(F.col(PART) == safe_partition_value(F.lit(value)))
    return frame.drop(PART)
