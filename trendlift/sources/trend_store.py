"""Trend membership storage: one folder per label type, partitioned by trend."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.sources import files
from trendlift.sources.tables import (
    MissingTableError,
    read_partitioned_table,
    write_partitioned_table,
)


def trend_folder(store_path: str, label_type: str) -> str:
    """Return the path of the folder containing a label type's trends."""
    if not label_type or label_type[0] in "._":
        raise ValueError(f"{label_type!r} cannot name a trend folder")
    return files.join_path(store_path, quote(label_type, safe=""))


def write_trends(members: DataFrame, store_path: str, label_type: str) -> DataFrame:
    """Overwrite the trends of one label type and read them back. Other types are unaffected."""
    folder = trend_folder(store_path, label_type)
    members_with_type = members.withColumn("label_type", F.lit(label_type))
    write_partitioned_table(members_with_type, folder, "trend_name", rebalance=True)
    return read_trends(members.sparkSession, folder)


def read_trends(
    spark: SparkSession, folder: str, trend_name: str | None = None
) -> DataFrame:
    """Read the members of all trends in a folder, optionally filtered to ``trend_name``.

    Also supports folders written by other tools, with one ``<trend name>.parquet`` file per trend.
    """
    if files.is_write_complete(spark, folder):
        return read_partitioned_table(spark, folder, "trend_name", trend_name)
    members = _read_trend_files(spark, folder)
    return (
        members
        if trend_name is None
        else members.filter(F.col("trend_name") == trend_name)
    )


def read_all_trends(spark: SparkSession, store_path: str) -> DataFrame:
    """Read ``label_type``, ``trend_name`` and ``authorid`` for all trends in the store."""
    folders = [
        path.removesuffix("/_SUCCESS")
        for path in files.glob_paths(spark, store_path, "*/_SUCCESS")
    ]
    if not folders:
        raise MissingTableError(f"no trends are stored under {store_path}")
    members, *remaining_frames = (
        read_trends(spark, folder).select("label_type", "trend_name", "authorid")
        for folder in folders
    )
    for frame in remaining_frames:
        members = members.unionByName(frame)
    return members


def _read_trend_files(spark: SparkSession, folder: str) -> DataFrame:
    if not files.glob_paths(spark, folder, "*.parquet"):
        raise MissingTableError(f"no finished trends at {folder}")
    hidden_files = files.glob_paths(spark, folder, "[_.]*.parquet")
    if hidden_files:
        raise ValueError(
            f"Spark skips files whose names start with '_' or '.': {hidden_files}"
        )
    # Spark percent-encodes file names but leaves "+" as is; escape it so it isn't read as a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return (
        spark.read.option("pathGlobFilter", "*.parquet")
        .parquet(folder)
        .select(
            F.regexp_replace(file_name, r"\.parquet\z", "").alias("trend_name"),
            "authorid",
        )
    )
