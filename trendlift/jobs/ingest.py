"""Ingest warehouse data into a directory of raw Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from trendlift.operators.quality import column_profile
from trendlift.session import run_concurrently
from trendlift.sources import files
from trendlift.sources.schemas import WAREHOUSE_TABLES
from trendlift.sources.tables import write_table
from trendlift.sources.warehouse import FolderWarehouse, Warehouse


def snapshot_tables(
    spark: SparkSession,
    warehouse: Warehouse,
    raw_dir: str,
    tables: Sequence[str] = WAREHOUSE_TABLES,
) -> DataFrame:
    """Snapshot full tables under their lowercase names, overwriting previous snapshots.

    All sources are opened before any write, so an unreadable one leaves existing snapshots intact.
    Returns the row and null counts of each written column.
    """
    _validate_target_folder(spark, warehouse, raw_dir)
    sources = {name.lower(): warehouse.table(spark, name) for name in tables}
    snapshots = run_concurrently(
        spark,
        [
            partial(write_table, source, raw_dir, name)
            for name, source in sources.items()
        ],
    )
    return reduce(DataFrame.unionByName, map(column_profile, snapshots, sources))


def extract_query(
    spark: SparkSession,
    warehouse: Warehouse,
    query: str,
    output_dir: str,
    table_name: str,
    split_by: str | None = None,
) -> DataFrame:
    """Run a SELECT on the warehouse, write the result, and return the written table."""
    _validate_target_folder(spark, warehouse, output_dir)
    return write_table(warehouse.query(spark, query, split_by), output_dir, table_name)


def _validate_target_folder(
    spark: SparkSession, warehouse: Warehouse, target_dir: str
) -> None:
    if not isinstance(warehouse, FolderWarehouse):
        return
    if files.qualify_path(spark, warehouse.folder) == files.qualify_path(
        spark, target_dir
    ):
        raise ValueError(
            f"{target_dir} is the warehouse itself; choose another target folder"
        )
