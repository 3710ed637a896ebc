"""Temporary tables materialized in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from urllib.parse import unquote
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.session import setting
from trendlift.skew import spread_join
from trendlift.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

BROADCAST_BYTES = 8 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_temp_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors. It is deleted on application exit."""
    return files.join_path(_get_run_folder(spark), f"{purpose}-{uuid4().hex}")


def materialize(frame: DataFrame, **options: object) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table with the given ``options`` and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table is
    columnar and has accurate size statistics, which Spark uses to plan broadcast joins.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.options(**options).parquet(path)
    if (temp_paths := _scoped_temp_paths.get()) is not None:
        temp_paths.append(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _table_paths[table] = path
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. They must not be read afterwards.

    Other DataFrames are ignored, so an iterative job can safely pass its initial input too.
    """
    for table in tables:
        if path := _table_paths.pop(table, None):
            _delete_path(table.sparkSession, path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables created by `materialize` in this context and delete them on exit.

    Temporary tables are otherwise deleted on application exit, which a stream never reaches.
    """
    temp_paths: list[str] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for path in temp_paths:
            _delete_path(spark, path)


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to materialize its result and delete its temp tables and shuffle files.

    The operator's first argument must be a DataFrame. Shuffle files are deleted after each step,
    so peak disk usage is that of the largest step rather than the sum of all steps.
    """

    @wraps(operator)
    def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
        spark = frame.sparkSession
        outer_temp_paths = _scoped_temp_paths.get()
        with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"), short_lived_tables(spark):
            result = operator(frame, *args, **kwargs)
            _scoped_temp_paths.set(outer_temp_paths)
            return materialize(result)

    return wrapper


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table on a low-cardinality key.

    ``table`` should be file-backed, optionally with a filter or projection. A regular shuffle join
    on such a key (e.g. a label) would be heavily skewed, so the table is broadcast if its files
    are small. Otherwise the hot keys are salted, which requires an extra pass over ``rows``.
    """
    folders = {unquote(path).rpartition("/")[0] for path in table.inputFiles()}
    join_keys = [on] if isinstance(on, str) else list(on)
    if (
        0
        < sum(files.get_size_bytes(table.sparkSession, folder) for folder in folders)
        <= BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(table), join_keys, how)
    return spread_join(rows, table, join_keys, how)


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendlift-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    root = _get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _run_folders:
        folder = files.join_path(root, f"trendlift-{uuid4().hex}")
        files.create_temp_folder(spark, folder)
        _run_folders[cache_key] = folder
    return _run_folders[cache_key]
