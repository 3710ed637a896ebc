"""Warehouse readers for raw tables in a JDBC database or a folder of Parquet exports."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from trendlift.sources import files, schemas
from trendlift.sources.tables import read_table, table_path

URL_ENV_VAR = "TRENDLIFT_WAREHOUSE_URL"
USER_ENV_VAR = "TRENDLIFT_WAREHOUSE_USER"
PASSWORD_ENV_VAR = "TRENDLIFT_WAREHOUSE_PASSWORD"
OPTIONS_ENV_VAR = "TRENDLIFT_WAREHOUSE_OPTIONS"

# Partition column for parallel JDBC reads of each table.
_PARTITION_COLUMNS = {
    schemas.AUTHORS: "authorid",
    schemas.AUTHOR_SEGMENTATIONS: "authorid",
    schemas.POSTS: "post_id",
    schemas.LABELS: "image_id",
}
_MAX_CONNECTIONS = 32
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_$]*(\.[A-Za-z_][A-Za-z0-9_$]*)*")


class WarehouseError(RuntimeError):
    """The warehouse is not configured, cannot be reached, or rejected a request."""


class Warehouse(Protocol):
    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a full table."""

    def query(
        self, spark: SparkSession, statement: str, partition_column: str | None = None
    ) -> DataFrame:
        """Run a SELECT. ``partition_column`` names a numeric column for parallel reads."""


@dataclass(frozen=True)
class JdbcWarehouse:
    """A JDBC database. ``options`` holds Spark JDBC source options, including credentials."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return self._read(
            spark, _validate_identifier(name), _PARTITION_COLUMNS.get(name.lower())
        )

    def query(
        self, spark: SparkSession, statement: str, partition_column: str | None = None
    ) -> DataFrame:
        result = self._read(
            spark, f"({_strip_sql_terminator(statement)}\n) extracted", partition_column
        )
        return schemas.require_columns(
            result, [partition_column] if partition_column else [], "the result"
        )

    def _read(
        self, spark: SparkSession, relation: str, partition_column: str | None
    ) -> DataFrame:
        unpartitioned_df = self._load(spark, relation)
        numeric_columns = {
            f.name.lower()
            for f in unpartitioned_df.schema
            if isinstance(f.dataType, NumericType)
        }
        if not partition_column or partition_column.lower() not in numeric_columns:
            return unpartitioned_df
        column = _validate_identifier(partition_column)
        bounds_query = (
            f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}) span"
        )
        lower_bound, upper_bound = self._load(spark, bounds_query).first()
        if lower_bound is None:
            return unpartitioned_df
        return self._load(
            spark,
            relation,
            partitionColumn=column,
            lowerBound=int(lower_bound),
            upperBound=int(upper_bound),
            numPartitions=self.options.get("numPartitions", _MAX_CONNECTIONS),
        )

    def _load(
        self, spark: SparkSession, relation: str, **partition_options
    ) -> DataFrame:
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
            **partition_options,
        }
        try:
            return spark.read.load(
                format="jdbc", url=self.url, dbtable=relation, **options
            )
        except (Py4JJavaError, PySparkException) as error:
            raise WarehouseError(
                f"cannot read {relation} from the warehouse"
            ) from error


@dataclass(frozen=True)
class FolderWarehouse:
    """A folder of tables exported to Parquet, the fast way to extract from most warehouses."""

    folder: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        try:
            return read_table(spark, self.folder, name.lower())
        except (FileNotFoundError, Py4JJavaError, PySparkException) as error:
            raise WarehouseError(f"cannot read {name} from {self.folder}") from error

    def query(
        self, spark: SparkSession, statement: str, partition_column: str | None = None
    ) -> DataFrame:
        # Expose the tables as CTEs so that no temp views leak into the caller's session
        # and only queries can run against them.
        file_names = (
            path.rpartition("/")[2]
            for path in files.glob_paths(spark, self.folder, "*.parquet")
        )
        tokens = set(re.findall(r"\w+", statement.lower()))
        table_names = sorted(
            tokens & {name.removesuffix(".parquet") for name in file_names}
        )
        table_ctes = [
            f"`{name}` AS (SELECT * FROM parquet.`{table_path(self.folder, name)}`)"
            for name in table_names
        ]
        cte_sql = ", ".join(
            [*table_ctes, f"extracted AS ({_strip_sql_terminator(statement)}\n)"]
        )
        try:
            return spark.sql(f"WITH {cte_sql} SELECT * FROM extracted")
        except (Py4JJavaError, PySparkException) as error:
            raise WarehouseError(
                f"cannot run the statement on {self.folder}: {error}"
            ) from error


def open_warehouse(
    url: str | None = None, environ: Mapping[str, str] = os.environ
) -> Warehouse:
    """Open the warehouse at a JDBC URL or folder, defaulting to the one set in the environment."""
    url = url or environ.get(URL_ENV_VAR)
    if not url:
        raise WarehouseError(
            f"name the warehouse: set {URL_ENV_VAR} to a JDBC URL or a folder"
        )
    if not url.startswith("jdbc:"):
        return FolderWarehouse(url)
    options = json.loads(environ.get(OPTIONS_ENV_VAR, "{}"))
    for option, env_var in (("user", USER_ENV_VAR), ("password", PASSWORD_ENV_VAR)):
        if env_var in environ:
            options[option] = environ[env_var]
    return JdbcWarehouse(url, options)


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise WarehouseError(f"{name!r} is not a plain SQL name")
    return name


def _strip_sql_terminator(statement: str) -> str:
    return statement.strip().rstrip(";")
