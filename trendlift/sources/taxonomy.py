"""Label taxonomy: named groups of labels, stored as a JSON document or a table."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trendlift.settings import (
    BRAND_TYPES,
    CLOTHING_GROUP,
    LUXURY_GROUP,
    OBJECT_TYPE,
    SPORT_GROUP,
)
from trendlift.sources import files, schemas
from trendlift.sources.tables import MissingTableError

# Taxonomies up to this size are inlined as literals, which enables Parquet predicate pushdown.
MAX_INLINE_ENTRIES = 10_000


class Taxonomy:
    """Label groups and the predicates on label rows derived from them.

    ``groups`` has the columns ``label_group`` and ``label_names``. String matching is exact, and a
    missing group is treated as empty. Predicates are never null, so they are safe to negate.
    """

    def __init__(self, groups: DataFrame, inline_entries: int = MAX_INLINE_ENTRIES):
        self.groups = schemas.conform_to_schema(groups, schemas.TAXONOMY)
        self._inline_entries = inline_entries

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Taxonomy:
        """Load a taxonomy from a Parquet table or a JSON object mapping groups to label lists."""
        if not files.exists(spark, path):
            raise MissingTableError(f"no taxonomy at {path}")
        if path.rstrip("/").endswith(".parquet"):
            return cls(spark.read.parquet(path))
        parsed_json = F.from_json(
            "value", "map<string,array<string>>", {"mode": "FAILFAST"}
        )
        raw_json = spark.read.text(path, wholetext=True)
        return cls(
            raw_json.select(F.explode(parsed_json).alias("label_group", "label_names"))
        )

    def listings(self) -> DataFrame:
        """Explode groups to one row per label occurrence. An empty group yields one null name."""
        return self.groups.select(
            "label_group", F.explode_outer("label_names").alias("label_name")
        )

    def entries(self) -> DataFrame:
        """Return one row per group and label name, with its occurrence count in that group."""
        non_null = self.listings().filter(F.col("label_name").isNotNull())
        return non_null.groupBy("label_group", "label_name").agg(
            F.count("*").cast("int").alias("times_listed")
        )

    def lists(self, group: str) -> Column:
        """Return a predicate for whether ``label_name`` belongs to the group."""
        name = F.col("label_name")
        if self._inlined is not None:
            is_member = name.isin(sorted({n for g, n in self._inlined if g == group}))
        else:
            members = self.entries().filter(F.col("label_group") == group)
            is_member = name.isin(
                members.select(F.col("label_name").alias("listed_name"))
            )
        return name.isNotNull() & is_member

    def is_wearable(self) -> Column:
        """Return a predicate matching all labels except detected objects that are not clothing."""
        return ~_is_object_label() | self.lists(CLOTHING_GROUP)

    def suggests_sport(self, strict: bool = False) -> Column:
        """Return a predicate for whether the label sets its image's sport flag.

        The default is broad: it excludes only objects outside the sport group, so any pattern,
        shoe or brand label matches. With ``strict``, only detected sport equipment matches.
        """
        if strict:
            return _is_object_label() & self.lists(SPORT_GROUP)
        return ~_is_object_label() | self.lists(SPORT_GROUP)

    def is_luxury(self) -> Column:
        """Return a predicate matching shoe and bag brands in the luxury group."""
        label_type = F.col("label_type")
        return (
            label_type.isNotNull()
            & label_type.isin(*BRAND_TYPES)
            & self.lists(LUXURY_GROUP)
        )

    @cached_property
    def _inlined(self) -> list[Row] | None:
        rows = self.listings().dropna().take(self._inline_entries + 1)
        return rows if len(rows) <= self._inline_entries else None


def write_taxonomy_json(group_labels: DataFrame, path: str) -> None:
    """Write (group, name) rows as one JSON object mapping each group to a sorted list of names.

    Rows are sorted in Spark and streamed to the file, so no full list is built in memory.
    """
    rows = group_labels.orderBy(*group_labels.columns).toLocalIterator()
    files.write_text(group_labels.sparkSession, path, _iter_json_chunks(rows))


def _iter_json_chunks(rows: Iterable[Row]) -> Iterator[str]:
    yield "{"
    for group_index, (group, members) in enumerate(
        groupby(rows, key=lambda row: row[0])
    ):
        yield f"{',' if group_index else ''}\n  {json.dumps(group, ensure_ascii=False)}: ["
        for name_index, name in enumerate(
            name for _, name in members if name is not None
        ):
            yield f"{',' if name_index else ''}\n    {json.dumps(name, ensure_ascii=False)}"
        yield "\n  ]"
    yield "\n}\n"


def _is_object_label() -> Column:
    return F.col("label_type").eqNullSafe(OBJECT_TYPE)
