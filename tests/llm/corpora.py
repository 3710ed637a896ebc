"""Small test corpora. All texts, languages and toxic examples are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = {
    "documents": dict(
        doc_id="int64", text="str", lang="str", source="str", n_chars="int64"
    ),
    "labels": dict(doc_id="int64", toxic="int32"),
    "benchmark": dict(item_id="int64", text="str"),
    "pages": dict(page_id="int64", url="str", html="str"),
}

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "na", "mi", "sha"],
    "or": ["or", "ol", "und", "erg", "älm", "ösk", "ib", "ev"],
    "ру": ["ру", "да", "не", "ло", "ми", "ст", "ов", "ка"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "École İstanbul STRAßE \u212a",
    "no\u00a0break\u2028here \x00 \x1c",
    "🧵🧵 ｚ 日本語の文",
    "12 34 !!",
    "x" * 70_000,
    "again " * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "key",
        "group",
        "site",
        "size",
        "count",
        "place",
        "lines",
        "kept",
        "digests",
    ),
    *(
        "label",
        "turn",
        "tag",
        "node",
        "head",
        "threshold",
        "seed",
        "epochs",
        "a.b",
        "_left_salt",
    ),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def generate_text(rng: random.Random, n_words: int, language: str = "ka") -> str:
    """Generate sentences and lines from random syllables of the given language."""
    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=n_words)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in separators
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def create_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], table_name: str = "documents"
) -> DataFrame:
    """Create a multi-partition DataFrame for a corpus table. Omitted trailing fields are null."""
    return spark.createDataFrame(_arrow_table(table_name, rows)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return edge-case rows, including a duplicate row, a reused ID with new text, and null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[4], (first_id + 4, "another text"), (None, "one"), (None, None)]


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    for name in TABLES:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def run_sql(corpus_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection.execute(sql).fetchall()


def _arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(TABLES[table_name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(TABLES[table_name].items()))
