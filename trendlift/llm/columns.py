"""Column expressions shared by several corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def document_key() -> Column:
    """Build a join ``key`` that distinguishes documents even when ids are null or duplicated.

    Struct equality is null-safe for each field, so joining on the key drops no rows. The text
    hash also spreads rows with a null id across partitions.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def null_safe_key(value: Column) -> Column:
    """Build a null-safe join key that sorts like the value as a string, with nulls last."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("null"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace; 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def line_digest(line: Column) -> Column:
    """Return a 64-bit digest of the trimmed line, or null if the line is blank."""
    trimmed = F.btrim(line, F.lit(WHITESPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def line_digests(text: Column) -> Column:
    """Return the distinct digests of a text's non-blank lines, or an empty array for null."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.array_distinct(F.array_compact(F.transform(lines, line_digest)))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise Spark re-evaluates an expression wherever it appears inside a lambda, for every element.
    """
    return F.transform(F.array(value), body)[0]


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    top_bit = F.log2(F.greatest(F.size(sorted_array), F.lit(0)) + 1).cast("int")
    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)


def url_host(url: Column) -> Column:
    """Extract the lowercased host (first ``://`` to a path, query or fragment); empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, excluding any query or fragment; empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group_index
    )
