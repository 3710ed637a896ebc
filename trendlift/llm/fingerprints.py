"""Document fingerprints from which the difference between two versions can be decoded.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraphs, defined as its distinct, trimmed, non-blank lines. Each paragraph's digest is
inserted into three cells. Subtracting two tables cancels all shared paragraphs, regardless of
document length. A pure cell (one with a single digest) reveals that digest, and removing it from
its other cells exposes more pure cells, until the table is empty. If this peeling stalls, a larger
table is needed.

Everything here is a per-row column expression, so no shuffle is needed. Tables are sparse: only
non-empty cells are stored, so a wider table costs no more than a narrow one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlift.llm.columns import bind, line_digests

# Cells per hash function. A table of this width can decode about 30 changed paragraphs.
WIDTH = 16

_NUM_HASHES = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 16

# A large enough table peels in a few passes; one that exceeds this limit is retried.
_MAX_PEEL_PASSES = 24


def fingerprint(text: Column, width: int = WIDTH) -> Column:
    """Serialize the text's IBLT as a string of at most ``3 * width`` cells.

    Texts with the same set of paragraphs have the same fingerprint; null is treated as empty.
    """

    def serialize_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":", *(F.hex(cell[field]) for field in ("slot", "n", "digest", "check"))
        )

    cells = F.transform(_build_table(line_digests(text), F.lit(width)), serialize_cell)
    return F.concat_ws(" ", F.lit(str(width)), cells)


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints without their texts; see `version_difference` for the result.

    Returns null if the difference is too large to decode at this width, or if the widths differ.
    """
    old_width, new_width = (
        F.substring_index(side, " ", 1).cast("long") for side in (old, new)
    )
    return F.when(
        old_width == new_width,
        _decode_difference(_parse_fingerprint(old), _parse_fingerprint(new), old_width),
    )


def version_difference(old: Column, new: Column, width: int = WIDTH) -> Column:
    """Diff two texts by their fingerprints, retrying with wider tables while peeling fails.

    Returns a struct with the sorted digests of the ``removed`` and ``added`` paragraphs, the
    ``width`` that succeeded, and ``likeness``: paragraph Jaccard similarity, 1 for two empty texts.
    """

    def decode_with_retries(versions: Column) -> Column:
        def try_decode(result: Column, table_width: Column) -> Column:
            tables = (_build_table(versions[side], table_width) for side in (0, 1))
            return F.coalesce(result, _decode_difference(*tables, table_width))

        widths = F.lit(
            [width * _GROWTH_FACTOR**attempt for attempt in range(_MAX_ATTEMPTS)]
        )
        result_type = "struct<removed:array<long>, added:array<long>, likeness:double, width:long>"
        return F.aggregate(widths, F.lit(None).cast(result_type), try_decode)

    return bind(F.array(line_digests(old), line_digests(new)), decode_with_retries)


def _make_cell(slot: Column, n: Column, digest: Column, checksum: Column) -> Column:
    fields = {"slot": slot, "n": n, "digest": digest, "check": checksum}
    return F.struct(*(field.cast("long").alias(name) for name, field in fields.items()))


def _checksum(digest: Column) -> Column:
    """Return a 32-bit checksum to distinguish pure cells from mixed ones whose count is also 1."""
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _make_entries(digest: Column, n: Column, width: Column) -> Column:
    slots = (
        i * width + F.pmod(F.xxhash64(digest, F.lit(i)), width)
        for i in range(_NUM_HASHES)
    )
    return F.array(*(_make_cell(slot, n, digest, _checksum(digest)) for slot in slots))


def _build_table(digests: Column, width: Column) -> Column:
    return _merge_entries(
        F.flatten(F.transform(digests, lambda x: _make_entries(x, F.lit(1), width)))
    )


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(cell: Column) -> Column:
        return _make_cell(*(F.conv(F.split(cell, ":")[i], 16, -10) for i in range(4)))

    return F.transform(
        F.filter(F.split(serialized, " "), lambda _, i: i > 0), parse_cell
    )


def _merge_entries(entries: Column) -> Column:
    """Merge the entries of each slot into one cell, and drop the cells that cancel out."""

    def add_cells(left: Column, right: Column) -> Column:
        xor_sums = (
            left[field].bitwiseXOR(right[field]) for field in ("digest", "check")
        )
        return _make_cell(left.slot, left.n + right.n, *xor_sums)

    def reduce_by_slot(sorted_entries: Column) -> Column:
        def get_slot_end(entry: Column, i: Column) -> Column:
            return F.when(
                ~entry.slot.eqNullSafe(F.get(sorted_entries, i + 1).slot), i + 1
            )

        def build_cells(ends: Column) -> Column:
            def sum_slot(end: Column, i: Column) -> Column:
                start = F.coalesce(F.get(ends, i - 1), F.lit(0))
                preceding = F.slice(sorted_entries, start + 1, end - start - 1)
                return F.aggregate(preceding, F.get(sorted_entries, end - 1), add_cells)

            return F.transform(ends, sum_slot)

        return bind(
            F.array_compact(F.transform(sorted_entries, get_slot_end)), build_cells
        )

    table = bind(F.sort_array(entries), reduce_by_slot)
    return F.filter(table, lambda cell: (cell.n != 0) | (cell.digest != 0))


def _peel(cells: Column, width: Column) -> Column:
    """Peel a table, returning the digests ``found`` with their sign ``n`` and undecoded ``cells``."""

    def make_state(remaining: Column, decoded: Column, progressed: Column) -> Column:
        return F.struct(
            remaining.alias("cells"), decoded.alias("found"), progressed.alias("moving")
        )

    def peel_once(state: Column, _: Column) -> Column:
        def remove_decoded(decoded: Column) -> Column:
            negated = F.flatten(
                F.transform(decoded, lambda x: _make_entries(x.digest, -x.n, width))
            )
            progressed = F.size(decoded) > 0
            remaining = F.when(
                progressed, _merge_entries(F.concat(state.cells, negated))
            ).otherwise(state.cells)
            return make_state(remaining, F.concat(state.found, decoded), progressed)

        pure = F.filter(
            state.cells, lambda c: (F.abs(c.n) == 1) & (c.check == _checksum(c.digest))
        )
        digests = F.transform(
            pure, lambda c: F.struct(c.digest.alias("digest"), c.n.alias("n"))
        )
        return F.when(
            state.moving, bind(_deduplicate_digests(digests), remove_decoded)
        ).otherwise(state)

    initial = make_state(
        cells, F.array().cast("array<struct<digest:long, n:long>>"), F.lit(True)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEEL_PASSES)), initial, peel_once
    )


def _deduplicate_digests(digests: Column) -> Column:
    """Deduplicate by sorting, since ``array_distinct`` takes quadratic time on structs."""

    def keep_first(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda x, i: ~x.digest.eqNullSafe(F.get(ordered, i - 1).digest)
        )

    return bind(F.sort_array(digests), keep_first)


def _decode_difference(old: Column, new: Column, width: Column) -> Column:
    """Subtract two tables and peel the difference; return null if it cannot be fully decoded."""

    def subtract_and_peel(old_cells: Column) -> Column:
        def build_result(peeled: Column) -> Column:
            removed = F.filter(peeled.found, lambda x: x.n > 0).digest
            added = F.filter(peeled.found, lambda x: x.n < 0).digest
            old_count = (
                F.aggregate(old_cells.n, F.lit(0.0), lambda acc, n: acc + n)
                / _NUM_HASHES
            )
            similarity = F.try_divide(
                old_count - F.size(removed), old_count + F.size(added)
            )
            result = F.struct(
                F.sort_array(removed).alias("removed"),
                F.sort_array(added).alias("added"),
                F.coalesce(similarity, F.lit(1.0)).alias("likeness"),
                width.cast("long").alias("width"),
            )
            return F.when(F.size(peeled.cells) == 0, result)

        negated = F.transform(
            new, lambda cell: _make_cell(cell.slot, -cell.n, cell.digest, cell.check)
        )
        return bind(
            _peel(_merge_entries(F.concat(old_cells, negated)), width), build_result
        )

    return bind(old, subtract_and_peel)
