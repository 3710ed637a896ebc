"""Remove lines that repeat across a site's pages, such as menus, notices and footers.

Boilerplate is defined per site: a line qualifies when the fraction of the site's pages that
contain it exceeds a threshold. The same line may be content on another site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.llm.columns import (
    WHITESPACE,
    bind,
    count_at_most,
    null_safe_key,
    line_digest,
    line_digests,
    row_struct,
)
from trendlift.sources.scratch import lookup_join, materialize, stored_result

MAX_RATIO = 0.02
MIN_PAGES = 5

# HTML elements that start a new line, and common character entities.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|"
    "hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
_ENTITIES = {
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&quot;": '"',
    "&#39;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}


def extract_visible_text(html: Column) -> Column:
    """Extract text from HTML, one line per block element, without scripts, styles or comments.

    An unclosed script, style or comment hides the rest of the page, as it does in a browser.
    """
    hidden = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
    text = F.regexp_replace(
        html, rf"(?is)<(?:{hidden}|/?(?:{_BLOCK_TAGS})\b[^<>]*+>)", "\n"
    )
    text = F.regexp_replace(text, r"<[!/A-Za-z][^<>]*+>", "")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    lines = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return F.array_join(F.array_remove(lines, ""), "\n")


def strip_boilerplate(
    pages: DataFrame,
    site_col: str = "host",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove each site's boilerplate from ``text``, and add ``n_lines`` and ``n_dropped``.

    A line is removed from all of a site's pages if it appears in more than ``max_ratio`` of them
    and in at least ``min_pages``. Lines are trimmed before comparison, and blank lines are kept.
    Exact duplicates within a site count as one page, so duplicating a page does not turn its
    content into boilerplate. Pages with no non-blank lines are not counted.

    Every input row is returned. Null text stays null and has no lines; null sites form one group.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    rows = pages.select(row_struct(), null_safe_key(F.col(site_col)).alias("site"))
    boilerplate = _find_boilerplate_digests(
        rows.select("site", "row.text"), max_ratio, min_pages
    )

    def is_boilerplate(digest: Column) -> Column:
        return F.get("digests", count_at_most(F.col("digests"), digest) - 1) == digest

    def is_content(line: Column) -> Column:
        return ~F.coalesce(bind(line_digest(line), is_boilerplate), F.lit(False))

    n_lines, n_kept = (
        F.zeroifnull(F.array_size(name)).cast("long") for name in ("lines", "kept")
    )
    stripped = (
        F.col("row")
        .withField("text", F.array_join("kept", "\n"))
        .withField("n_lines", n_lines)
        .withField("n_dropped", n_lines - n_kept)
    )
    return (
        lookup_join(rows, boilerplate, "site", "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn("kept", F.filter("lines", is_content))
        .select(stripped.alias("row"))
        .select("row.*")
    )


@stored_result
def _find_boilerplate_digests(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted ``digests`` of each site's boilerplate lines.

    The array size is bounded by the site's average lines per page divided by ``max_ratio``,
    regardless of page count. Only digests are shuffled, and counts are pre-aggregated map-side.
    """
    digests = F.sort_array(line_digests(F.col("text")))
    distinct_pages = materialize(
        pages.select(
            "site", F.xxhash64("text").alias("page"), digests.alias("digests")
        ).distinct()
    ).filter(F.size("digests") > 0)
    page_counts = distinct_pages.groupBy("site").agg(F.count("*").alias("total"))
    page_counts = materialize(page_counts.filter(F.col("total") >= min_pages))
    frequent_lines = (
        distinct_pages.select("site", F.explode("digests").alias("digest"))
        .groupBy("site", "digest")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    return (
        lookup_join(materialize(frequent_lines), page_counts, "site")
        .filter(F.col("count") / F.col("total") > max_ratio)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("digest")).alias("digests"))
    )
