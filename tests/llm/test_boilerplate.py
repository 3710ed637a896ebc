"""Test boilerplate removal based on each line's document frequency within a site."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from trendlift.llm.boilerplate import strip_boilerplate, extract_visible_text
from trendlift.llm.columns import WHITESPACE


def brute_force(rows, max_ratio, min_pages):
    page_counts, doc_freq = Counter(), Counter()
    for site, text in {(site, text or "") for _, text, _, site in rows}:
        distinct_lines = {line.strip(WHITESPACE) for line in text.split("\n")} - {""}
        page_counts[site] += bool(distinct_lines)
        doc_freq.update((site, line) for line in distinct_lines)
    for doc_id, text, _, site in rows:
        lines = [] if text is None else text.split("\n")
        counts = [doc_freq[site, line.strip(WHITESPACE)] for line in lines]
        retained = [
            x
            for x, n in zip(lines, counts)
            if n < min_pages or n / page_counts[site] <= max_ratio
        ]
        yield doc_id, text and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_strip_boilerplate_matches_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)
    line_pool = [
        "menu",
        " menu\r",
        "footer",
        "",
        " ",
        *(f"notice {n}" for n in range(25)),
    ]
    rows = [
        (
            n,
            "\n".join([*rng.choices(line_pool, k=6), f"own {n}"]),
            None,
            rng.choice("aaabc") * (n > 9),
        )
        for n in range(200)
    ]
    rows += [(*row, None, None) for row in make_edge_case_rows(1000)] + rows[:5]
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    stripped = strip_boilerplate(docs, "source", max_ratio=0.2, min_pages=3)
    assert stripped.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert_same_rows(stripped.drop("text", "n_lines", "n_dropped"), docs.drop("text"))
    actual = stripped.select("doc_id", "text", "n_lines", "n_dropped")
    assert_same_rows(actual, brute_force(rows, 0.2, 3))


def test_ratio_threshold_is_strict_per_site_and_ignores_duplicate_pages(spark):
    rows = [(n, f"{n}\n" + "shared" * (n < 3), None, "on the bound") for n in range(10)]
    rows += [(n, f"{n}\n" + "shared" * (n < 3), None, "above it") for n in range(9)]
    rows += [(n, "shared", None, "mirror") for n in range(50)]
    stripped = strip_boilerplate(
        create_corpus_df(spark, rows), "source", max_ratio=0.3, min_pages=2
    )
    assert_same_rows(
        stripped.groupBy("source").sum("n_dropped"),
        [("on the bound", 0), ("above it", 3), ("mirror", 0)],
    )


def test_strips_all_boilerplate_from_long_pages(spark):
    template = "\n".join(map(str, range(50_000)))
    docs = create_corpus_df(
        spark, [(n, f"{template}\npage {n}", None, "a") for n in range(5)]
    )
    actual = strip_boilerplate(docs, "source").select("text", "n_dropped")
    assert_same_rows(actual, [(f"page {n}", 50_000) for n in range(5)])


def test_extracts_only_visible_text_from_html(spark):
    expected = {
        '<title>A</title><script>x="</p>"</script><P>b <b>c</b><br>d &amp;lt;': "A\nb c\nd &lt;",
        "<!DOCTYPE html><style>p{}</style><!-- <p>x</p> --><li>1 < 2 > 0</li>": "1 < 2 > 0",
        "seen<script>never closed <p>hidden": "seen",
        "<a " * 30_000: ("<a " * 30_000).strip(),
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(html,) for html in expected], "html string")
    assert (
        dict(collect_rows(df.select("html", extract_visible_text(F.col("html")))))
        == expected
    )
