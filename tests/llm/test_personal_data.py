"""Test plain PII spans against reference regexes, and the source offsets of obfuscated spans.

All addresses and numbers in this module are synthetic.
"""

import random
import re

from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from trendlift.llm.personal_data import KINDS, find_personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

OBFUSCATED_EXAMPLES = {
    "jane [at] example [dot] com": "email",
    "jane(AT)example(DOT)co(DOT)uk": "email",
    "jane dot doe at example dot com": "email",
    "jane at mail.example.org": "email",
    "jane @ example.com": "email",
    "j\u0430ne\uff20ex\u0430mple.c\u03bfm": "email",
    "ja\u200bne@\u200b\u200bexample.com": "email",
    "\ufb01n@example.o\ufb00": "email",
    "one nine two dot one six eight dot zero dot 12": "ip",
    "10[.]0[.]0[.]1": "ip",
    "４１１１ １１１１ １１１１ １１１１": "card",
    "four one one one 1111 1111 111\U0001d7cf": "card",
    "plus one five five five, zero one zero, nine nine eight seven": "phone",
    "+1 555 dash 010\u2013٩٩٨٧": "phone",
}


def is_valid(kind, match):
    digits = [int(character) for character in match if character.isdigit()]
    luhn_sum = sum(
        int(d) for pos, n in enumerate(digits[::-1]) for d in str(n << pos % 2)
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def collect_spans(spark, texts):
    pii_df = find_personal_data(create_corpus_df(spark, enumerate(texts)))
    return dict(collect_rows(pii_df, "text", "personal_data"))


def test_plain_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(0)
    fragments = [
        *"a_@@...-+ (é🧵0\n",
        "b.c",
        "a@b.c",
        "25",
        "256",
        "1.2.",
        "+1",
        "4242 4242",
        "42" * 4,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(6000)]
    seen_kinds = set()
    for text, spans in collect_spans(spark, texts).items():
        expected = [
            (kind, *match.span())
            for kind in KINDS
            for match in re.finditer(PATTERNS[kind], text)
            if is_valid(kind, match[0])
        ]
        plain_spans = [span[:3] for span in spans if not span.disguised]
        assert plain_spans == sorted(expected, key=lambda span: span[1])
        seen_kinds |= {kind for kind, _, _ in plain_spans}
    assert seen_kinds == set(KINDS)


def test_obfuscated_spans_have_exact_source_offsets(spark):
    prefix = "é\n\n🧵 two\u200b \ufb01ne [dot] things: "
    suffix = "; \u200bthree more"
    spans_by_text = collect_spans(
        spark, [prefix + example + suffix for example in OBFUSCATED_EXAMPLES]
    )
    for example, kind in OBFUSCATED_EXAMPLES.items():
        actual = [
            span[:3]
            for span in spans_by_text[prefix + example + suffix]
            if span.disguised
        ]
        assert actual == [(kind, len(prefix), len(prefix) + len(example))], example


def test_detects_obfuscated_pii_on_its_own_line(spark):
    for text, spans in collect_spans(
        spark, [f"first\n{example}" for example in OBFUSCATED_EXAMPLES]
    ).items():
        assert (OBFUSCATED_EXAMPLES[text[6:]], 6, len(text), True) in spans


def test_ordinary_prose_has_no_obfuscated_spans(spark):
    texts = [
        "we met at noon. One or two came at five.thirty",
        "write to me at jane.doe@example.com, or at shop.de.7@example.com",
        "someone saw a polka dot dress, plus 3 hats",
        "пример обычного текста, ｖｅｒｓｉｏｎ 1.2.3",
    ]
    assert not any(
        span.disguised
        for spans in collect_spans(spark, texts).values()
        for span in spans
    )


def test_long_repetitive_text_is_fully_scanned_in_linear_time(spark):
    fragments = [
        "a",
        "1",
        "0.",
        "@a",
        "a@b.c ",
        " ",
        "+1 ",
        "one ",
        " at a",
        "\u200b",
        "( ",
    ]
    spans_by_text = collect_spans(
        spark, [fragment * 100_000 + "; 10.0.0.1" for fragment in fragments]
    )
    assert all(
        spans[-1][:3] == ("ip", len(text) - 8, len(text))
        for text, spans in spans_by_text.items()
    )


def test_redaction_replaces_overlapping_spans_once_and_preserves_edge_case_rows(spark):
    pii_row = (99, "é 4111111111111111@example.com or j\u0430ne@example.com, 10.0.0.1!")
    docs = with_conflicting_columns(
        create_corpus_df(spark, [*make_edge_case_rows(0), pii_row])
    )
    pii_df = find_personal_data(docs)
    redacted = pii_df.withColumn("text", redact(pii_df.text, pii_df.personal_data))
    expected = F.when(docs.doc_id == 99, "é <email> or <email>, <ip>!").otherwise(
        docs.text
    )
    assert_same_rows(redacted.drop("personal_data"), docs.withColumn("text", expected))
