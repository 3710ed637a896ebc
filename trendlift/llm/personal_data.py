"""PII detection for plain or obfuscated emails, IP addresses, card numbers and phone numbers.

Detectors run twice: on the raw text, and after a chain of transducers has normalised common
obfuscations (invisible characters, homoglyphs, and spelled-out digits, "at" and "dot"). Each
transducer records its replacements, so a span found in its output can be mapped back to the
original text. All offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.llm.words import lengths_to_offsets, run_ids, slice_texts_by_bytes

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]
Detector = Callable[[str], Iterator[Span]]

_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Maps Cyrillic letters, Greek letters and punctuation to the ASCII characters they resemble.
_HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһӏԛԝАВЕКМНОРСТХІЈЅ", "aeopcyxijsdhlqwABEKMHOPCTXIJS")),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX")),
    **dict(zip("‐‑‒–—−。", "------.")),
}

# An unbracketed "name at host.tld" is treated as an email address only for these TLDs.
_COMMON_DOMAINS = "com|org|net|edu|gov|info|io|eu|uk|de|fr|es"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"

# These patterns avoid backtracking, so matching time is linear in the text length.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``personal_data`` array of spans with ``kind``, ``start``, ``end`` and ``disguised``.

    Plain spans are the leftmost non-overlapping matches of each kind, which are then validated: IP
    octets must be at most 255, cards need 12 to 19 digits and a valid Luhn checksum, and phone
    numbers need a ``+`` and 9 to 15 digits. An obfuscated span is added unless a plain span of the
    same kind contains it. Spans are sorted by start, then kind in `KINDS` order, then end. Null
    text yields an empty array.
    """

    @F.arrow_udf("array<struct<kind:string, start:long, end:long, disguised:boolean>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        span_fields = dict(
            kind=pa.string(), start=pa.int64(), end=pa.int64(), disguised=pa.bool_()
        )
        spans_per_text = [
            spans
            for batch_slice in slice_texts_by_bytes(texts)
            for spans in _find_spans_batch(texts[batch_slice])
        ]
        return pa.array(spans_per_text, pa.list_(pa.struct(span_fields)))

    return docs.withColumn("personal_data", detect_spans(F.make_valid_utf8("text")))


def redact(text: Column, spans: Column) -> Column:
    """Replace each `find_personal_data` span with a placeholder for its kind, such as ``<email>``.

    Overlapping spans are merged and use the kind of the first span. Null text returns null.
    """

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, spans_per_text: pa.Array) -> pa.Array:
        redacted = (
            _redact_text(row_text.as_py(), row_spans.as_py())
            for row_text, row_spans in zip(texts, spans_per_text)
        )
        return pa.array(redacted, pa.string())

    return redact_batch(F.make_valid_utf8(text), spans)


@dataclass
class _OffsetMap:
    """The output (``written``) and input (``read``) spans of a transducer's replacements."""

    written: list[Span] = field(default_factory=lambda: [(-1, -1)])
    read: list[Span] = field(default_factory=lambda: [(-1, -1)])

    def source_of(self, start: int, end: int) -> Span:
        """Map an output span back to the shortest input span that produced it."""
        first = bisect_right(self.written, start, key=lambda span: span[0]) - 1
        last = bisect_left(self.written, end, key=lambda span: span[0]) - 1
        start_delta = start - self.written[first][1]
        end_delta = end - self.written[last][1]
        return (
            (
                self.read[first][1] + start_delta
                if start_delta >= 0
                else self.read[first][0]
            ),
            self.read[last][1] + max(end_delta, 0),
        )


@dataclass(frozen=True)
class _Transducer:
    """A regex substitution that tracks offsets between its input and output."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def run(self, text: str) -> tuple[str, _OffsetMap]:
        offset_map = _OffsetMap()

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match[0])
            if not len(replacement) == len(match[0]) == 1:
                start = (
                    offset_map.written[-1][1] + match.start() - offset_map.read[-1][1]
                )
                offset_map.written.append((start, start + len(replacement)))
                offset_map.read.append(match.span())
            return replacement

        return self.pattern.sub(replace, text), offset_map


def _build_ascii_replacements() -> dict[str, str]:
    """Map Unicode characters to their ASCII equivalents, and invisible ones to an empty string."""
    replacements = {}
    for character in map(chr, chain(range(0x80, 0xD800), range(0xE000, 0x1F200))):
        category = unicodedata.category(character)
        normalised = unicodedata.normalize("NFKC", character)
        if category == "Cf":
            replacements[character] = ""
        elif category == "Nd":
            replacements[character] = str(unicodedata.digit(character))
        elif normalised.isascii():
            replacements[character] = normalised
    return replacements | _HOMOGLYPHS


_ASCII_REPLACEMENTS = _build_ascii_replacements()

# Character class entries above U+FFFF are scanned linearly, so cover them with a single range.
_SUSPICIOUS_CHAR_PATTERN = f"[{''.join(c for c in _ASCII_REPLACEMENTS if ord(c) < 0x10000)}\U00010000-\U0001f1ff]"
_DIGIT_WORD_PATTERN = f"(?:{'|'.join(_DIGIT_WORDS)})"

# An identifier never spans lines and always contains a digit or "@". Lines that do not match this
# pattern contain neither, even after normalisation, so they can be skipped.
_PREFILTER_PATTERN = (
    rf"[0-9@]|{_SUSPICIOUS_CHAR_PATTERN}|"
    rf"(?i:\b{_DIGIT_WORD_PATTERN}+\b|[\[({{<] ?(?:at|dot|\.)| dot |\.(?:{_COMMON_DOMAINS})\b)"
)


def _build_transducers() -> tuple[_Transducer, ...]:
    def words_to_digits(words: str) -> str:
        return "".join(
            str(_DIGIT_WORDS.index(word))
            for word in re.findall(_DIGIT_WORD_PATTERN, words.lower())
        )

    def build_bracketed_pattern(word: str) -> str:
        return rf" ?[\[({{<] ?(?:{word}) ?[\])}}>] ?"

    def make_transducer(pattern: str, rewrite: Callable[[str], str]) -> _Transducer:
        return _Transducer(re.compile(pattern, re.IGNORECASE | re.ASCII), rewrite)

    dot_pattern = build_bracketed_pattern(r"dot|\.") + r"|(?<=\w) dot (?=\w)"
    label_pattern = r"[a-z0-9-]{1,63}+"
    host_pattern = rf"{label_pattern}(?:\.{label_pattern}){{0,8}}(?:{dot_pattern}|\.(?:{_COMMON_DOMAINS})\b(?![.\w%+-]{{0,64}}@))"
    return (
        _Transducer(
            re.compile(_SUSPICIOUS_CHAR_PATTERN),
            lambda character: _ASCII_REPLACEMENTS.get(character, character),
        ),
        make_transducer(
            rf"\b{_DIGIT_WORD_PATTERN}(?:(?:, ?|[ -])?{_DIGIT_WORD_PATTERN}\b)*+\b",
            words_to_digits,
        ),
        make_transducer(r"\bplus ?(?=[0-9])", lambda _: "+"),
        make_transducer(r" (?<=[0-9] )(?:dash|hyphen) (?=[0-9])", lambda _: "-"),
        make_transducer(
            build_bracketed_pattern("at|@") + rf"| (?:at|@) (?={host_pattern})",
            lambda _: "@",
        ),
        make_transducer(dot_pattern, lambda _: "."),
    )


_TRANSDUCERS = _build_transducers()


def _find_spans_batch(texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
    """Prefilter all lines in one vectorised pass, then run the detectors on the candidates."""
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    text_offsets = lengths_to_offsets(lines_per_text.value_lengths().to_numpy())
    line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    text_indices = run_ids(text_offsets)
    spans_per_text = [[] for _ in range(len(texts))]
    for line_index in np.flatnonzero(
        pc.match_substring_regex(lines, _PREFILTER_PATTERN)
    ):
        offset = (
            line_starts[line_index]
            - line_starts[text_offsets[text_indices[line_index]]]
        )
        for kind, start, end, is_obfuscated in _find_spans(lines[line_index].as_py()):
            spans_per_text[text_indices[line_index]].append(
                (kind, offset + start, offset + end, is_obfuscated)
            )
    return spans_per_text


def _find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    plain_spans = {kind: list(detect(text)) for kind, detect in _DETECTORS.items()}
    spans = [(kind, *span, False) for kind in KINDS for span in plain_spans[kind]]
    normalised, offset_maps = text, []
    for transducer in _TRANSDUCERS:
        normalised, offset_map = transducer.run(normalised)
        offset_maps.append(offset_map)
    for kind in KINDS if normalised != text else ():
        for span in _DETECTORS[kind](normalised):
            for offset_map in reversed(offset_maps):
                span = offset_map.source_of(*span)
            insertion_point = bisect_right(
                plain_spans[kind], span[0], key=lambda plain_span: plain_span[0]
            )
            if (
                not insertion_point
                or plain_spans[kind][insertion_point - 1][1] < span[1]
            ):
                spans.append((kind, *span, True))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning outwards from ``@`` to avoid trying each word as a local part."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(last_end, text.rfind("@", 0, domain.start()) + 1)
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _make_regex_detector(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Detector:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card(number: str) -> bool:
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15


_DETECTORS = {
    "email": _find_emails,
    "ip": _make_regex_detector(_IP, _is_ip),
    "card": _make_regex_detector(_CARD, _is_card),
    "phone": _make_regex_detector(_PHONE, _is_phone),
}


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans or ():
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
