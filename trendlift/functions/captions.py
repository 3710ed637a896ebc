"""Column expressions for post captions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlift.settings import COLLAB_PHRASES

# Each emoji or Han character is its own token; other tokens are runs of letters, marks and digits.
_WORD_PATTERN = r"[\p{So}\p{IsHan}]|[\p{L}\p{N}][\p{L}\p{M}\p{N}&&[^\p{IsHan}]]*"


def declares_collab(caption: Column, phrases: Sequence[str] = COLLAB_PHRASES) -> Column:
    """Return 1 if the caption contains any of the phrases (case-insensitive), else 0."""
    if not phrases:
        return F.lit(0)
    pattern = "(?iu)" + "|".join(re.escape(phrase) for phrase in phrases)
    return F.when(caption.rlike(pattern), 1).otherwise(0)


def distinct_words(text: Column) -> Column:
    """Tokenize text into distinct lowercase words. Hashtags are treated as plain words."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    )
