"""Column expressions for ``label_type``, ``label_name`` and partition values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_named_label() -> Column:
    """Check for a non-null label type and a non-empty name. Whitespace-only names are valid."""
    return F.col("label_type").isNotNull() & (F.col("label_name") != "")


def label_item() -> Column:
    """Format a label as a ``type:name`` string, such as ``pattern:argyle``."""
    return F.concat("label_type", F.lit(":"), "label_name")


def label_key() -> Column:
    """Hash a label to a 64-bit key, for jobs that shuffle many labels but do not output them."""
    return F.xxhash64("label_type", "label_name")


def safe_partition_value(name: Column) -> Column:
    """Encode any name as a partition value made of a readable prefix and a checksum.

    Raw names are unsafe as partition values: ``042`` would be read back as 42 and an empty string
    as null, and file systems differ in how they handle case, accents and length.
    """
    prefix = F.substring(F.url_encode(name), 1, 60)
    checksum = F.hex(F.crc32(name.cast("binary")))
    return F.coalesce(F.concat(prefix, F.lit("_"), checksum), F.lit("none"))
