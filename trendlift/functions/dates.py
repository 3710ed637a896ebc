"""Wall-clock timestamp and calendar month helpers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

from trendlift.settings import Season

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_TIMESTAMP_PATTERN = rf"\A *{_DATE_PATTERN}([ T]{_TIME_PATTERN})? *\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time of day; return null for any other format.

    The regex is checked first because Spark's cast also accepts time zones and partial dates.
    """
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def date_status(text: Column) -> Column:
    """Classify a date string as ``missing`` (null or blank), ``ok`` (parseable) or ``bad``."""
    return (
        F.when(text.isNull() | (F.trim(text) == ""), "missing")
        .when(parse_timestamp(text).isNotNull(), "ok")
        .otherwise("bad")
    )


def parse_timestamp_ntz(value: Column, source_type: DataType) -> Column:
    """Convert a date, timestamp or string to ``timestamp_ntz``, using UTC for instants.

    Unparseable strings raise an error, since treating them as null would silently undercount
    a month.
    """
    if isinstance(source_type, StringType):
        parse_error = F.raise_error(F.concat(F.lit("unreadable date: "), value))
        return F.coalesce(
            parse_timestamp(value), F.when(F.trim(value) != "", parse_error)
        )
    if isinstance(source_type, TimestampType):
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return epoch + F.unix_micros(value) * F.expr("INTERVAL 1 MICROSECOND")
    return value.cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def in_season(timestamp: Column, season: Season) -> Column:
    """Check whether a date or timestamp falls in one of the season's months."""
    return month_start(timestamp).isin(
        [F.lit(str(month)).cast("date") for month in season.months]
    )


def to_event_time(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to an instant for watermarking, preserving intervals.

    A plain cast would distort intervals across daylight saving changes. The epoch is shifted to
    before year 1, since a stream treats every instant up to 1970 as late from the outset.
    """
    elapsed = timestamp - F.lit("0000-12-01").cast("timestamp_ntz")
    return F.timestamp_seconds(elapsed.cast("decimal(18,6)"))
