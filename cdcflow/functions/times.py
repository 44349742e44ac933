"""Time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdcflow.functions.names import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_EPOCH_WEEKDAY = 3


def parse_utc_timestamp(text: Column | str) -> Column:
    """The instant named by text of exactly the form ``2025-03-09T17:05:00Z``; otherwise null."""
    text = as_column(text)
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def month_of(text: Column | str) -> Column:
    """Return the month of a timestamp string, such as ``2025-03``, or ``unknown`` if it is invalid."""
    return F.when(
        parse_utc_timestamp(text).isNotNull(), F.substring(as_column(text), 1, 7)
    ).otherwise("unknown")


def day_of(text: Column | str) -> Column:
    """Return the date of a timestamp string, such as ``2025-03-09``, or ``unknown`` if it is invalid."""
    return F.when(
        parse_utc_timestamp(text).isNotNull(), F.substring(as_column(text), 1, 10)
    ).otherwise("unknown")


def periods_since_epoch(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(as_column(timestamp)) / seconds)


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    week_index = F.floor(
        (periods_since_epoch(timestamp, SECONDS_PER_DAY) + _EPOCH_WEEKDAY) / 7
    )
    return F.date_from_unix_date((week_index * 7 - _EPOCH_WEEKDAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole seconds."""
    return F.floor(micros_between(start, end) / 1_000_000)


def gap_exceeds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Return whether ``end`` is more than ``seconds`` after ``start``."""
    return micros_between(start, end) > seconds * 1_000_000
