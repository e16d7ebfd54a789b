"""UTC timestamp arithmetic, parsing and formatting, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwatch.functions.columns import ColumnOrName, as_column, matches_fully

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, watermarks and time windows."""
    return f"{duration // timedelta(seconds=1)} seconds {duration.microseconds} microseconds"


def ntz_to_micros(time: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, with no daylight saving adjustment."""
    seconds = (as_column(time) - F.expr(_NTZ_EPOCH)).cast("decimal(20, 6)")
    return (seconds * 1_000_000).cast("bigint")


def shift_time(time: ColumnOrName, duration: timedelta) -> Column:
    """Add `duration`, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + micros(duration))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def floor_time(time: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to a UTC-aligned multiple of `interval`."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, micros(interval)))


def _to_utc_ntz(time: ColumnOrName) -> Column:
    return F.expr(_NTZ_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        time
    )


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(time).cast("date")


def time_text(time: ColumnOrName) -> Column:
    """An instant as UTC text, with no trailing zeros in the fraction: 2025-03-01 04:05:00.25."""
    return _to_utc_ntz(time).cast("string")


def parse_time_text(text: Column) -> Column:
    """Parse a UTC timestamp in `time_text` format, returning null for any other input."""
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(matches_fully(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"), timestamp)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in Z or an offset (seconds optional), or return null."""
    with_seconds = F.when(
        matches_fully(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}{_TIMEZONE_PATTERN}"), text
    ).when(
        matches_fully(text, rf"{_DATE_PATTERN}T\d\d:\d\d{_TIMEZONE_PATTERN}"),
        F.regexp_replace(text, r"T\d\d:\d\d", "$0:00"),
    )
    return with_seconds.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null for any other input."""
    return F.when(matches_fully(text, _DATE_PATTERN), text.try_cast("date"))
