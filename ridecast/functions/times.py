"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    regexp_extract,
    substring,
    substring_index,
    timestamp_add,
    translate,
    weekday,
    when,
    window,
)

_EPOCH = datetime(1970, 1, 1)
_SECONDS_DECIMAL_TYPE = "decimal(20,6)"

# ISO 8601 datetime with up to six fractional digits (group 1), then an optional Z or offset of at most 18 hours.
_ISO_TIME_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` alone would apply the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Build an interval literal of ``count`` minutes."""
    return lit(count).cast("interval minute")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast(_SECONDS_DECIMAL_TYPE).cast("double")


def epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to whole milliseconds since the Unix epoch."""
    return floor(
        (timestamp - timestamp_literal(_EPOCH)).cast(_SECONDS_DECIMAL_TYPE) * 1000
    ).cast("bigint")


def from_epoch_millis(millis: Column) -> Column:
    """Convert milliseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MILLISECOND", millis, timestamp_literal(_EPOCH))


def period_start(timestamp_col: str, window_minutes: int) -> Column:
    """Return the start of the tumbling window, such as the minute or hour, that contains the timestamp."""
    return window(timestamp_col, f"{window_minutes} minutes")["start"]


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyyMMdd_HHmmss``. ``date_format`` would shift times in a DST gap of the session time zone."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp, or null if invalid. Assumes UTC when there is no offset."""
    local_time = regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")
    has_offset = substring(text, -6, 1).isin("+", "-")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    return local_time - when(has_offset, offset).otherwise(minutes(0))


def weekday_and_hour(timestamp_col: str) -> dict[str, Column]:
    """Extract the day-of-week (Monday is 0) and hour-of-day features from a timestamp column."""
    return {"day_of_week": weekday(timestamp_col), "hour_of_day": hour(timestamp_col)}
