"""Column functions for event timestamps. All use UTC, regardless of the session time zone."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_TIME_OF_DAY_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIMESTAMP_PATTERN = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:T{_TIME_OF_DAY_PATTERN}Z| {_TIME_OF_DAY_PATTERN})\z"


@cache
def parse_time(column: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` or ``yyyy-MM-dd HH:mm:ss`` as UTC; anything else is null."""
    utc_string = F.concat(F.substring(column, 1, 19), F.lit("Z"))
    return F.when(
        F.col(column).rlike(_TIMESTAMP_PATTERN), utc_string.try_cast("timestamp")
    )


def format_time(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ``, truncating fractional seconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit("Z"))


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, DAY_SECONDS).cast("int"))


def week_start(instant: Column | str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    day = utc_day(instant)
    return F.date_sub(day, F.weekday(day))


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("bigint") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds; negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
