"""Column expressions for timezone-naive observation timestamps.

Spark's formatting and truncation functions convert naive timestamps through the session time zone,
shifting any that fall in a daylight-saving gap. This module avoids those functions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    replace,
    substring,
    try_add,
    try_multiply,
    when,
)

_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?)?\z"


def parse_obs_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp, truncating to microseconds; null if invalid."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso_timestamp(time: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DDThh:mm:ss`, with fractional seconds if present."""
    return replace(time.cast("string"), lit(" "), lit("T"))


def iso_seconds(time: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DDThh:mm:ss`, dropping fractional seconds."""
    return substring(format_iso_timestamp(time), 1, len("YYYY-MM-DDThh:mm:ss"))


def night_of(time: Column) -> Column:
    """Return the start date of the observing night, which runs from noon to noon."""
    return (time - expr("INTERVAL 12 HOURS")).cast("date")


def format_year_month(date: Column) -> Column:
    return substring(date.cast("string"), 1, len("YYYY-MM"))


def session_month(time: Column) -> Column:
    """Return `YYYY-MM` of the observing night, so that a night is never split across months."""
    return format_year_month(night_of(time))


def hour_start(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(19, 6)")


def time_slot(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(seconds_between(_epoch(), time) / bucket_seconds)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp; null if out of range."""
    return try_add(_epoch(), try_multiply(expr("INTERVAL 1 SECOND"), seconds))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
