"""Time helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_minute_start(ts: Column) -> Column:
    """Start of the UTC clock minute holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MINUTE)) * F.lit(MICROS_PER_MINUTE))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_midnight(day: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, microsecond fractions kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
