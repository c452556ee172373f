"""Conversions that never raise and don't depend on the session's ANSI mode or time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def to_int(number: Column) -> Column:
    """Cast to int, truncating toward zero. NaN and values outside the 32-bit range become null rather than wrapping."""
    return F.when((number > INT_MIN - 1) & (number < INT_MAX + 1), number.cast("int"))


def abs_to_int(number: Column) -> Column:
    """Return the absolute value as an int, or null on overflow."""
    return F.when(
        (number > INT_MIN) & (number < INT_MAX + 1), F.abs(number).cast("int")
    )


def finite(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string, for use as a fixed-size comparison key."""
    return F.unhex(F.sha2(text, 256))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hours(instant: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)


def hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(epoch_hours(instant) * SECONDS_PER_HOUR)
