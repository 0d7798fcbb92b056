"""Expressions for catalogue dates (year, month or day precision) and UTC time buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fondsmith.functions.text import as_column

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
HOUR_MICROS = HOUR_SECONDS * 1_000_000

_PERIOD_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z"


def period_start_date(value: Column | str) -> Column:
    """Return the first day of a YYYY, YYYY-MM or YYYY-MM-DD period, or null if invalid."""
    text = as_column(value)
    return F.when(text.rlike(_PERIOD_PATTERN), text.try_cast("date"))


def period_end_date(value: Column | str) -> Column:
    """Return the last day of a YYYY, YYYY-MM or YYYY-MM-DD period, or null if invalid."""
    start = period_start_date(value)
    length = F.length(value)
    return (
        F.when(length == len("YYYY"), F.last_day(F.add_months(start, 11)))
        .when(length == len("YYYY-MM"), F.last_day(start))
        .otherwise(start)
    )


def leading_year(value: Column | str) -> Column:
    """Extract the leading four-digit year from a string, ignoring any suffix."""
    text = as_column(value)
    return F.when(text.rlike(r"\A[0-9]{4}"), F.substring(text, 1, 4).try_cast("int"))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the bucket index since the Unix epoch, independent of the session time zone."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(time_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)
