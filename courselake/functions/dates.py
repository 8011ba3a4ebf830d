"""Date and time helpers. Days and months are in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def date_or_today(as_of: date | None) -> date:
    """Return the reference date for ages and upcoming runs, defaulting to today."""
    return as_of or datetime.now(timezone.utc).date()


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole ``bucket_seconds`` intervals between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def month_index(date_column: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date_column) * 12 + F.month(date_column)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("long")


def load_timestamp(loaded_at: datetime | None = None) -> Column:
    """Return one timestamp for all rows of a load: ``loaded_at`` or the query start time, truncated to seconds."""
    timestamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    return F.timestamp_seconds(F.unix_seconds(timestamp))
