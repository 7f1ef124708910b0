"""Event-time parsing for the two capture formats.

Tweets carry ``'Wed Jan 18 10:00:00 +0000 2012'`` or ISO-8601 with ``Z``;
comments carry epoch seconds as text, sometimes with ``.0``.  Anything else
gives null.  Days, months and hours are derived from epoch seconds so they
are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's parser rejects the weekday field, so the first four characters
# ("Wed ") are dropped before parsing.
TWEET_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"
ISO_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"
# 9999-12-31 23:59:59 UTC.
LAST_SECOND = 253402300799


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tweet_event_time(created_at: str | Column) -> Column:
    c = _col(created_at)
    classic = F.when(
        c.rlike(r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"),
        F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit(TWEET_TIME_PATTERN)))
    iso = F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"),
        F.try_to_timestamp(c, F.lit(ISO_TIME_PATTERN)))
    return F.coalesce(classic, iso)


def epoch_seconds(created_utc: str | Column) -> Column:
    """Epoch seconds from digits with an optional '.0'-style fraction."""
    c = _col(created_utc)
    return F.when(c.rlike(r"^[0-9]+(\.[0-9]+)?\z"), c.try_cast("decimal(38,9)"))


def comment_event_time(created_utc: str | Column) -> Column:
    """UTC time of whole epoch seconds; null beyond the last timestamp."""
    c = _col(created_utc)
    seconds = F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("bigint")
    return F.when(c.rlike(r"^[0-9]+(\.0+)?\z") & (seconds <= LAST_SECOND), F.timestamp_seconds(F.least(seconds, F.lit(LAST_SECOND))))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_month(ts: str | Column) -> Column:
    return F.trunc(utc_day(ts), "month")


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_day(ts))
