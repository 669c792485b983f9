"""Time columns: parsing raw event text and calendar arithmetic in UTC.

All functions return Column expressions built from Spark's built-in
functions, so they stay inside whole-stage code generation. None of them
depends on the session time zone: instants are parsed with an explicit UTC
offset and calendar dates are taken from the epoch day number.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from inboxlens.config import as_date

# Accepted eventdate shapes (after trimming white space):
#   yyyy-MM-dd HH:mm:ss with an optional '.' and fractional seconds
#   MM/dd/yyyy hh:mm:ss AM|PM (12-hour clock)
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?$"
US_12H_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)$"

WHITE_SPACE = " \t\n\x0b\f\r"

_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Parse raw eventdate text into a UTC timestamp; NULL when it does not parse.

    Invalid calendar values (month 13, 30 February, hour 13 PM) give NULL, as
    does any other shape, including lenient forms such as '2022-1-01'.
    """
    t = F.trim(_col(text), F.lit(WHITE_SPACE))
    iso = F.when(t.rlike(ISO_PATTERN), F.concat(t, F.lit("Z")))
    hh = F.regexp_extract(t, US_12H_PATTERN, 4).cast("int")
    hour24 = (hh % 12) + F.when(F.regexp_extract(t, US_12H_PATTERN, 7) == "PM", 12).otherwise(0)
    us = F.when(
        t.rlike(US_12H_PATTERN) & hh.between(1, 12),
        F.format_string(
            "%s-%s-%s %02d:%s:%sZ",
            F.regexp_extract(t, US_12H_PATTERN, 3),
            F.regexp_extract(t, US_12H_PATTERN, 1),
            F.regexp_extract(t, US_12H_PATTERN, 2),
            hour24,
            F.regexp_extract(t, US_12H_PATTERN, 5),
            F.regexp_extract(t, US_12H_PATTERN, 6),
        ),
    )
    return F.coalesce(iso, us).try_cast("timestamp")


def utc_instant(day) -> Column:
    """Literal timestamp for 00:00:00 UTC of a calendar day."""
    d = as_date(day)
    return F.lit(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc))


def utc_date(ts) -> Column:
    """Calendar date (UTC) of a timestamp, independent of the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))


def day_counted(ts) -> Column:
    """First as-of date that counts an event: events count up to 00:00 UTC of that date."""
    return F.date_add(utc_date(_col(ts) - F.expr("INTERVAL 1 MICROSECOND")), 1)


def utc_hour(ts) -> Column:
    """Hour of the day (0-23, UTC) of a timestamp, independent of the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_HOUR), F.lit(24)).cast("int")


def hour_boundaries_between(start, end) -> Column:
    """Clock-hour boundaries crossed from start to end (both truncated to the hour).

    10:59 -> 11:01 is 1, 10:01 -> 10:59 is 0; negative when end is earlier.
    """
    s = F.floor(F.unix_seconds(_col(start)) / _SECONDS_PER_HOUR)
    e = F.floor(F.unix_seconds(_col(end)) / _SECONDS_PER_HOUR)
    return (e - s).cast("long")


def days_between(start_date, end_date) -> Column:
    """Calendar days from start_date to end_date (negative if end is earlier)."""
    return F.datediff(_col(end_date), _col(start_date))


def date_lit(day) -> Column:
    return F.lit(as_date(day))


def in_lookback(date_col, as_of, days: int) -> Column:
    """True when a date lies in [as_of - days, as_of], both ends in (days + 1 dates)."""
    d = as_date(as_of)
    return _col(date_col).between(F.lit(d - _dt.timedelta(days=days)), F.lit(d))


def instant_in_lookback(ts_col, as_of, days: int) -> Column:
    """True when a timestamp lies in [as_of - days 00:00 UTC, as_of 00:00 UTC]."""
    d = as_date(as_of)
    return _col(ts_col).between(utc_instant(d - _dt.timedelta(days=days)), utc_instant(d))
