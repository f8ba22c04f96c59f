"""Session dates from landing timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_UTC_OFFSET_SECONDS = 8 * 3600  # exchanges run on UTC+8
SESSION_CUTOFF_HOUR = 16  # data for a session is complete after 16:00 local time


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_date(ts) -> Column:
    """Market session of an instant: local UTC+8 date, or the day before when the hour is under 16."""
    local_seconds = F.unix_seconds(_col(ts)) + F.lit(MARKET_UTC_OFFSET_SECONDS)
    local_day = F.floor(local_seconds / F.lit(86400)).cast("int")
    local_hour = F.floor(F.pmod(local_seconds, F.lit(86400)) / F.lit(3600))
    day = F.when(local_hour < SESSION_CUTOFF_HOUR, local_day - 1).otherwise(local_day)
    return F.date_from_unix_date(day)


def is_weekday(d) -> Column:
    """Monday to Friday; exchange holidays are not known from the date alone."""
    return F.weekday(_col(d)) < 5
