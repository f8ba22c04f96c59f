"""Trading calendar: the distinct session dates found in stored bars.

Sessions are Monday to Friday minus exchange holidays, so weekday arithmetic is
not the calendar; every job derives it from the bars themselves.  The calendar
grows with the span only (a few hundred dates a year), never with the number of
symbols, so it is safe to broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def session_dates(bars: DataFrame, as_of=None) -> DataFrame:
    """Distinct session dates (column ``date``), optionally up to ``as_of``."""
    d = bars.select("date")
    if as_of is not None:
        d = d.where(F.col("date") <= F.lit(as_date(as_of)))
    return d.distinct()


def recent_trade_dates(bars: DataFrame, as_of, n: int) -> DataFrame:
    """The last ``n`` session dates up to ``as_of``, with ``pos`` 1 for the oldest kept."""
    start = window_start(bars, as_of, n)
    recent = session_dates(bars.where(F.col("date") >= F.lit(start)), as_of)
    return recent.select(
        "date", F.row_number().over(Window.orderBy("date")).cast("int").alias("pos")
    )


def last_n_dates(bars: DataFrame, as_of, n: int) -> list[_dt.date]:
    """The last ``n`` session dates up to ``as_of`` as a small ascending Python list.

    Only bars of a span that should hold ``n`` sessions are read. If it doesn't, and there are older bars, a longer span is.
    """
    t, span = as_date(as_of), 2 * n + 30
    while True:
        start = _dt.date.fromordinal(max(1, t.toordinal() - span))
        found = sorted(r["date"] for r in session_dates(bars.where(F.col("date") >= F.lit(start)), t).collect())
        if len(found) >= n or bars.where(F.col("date") < F.lit(start)).isEmpty():
            return found[-n:] if n else []
        span *= 4


def window_start(bars: DataFrame, as_of, n: int):
    """First date of the last ``n`` sessions up to ``as_of`` (None if there are none).

    Returned as a literal so the bar scan filters on it (row-group and
    partition pruning) instead of joining every bar to the window.
    """
    dates = last_n_dates(bars, as_of, n)
    return dates[0] if dates else None


def sessions_upto_index(bars: DataFrame, as_of, extra_dates: DataFrame | None = None) -> DataFrame:
    """Gap-free day index over the span of the sessions up to ``as_of`` (widened to
    cover ``extra_dates``): for every calendar day, ``sessions`` = number of session
    dates <= that day, and ``total`` = number of sessions <= ``as_of``.

    Lets any date, session or not, be turned into a session count with one
    equi-join, so a trading-day gap is a subtraction.  Its size is the number
    of calendar days in the span, independent of symbols and accounts.
    """
    t = F.lit(as_date(as_of))
    sessions = session_dates(bars, as_of)
    span = sessions.select(F.col("date").alias("d"))
    if extra_dates is not None:
        span = span.unionByName(extra_dates.select(F.col(extra_dates.columns[0]).alias("d")))
    bounds = span.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.select(
        F.explode(F.sequence(F.least("lo", t), F.greatest("hi", t))).alias("day")
    )
    marked = days.join(
        F.broadcast(sessions.withColumnRenamed("date", "day").withColumn("is_session", F.lit(1))),
        "day",
        "left",
    )
    running = marked.select(
        "day",
        F.sum(F.coalesce(F.col("is_session"), F.lit(0)))
        .over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
        .cast("bigint")
        .alias("sessions"),
    )
    return running.withColumn(
        "total", F.max(F.when(F.col("day") <= t, F.col("sessions"))).over(Window.partitionBy())
    )


def trading_day_gap(df: DataFrame, bars: DataFrame, from_col: str, as_of, out: str = "gap") -> DataFrame:
    """Add ``out`` = number of sessions d with ``from_col`` < d <= ``as_of``.

    Either end may be a non-trading day; a start at or after ``as_of`` gives 0.
    """
    index = sessions_upto_index(bars, as_of, df.select(from_col))
    lookup = F.broadcast(
        index.select(F.col("day").alias("_d"), F.col("sessions").alias("_upto"), F.col("total").alias("_total"))
    )
    joined = df.join(lookup, F.col(from_col) == F.col("_d"), "left")
    gap = F.greatest(F.col("_total") - F.col("_upto"), F.lit(0)).cast("bigint")
    return joined.withColumn(out, gap).drop("_d", "_upto", "_total")
