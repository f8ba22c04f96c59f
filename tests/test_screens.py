"""Laws of the screen: a replay date equals the daily screen of that date, and later bars change nothing."""

import datetime as dt

from pyspark.sql import functions as F

from barwise.operators import screens
from barwise.operators.calendar import last_n_dates
from barwise.sources.tables import stored_bars

from conftest import sf_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replay_equals_daily_and_ignores_the_future(spark):
    bars = stored_bars(spark, sf_dir("sf0.01"))
    dates = last_n_dates(bars, dt.date(2026, 12, 31), 40)
    picked = [dates[5], dates[-1]]
    replay = screens.screen(bars, dates).cache()
    for d in picked:
        daily = screens.screen(bars, [d])
        assert _rows(replay.where(F.col("date") == d)) == _rows(daily)
    early = picked[0]
    past_only = screens.screen(bars.where(F.col("date") <= early), [early])
    assert _rows(past_only) == _rows(replay.where(F.col("date") == early))
    assert replay.count() > 0
    per_day = replay.groupBy("date").count().agg(F.max("count")).first()[0]
    assert per_day <= screens.TOP_N
