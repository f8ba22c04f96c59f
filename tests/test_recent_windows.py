"""Calendars and price factors that read only recent bars equal those of the whole history."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators import adjust, calendar, orders
from barwise.plans import screens
from barwise.sources.tables import stored_bars

from brute import daily_screen, qfq_panel, seeded_macd
from conftest import sf_dir

T = dt.date(2026, 12, 31)


@pytest.mark.parametrize("step", [1, 9, 90])
def test_last_sessions_equal_a_full_search(spark, step):
    dates = [T - dt.timedelta(days=step * k) for k in range(-3, 40)]
    bars = spark.createDataFrame([("A", d) for d in dates] + [("B", dates[8]), ("B", None)], "symbol string, date date")
    upto = sorted(d for d in dates if d <= T)
    for n in (1, 10, 40, 60):
        assert calendar.last_n_dates(bars, T, n) == upto[-n:]
        found = calendar.recent_trade_dates(bars, T, n).orderBy("pos").collect()
        assert [tuple(r) for r in found] == [(d, k) for k, d in enumerate(upto[-n:], 1)]
    assert calendar.last_n_dates(bars, dt.date(1990, 1, 1), 5) == []
    assert calendar.recent_trade_dates(bars, dt.date(1990, 1, 1), 5).count() == 0


def test_a_stock_without_a_recent_price_keeps_its_older_factor(spark):
    # Made-up bars: B has had no price for years, and C no bar at all.
    day = [T - dt.timedelta(days=k) for k in range(5)]
    rows = [("A", d, 10.0, 20.0) for d in day] + [("B", d, 0.0, 0.0) for d in day]
    rows += [("B", dt.date(2020, 1, 2), 4.0, 12.0), ("B", dt.date(2019, 1, 2), 4.0, 8.0), ("C", dt.date(2020, 1, 2), 1.0, 5.0)]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double, adjclose double")
    window = adjust.panel_window(bars, T, 5)
    assert {tuple(r) for r in adjust.window_factors(bars, window, T).collect()} == {("A", 2.0), ("B", 3.0)}
    priced = bars.where("symbol <> 'B'")
    recent = adjust.window_factors(priced, adjust.panel_window(priced, T, 5), T)
    assert [tuple(r) for r in recent.collect()] == [("A", 2.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_window_factors_equal_a_full_search(spark, scale):
    bars = stored_bars(spark, sf_dir(scale))
    window = adjust.panel_window(bars, T)
    full = adjust.latest_factor(bars, T).join(window.select("symbol").distinct(), "symbol", "left_semi")
    assert sorted(map(tuple, adjust.window_factors(bars, window, T).collect())) == sorted(map(tuple, full.collect()))


def test_rising_macd_matches_python(spark):
    stock = pd.read_parquet(f"{sf_dir('sf0.01')}/stock_prices.parquet")
    found = {r["symbol"]: r for r in screens.macd_rising_filter(spark, sf_dir("sf0.01")).collect()}
    assert set(found) == {row[0] for row in daily_screen(stock, T, top_n=len(stock))} and found
    panel = qfq_panel(stock, T)
    recent = panel[panel["date"] >= T - dt.timedelta(days=60)].sort_values("date")
    for symbol, row in found.items():
        want = seeded_macd(list(recent.loc[recent["symbol"] == symbol, "close"]))
        assert (row["macd"], row["macd_1"]) == pytest.approx(want[:2], abs=1e-9)


def test_orders_meet_their_accounts_in_one_join(spark):
    held = spark.range(3).select(F.col("id").alias("account_id"), F.lit(9e4).alias("headroom"), F.lit(2).alias("free_slots"), F.lit(False).alias("blocked"))
    accounts = spark.range(3).select(F.col("id").alias("account_id"), F.lit(1e5).alias("total_assets"), (F.col("id") * 3e4).alias("available_cash"))
    rows = [(k, "A", T, orders.STATUS_PENDING, atr) for k, atr in ((0, 0.03), (1, 0.06), (2, None), (9, 0.03))]
    book = spark.createDataFrame(rows, "account_id long, symbol string, signal_date date, status int, atr_pct double")
    found = {r["account_id"]: (r["outcome"], r["budget"]) for r in orders.volatility_budget(book, held, accounts).collect()}
    assert found == {0: ("no cash", None), 1: ("ok", 10_000.0), 2: ("ok", 20_000.0)}
