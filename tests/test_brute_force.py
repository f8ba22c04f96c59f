"""Jobs without reference SQL checked against plain Python versions."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators import performance
from barwise.plans import reports, screens

from brute import daily_screen
from conftest import sf_dir

T = dt.date(2026, 12, 31)


def _close(a, b):
    return all(
        (x == y) if not isinstance(x, float) else math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a, b)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_screen_matches_python(spark, scale):
    stock = pd.read_parquet(f"{sf_dir(scale)}/stock_prices.parquet")
    want = daily_screen(stock, T)
    got = screens.daily_signal_screen(spark, sf_dir(scale)).orderBy(F.desc("total_score"), "symbol").collect()
    got = [(r["symbol"], r["close"], r["planned_buy_price"], r["atr_pct"], r["ret_5d"], r["ret_20d"],
            r["total_score"], r["signal_strength"]) for r in got]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)


def test_equity_curve_matches_ledger_replay(spark):
    d = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(6)]
    # made-up bars: symbol B has no bar on day 3 (suspended), so its last close carries over
    bars = spark.createDataFrame(
        [("A", d[i], 10.0 + i) for i in range(6)] + [("B", d[i], 20.0 - i) for i in range(6) if i != 3],
        "symbol string, date date, close double")
    trades = spark.createDataFrame(
        [(1, "A", 0, d[1], 10.0, 100, 1.0), (1, "A", 0, d[1], 10.0, 100, 1.0),  # an exact repeat counts once
         (1, "B", 0, d[2], 18.0, 200, None), (1, "A", 1, d[4], 14.0, 100, 2.0)],
        "account_id bigint, symbol string, trade_type tinyint, trade_date date, price double, shares bigint, fee double")
    accounts = spark.createDataFrame([(1, 10000.0), (2, 5000.0)], "account_id bigint, init_capital double")
    got = {r["date"]: r for r in performance.equity_curve(trades, accounts, bars, d[5]).collect()}
    close = {(s, day): c for s, day, c in [("A", d[i], 10.0 + i) for i in range(6)] +
             [("B", d[i], 20.0 - i) for i in range(6) if i != 3]}
    cash, held = 10000.0, {}
    ledger = [(d[1], "A", 0, 10.0, 100, 1.0), (d[2], "B", 0, 18.0, 200, 0.0), (d[4], "A", 1, 14.0, 100, 2.0)]
    assert sorted(got) == d[1:]
    for day in d[1:]:
        for td, s, side, px, n, fee in ledger:
            if td == day:
                cash += -(px * n + fee) if side == 0 else px * n - fee
                held[s] = held.get(s, 0) + (n if side == 0 else -n)
        mv = 0.0
        for s, n in held.items():
            known = [c for (s2, dd), c in sorted(close.items(), key=lambda kv: kv[0][1]) if s2 == s and dd <= day]
            mv += n * known[-1]
        row = got[day]
        assert row["cash"] == pytest.approx(cash) and row["market_value"] == pytest.approx(mv)
        assert row["total_assets"] == pytest.approx(cash + mv)


def test_approximate_median_rank_bound(spark):
    exact = reports.adjustment_sanity(spark, sf_dir("sf0.01")).first()
    approx = reports.adjustment_ratio_median_approx(spark, sf_dir("sf0.01")).first()
    assert approx["ratios"] == exact["ratios"]
    stock = pd.read_parquet(f"{sf_dir('sf0.01')}/stock_prices.parquet")
    stock = stock[(stock["close"] != 0)]
    r = (stock["adjclose"].astype("float64") / stock["close"].astype("float64")).dropna()
    n = len(r)
    assert (r <= approx["median"]).sum() >= 0.495 * n and (r >= approx["median"]).sum() >= 0.495 * n


def test_entry_confirmation_matches_python(spark):
    from barwise.plans import trading
    from brute import entry_reason

    data = sf_dir("sf0.01")
    stock = pd.read_parquet(f"{data}/stock_prices.parquet")
    fills = {(r["account_id"], r["symbol"], r["signal_date"]): r["fill_date"]
             for r in trading.order_triggers(spark, data).where(F.col("kind") == "limit").collect()}
    got = {(r["account_id"], r["symbol"], r["signal_date"]): r["reason"]
           for r in trading.entry_confirmation(spark, data).collect()}
    assert set(got) == set(fills) and fills
    for key, fill_date in fills.items():
        assert got[key] == entry_reason(stock, key[1], fill_date), key


def test_exit_signals_match_python(spark):
    from barwise.plans import trading
    from brute import exit_mask

    data = sf_dir("sf0.1")
    stock = pd.read_parquet(f"{data}/stock_prices.parquet")
    positions = pd.read_parquet(f"{data}/virtual_portfolio.parquet")
    got = {(r["account_id"], r["symbol"]): r for r in trading.exit_signals(spark, data).collect()}
    want = {}
    for p in positions.to_dict("records"):
        res = exit_mask(stock, p, T)
        if res is not None and res[3] > 0:
            want[(p["account_id"], p["symbol"])] = res
    assert set(got) == set(want) and want
    for key, (last_date, last_close, pnl, mask) in want.items():
        r = got[key]
        assert (r["last_date"], r["mask"]) == (last_date, mask), key
        assert r["last_close"] == pytest.approx(last_close) and r["pnl_pct"] == pytest.approx(pnl)
