"""Hand cases for candle patterns, order triggers, budgets, lots, exits, valuation and performance."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barwise.operators import orders, patterns, performance, positions, retention
from barwise.operators.calendar import trading_day_gap

from conftest import sf_dir

D0 = dt.date(2026, 1, 5)  # a Monday


def ohlc(spark, rows, symbol="A.SH"):
    data = [(symbol, D0 + dt.timedelta(days=i), float(o), float(h), float(lo), float(c)) for i, (o, h, lo, c) in
            enumerate(rows)]
    return spark.createDataFrame(data, "symbol string, date date, open double, high double, low double, close double")


def flags(df, name):
    scanned = patterns.add_custom_patterns(df).orderBy("date")
    return [r[f"pat_{name}"] for r in scanned.collect()]


def test_rising_sun_fires(spark):
    rows = [(10, 10.2, 9.9, 10.1), (10.5, 10.6, 9.9, 10.0), (10.1, 10.7, 10.05, 10.6)]
    assert flags(ohlc(spark, rows), "RISINGSUN") == [False, False, True]


def test_rounding_bottom(spark):
    closes = [11.0] * 15
    at2 = closes.copy()
    at2[2] = 10.0
    at3 = closes.copy()
    at3[3] = 10.0
    assert flags(ohlc(spark, [(c, c, c, c) for c in at2]), "ROUNDINGBOTTOM")[-1] is False
    assert flags(ohlc(spark, [(c, c, c, c) for c in at3]), "ROUNDINGBOTTOM")[-1] is True


def test_low_propeller_needs_a_body(spark):
    base = [(10, 10, 10, 10)] * 9
    doji = base + [(9, 9.5, 8.5, 9)]
    small = base + [(9, 9.5, 8.5, 9.1)]
    assert flags(ohlc(spark, doji), "LOWPROPELLER")[-1] is False
    assert flags(ohlc(spark, small), "LOWPROPELLER")[-1] is True


def test_standard_patterns_and_summary(spark):
    # ten quiet bars, then a long black bar engulfed by a long white bar
    rows = [(10, 10.2, 9.8, 10.05)] * 11 + [(10.5, 10.6, 9.4, 9.5), (9.4, 10.8, 9.3, 10.7)]
    rules = patterns.Rules(spark.read.parquet(sf_dir("sf0.001") + "/candle_rules.parquet"))
    scanned = patterns.add_summary(ohlc(spark, rows), rules).orderBy("date").collect()
    assert "engulfing" in scanned[-1]["bull_text"] and scanned[-1]["bull_score"] >= 1
    assert scanned[0]["bull_text"] == patterns.NO_BULLISH and scanned[0]["bear_text"] == patterns.NO_BEARISH


def sessions(spark, days):
    return spark.createDataFrame([(D0 + dt.timedelta(days=d),) for d in days], "date date")


def test_trading_day_gap_friday_signal(spark):
    # sessions Mon..Fri of two weeks; signal on Friday the 9th
    cal = sessions(spark, [0, 1, 2, 3, 4, 7, 8, 9, 10, 11])
    o = spark.createDataFrame([(1, dt.date(2026, 1, 9))], "k int, signal_date date")
    tue = trading_day_gap(o, cal, "signal_date", dt.date(2026, 1, 13)).first()["gap"]
    wed = trading_day_gap(o, cal, "signal_date", dt.date(2026, 1, 14)).first()["gap"]
    assert (tue, wed) == (2, 3)


ORDER_SCHEMA = ("account_id bigint, symbol string, signal_date date, planned_buy_price double, signal_close double, "
                "trade_type tinyint, status tinyint, signal_strength double, atr_pct double")


def test_triggers_limit_and_open(spark):
    bars = spark.createDataFrame(
        [("A.SH", D0, 10.0, 10.2, 9.9, 10.0, 10.0), ("A.SH", D0 + dt.timedelta(days=1), 9.5, 9.9, 9.4, 9.7, 9.7),
         ("B.SH", D0, 10.0, 10.2, 9.9, 10.0, 20.0), ("B.SH", D0 + dt.timedelta(days=1), 10.1, 10.4, 9.9, 10.2, 20.4)],
        "symbol string, date date, open double, high double, low double, close double, adjclose double")
    book = spark.createDataFrame(
        [(1, "A.SH", D0, 9.8, 10.0, 0, 0, 0.5, 0.03), (1, "B.SH", D0, 9.8, 10.0, 0, 0, 2.0, 0.03)], ORDER_SCHEMA)
    held = spark.createDataFrame([], "account_id bigint, symbol string")
    got = {r["symbol"]: r for r in orders.triggers(book, held, bars, D0 + dt.timedelta(days=1)).collect()}
    assert (got["A.SH"]["price"], got["A.SH"]["kind"]) == (9.8, "limit")
    assert (got["B.SH"]["price"], got["B.SH"]["kind"]) == (10.1, "open")
    assert got["B.SH"]["price_hfq"] == 20.2


def test_budget_weights_and_lots(spark):
    book = spark.createDataFrame(
        [(1, s, D0, 9.8, 10.0, 0, 0, 1.0, a) for s, a in [("A", 0.01), ("B", 0.03), ("C", 0.10), ("D", None)]],
        ORDER_SCHEMA)
    head = spark.createDataFrame([(1, 1e9, 5, False)], "account_id bigint, headroom double, free_slots bigint, blocked boolean")
    acct = spark.createDataFrame([(1, 1e6, 1e6)], "account_id bigint, total_assets double, available_cash double")
    got = {r["symbol"]: r["weight"] for r in orders.volatility_budget(book, head, acct).collect()}
    assert got == {"A": 2.0, "B": 1.0, "C": 0.5, "D": 1.0}
    lots = spark.createDataFrame([(20000.0, 50000.0, 10.0, 1e6)], "budget double, target double, price double, available_cash double")
    r = orders.size_lots(lots).first()
    assert (r["outcome"], r["shares"], r["fee"], r["total"]) == ("filled", 1900, 9.5, 19009.5)


def test_exits_sale_and_valuation(spark):
    # hfq entry 100, now 93, atr 0.03: stop-loss bit
    qfq = spark.createDataFrame([("A.SH", D0 + dt.timedelta(days=i), 9.3) for i in range(3)],
                                "symbol string, date date, close double")
    hfq = qfq.withColumn("close", F.lit(93.0))
    pos = spark.createDataFrame([(1, "A.SH", D0 - dt.timedelta(days=5), 10.0, 100.0, 1900, 0.03)],
                                "account_id bigint, symbol string, buy_date date, buy_price double, "
                                "buy_price_hfq double, shares bigint, atr_pct_buy double")
    ex = positions.exit_signals(pos, qfq, hfq, D0 + dt.timedelta(days=2)).first()
    assert ex["mask"] & 1 == 1
    bars = spark.createDataFrame([("A.SH", D0 + dt.timedelta(days=2), 11.0, 11.0)], "symbol string, date date, close double, adjclose double")
    sale = positions.sale_proceeds(
        spark.createDataFrame([(1, "A.SH", 9.3, -7.0, 1)], "account_id bigint, symbol string, last_close double, pnl_pct double, mask int"),
        pos, bars, D0 + dt.timedelta(days=2)).first()
    assert (sale["gross"], sale["fee"], sale["net"]) == (20900.0, 20.9, 20879.1)
    lots = spark.createDataFrame([(1, s, D0, 10.0, 10.0, n, None) for s, n in [("A", 50), ("B", 150), ("C", 250)]],
                                 "account_id bigint, symbol string, buy_date date, buy_price double, "
                                 "buy_price_hfq double, shares bigint, atr_pct_buy double")
    valued = {r["symbol"]: r["shares_lot"] for r in positions.value_positions(lots, bars, D0).collect()}
    assert valued == {"B": 200, "C": 200}


def test_sharpe_and_drawdown(spark):
    hist = spark.createDataFrame([(1, D0 + dt.timedelta(days=i), a, r) for i, (a, r) in
                                  enumerate([(100.0, 0.0), (120.0, 0.1), (90.0, -0.1), (110.0, 0.05)])],
                                 "account_id bigint, date date, total_assets double, daily_ret double")
    assert performance.sharpe_ratio(hist).first()["sharpe"] == pytest.approx(2.310511, abs=1e-6)
    assert performance.max_drawdown(hist).first()["max_drawdown"] == pytest.approx(0.25)


def test_retention_keeps_newest(spark):
    rows = [(1, f"S{i % 7}", D0 + dt.timedelta(days=i), 1.0, 1.0, 0, 0 if i % 5 == 0 else 1, None, None)
            for i in range(40)]
    book = spark.createDataFrame(rows, ORDER_SCHEMA)
    kept = retention.retain_orders(book, 10).collect()
    assert len(kept) == 10
    pending = [r for r in rows if r[6] == 0]
    assert sum(1 for r in kept if r["status"] == 0) == len(pending)
    # brute force: sort by (pending first, newest, symbol)
    want = sorted(rows, key=lambda r: (r[6] != 0, -r[2].toordinal(), r[1]))[:10]
    assert sorted((r[1], r[2]) for r in want) == sorted((r["symbol"], r["signal_date"]) for r in kept)
