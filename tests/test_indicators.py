"""Hand cases and brute-force checks for adjustment, indicators and MACD."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barwise.operators import adjust, indicators, macd
from barwise.operators.screens import limit_price

D0 = dt.date(2026, 1, 5)


def bars(spark, rows):
    """rows: (symbol, day offset, open, high, low, close, adjclose, volume)."""
    data = [
        (s, D0 + dt.timedelta(days=d), float(o), float(h), float(lo), float(c), float(a), float(v), float(v * c))
        for s, d, o, h, lo, c, a, v in rows
    ]
    return spark.createDataFrame(
        data, "symbol string, date date, open double, high double, low double, close double, adjclose double, "
              "volume double, amount double")


def test_hfq_and_qfq_hand_case(spark):
    # latest bar: close 6.31, adjclose 161.45, high 6.50
    b = bars(spark, [("600000.SH", 0, 6.3, 6.5, 6.2, 6.31, 161.45, 100.0)])
    hfq = adjust.backward_adjust(b).first()
    assert hfq["high"] == 166.31
    qfq = adjust.qfq_panel(b, D0).first()
    assert qfq["high"] == 6.50


def test_qfq_anchor_after_split(spark):
    # (close, adjclose) of (20, 20) then (10, 20): qfq closes 10 and 10
    b = bars(spark, [("X.SZ", 0, 20, 20, 20, 20, 20, 1.0), ("X.SZ", 1, 10, 10, 10, 10, 20, 1.0)])
    got = [r["close"] for r in adjust.qfq_panel(b, D0 + dt.timedelta(days=1)).orderBy("date").collect()]
    assert got == [10.0, 10.0]


def test_symbol_without_positive_close_drops_out(spark):
    b = bars(spark, [("Z.SZ", 0, 1, 1, 1, 0.0, 0.0, 1.0), ("Y.SZ", 0, 1, 1, 1, 1.0, 1.0, 1.0)])
    assert [r["symbol"] for r in adjust.qfq_panel(b, D0).collect()] == ["Y.SZ"]


def test_std20_true_range_and_volume_ratio(spark):
    b = bars(spark, [("A.SH", 0, 10, 10, 10, 10.0, 10.0, 100.0), ("A.SH", 1, 12, 12, 11, 12.0, 12.0, 300.0)])
    out = indicators.add_indicators(b).orderBy("date").collect()
    assert out[0]["std20"] is None
    assert out[1]["std20"] == pytest.approx(math.sqrt(2))
    # previous close 10; high 12, low 11 -> 2
    assert out[1]["tr"] == pytest.approx(2.0)
    assert out[0]["vol_ratio"] == 1.0 and out[1]["vol_ratio"] == 3.0
    assert out[0]["bb_breakout"] == 0.0


def test_rising_streak_ties_are_false(spark):
    closes = [10, 11, 12, 12]
    b = bars(spark, [("A.SH", i, c, c, c, c, c, 1.0) for i, c in enumerate(closes)])
    out = [r["ma20_rising"] for r in indicators.add_indicators(b).orderBy("date").collect()]
    assert out == [False, False, True, True]
    b2 = bars(spark, [("A.SH", i, c, c, c, c, c, 1.0) for i, c in enumerate([10, 10, 10])])
    assert [r["ma20_rising"] for r in indicators.add_indicators(b2).orderBy("date").collect()] == [False] * 3


def test_ema_macd_hand_case(spark):
    b = bars(spark, [("A.SH", i, c, c, c, c, c, 1.0) for i, c in enumerate([10.0, 11.0, 12.0])])
    last = macd.add_ema_macd(b).orderBy(F.desc("date")).first()
    assert last["ema12"] == pytest.approx(10.437870, abs=1e-6)
    assert last["ema26"] == pytest.approx(10.216735, abs=1e-6)
    assert last["macd"] == pytest.approx(0.221135, abs=1e-6)


def _seeded_reference(xs):
    """Straightforward mean-seeded MACD over one slice; values before position 34 are None."""
    n = len(xs)
    m, g, h = [None] * n, [None] * n, [None] * n
    if n >= 26:
        s = sum(xs[:26]) / 26
        f = sum(xs[14:26]) / 12
        m[25] = f - s
        for k in range(26, n):
            s = s + 2 / 27 * (xs[k] - s)
            f = f + 2 / 13 * (xs[k] - f)
            m[k] = f - s
    if n >= 34:
        g[33] = sum(m[25:34]) / 9
        h[33] = m[33] - g[33]
        for k in range(34, n):
            g[k] = g[k - 1] + 0.2 * (m[k] - g[k - 1])
            h[k] = m[k] - g[k]
    def at(arr, k):
        return arr[k] if 0 <= k and k >= 33 else None
    return at(m, n - 1), at(g, n - 1), at(h, n - 1), at(m, n - 2), at(h, n - 2), at(h, n - 3)


def test_seeded_macd_matches_brute_force(spark):
    closes = [10 + 0.37 * ((i * 7) % 11) - 0.2 * (i % 3) + 0.05 * i for i in range(50)]
    # weekday-like spacing with a suspension gap, so the 60-day slice holds fewer rows than the history
    days = [i + 2 * (i // 5) + (10 if i > 30 else 0) for i in range(50)]
    b = bars(spark, [("A.SH", d, c, c, c, round(c, 2), round(c, 2), 1.0) for d, c in zip(days, closes)])
    got = {r["date"]: r for r in macd.add_seeded_macd(b).collect()}
    for d in days:
        date = D0 + dt.timedelta(days=d)
        window = [round(c, 2) for dd, c in zip(days, closes) if 0 <= d - dd <= 60]
        want = _seeded_reference(window)
        row = got[date]
        for name, w in zip(macd.SEEDED_COLUMNS, want):
            if w is None:
                assert row[name] is None, (date, name)
            else:
                assert row[name] == pytest.approx(w, rel=1e-9, abs=1e-12), (date, name)


def test_limit_price(spark):
    df = spark.createDataFrame([(10.0, 0.4), (1.0, 3.0)], "close double, atr14 double")
    got = [r[0] for r in df.select(limit_price(F.col("close"), F.col("atr14"))).collect()]
    assert got == [9.8, 0.99]


def test_market_regime_short_index_history(spark):
    closes = [100.0 - i for i in range(19)]
    b = bars(spark, [("000001.SH", i, c, c, c, c, c, 1.0) for i, c in enumerate(closes)])
    ratios = [r["ratio"] for r in indicators.market_regime(b).collect()]
    assert set(ratios) == {1.0}
    b20 = bars(spark, [("000001.SH", i, c, c, c, c, c, 1.0) for i, c in enumerate([100.0 - i for i in range(20)])])
    last = indicators.market_regime(b20).orderBy(F.desc("date")).first()
    assert last["ratio"] in (0.5, 0.3) and last["ma5"] < last["ma20"]
