"""Plain pandas/Python versions of the screen, used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def rnd(x: float, digits: int) -> float:
    """Half away from zero, the same arithmetic as the jobs."""
    scale = 10.0 ** digits
    return math.copysign(math.floor(abs(x) * scale + 0.5), x) / scale if x == x else x


def seeded_macd(xs: list[float]):
    """(macd, macd_1, hist, hist_1, hist_2) at the last position of ``xs``; None before position 34."""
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
        return arr[k] if k >= 33 else None

    return at(m, n - 1), at(m, n - 2), at(h, n - 1), at(h, n - 2), at(h, n - 3)


def qfq_panel(stock: pd.DataFrame, t: dt.date, n: int = 320) -> pd.DataFrame:
    bars = stock.rename(columns={"tradedate": "date"}).copy()
    for c in ["open", "high", "low", "close", "adjclose", "volume", "amount"]:
        bars[c] = bars[c].astype("float64")
    dates = sorted(d for d in bars["date"].unique() if d <= t)[-n:]
    win = bars[(bars["date"] >= dates[0]) & (bars["date"] <= t)].copy()
    f = np.where(win["close"] == 0, 1.0, win["adjclose"] / win["close"].where(win["close"] != 0, 1.0))
    pos = bars[(bars["date"] <= t) & (bars["close"] > 0)].sort_values("date")
    latest = pos.groupby("symbol").last()
    factor = (latest["adjclose"] / latest["close"]).to_dict()
    rows = []
    for (sym, d, o, hi, lo, c, v, a, ff) in zip(win["symbol"], win["date"], win["open"], win["high"], win["low"],
                                                win["close"], win["volume"], win["amount"], f):
        if sym not in factor:
            continue
        lf = factor[sym]
        q = [rnd(rnd(p * ff, 2) / lf, 2) for p in (o, hi, lo, c)]
        rows.append((sym, d, *q, v, a))
    return pd.DataFrame(rows, columns=["symbol", "date", "open", "high", "low", "close", "volume", "amount"])


def daily_screen(stock: pd.DataFrame, t: dt.date, top_n: int = 20) -> list[tuple]:
    """(symbol, close, planned_buy_price, atr_pct, ret_5d, ret_20d, total_score, signal_strength) picks on T."""
    panel = qfq_panel(stock, t)
    sl = panel[panel["date"] >= t - dt.timedelta(days=120)]
    out = []
    for sym, g in sl.sort_values("date").groupby("symbol"):
        g = g.reset_index(drop=True)
        if g["date"].iloc[-1] != t:
            continue
        i = len(g) - 1
        closes = list(g["close"])
        cents = [round(c * 100) for c in closes]

        def ma(k):
            w = cents[max(0, k - 19): k + 1]
            return sum(w) / len(w) / 100.0

        def bw(k):
            w = cents[max(0, k - 19): k + 1]
            n = len(w)
            if n < 2:
                return None
            return 4.0 * math.sqrt((n * sum(x * x for x in w) - sum(w) ** 2) / (n * (n - 1)) / 10000.0)

        if i < 2:
            continue
        b0, b1, b2 = bw(i), bw(i - 1), bw(i - 2)
        if None in (b0, b1, b2) or not (b0 > b1 > b2):
            continue
        if not (ma(i) > ma(i - 1) > ma(i - 2)):
            continue
        vols = list(g["volume"])
        prev = [v for v in vols[max(0, i - 5): i] if v == v and v is not None]
        if not prev:
            continue
        prev5 = sum(prev) / len(prev)
        v = vols[i]
        if not (v == v and v > 0 and v > prev5 and closes[i] > 0):
            continue
        hc, lc = [round(x * 100) for x in g["high"]], [round(x * 100) for x in g["low"]]
        trs = []
        for k in range(len(g)):
            p = cents[k - 1] if k > 0 else cents[k]
            trs.append(max(hc[k] - lc[k], abs(hc[k] - p), abs(lc[k] - p)))
        w = trs[max(0, i - 13): i + 1]
        atr = sum(w) / len(w) / 100.0
        macd_slice = [c for d, c in zip(g["date"], closes) if d >= t - dt.timedelta(days=60)]
        m0, m1, *_ = seeded_macd(macd_slice)
        if len(macd_slice) < 34 or m0 is None or m1 is None or not (m0 > m1):
            continue
        c = closes[i]
        c5 = closes[i - 5] if i >= 5 else None
        c20 = closes[i - 20] if i >= 20 else None
        r5 = c / c5 - 1.0 if c5 and c5 > 0 else 0.0
        r20 = c / c20 - 1.0 if c20 and c20 > 0 else 0.0
        std = b0 / 4.0
        lower = ma(i) - 2.0 * std
        bb = (c - lower) / b0 if b0 > 0 else 0.0
        vr = v / prev5 if prev5 > 0 else 1.0
        strength = rnd(100.0 * m0 / c + vr + bb, 2)
        limit = rnd(c - 0.5 * atr, 2)
        if limit <= 0:
            limit = rnd(0.99 * c, 2)
        out.append((sym, rnd(c, 2), limit, rnd(atr / c, 4), r5, r20, rnd(100.0 * r20, 2), strength))
    out.sort(key=lambda r: (-r[6], r[0]))
    return out[:top_n]


def entry_reason(stock: pd.DataFrame, symbol: str, fill_date: dt.date, days: int = 90):
    """The first failing confirmation rule of a limit fill, or None, on the qfq history anchored at the fill date."""
    dates = sorted(d for d in stock["tradedate"].unique() if d <= fill_date)[-320:]
    own = stock[stock["symbol"] == symbol]
    panel = qfq_panel(own, fill_date)
    panel = panel[panel["date"] >= dates[0]]
    h = panel[panel["date"] >= fill_date - dt.timedelta(days=days)].sort_values("date")
    n = len(h)
    closes, vols = list(h["close"]), list(h["volume"])
    if n < 20:
        return "few bars"
    prev = [v for v in vols[max(0, n - 6): n - 1] if v == v]
    if n > 5 and prev and sum(prev) / len(prev) > 0 and vols[-1] / (sum(prev) / len(prev)) < 0.5:
        return "low volume"
    last20 = closes[-20:]
    if closes[-1] < 0.99 * (sum(last20) / len(last20)):
        return "below ma20"
    _, _, h0, h1, h2 = seeded_macd(closes)
    if n >= 40 and None not in (h0, h1, h2) and (h0 <= 0 or (h0 < h1 < h2)):
        return "macd"
    return None


def exit_mask(stock: pd.DataFrame, pos: dict, t: dt.date, days: int = 60):
    """(last_date, last_close, pnl_pct, mask) of one position, or None when it has no bar in the window."""
    own = stock[stock["symbol"] == pos["symbol"]]
    dates = sorted(d for d in stock["tradedate"].unique() if d <= t)[-320:]
    panel = qfq_panel(own, t)
    panel = panel[(panel["date"] >= dates[0]) & (panel["date"] >= t - dt.timedelta(days=days))].sort_values("date")
    if panel.empty or pos["buy_date"] >= t:
        return None
    last = panel.iloc[-1]
    raw = own[own["tradedate"] == last["date"]].iloc[0]
    c, a = float(raw["close"]), float(raw["adjclose"])
    f = 1.0 if c == 0 else a / c
    hc = rnd(c * f, 2)
    hfq_buy = pos["buy_price_hfq"]
    b = hfq_buy if hfq_buy is not None and hfq_buy == hfq_buy else pos["buy_price"]
    pnl = 0.0 if b <= 0 else 100.0 * (hc - b) / b
    atr = pos["atr_pct_buy"]
    atr = 0.03 if atr is None or atr != atr or atr <= 0 else atr
    closes = list(panel["close"])
    ma20 = sum(round(c * 100) for c in closes[-20:]) / (100 * len(closes[-20:]))
    prev = closes[-2] if len(closes) >= 2 else closes[-1]
    mask = 0
    if pnl <= -200.0 * atr:
        mask += 1
    if closes[-1] < ma20:
        mask += 2
    if (t - pos["buy_date"]).days >= 200:
        mask += 4
    if ma20 > 0 and prev > ma20 > closes[-1]:
        mask += 8
    _, _, h0, h1, _ = seeded_macd(closes)
    if len(closes) > 30 and h0 is not None and h1 is not None and h0 < h1:
        mask += 32
    return last["date"], closes[-1], pnl, mask
