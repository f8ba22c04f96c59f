"""Corporate-action price adjustment.

* hfq (backward-adjusted): each price times the bar's factor ``adjclose/close``
  (1 when close is 0), rounded to cents.  Used for returns.
* qfq (forward-adjusted): hfq divided by the symbol's latest factor as of T and
  rounded again, so the last price equals the traded price.  Used for signals.

The latest factor is an as-of lookup (a suspended stock keeps its factor), done
as a partial aggregation per symbol.  A panel finds nearly all of them among its
own bars, and reads older years only for symbols without a price since.  Volume and amount are
never adjusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.rounding import round_cents
from barwise.operators.calendar import as_date, window_start

OHLC = ["open", "high", "low", "close"]
PANEL_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "amount"]


def bar_factor() -> F.Column:
    """Per-bar backward factor: adjclose / close, or 1 when close is 0."""
    return F.when(F.col("close") == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("adjclose"), F.col("close")))


def adjustment_factors(bars: DataFrame) -> DataFrame:
    """``(symbol, date, hfq_factor)`` for bars with positive close and adjclose."""
    return bars.where((F.col("close") > 0) & (F.col("adjclose") > 0)).select(
        "symbol", "date", (F.col("adjclose") / F.col("close")).alias("hfq_factor")
    )


def backward_adjust(bars: DataFrame) -> DataFrame:
    """hfq OHLC in cents-exact doubles; volume and amount unchanged."""
    f = bar_factor()
    return bars.select(
        "symbol",
        "date",
        *[(round_cents(F.col(c) * f) / F.lit(100.0)).alias(c) for c in OHLC],
        "volume",
        "amount",
    )


def latest_factor(bars: DataFrame, as_of) -> DataFrame:
    """``(symbol, latest_factor)``: factor of each symbol's last bar <= T with close > 0."""
    t = as_date(as_of)
    return (
        bars.where((F.col("date") <= F.lit(t)) & (F.col("close") > 0))
        .groupBy("symbol")
        .agg(F.max_by(F.col("adjclose") / F.col("close"), F.col("date")).alias("latest_factor"))
    )


def forward_adjust(hfq: DataFrame, factors: DataFrame) -> DataFrame:
    """qfq = round(hfq / latest factor, 2); symbols without a factor drop out (inner join)."""
    joined = hfq.join(factors, "symbol", "inner")
    return joined.select(
        "symbol",
        "date",
        *[(round_cents(F.col(c) / F.col("latest_factor")) / F.lit(100.0)).alias(c) for c in OHLC],
        "volume",
        "amount",
    )


def panel_window(bars: DataFrame, as_of, n: int = 320) -> DataFrame:
    """Bars of the last ``n`` session dates up to T (a literal range, pushed to the scan)."""
    t = as_date(as_of)
    start = window_start(bars, t, n)
    if start is None:
        return bars.where(F.lit(False))
    return bars.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(t)))


def window_factors(bars: DataFrame, window: DataFrame, as_of) -> DataFrame:
    """``latest_factor`` of the symbols in ``window``, which holds all of their bars from some date up to T.

    Bars before the window are read only if some symbol has no positive close in it.
    """
    unpriced = window.groupBy("symbol").agg(F.count_if(F.col("close") > 0).alias("_priced")).where("_priced = 0").select("symbol")
    found = latest_factor(window, as_of)
    if unpriced.isEmpty():
        return found
    return found.unionByName(latest_factor(bars.join(unpriced, "symbol", "left_semi"), as_of))


def hfq_panel(bars: DataFrame, as_of, n: int = 320) -> DataFrame:
    return backward_adjust(panel_window(bars, as_of, n))


def symbol_panel(bars: DataFrame, symbol: str, as_of, n: int = 320) -> DataFrame:
    """The forward-adjusted panel of one symbol, over the same dates as the whole market's."""
    own = F.col("symbol") == symbol
    return forward_adjust(hfq_panel(bars, as_of, n).where(own), latest_factor(bars.where(own), as_of))


def panels(bars: DataFrame, as_of, n: int = 320) -> tuple[DataFrame, DataFrame]:
    """The forward-adjusted and the backward-adjusted panel of the last ``n`` sessions."""
    window = panel_window(bars, as_of, n)
    hfq = backward_adjust(window)
    return forward_adjust(hfq, window_factors(bars, window, as_of)), hfq


def qfq_panel(bars: DataFrame, as_of, n: int = 320) -> DataFrame:
    """The forward-adjusted panel every indicator and screen reads."""
    return panels(bars, as_of, n)[0]
