"""Jobs over the adjusted price panel: the panel itself and its per-bar indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import DEFAULT_AS_OF, INDEX_SYMBOL
from barwise.operators import adjust, indicators, macd
from barwise.sources.tables import stored_bars
from barwise.storage import run_folder, write_table

PANEL_DATES = 320


def qfq_panel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    return adjust.qfq_panel(stored_bars(spark, data_dir), as_of, n)


def adjusted_price_rebuild(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the hfq panel of the last ``n`` sessions as its own table, then the qfq panel from it.

    The hfq table is written (partitioned by date would make thousands of tiny
    files per symbol-day; by month keeps partitions large) and read back, so
    the qfq step starts from storage rather than from the raw scan.
    """
    bars = stored_bars(spark, data_dir)
    out = out_dir or run_folder(spark, "adjusted_price_rebuild")
    window = adjust.panel_window(bars, as_of, n)
    hfq = adjust.backward_adjust(window).withColumn("month", F.date_format("date", "yyyy-MM"))
    stored_hfq = write_table(hfq, f"{out}/hfq", partition_by=["month"]).drop("month")
    qfq = adjust.forward_adjust(stored_hfq, adjust.window_factors(bars, window, as_of))
    return qfq.select(*adjust.PANEL_COLUMNS)


def indicator_panel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    """All per-bar screen features of the qfq panel in one table."""
    ind = indicators.add_indicators(qfq_panel(spark, data_dir, as_of, n))
    return ind.select(*indicators.INDICATOR_PANEL_COLUMNS)


def _features(spark, data_dir, as_of, n, columns) -> DataFrame:
    return indicators.add_indicators(qfq_panel(spark, data_dir, as_of, n)).select(*columns)


def moving_averages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    return _features(spark, data_dir, as_of, n, ["symbol", "date", "ma20", "vol_ma5", "vol_ma20"])


def bollinger_bands(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    cols = ["symbol", "date", "ma20", "std20", "lower", "band_width", "bb_breakout"]
    return _features(spark, data_dir, as_of, n, cols)


def true_range(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    return _features(spark, data_dir, as_of, n, ["symbol", "date", "tr"])


def average_true_range(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    return _features(spark, data_dir, as_of, n, ["symbol", "date", "atr14", "atr_pct"])


def trailing_returns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    return _features(spark, data_dir, as_of, n, ["symbol", "date", "ret_5d", "ret_20d"])


def volume_ratios(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    return _features(spark, data_dir, as_of, n, ["symbol", "date", "prev5", "vol_ratio"])


def rising_streaks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    return _features(spark, data_dir, as_of, n, ["symbol", "date", "ma20_rising", "band_rising"])


def mean_cross_below(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    return _features(spark, data_dir, as_of, n, ["symbol", "date", "cross_below"])


def ema_macd(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES, days: int = macd.SLICE_DAYS
) -> DataFrame:
    """Simple-seeded EMA12/EMA26/MACD of every bar over its own ``days``-day slice."""
    m = macd.add_ema_macd(qfq_panel(spark, data_dir, as_of, n), days)
    return m.select("symbol", "date", "ema12", "ema26", "macd", "macd_1")


def seeded_macd(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES, days: int = macd.SLICE_DAYS
) -> DataFrame:
    """Mean-seeded MACD line, signal, histogram and previous values over each bar's own slice."""
    m = macd.add_seeded_macd(qfq_panel(spark, data_dir, as_of, n), days)
    return m.select("symbol", "date", *macd.SEEDED_COLUMNS)


def market_regime(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES, index_symbol: str = INDEX_SYMBOL
) -> DataFrame:
    """Exposure cap of every panel date from the market index's trend."""
    bars = stored_bars(spark, data_dir)
    dates = adjust.panel_window(bars, as_of, n).select("date").distinct()
    return indicators.market_regime(adjust.symbol_panel(bars, index_symbol, as_of, n), index_symbol, dates)
