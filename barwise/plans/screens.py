"""Screen jobs: band-expansion candidates, MACD confirmation, scores, limit prices,
the daily top-20 screen, its growth-board variant, the 90-day replay and the funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import DEFAULT_AS_OF, INDEX_SYMBOL
from barwise.functions.rounding import round_half_away
from barwise.operators import adjust, indicators, screens
from barwise.operators.calendar import as_date, last_n_dates, session_dates
from barwise.plans.patterns import candle_rules
from barwise.sources.tables import stored_bars
from barwise.storage import run_folder, write_table

REPLAY_DATES = 90


def _one_day(spark, data_dir, as_of):
    bars = stored_bars(spark, data_dir)
    t = as_date(as_of)
    asof = screens.as_of_table(spark, bars, [t])
    frame = screens.slice_frame(bars, asof, [t])
    return bars, frame, screens.slice_features(frame)


def band_expansion_candidates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Symbols whose band and 20-bar mean both rose two days running on T, on rising volume."""
    _, _, feats = _one_day(spark, data_dir, as_of)
    return screens.candidates(feats).select(*screens.CANDIDATE_COLUMNS)


def screen_funnel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counts on T: rows screened, NULL volumes, and rows passing each band-expansion test."""
    _, _, feats = _one_day(spark, data_dir, as_of)
    counts = screens.funnel_counts(feats)
    t = F.lit(as_date(as_of))
    zero = F.lit(0).cast("bigint")
    cols = ["total", "vol_null", "vol_ok", "ma_ok", "band_ok", "close_ok"]
    # exactly one row, also when nothing trades on T
    only_t = counts.where(F.col("asof") == t)
    return only_t.groupBy().agg(*[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in cols])


def macd_rising_filter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Band-expansion candidates whose MACD line rose on T, with their bullish pattern text."""
    bars = stored_bars(spark, data_dir)
    return screens.confirmed(bars, [as_date(as_of)], rules=candle_rules(spark, data_dir)).select(
        "symbol", "macd", "macd_1", "kline_pattern"
    )


def signal_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Return and strength scores of every MACD-confirmed candidate."""
    bars = stored_bars(spark, data_dir)
    return screens.confirmed(bars, [as_date(as_of)]).select(
        "symbol", "ret_5d", "ret_20d", "vol_ratio", "bb_breakout", "total_score", "signal_strength"
    )


def atr_limit_prices(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Limit buy price half an ATR below close for every symbol trading on T."""
    t = as_date(as_of)
    panel = adjust.qfq_panel(stored_bars(spark, data_dir), t)
    ind = indicators.add_indicators(panel).where(
        (F.col("date") == F.lit(t)) & F.col("atr14").isNotNull() & (F.col("close") > 0)
    )
    return ind.select(
        "symbol",
        "close",
        "atr14",
        round_half_away(F.col("atr14") / F.col("close"), 4).alias("atr_pct"),
        screens.limit_price(F.col("close"), F.col("atr14")).alias("planned_buy_price"),
    )


def daily_signal_screen(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, top_n: int = screens.TOP_N) -> DataFrame:
    """The main daily screen: top ``top_n`` picks on T."""
    return screens.screen(stored_bars(spark, data_dir), [as_date(as_of)], top_n, rules=candle_rules(spark, data_dir))


def exclude_growth_boards(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, top_n: int = screens.TOP_N) -> DataFrame:
    """The daily screen with ChiNext and STAR symbols removed before the cut."""
    return screens.screen(stored_bars(spark, data_dir), [as_date(as_of)], top_n, True, candle_rules(spark, data_dir))


def pick_forward_returns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = REPLAY_DATES,
                         top_n: int = screens.TOP_N, index_symbol: str = INDEX_SYMBOL) -> DataFrame:
    """What the replayed screen's picks returned over the next 5 and 20 sessions, beside the market index.

    A symbol without a bar on the later session counts with its last bar before it.  NULL where the
    session lies after T.
    """
    bars = stored_bars(spark, data_dir)
    replay = signal_history_replay(spark, data_dir, as_of, days, top_n).select("date", "symbol")
    picks = write_table(replay, f"{run_folder(spark, 'pick_forward_returns')}/picks")
    order = Window.orderBy("date")  # the calendar: a few hundred rows a year
    sessions = session_dates(bars, as_of).select(
        "date", F.lead("date", 5).over(order).alias("_s5"), F.lead("date", 20).over(order).alias("_s20")
    )
    asked = picks.union(picks.select("date", F.lit(index_symbol))).distinct().join(F.broadcast(sessions), "date")
    # at most ``days`` times ``top_n`` picks and the index are sent to the bars
    prices = bars.select("symbol", F.col("date").alias("_day"), "adjclose").join(F.broadcast(asked), "symbol")
    returns = prices.groupBy("date", "symbol").agg(
        F.expr("max_by(adjclose, _day) FILTER (WHERE _day <= date)").alias("_then"),
        F.expr("max_by(adjclose, _day) FILTER (WHERE _day <= _s5)").alias("_p5"),
        F.expr("max_by(adjclose, _day) FILTER (WHERE _day <= _s20)").alias("_p20"),
    ).select(
        "date", "symbol",
        *[F.when(F.col("_then") > 0, F.col(p) / F.col("_then") - 1).alias(r) for p, r in [("_p5", "fwd_5d"), ("_p20", "fwd_20d")]],
    )
    index = returns.where(F.col("symbol") == index_symbol).select(
        "date", F.col("fwd_5d").alias("index_5d"), F.col("fwd_20d").alias("index_20d")
    )
    return picks.join(returns, ["date", "symbol"], "left").join(index, "date", "left")


def signal_history_replay(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = REPLAY_DATES,
                          top_n: int = screens.TOP_N) -> DataFrame:
    """The daily screen for each of the last ``days`` sessions, each seeing only data up to its date."""
    bars = stored_bars(spark, data_dir)
    dates = last_n_dates(bars, as_date(as_of), days)
    if not dates:
        return screens.screen(bars, [as_date(as_of)], top_n).where(F.lit(False))
    return screens.screen(bars, dates, top_n, rules=candle_rules(spark, data_dir))
