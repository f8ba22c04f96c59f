"""The daily screen, for one as-of date or for many at once.

For an as-of date D the screen reads the qfq panel anchored at D (the last 320
sessions up to D, divided by each symbol's latest factor as of D), restricted
to the 120 calendar days up to D, and recomputes every window inside that
slice.  A replay over many dates must not let later prices leak into an
earlier date, so each as-of date has its own copy of the slice, and all windows
are partitioned by ``(symbol, asof)``.  Few days can pass the screen, which
shows on the bars as they are: a replay first rules out the others, and copies
slices only for the days that are left.

Steps, cheapest first: band expansion on rising volume over the slice; then a
MACD line rising on T over the last 60 calendar days (only for candidates);
then scores, the ATR limit price, and the bullish pattern text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.rounding import round_cents, round_half_away
from barwise.functions.symbols import is_growth_board
from barwise.operators import adjust, indicators, macd, patterns
from barwise.operators.calendar import as_date, session_dates

SLICE_DAYS = 120
MACD_DAYS = 60
PANEL_DATES = 320
TOP_N = 20
LIMIT_ALPHA = 0.5
SIGNAL_LABEL = "volume band breakout"
MIN_MACD_BARS = 34

CANDIDATE_COLUMNS = [
    "symbol", "date", "close", "volume", "ma20", "std20", "atr14", "prev5", "close_5", "close_20", "band_width",
]
PICK_COLUMNS = [
    "symbol", "date", "close", "planned_buy_price", "atr_pct", "ret_5d", "ret_20d", "total_score",
    "signal_strength", "kline_pattern", "vol_bb_break",
]


def as_of_table(spark: SparkSession, bars: DataFrame, as_of_dates: list, panel_n: int = PANEL_DATES,
                slice_days: int = SLICE_DAYS) -> DataFrame:
    """Broadcastable ``(asof, slice_from)`` rows: each as-of date and the first date of its slice.

    The slice starts at the later of D - ``slice_days`` and the first of the
    last ``panel_n`` sessions up to D.  Built from a bounded list of sessions.
    """
    dates = sorted(as_date(d) for d in as_of_dates)
    # every session up to the last as-of date: a list bounded by the calendar span, not by the data
    sessions = sorted(r["date"] for r in session_dates(bars, dates[-1]).collect()) if dates else []
    rows = []
    for d in dates:
        upto = [s for s in sessions if s <= d]
        panel_from = upto[-panel_n] if len(upto) >= panel_n else (upto[0] if upto else d)
        rows.append((d, max(d - _dt.timedelta(days=slice_days), panel_from)))
    return spark.createDataFrame(rows, "asof date, slice_from date")


def adjusted_range(bars: DataFrame, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """hfq bars from ``lo`` to ``hi``, each with ``_rf``, its symbol's latest factor as of that date."""
    in_range = bars.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
    # factor of each symbol's last positive close before the range (history is searched in full)
    base = (
        bars.where((F.col("date") < F.lit(lo)) & (F.col("close") > 0))
        .groupBy("symbol")
        .agg(F.max_by(F.col("adjclose") / F.col("close"), F.col("date")).alias("_base_factor"))
    )
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        in_range.join(base, "symbol", "left")
        .withColumn(
            "_rf",
            F.coalesce(
                F.last(F.when(F.col("close") > 0, F.col("adjclose") / F.col("close")), ignorenulls=True).over(w),
                F.col("_base_factor"),
            ),
        )
    )
    return running.select(
        "symbol", "date", "_rf", "volume", "amount",
        *[(round_cents(F.col(c) * adjust.bar_factor()) / F.lit(100.0)).alias(c) for c in adjust.OHLC],
    )


def likely_days(hfq: DataFrame, asof: DataFrame) -> DataFrame:
    """Days on which a symbol may be a candidate: ``(symbol, asof, slice_from)``.

    The 20-bar mean rises exactly if the entering close is above the leaving one, and rounding to forward-adjusted
    cents moves a deviation by less than 0.0052.  So the tests can be judged on the bars themselves, with that much
    slack.  Days with too few bars in their slice or with missing closes stay in.
    """
    w = Window.partitionBy("symbol").orderBy("date")

    def close(back: int) -> F.Column:
        return F.lag("close", back).over(w)

    spread = [F.stddev_samp("close").over(w.rowsBetween(-19 - k, -k)) for k in range(3)]
    slack = F.lit(0.011) * F.col("_rf")
    days = hfq.select(
        "symbol", "date", "volume", "_rf",
        F.avg("volume").over(w.rowsBetween(-5, -1)).alias("_prev5"),
        F.lag("date", 5).over(w).alias("_from5"),
        F.lag("date", 21).over(w).alias("_from21"),
        F.count("close").over(w.rowsBetween(-21, 0)).alias("_closes"),
        ((close(0) > close(20)) & (close(1) > close(21))).alias("_mean_rose"),
        ((spread[0] > spread[1] - slack) & (spread[1] > spread[2] - slack)).alias("_band_rose"),
    ).join(F.broadcast(asof), F.col("date") == F.col("asof"))
    quiet = (F.col("_from5") >= F.col("slice_from")) & ~F.coalesce(F.col("volume") > F.col("_prev5"), F.lit(False))
    flat = (
        (F.col("_from21") >= F.col("slice_from")) & (F.col("_closes") == 22) & (F.col("_rf") > 0)
        & ~(F.col("_mean_rose") & F.col("_band_rose"))
    )
    ruled_out = F.coalesce(quiet, F.lit(False)) | F.coalesce(flat, F.lit(False))
    return days.where(~ruled_out).select("symbol", "asof", "slice_from")


def slice_frame(bars: DataFrame, asof: DataFrame, as_of_dates: list, slice_days: int = SLICE_DAYS,
                likely_only: bool = False) -> DataFrame:
    """qfq bars of every as-of date's slice: ``(symbol, asof, date, open, high, low, close, volume, amount)``.

    With ``likely_only``, only the slices of days on which the symbol may be a candidate.
    """
    dates = sorted(as_date(d) for d in as_of_dates)
    hfq = adjusted_range(bars, min(dates) - _dt.timedelta(days=slice_days), max(dates))
    if likely_only:
        copies = hfq.join(likely_days(hfq, asof), "symbol").where(F.col("date").between(F.col("slice_from"), F.col("asof")))
    else:
        reach = F.sequence(
            F.greatest(F.col("date"), F.lit(min(dates))), F.least(F.date_add(F.col("date"), slice_days), F.lit(max(dates)))
        )
        copies = hfq.withColumn("asof", F.explode(reach)).join(F.broadcast(asof), "asof")
        copies = copies.where(F.col("date") >= F.col("slice_from"))
    g = Window.partitionBy("symbol", "asof")
    anchored = copies.withColumn("_factor", F.max_by("_rf", "date").over(g)).where(F.col("_factor").isNotNull())
    return anchored.select(
        "symbol", "asof", "date",
        *[(round_cents(F.col(c) / F.col("_factor")) / F.lit(100.0)).alias(c) for c in adjust.OHLC],
        "volume", "amount",
    )


def _candidate_test() -> F.Column:
    return (
        (F.col("band_width") > F.col("band_width_1")) & (F.col("band_width_1") > F.col("band_width_2"))
        & (F.col("ma20") > F.col("ma20_1")) & (F.col("ma20_1") > F.col("ma20_2"))
        & (F.col("volume") > 0) & F.col("prev5").isNotNull() & (F.col("volume") > F.col("prev5"))
        & (F.col("close") > 0) & F.col("ma20").isNotNull() & F.col("atr14").isNotNull()
    )


def slice_features(frame: DataFrame, macd_days: int = MACD_DAYS, with_inputs: bool = False) -> DataFrame:
    """Indicators of every slice row, windows partitioned by (symbol, asof).

    With ``with_inputs`` the same pass also carries each row's MACD slice
    (closes of the last ``macd_days`` calendar days) and the candles before it,
    so later steps only evaluate expressions on the few candidate rows.
    """
    feats = indicators.add_indicators(frame, keys=("asof",))
    if not with_inputs:
        return feats
    feats = macd.slice_closes(feats, macd_days, keys=("asof",), out="_macd_closes")
    return patterns.trailing_candles(feats, keys=("asof",))


def candidates(features: DataFrame) -> DataFrame:
    """Band-expansion candidates: rows on their as-of date passing every test (NULL fails)."""
    on_t = features.where(F.col("date") == F.col("asof"))
    return on_t.where(F.coalesce(_candidate_test(), F.lit(False)))


def funnel_counts(features: DataFrame) -> DataFrame:
    """Per as-of date: rows, NULL volumes, and rows passing each test separately."""
    on_t = features.where(F.col("date") == F.col("asof"))

    def passing(cond):
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")

    return on_t.groupBy("asof").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.col("volume").isNull()).cast("bigint").alias("vol_null"),
        passing(F.col("volume") > F.col("prev5")).alias("vol_ok"),
        passing((F.col("ma20") > F.col("ma20_1")) & (F.col("ma20_1") > F.col("ma20_2"))).alias("ma_ok"),
        passing(
            (F.col("band_width") > F.col("band_width_1")) & (F.col("band_width_1") > F.col("band_width_2"))
        ).alias("band_ok"),
        passing(F.col("close") > 0).alias("close_ok"),
    )


def confirm_macd(cands: DataFrame, rules: patterns.Rules | None) -> DataFrame:
    """Keep candidates whose mean-seeded MACD line rose on the as-of date (needs 34 bars in the slice).

    Adds ``macd``, ``macd_1`` and the bullish ``kline_pattern`` text, which is NULL without ``rules``.
    """
    folded = cands.withColumn("_m", macd.seeded_fold(F.col("_macd_closes")))
    rising = folded.where(
        (F.col("_m")["n"] >= MIN_MACD_BARS) & F.col("_m")["macd"].isNotNull() & F.col("_m")["macd_1"].isNotNull()
        & (F.col("_m")["macd"] > F.col("_m")["macd_1"])
    )
    rising = rising.withColumn("macd", F.col("_m")["macd"]).withColumn("macd_1", F.col("_m")["macd_1"])
    keep = [c for c in rising.columns if not c.startswith("_")]
    if rules is None:
        return rising.select(*keep, F.lit(None).cast("string").alias("kline_pattern"))
    with_text = patterns.summary_of_trailing(rising.select(*keep, "_candles"), rules, ("asof",))
    return with_text.select(*keep, F.col("bull_text").alias("kline_pattern"))


def scores(cands: DataFrame) -> DataFrame:
    """Attach ret_5d, ret_20d, vol_ratio, bb_breakout, total_score and signal_strength."""
    macd_strength = F.when(F.col("close") > 0, F.lit(100.0) * F.col("macd") / F.col("close")).otherwise(F.lit(0.0))
    return (
        cands.withColumn("ret_5d", F.when(F.col("close_5") > 0, F.col("close") / F.col("close_5") - 1.0)
                         .otherwise(F.lit(0.0)))
        .withColumn("ret_20d", F.when(F.col("close_20") > 0, F.col("close") / F.col("close_20") - 1.0)
                    .otherwise(F.lit(0.0)))
        .withColumn("vol_ratio", F.when(F.col("prev5") > 0, F.col("volume") / F.col("prev5")).otherwise(F.lit(1.0)))
        .withColumn("_lower", F.col("ma20") - F.lit(2.0) * F.col("std20"))
        .withColumn("bb_breakout", F.when(F.col("band_width") > 0, (F.col("close") - F.col("_lower"))
                                          / F.col("band_width")).otherwise(F.lit(0.0)))
        .withColumn("total_score", round_half_away(F.lit(100.0) * F.col("ret_20d"), 2))
        .withColumn("signal_strength", round_half_away(macd_strength + F.col("vol_ratio") + F.col("bb_breakout"), 2))
        .drop("_lower")
    )


def limit_price(close: F.Column, atr14: F.Column, alpha: float = LIMIT_ALPHA) -> F.Column:
    """round(close - alpha * ATR, 2), or round(0.99 * close, 2) when that is not positive."""
    p = round_half_away(close - F.lit(alpha) * atr14, 2)
    return F.when(p <= 0, round_half_away(F.lit(0.99) * close, 2)).otherwise(p)


def confirmed(bars: DataFrame, as_of_dates: list, exclude_growth: bool = False, rules: patterns.Rules | None = None) -> DataFrame:
    """Scored, MACD-confirmed candidates of every as-of date."""
    asof = as_of_table(bars.sparkSession, bars, as_of_dates)
    frame = slice_frame(bars, asof, as_of_dates, likely_only=True)
    cands = candidates(slice_features(frame, with_inputs=True))
    if exclude_growth:
        cands = cands.where(~is_growth_board(F.col("symbol")))
    # dealt anew: few rows are left, and all of a busy day's may sit in a few tasks
    return scores(confirm_macd(cands.repartition("symbol", "asof"), rules))


def screen(bars: DataFrame, as_of_dates: list, top_n: int = TOP_N, exclude_growth: bool = False,
           rules: patterns.Rules | None = None) -> DataFrame:
    """Picks for every as-of date: ``PICK_COLUMNS`` with ``date`` = the as-of date.

    Candle patterns are named if ``rules`` are given.
    """
    scored = confirmed(bars, as_of_dates, exclude_growth, rules)
    rank = Window.partitionBy("asof").orderBy(F.col("total_score").desc(), F.col("symbol").asc())
    picks = scored.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= top_n)
    return picks.select(
        "symbol",
        F.col("asof").alias("date"),
        round_half_away(F.col("close"), 2).alias("close"),
        limit_price(F.col("close"), F.col("atr14")).alias("planned_buy_price"),
        round_half_away(F.col("atr14") / F.col("close"), 4).alias("atr_pct"),
        "ret_5d",
        "ret_20d",
        "total_score",
        "signal_strength",
        "kline_pattern",
        F.lit(SIGNAL_LABEL).alias("vol_bb_break"),
    )
