"""Position operators: exposure headroom, exit signals, sale proceeds, valuation, advice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.labels import (
    REASON_BEARISH_PATTERN,
    REASON_BELOW_BAND_MIDDLE,
    REASON_BELOW_MA20,
    REASON_HELD_TOO_LONG,
    REASON_MACD_FELL,
    REASON_STOP_LOSS,
)
from barwise.functions.rounding import round_half_away, round_half_even_int
from barwise.operators import macd
from barwise.operators.calendar import as_date

POSITION_KEY = ["account_id", "symbol"]
POSITION_COLUMNS = ["account_id", "symbol", "buy_date", "buy_price", "buy_price_hfq", "shares", "atr_pct_buy"]
MAX_POSITIONS = 5
EXIT_LOOKBACK_DAYS = 60
MAX_HOLD_DAYS = 200
STOP_ATR_MULTIPLE = 2.0
DEFAULT_ATR_PCT = 0.03
SELL_FEE = 0.001


def bars_on(bars: DataFrame, as_of) -> DataFrame:
    t = as_date(as_of)
    return bars.where(F.col("date") == F.lit(t))


def exposure_headroom(accounts: DataFrame, positions: DataFrame, bars: DataFrame, as_of, ratio: float,
                      slots: int = MAX_POSITIONS) -> DataFrame:
    """Per account: regime-capped headroom, market value at T's raw closes, and free slots."""
    today = bars_on(bars, as_of).select("symbol", F.col("close").alias("_close"))
    valued = positions.join(today, "symbol", "left")
    per_account = valued.groupBy("account_id").agg(
        F.coalesce(F.sum(F.col("shares") * F.col("_close")), F.lit(0.0)).alias("market_value"),
        F.count(F.lit(1)).alias("positions"),
    )
    j = accounts.select("account_id", "total_assets").join(per_account, "account_id", "left")
    mv = F.coalesce(F.col("market_value"), F.lit(0.0))
    n = F.coalesce(F.col("positions"), F.lit(0)).cast("bigint")
    headroom = F.col("total_assets") * F.lit(float(ratio)) - mv
    return j.select(
        "account_id",
        F.lit(float(ratio)).alias("ratio"),
        mv.alias("market_value"),
        headroom.alias("headroom"),
        n.alias("positions"),
        (F.lit(slots) - n).cast("bigint").alias("free_slots"),
        (headroom <= 0).alias("blocked"),
    )


def exit_signals(positions: DataFrame, qfq: DataFrame, hfq: DataFrame, as_of,
                 days: int = EXIT_LOOKBACK_DAYS, bearish: DataFrame | None = None) -> DataFrame:
    """Exit reason bits of every position bought before T from its last bar within ``days``.

    ``qfq`` and ``hfq`` are the panels anchored at T.  Bits: 1 stop loss
    (hfq return at or below -2 x the entry ATR ratio), 2 close under the
    20-bar mean, 4 held 200 calendar days, 8 crossed below the mean, 32 MACD
    histogram fell (over 30 bars).  With ``bearish``, the (symbol, date) of bars
    that complete a bearish pattern, also 16 if the last bar is one of them.
    Returns rows with a non-zero mask.
    """
    t = as_date(as_of)
    held = positions.where(F.col("buy_date") < F.lit(t))
    lo = F.date_sub(F.lit(t), days)
    window_rows = (
        qfq.where((F.col("date") >= lo) & (F.col("date") <= F.lit(t)))
        .join(held.select("symbol").distinct(), "symbol", "left_semi")
        .join(hfq.select("symbol", "date", F.col("close").alias("hfq_close")), ["symbol", "date"], "left")
    )
    per_symbol = window_rows.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("date", "close", "hfq_close"))).alias("_s")
    )
    n = F.size("_s")
    closes = F.transform("_s", lambda s: s["close"])
    last20 = F.slice(closes, -1 * F.least(n, F.lit(20)), F.least(n, F.lit(20)))
    m = macd.seeded_fold(closes)
    feats = per_symbol.select(
        "symbol",
        n.alias("_n"),
        F.element_at("_s", -1)["date"].alias("last_date"),
        F.element_at("_s", -1)["close"].alias("last_close"),
        F.element_at("_s", -1)["hfq_close"].alias("_hc"),
        F.when(n >= 2, F.element_at("_s", -2)["close"]).otherwise(F.element_at("_s", -1)["close"]).alias("_prev"),
        # Summed in whole cents: the mean of equal closes is that close.
        (F.aggregate(last20, F.lit(0).cast("bigint"), lambda a, v: a + F.round(v * 100).cast("bigint")) / (F.size(last20) * 100.0)).alias("_ma20"),
        m["macd_hist"].alias("_h0"),
        m["hist_1"].alias("_h1"),
    )
    j = held.join(feats, "symbol", "inner")
    flagged = F.lit(False)
    if bearish is not None:
        marks = bearish.select("symbol", F.col("date").alias("last_date"), F.lit(True).alias("_bearish"))
        j = j.join(marks, ["symbol", "last_date"], "left")
        flagged = F.col("_bearish")
    b = F.coalesce(F.col("buy_price_hfq"), F.col("buy_price"))
    pnl = F.when(b <= 0, F.lit(0.0)).otherwise(F.lit(100.0) * (F.col("_hc") - b) / b)
    a = F.when(F.col("atr_pct_buy").isNull() | (F.col("atr_pct_buy") <= 0), F.lit(DEFAULT_ATR_PCT)).otherwise(
        F.col("atr_pct_buy")
    )
    j = j.withColumn("pnl_pct", pnl)

    def bit(cond, value):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(value)).otherwise(F.lit(0))

    mask = (
        bit(F.col("pnl_pct") <= F.lit(-100.0 * STOP_ATR_MULTIPLE) * a, REASON_STOP_LOSS)
        + bit(F.col("last_close") < F.col("_ma20"), REASON_BELOW_MA20)
        + bit(F.datediff(F.lit(t), F.col("buy_date")) >= MAX_HOLD_DAYS, REASON_HELD_TOO_LONG)
        + bit((F.col("_ma20") > 0) & (F.col("_prev") > F.col("_ma20")) & (F.col("_ma20") > F.col("last_close")),
              REASON_BELOW_BAND_MIDDLE)
        + bit(flagged, REASON_BEARISH_PATTERN)
        + bit((F.col("_n") > 30) & F.col("_h0").isNotNull() & F.col("_h1").isNotNull()
              & (F.col("_h0") < F.col("_h1")), REASON_MACD_FELL)
    ).cast("int")
    out = j.withColumn("mask", mask).where(F.col("mask") > 0)
    return out.select("account_id", "symbol", "last_date", "last_close", "pnl_pct", "mask")


def sale_proceeds(exits: DataFrame, positions: DataFrame, bars: DataFrame, as_of, fee_rate: float = SELL_FEE) -> DataFrame:
    """Gross, fee and net of selling each exiting position at T's raw close (else its last qfq close)."""
    today = bars_on(bars, as_of).select("symbol", F.col("close").alias("_raw"))
    j = exits.join(positions.select("account_id", "symbol", "shares"), POSITION_KEY, "inner").join(
        today, "symbol", "left"
    )
    px = F.coalesce(F.col("_raw"), F.col("last_close"))
    gross = round_half_away(F.col("shares") * px, 2)
    j = j.withColumn("gross", gross).withColumn("fee", round_half_away(F.col("gross") * F.lit(fee_rate), 2))
    return j.select(
        "account_id", "symbol", "shares", "gross", "fee",
        round_half_away(F.col("gross") - F.col("fee"), 2).alias("net"),
        round_half_away(F.col("last_close"), 2).alias("price"),
        round_half_away(F.col("pnl_pct"), 2).alias("pnl"),
        "mask",
    )


def value_positions(positions: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """Positions at T's raw and hfq closes (falling back to cost), lot-rounded, with return and days held."""
    t = as_date(as_of)
    today = bars_on(bars, t).select("symbol", F.col("close").alias("_raw"), F.col("adjclose").alias("_adj"))
    j = positions.join(today, "symbol", "left")
    b = F.coalesce(F.col("buy_price_hfq"), F.col("buy_price"))
    close = F.coalesce(F.col("_raw"), F.col("buy_price"))
    hfq_close = F.coalesce(F.col("_adj"), b)
    shares_lot = (round_half_even_int(F.col("shares") / F.lit(100.0)) * F.lit(100)).cast("bigint")
    out = j.select(
        "account_id", "symbol",
        close.alias("close"),
        hfq_close.alias("hfq_close"),
        shares_lot.alias("shares_lot"),
        (shares_lot * close).alias("market_value"),
        (shares_lot * F.col("buy_price")).alias("cost"),
        (F.lit(100.0) * (hfq_close - b) / b).alias("pnl_pct"),
        F.datediff(F.lit(t), F.col("buy_date")).cast("int").alias("days_held"),
    )
    return out.where(F.col("shares_lot") >= 100)


def holding_advice(valued: DataFrame, take_profit_pct: float = 8.0, hold_limit_days: int = 199) -> DataFrame:
    advice = (
        F.when(F.col("pnl_pct") > take_profit_pct, F.lit("near take-profit"))
        .when(F.col("days_held") >= hold_limit_days, F.lit("near holding limit"))
        .when(F.col("pnl_pct") < 0, F.lit("losing"))
        .otherwise(F.lit("hold"))
    )
    return valued.select("account_id", "symbol", "pnl_pct", "days_held", advice.alias("advice"))
