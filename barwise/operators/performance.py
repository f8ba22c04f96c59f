"""Account performance from stored daily history and from the trade ledger.

Returns are stored at 4 decimals, so their sums are computed exactly on
integer basis points; Sharpe and drawdown then do not depend on summation
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.labels import TRADE_BUY
from barwise.functions.rounding import round_half_away
from barwise.operators.calendar import as_date, sessions_upto_index

RISK_FREE = 0.018
TRADING_DAYS = 252


def daily_pnl(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Change of total assets from the previous stored row (initial capital on the first)."""
    w = Window.partitionBy("account_id").orderBy("date")
    j = history.join(accounts.select("account_id", "init_capital"), "account_id", "left")
    base = F.coalesce(F.lag("total_assets").over(w), F.col("init_capital"))
    j = j.withColumn("_base", base).withColumn("daily_pnl", round_half_away(F.col("total_assets") - F.col("_base"), 2))
    ret = F.when(F.col("_base") > 0, round_half_away(F.col("daily_pnl") / F.col("_base"), 4)).otherwise(F.lit(0.0))
    return j.select("account_id", "date", "daily_pnl", ret.alias("daily_ret"))


def sharpe_ratio(history: DataFrame) -> DataFrame:
    """Annualised Sharpe ratio of the stored daily returns; 0 under 2 rows or with no spread."""
    bp = F.round(F.col("daily_ret") * F.lit(10000.0)).cast("bigint")
    agg = history.groupBy("account_id").agg(
        F.count(bp).alias("days"), F.sum(bp).alias("_s"), F.sum(bp * bp).alias("_q")
    )
    n = F.col("days")
    var = (n * F.col("_q") - F.col("_s") * F.col("_s")) / (n * (n - F.lit(1))) / F.lit(1.0e8)
    mean = F.col("_s") / n / F.lit(10000.0)
    sd = F.sqrt(var)
    sharpe = F.when((n < 2) | (var <= 0), F.lit(0.0)).otherwise(
        (mean - F.lit(RISK_FREE / TRADING_DAYS)) / sd * F.lit(TRADING_DAYS ** 0.5)
    )
    return agg.select("account_id", F.col("days").cast("bigint"), sharpe.alias("sharpe"))


def max_drawdown(history: DataFrame) -> DataFrame:
    """Largest fall from the running peak of stored total assets (peak starts at the first row)."""
    w = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("total_assets").over(w)
    dd = history.select(
        "account_id", F.when(peak > 0, (peak - F.col("total_assets")) / peak).alias("_dd")
    )
    return dd.groupBy("account_id").agg(F.coalesce(F.max("_dd"), F.lit(0.0)).alias("max_drawdown"))


def annual_return_calmar(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Annualised return over the stored rows and its ratio to the maximum drawdown."""
    agg = history.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("days"), F.max_by("total_assets", "date").alias("_last")
    )
    j = agg.join(accounts.select("account_id", "init_capital"), "account_id", "left").join(
        max_drawdown(history), "account_id", "left"
    )
    n = F.col("days")
    valid = (F.col("_last") > 0) & (F.col("init_capital") > 0)
    annual = F.when(n < 2, F.lit(0.0)).when(
        valid, F.pow(F.col("_last") / F.col("init_capital"), F.lit(float(TRADING_DAYS)) / n) - F.lit(1.0)
    )
    j = j.withColumn("annual_return", annual)
    calmar = F.when(n < 2, F.lit(0.0)).when(F.col("max_drawdown") > 0, F.col("annual_return") / F.col("max_drawdown")).otherwise(
        F.lit(0.0)
    )
    return j.select("account_id", F.col("days").cast("bigint"), "annual_return", "max_drawdown", calmar.alias("calmar"))


def equity_curve(trades: DataFrame, accounts: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """Daily cash, market value and total assets of every account rebuilt from its ledger.

    The ledger's exact repeats count once.  Every row is keyed by a session
    number ``k``, so cash is a running sum of daily flows, holdings are
    intervals between trades, and prices are each symbol's last raw close,
    forward-filled over sessions without a bar.  Groups are one account's or
    one symbol's sessions, bounded by the span.
    """
    t = as_date(as_of)
    ledger = trades.where(F.col("trade_date") <= F.lit(t)).distinct()
    # a trade on day x counts from the first session on or after x: sessions up to x - 1, plus one
    index = sessions_upto_index(bars, t, ledger.select(F.date_sub("trade_date", 1).alias("day")))
    on_or_after = F.broadcast(
        index.select(F.date_add("day", 1).alias("_day"), (F.col("sessions") + 1).alias("k"), F.col("total").alias("_n"))
    )
    session_of = F.broadcast(
        index.where(F.col("day") <= F.lit(t)).groupBy("sessions").agg(F.min("day").alias("date"))
        .withColumnRenamed("sessions", "k")
    )
    fee = F.coalesce(F.col("fee"), F.lit(0.0))
    gross = F.col("price") * F.col("shares")
    buy = F.col("trade_type") == TRADE_BUY
    flows = ledger.select(
        "account_id", "symbol", "trade_date",
        F.when(buy, -(gross + fee)).otherwise(gross - fee).alias("flow"),
        F.when(buy, F.col("shares")).otherwise(-F.col("shares")).alias("dshares"),
    ).join(on_or_after, F.col("trade_date") == F.col("_day"), "inner").drop("_day")

    acct = accounts.select("account_id", "init_capital")
    span = flows.groupBy("account_id").agg(F.min("k").alias("_k0"), F.max("_n").alias("_n"))
    grid = span.where(F.col("_k0") <= F.col("_n")).select(
        "account_id", F.explode(F.sequence(F.col("_k0"), F.col("_n"))).alias("k")
    )
    daily_flow = flows.groupBy("account_id", "k").agg(F.sum("flow").alias("_flow"))
    wa = Window.partitionBy("account_id").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    cash = (
        grid.join(daily_flow, ["account_id", "k"], "left")
        .join(acct, "account_id", "inner")
        .withColumn("cash", F.col("init_capital") + F.sum(F.coalesce(F.col("_flow"), F.lit(0.0))).over(wa))
    )

    # holdings: cumulative shares per (account, symbol) between consecutive trade sessions
    ws = Window.partitionBy("account_id", "symbol").orderBy("k")
    events = flows.groupBy("account_id", "symbol", "k").agg(F.sum("dshares").alias("_d"), F.max("_n").alias("_n"))
    events = events.withColumn("_held", F.sum("_d").over(ws.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_until", F.coalesce(F.lead("k").over(ws) - 1, F.col("_n"))
    )
    held = events.where((F.col("_held") != 0) & (F.col("_until") >= F.col("k"))).select(
        "account_id", "symbol", "_held", F.explode(F.sequence(F.col("k"), F.col("_until"))).alias("k")
    )

    # prices: each traded symbol's last raw close up to every session
    exact = F.broadcast(index.select(F.col("day").alias("date"), F.col("sessions").alias("k"), F.col("total").alias("_n")))
    traded = ledger.select("symbol").distinct()
    priced = bars.where(F.col("date") <= F.lit(t)).join(traded, "symbol", "left_semi").join(exact, "date", "inner")
    spans = priced.groupBy("symbol").agg(F.min("k").alias("_k0"), F.max("_n").alias("_n"))
    dense = spans.select("symbol", F.explode(F.sequence(F.col("_k0"), F.col("_n"))).alias("k"))
    wp = Window.partitionBy("symbol").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    closes = dense.join(priced.select("symbol", "k", "close"), ["symbol", "k"], "left").select(
        "symbol", "k", F.last("close", ignorenulls=True).over(wp).alias("_px")
    )
    mv = (
        held.join(closes, ["symbol", "k"], "left")
        .groupBy("account_id", "k")
        .agg(F.sum(F.col("_held") * F.coalesce(F.col("_px"), F.lit(0.0))).alias("_mv"))
    )
    out = cash.join(mv, ["account_id", "k"], "left").join(session_of, "k", "inner")
    market_value = F.coalesce(F.col("_mv"), F.lit(0.0))
    return out.select(
        "account_id", "date",
        round_half_away(F.col("cash"), 2).alias("cash"),
        round_half_away(market_value, 2).alias("market_value"),
        round_half_away(F.col("cash") + market_value, 2).alias("total_assets"),
    )
