"""Paper-trading jobs over the order book, positions, ledger and account tables.

Every job evaluates all accounts at once.  Jobs that change a table write the
new version under the session's shared folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import DEFAULT_AS_OF, INDEX_SYMBOL
from barwise.functions.rounding import round_half_away
from barwise.functions.labels import REASON_ENTRY_FILL, STATUS_FILLED, STATUS_PENDING, TRADE_BUY, TRADE_SELL
from barwise.operators import adjust, indicators, orders, patterns, positions, screens
from barwise.operators.calendar import as_date
from barwise.plans.patterns import candle_rules
from barwise.sources.tables import PRICE_COLUMNS, read_table, stored_bars
from barwise.storage import run_folder, write_table

LEDGER_COLUMNS = [
    "account_id", "symbol", "trade_type", "signal_date", "trade_date", "price", "shares", "reason", "pnl_pct", "fee",
]


def _orders(spark, data_dir) -> DataFrame:
    return orders.conform_orders(read_table(spark, data_dir, "pending_orders"))


def _stored_orders(spark, data_dir) -> DataFrame:
    """The order book to be written back, with its rows as stored."""
    return orders.conform_orders(read_table(spark, data_dir, "pending_orders"), fill_trade_type=False)


def _positions(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "virtual_portfolio")


def _accounts(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "account_state")


def legacy_order_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old order rows in the current schema; a missing trade type is a buy."""
    return _orders(spark, data_dir)


def trading_day_gaps(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions from each pending order's signal date up to T."""
    gapped = orders.with_gap(orders.pending(_orders(spark, data_dir)), stored_bars(spark, data_dir), as_of)
    return gapped.select("account_id", "symbol", "signal_date", "gap")


def expire_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = orders.VALID_SESSIONS,
                  out_dir: str | None = None) -> DataFrame:
    """Expire pending orders older than their validity and write the updated order table."""
    updated = orders.expire(_stored_orders(spark, data_dir), stored_bars(spark, data_dir), as_of, days)
    out = out_dir or run_folder(spark, "expire_orders")
    return write_table(updated, f"{out}/pending_orders")


def orders_from_picks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, top_n: int = screens.TOP_N,
                      out_dir: str | None = None) -> DataFrame:
    """Place T's picks as pending buys for every account that does not hold them; write the book."""
    bars = stored_bars(spark, data_dir)
    picks = [r.asDict() for r in screens.screen(bars, [as_date(as_of)], top_n).collect()]
    new = orders.picks_to_orders(_accounts(spark, data_dir), _positions(spark, data_dir), picks, as_of)
    book = orders.upsert(_stored_orders(spark, data_dir), new, orders.ORDER_KEY)
    out = out_dir or run_folder(spark, "orders_from_picks")
    return write_table(book, f"{out}/pending_orders")


def order_triggers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = orders.VALID_SESSIONS) -> DataFrame:
    """First filling session of every pending buy, with the fill kind and hfq price."""
    return orders.triggers(_orders(spark, data_dir), _positions(spark, data_dir), stored_bars(spark, data_dir), as_of, days)


def entry_confirmation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Quality check of limit fills, each on the qfq history anchored at its own fill date."""
    bars = stored_bars(spark, data_dir)
    fills = orders.triggers(_orders(spark, data_dir), _positions(spark, data_dir), bars, as_of).where(
        F.col("kind") == "limit"
    )
    return orders.confirm_entries(fills, orders.fill_histories(fills, bars, days))


def entry_confirmation_replay(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """The entry check of every order that ever touched its limit, whatever became of the order.

    Shows what the check would have refused; prices are compared to the cent.
    """
    bars = stored_bars(spark, data_dir)
    cents = bars.withColumns({c: round_half_away(c, 2) for c in PRICE_COLUMNS})
    fills = orders.first_fills(_orders(spark, data_dir), cents, as_of).where(F.col("kind") == "limit")
    checked = orders.confirm_entries(fills, orders.fill_histories(fills, bars, days))
    return fills.select(*orders.ORDER_KEY, "fill_date", "price").join(checked, orders.ORDER_KEY)


def regime_ratio(bars: DataFrame, as_of, index_symbol: str = INDEX_SYMBOL) -> float:
    """Market-regime exposure cap on T (1.0 when T is not a panel date); a single scalar."""
    t = as_date(as_of)
    dates = bars.where(F.col("date") == F.lit(t)).select("date").distinct()
    panel = adjust.symbol_panel(bars, index_symbol, t)
    dates = dates.union(panel.select("date")).distinct()
    row = indicators.market_regime(panel, index_symbol, dates).where(F.col("date") == F.lit(t)).select("ratio").first()
    return float(row["ratio"]) if row is not None else 1.0


def _headroom(spark, data_dir, as_of):
    bars = stored_bars(spark, data_dir)
    return positions.exposure_headroom(
        _accounts(spark, data_dir), _positions(spark, data_dir), bars, as_of, regime_ratio(bars, as_of)
    )


def exposure_headroom(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account: regime-capped headroom and free position slots on T."""
    return _headroom(spark, data_dir, as_of)


def _budgets(spark, data_dir, as_of, headroom: DataFrame | None = None):
    head = headroom if headroom is not None else _headroom(spark, data_dir, as_of)
    return orders.volatility_budget(_orders(spark, data_dir), head, _accounts(spark, data_dir))


def volatility_budget(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Inverse-volatility cash budget of every pending order."""
    return _budgets(spark, data_dir, as_of).select(
        *orders.ORDER_KEY, "weight", "target", "outcome", "budget"
    )


def _sized(spark, data_dir, as_of, trig: DataFrame | None = None, budgets: DataFrame | None = None):
    trig = trig if trig is not None else order_triggers(spark, data_dir, as_of)
    budgets = budgets if budgets is not None else _budgets(spark, data_dir, as_of)
    ok = budgets.where(F.col("outcome") == "ok").select(
        *orders.ORDER_KEY, "target", "budget", "available_cash", "atr_pct"
    )
    return orders.size_lots(trig.join(ok, orders.ORDER_KEY, "inner"))


def lot_sizing(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whole lots, gross, fee and total of every triggered order with a budget."""
    return _sized(spark, data_dir, as_of).select(*orders.ORDER_KEY, "outcome", "shares", "gross", "fee", "total")


def order_outcome_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How each account's pending orders end on T, counted per outcome."""
    t = as_date(as_of)
    bars = stored_bars(spark, data_dir)
    book = orders.pending(_orders(spark, data_dir))
    gapped = orders.with_gap(book, bars, t).select(*orders.ORDER_KEY, "gap")
    held = _positions(spark, data_dir).select("account_id", "symbol").withColumn("_held", F.lit(True))
    today = bars.where(F.col("date") == F.lit(t)).select("symbol").withColumn("_bar", F.lit(True))
    trig = order_triggers(spark, data_dir, t)
    budgets = _budgets(spark, data_dir, t)
    fills = trig.where(F.col("fill_date") == F.lit(t)).select(*orders.ORDER_KEY, F.lit(True).alias("_touched"))
    budget = budgets.select(*orders.ORDER_KEY, F.col("outcome").alias("_budget"))
    sized = _sized(spark, data_dir, t, trig, budgets).select(*orders.ORDER_KEY, F.col("outcome").alias("_size"))
    j = (
        gapped.join(held, ["account_id", "symbol"], "left")
        .join(today, "symbol", "left")
        .join(fills, orders.ORDER_KEY, "left")
        .join(budget, orders.ORDER_KEY, "left")
        .join(sized, orders.ORDER_KEY, "left")
    )
    outcome = (
        F.when(F.col("gap") > orders.VALID_SESSIONS, F.lit("timed out"))
        .when(F.col("_held"), F.lit("held"))
        .when(F.col("_bar").isNull(), F.lit("no bar"))
        .when(F.col("_touched").isNull(), F.lit("not touched"))
        .when(F.col("_budget") != "ok", F.col("_budget"))
        .otherwise(F.col("_size"))
    )
    return j.groupBy("account_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).cast("bigint").alias("orders")).where(
        F.col("outcome").isNotNull()
    )


def _bearish_bars(qfq: DataFrame, held: DataFrame, rules: patterns.Rules) -> DataFrame:
    """(symbol, date) of the held symbols' bars that complete a bearish pattern."""
    own = qfq.join(held.select("symbol").distinct(), "symbol", "left_semi")
    return patterns.add_standard_patterns(own, rules).where(F.col("bearish") != 0).select("symbol", "date")


def _exits(spark, data_dir, as_of, bearish_patterns: bool = False):
    bars = stored_bars(spark, data_dir)
    qfq, hfq = adjust.panels(bars, as_of)
    held = _positions(spark, data_dir)
    bearish = _bearish_bars(qfq, held, candle_rules(spark, data_dir)) if bearish_patterns else None
    return positions.exit_signals(held, qfq, hfq, as_of, bearish=bearish)


def exit_signals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exit reason mask of every open position with a reason on T."""
    return _exits(spark, data_dir, as_of)


def _sales(spark, data_dir, as_of, bearish_patterns: bool = False):
    return positions.sale_proceeds(_exits(spark, data_dir, as_of, bearish_patterns), _positions(spark, data_dir),
                                   stored_bars(spark, data_dir), as_of)


def sale_proceeds(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gross, fee and net cash of selling every exiting position."""
    return _sales(spark, data_dir, as_of).drop("mask")


def _sale_ledger(sales: DataFrame, as_of) -> DataFrame:
    t = as_date(as_of)
    return sales.select(
        F.col("account_id").cast("bigint"), "symbol",
        F.lit(TRADE_SELL).cast("tinyint").alias("trade_type"),
        F.lit(None).cast("date").alias("signal_date"),
        F.lit(t).alias("trade_date"),
        "price", F.col("shares").cast("bigint"), F.col("mask").cast("int").alias("reason"),
        F.col("pnl").alias("pnl_pct"), "fee",
    )


def _cash_change(accounts: DataFrame, deltas: DataFrame) -> DataFrame:
    per = deltas.groupBy("account_id").agg(F.sum("_delta").alias("_d"))
    return accounts.join(per, "account_id", "left").withColumn(
        "available_cash", F.col("available_cash") + F.coalesce(F.col("_d"), F.lit(0.0))
    ).drop("_d")


def exit_and_sell(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                  bearish_patterns: bool = False) -> DataFrame:
    """Sell every position with an exit reason on T: write positions, ledger and cash; return the sales.

    With ``bearish_patterns``, a bearish pattern on the last bar is a reason too.
    """
    out = out_dir or run_folder(spark, "exit_and_sell")
    sales = write_table(_sales(spark, data_dir, as_of, bearish_patterns), f"{out}/sales")
    ledger_rows = _sale_ledger(sales, as_of)
    pos = _positions(spark, data_dir)
    write_table(pos.join(sales.select("account_id", "symbol"), ["account_id", "symbol"], "left_anti"),
                f"{out}/virtual_portfolio")
    ledger = read_table(spark, data_dir, "trade_history")
    write_table(ledger.unionByName(ledger_rows.select(*ledger.columns)), f"{out}/trade_history")
    write_table(_cash_change(_accounts(spark, data_dir), sales.select("account_id", F.col("net").alias("_delta"))),
                f"{out}/account_state")
    return ledger_rows


def bearish_pattern_exits(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The daily exit job with its bearish-pattern rule switched on."""
    return exit_and_sell(spark, data_dir, as_of, out_dir, bearish_patterns=True)


def apply_trade_batch(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Merge T's fills and sales: write positions, orders, ledger and cash; return the new positions."""
    t = as_date(as_of)
    out = out_dir or run_folder(spark, "apply_trade_batch")
    fills = _sized(spark, data_dir, t).where(F.col("outcome") == "filled")
    buys = write_table(fills, f"{out}/buys")
    sales = write_table(_sales(spark, data_dir, t), f"{out}/sales")
    pos = _positions(spark, data_dir)
    # Several orders for one symbol may fill; the position is that of the latest.
    latest = F.max_by(F.struct(*buys.columns), F.struct("fill_date", "signal_date")).alias("_buy")
    new_rows = buys.groupBy("account_id", "symbol").agg(latest).select("_buy.*").select(
        "account_id", "symbol", F.col("fill_date").alias("buy_date"), F.col("price").alias("buy_price"),
        F.col("price_hfq").alias("buy_price_hfq"), "shares", F.col("atr_pct").alias("atr_pct_buy"),
    )
    kept = pos.join(sales.select("account_id", "symbol"), ["account_id", "symbol"], "left_anti")
    updated = orders.upsert(kept, new_rows, positions.POSITION_KEY)
    result = write_table(updated, f"{out}/virtual_portfolio")

    book = _stored_orders(spark, data_dir)
    last_fill = buys.groupBy("account_id", "symbol").agg(F.max("fill_date").alias("_fill"))
    marked = book.join(last_fill, ["account_id", "symbol"], "left").withColumn(
        "status",
        F.when((F.col("status") == STATUS_PENDING) & (F.col("signal_date") <= F.col("_fill")),
               F.lit(STATUS_FILLED).cast("tinyint")).otherwise(F.col("status")),
    ).drop("_fill")
    write_table(marked, f"{out}/pending_orders")
    buy_ledger = buys.select(
        F.col("account_id").cast("bigint"), "symbol", F.lit(TRADE_BUY).cast("tinyint").alias("trade_type"),
        "signal_date", F.col("fill_date").alias("trade_date"), "price", F.col("shares").cast("bigint"),
        F.lit(REASON_ENTRY_FILL).cast("int").alias("reason"), F.lit(None).cast("double").alias("pnl_pct"), "fee",
    )
    ledger = read_table(spark, data_dir, "trade_history")
    write_table(ledger.unionByName(buy_ledger.select(*ledger.columns)).unionByName(
        _sale_ledger(sales, t).select(*ledger.columns)), f"{out}/trade_history")
    deltas = buys.select("account_id", (-F.col("total")).alias("_delta")).unionByName(
        sales.select("account_id", F.col("net").alias("_delta"))
    )
    write_table(_cash_change(_accounts(spark, data_dir), deltas), f"{out}/account_state")
    return result.select(*positions.POSITION_COLUMNS)


def position_valuation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every open position valued at T's raw and backward-adjusted closes."""
    return positions.value_positions(_positions(spark, data_dir), stored_bars(spark, data_dir), as_of)


def holding_advice(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Advice label of every valued position."""
    return positions.holding_advice(position_valuation(spark, data_dir, as_of))
