"""Report, data-quality and account-performance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import DEFAULT_AS_OF
from barwise.functions.dates import is_weekday, session_date
from barwise.functions.labels import decode_reasons, money_text, side_label, signed_percent_text
from barwise.functions.rounding import round_half_away, round_half_even_int
from barwise.functions.symbols import listing_board, split_symbol
from barwise.operators import adjust, calendar, performance, positions, retention, screens
from barwise.operators.calendar import as_date
from barwise.operators.median import exact_median
from barwise.sources.tables import read_table, stored_bars
from barwise.storage import run_folder, write_table

REQUIRED_START = "1990-01-01"


def _ratios(spark, data_dir):
    b = stored_bars(spark, data_dir)
    return b.where((F.col("close") != 0) & F.col("close").isNotNull() & F.col("adjclose").isNotNull()).select(
        (F.col("adjclose") / F.col("close")).alias("r")
    )


def bar_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, symbols, positive volume and adjclose counts, mean close and mean volume of the bar table."""
    b = stored_bars(spark, data_dir)
    return b.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("symbol").cast("bigint").alias("symbols"),
        F.count_if(F.col("volume") > 0).cast("bigint").alias("volume_pos"),
        F.count_if(F.col("adjclose") > 0).cast("bigint").alias("adjclose_pos"),
        F.avg("close").alias("avg_close"),
        F.avg("volume").alias("avg_volume"),
    )


def adjustment_sanity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact median of adjclose/close; flagged when under 1 (prices not backward-adjusted)."""
    out = out_dir or run_folder(spark, "adjustment_sanity")
    found = exact_median(_ratios(spark, data_dir), "r", f"{out}/ratios")
    return found.select(
        F.col("n").alias("ratios"), "median", F.coalesce(F.col("median") < 1, F.lit(False)).alias("flagged")
    )


def adjustment_ratio_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of adjclose/close (rank error at most 1/accuracy of the count)."""
    agg = _ratios(spark, data_dir).agg(
        F.count("r").cast("bigint").alias("ratios"), F.percentile_approx("r", 0.5, accuracy).alias("median")
    )
    return agg.select("ratios", "median", F.coalesce(F.col("median") < 1, F.lit(False)).alias("flagged"))


def date_coverage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, required_start=REQUIRED_START) -> DataFrame:
    """First date, last date up to T, and whether a full reload is needed."""
    t, req = as_date(as_of), as_date(required_start)
    b = stored_bars(spark, data_dir)
    agg = b.agg(
        F.min("date").alias("first_date"),
        F.max(F.when(F.col("date") <= F.lit(t), F.col("date"))).alias("last_date"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "first_date", "last_date", ((F.col("_n") == 0) | (F.col("first_date") > F.lit(req))).alias("incomplete")
    )


def session_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market session of each landed file from its landing time at UTC+8."""
    feed = read_table(spark, data_dir, "bar_feed")
    files = feed.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return files.select(
        "file_name", "landed_at", session_date("landed_at").alias("session_date"),
        is_weekday(session_date("landed_at")).alias("weekday"),
    )


def recent_trade_dates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = 150) -> DataFrame:
    """The last ``n`` session dates up to T, oldest first."""
    return calendar.recent_trade_dates(stored_bars(spark, data_dir), as_of, n)


def listing_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing board of every stored symbol."""
    syms = stored_bars(spark, data_dir).select("symbol").distinct()
    parts = split_symbol(F.col("symbol"))
    return syms.select("symbol", parts["market"].alias("market"), parts["code"].alias("code"),
                       listing_board(F.col("symbol")).alias("board"))


def adjustment_factors(spark: SparkSession, data_dir: str, current: DataFrame | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Backward-adjustment factors of the stored bars, upserted into a factor table.

    ``current`` is the stored factor table (empty when starting afresh); the
    merged table is written partitioned by year, one row per (symbol, date).
    """
    from barwise.operators.orders import upsert

    factors = adjust.adjustment_factors(stored_bars(spark, data_dir))
    if current is None:
        current = factors.where(F.lit(False))
    out = out_dir or run_folder(spark, "adjustment_factors")
    merged = upsert(current.select("symbol", "date", "hfq_factor"), factors, ["symbol", "date"])
    written = write_table(merged.withColumn("year", F.year("date")), f"{out}/factors", partition_by=["year"])
    return written.select("symbol", "date", "hfq_factor")


def reason_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable labels of every distinct reason mask in the ledger."""
    reasons = read_table(spark, data_dir, "trade_history").select("reason").distinct()
    return reasons.select(F.col("reason").cast("int"), decode_reasons(F.col("reason")).alias("text"))


def trade_blotter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """T's ledger rows for the report, ordered by side then symbol."""
    t = as_date(as_of)
    ledger = read_table(spark, data_dir, "trade_history").where(F.col("trade_date") == F.lit(t))
    out = ledger.select(
        "account_id", "symbol", side_label("trade_type").alias("side"), "trade_date", "price",
        (round_half_even_int(F.col("shares") / F.lit(100.0)) * F.lit(100)).cast("bigint").alias("shares_lot"),
        decode_reasons("reason").alias("reasons"), F.coalesce(F.col("fee"), F.lit(0.0)).alias("fee"),
        signed_percent_text("pnl_pct").alias("ret_text"),
    )
    return out.orderBy("side", "symbol")


def trade_display_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the whole ledger: side, signed percent, price and fee."""
    ledger = read_table(spark, data_dir, "trade_history")
    return ledger.select(
        "account_id", "symbol", "trade_date", side_label("trade_type").alias("side"),
        signed_percent_text("pnl_pct").alias("ret_text"), money_text("price").alias("price_text"),
        money_text(F.coalesce(F.col("fee"), F.lit(0.0))).alias("fee_text"),
    )


def open_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending buys with their discount to the signal close, newest first within each account."""
    book = read_table(spark, data_dir, "pending_orders").where(F.col("status") == 0)
    discount = F.when(
        F.col("signal_close").isNull() | (F.col("signal_close") == 0), F.lit(0.0)
    ).otherwise(F.lit(100.0) * (F.col("planned_buy_price") - F.col("signal_close")) / F.col("signal_close"))
    return book.select(
        "account_id", "symbol", "signal_date", "planned_buy_price", "signal_close", discount.alias("discount_pct")
    ).orderBy("account_id", F.col("signal_date").desc(), "symbol")


def _history(spark, data_dir):
    return read_table(spark, data_dir, "account_history")


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.daily_pnl(_history(spark, data_dir), read_table(spark, data_dir, "account_state"))


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.sharpe_ratio(_history(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.max_drawdown(_history(spark, data_dir))


def annual_return_calmar(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.annual_return_calmar(_history(spark, data_dir), read_table(spark, data_dir, "account_state"))


def equity_curve(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each account's daily cash, market value and total assets rebuilt from its ledger."""
    return performance.equity_curve(
        read_table(spark, data_dir, "trade_history"), read_table(spark, data_dir, "account_state"),
        stored_bars(spark, data_dir), as_of,
    )


def equity_curve_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each broker account's daily total, rebuilt from its fills and the closes, beside the broker's own figure.

    Covers every session between the account's first and last stored day; ``status`` is 'match' to the
    cent, 'differs', or 'missing' where the broker has no row.
    """
    stored = read_table(spark, data_dir, "broker_history").select(
        "account_id", "date", round_half_away("total_assets", 2).alias("stored_assets")
    ).dropDuplicates(["account_id", "date"])
    last = stored.agg(F.max("date")).first()[0] or as_date(DEFAULT_AS_OF)
    span = stored.groupBy("account_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    columns = ["fill_id", "account_id", "symbol", "trade_date", "trade_type", "price", "shares", "fee"]
    fills = read_table(spark, data_dir, "broker_fills").dropDuplicates(["fill_id"]).select(*columns)
    # An empty trade on the first stored day, so that accounts without trades have a curve too.
    opening = span.select(
        F.lit(None).alias("fill_id"), "account_id", F.lit("").alias("symbol"), F.col("_first").alias("trade_date"),
        *[F.lit(0).alias(c) for c in columns[4:]],
    )
    cents = stored_bars(spark, data_dir).withColumn("close", round_half_away("close", 2))
    curve = performance.equity_curve(
        fills.unionByName(opening), read_table(spark, data_dir, "broker_accounts"), cents, last
    )
    both = curve.join(span, "account_id").where(F.col("date").between(F.col("_first"), F.col("_last"))).join(
        stored, ["account_id", "date"], "left"
    ).withColumn("difference", round_half_away(F.col("total_assets") - F.col("stored_assets"), 2))
    status = F.when(F.col("stored_assets").isNull(), "missing").when(F.col("difference") == 0, "match").otherwise("differs")
    return both.select(
        F.col("account_id").cast("bigint"), "date", "cash", "market_value", "total_assets", "stored_assets", "difference",
        status.alias("status"),
    )


def account_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One report row per account on T: balances, exposure, profit, risk metrics and activity."""
    t = as_date(as_of)
    accounts = read_table(spark, data_dir, "account_state")
    history = _history(spark, data_dir)
    bars = stored_bars(spark, data_dir)
    valued = positions.value_positions(read_table(spark, data_dir, "virtual_portfolio"), bars, t)
    mv = valued.groupBy("account_id").agg(F.sum("market_value").alias("_mv"), F.count(F.lit(1)).alias("_pos"))
    latest = history.groupBy("account_id").agg(
        F.max_by("daily_pnl", "date").alias("day_pnl"), F.max_by("daily_ret", "date").alias("day_ret")
    )
    risk = performance.sharpe_ratio(history).drop("days").join(
        performance.annual_return_calmar(history, accounts), "account_id", "full"
    )
    n_picks = screens.screen(bars, [t]).count()
    book = read_table(spark, data_dir, "pending_orders").where(F.col("status") == 0).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_orders")
    )
    trades = read_table(spark, data_dir, "trade_history").where(F.col("trade_date") == F.lit(t)).groupBy(
        "account_id"
    ).agg(F.count(F.lit(1)).alias("_trades"))
    j = (
        accounts.join(mv, "account_id", "left").join(latest, "account_id", "left").join(risk, "account_id", "left")
        .join(book, "account_id", "left").join(trades, "account_id", "left")
    )
    assets, cash = F.col("total_assets"), F.col("available_cash")
    market_value = F.coalesce(F.col("_mv"), F.lit(0.0))
    total_pnl = assets - F.col("init_capital")

    def zero(c):
        return F.when(F.col("days").isNull(), F.lit(0.0)).otherwise(F.col(c))

    return j.select(
        "account_id",
        assets.alias("assets"),
        cash.alias("cash"),
        market_value.alias("market_value"),
        F.when(assets <= 0, F.lit(0.0)).otherwise(F.lit(100.0) * market_value / assets).alias("position_pct"),
        F.when(assets <= 0, F.lit(100.0)).otherwise(F.lit(100.0) * cash / assets).alias("cash_pct"),
        total_pnl.alias("total_pnl"),
        (F.lit(100.0) * total_pnl / F.col("init_capital")).alias("total_pnl_pct"),
        "day_pnl",
        "day_ret",
        zero("sharpe").alias("sharpe"),
        zero("max_drawdown").alias("max_drawdown"),
        zero("annual_return").alias("annual_return"),
        zero("calmar").alias("calmar"),
        (assets / F.col("init_capital")).alias("net_value"),
        F.lit(n_picks).cast("bigint").alias("picks"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_trades"), F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint").alias("positions"),
    )


def retain_orders(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    return retention.retain_orders(read_table(spark, data_dir, "pending_orders"), n)


def retain_history(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    return retention.retain_history(_history(spark, data_dir), n)


def retain_trades(spark: SparkSession, data_dir: str, days: int = 500) -> DataFrame:
    return retention.retain_trades(read_table(spark, data_dir, "trade_history"), days)


def retention_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the three retention rules, write the trimmed tables, and report kept and removed rows."""
    out = out_dir or run_folder(spark, "retention_sweep")
    reports = []
    for name, rule in [
        ("pending_orders", retention.retain_orders),
        ("account_history", retention.retain_history),
        ("trade_history", retention.retain_trades),
    ]:
        full = read_table(spark, data_dir, name)
        kept = write_table(rule(full), f"{out}/{name}")
        before = full.groupBy("account_id").agg(F.count(F.lit(1)).alias("_all"))
        after = kept.groupBy("account_id").agg(F.count(F.lit(1)).alias("kept"))
        reports.append(
            before.join(after, "account_id", "left").select(
                "account_id", F.lit(name).alias("table_name"),
                F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
                (F.col("_all") - F.coalesce(F.col("kept"), F.lit(0))).cast("bigint").alias("removed"),
            )
        )
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
