"""Order-book operators: conform, expire, place, trigger, confirm, size.

Each order is judged independently against the account's stated balance; the
sequential loop in which one fill changes the cash of the next is not modelled.
Order keys are ``(account_id, symbol, signal_date)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.labels import STATUS_EXPIRED, STATUS_PENDING, TRADE_BUY
from barwise.functions.rounding import round_cents, round_half_away, to_cents
from barwise.operators.adjust import bar_factor
from barwise.operators.calendar import as_date, sessions_upto_index, trading_day_gap

ORDER_KEY = ["account_id", "symbol", "signal_date"]
ORDER_COLUMNS = [
    ("account_id", "bigint"), ("symbol", "string"), ("signal_date", "date"), ("planned_buy_price", "double"),
    ("signal_close", "double"), ("trade_type", "tinyint"), ("status", "tinyint"), ("signal_strength", "double"),
    ("atr_pct", "double"),
]
ORDER_NAMES = [c for c, _ in ORDER_COLUMNS]
VALID_SESSIONS = 2
DEFAULT_ATR_PCT = 0.03
OPEN_FILL_STRENGTH = 2.0
OPEN_FILL_GAP = 1.02


def conform_orders(orders: DataFrame, fill_trade_type: bool = True) -> DataFrame:
    """Current order schema: later columns exist (NULL when absent) and a NULL trade type is a buy.

    Jobs that write the book back leave trade types as they are stored.
    """
    cols = []
    for name, typ in ORDER_COLUMNS:
        c = F.col(name).cast(typ) if name in orders.columns else F.lit(None).cast(typ)
        if name == "trade_type" and fill_trade_type:
            c = F.coalesce(c, F.lit(TRADE_BUY).cast(typ))
        cols.append(c.alias(name))
    return orders.select(*cols)


def pending(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("status") == STATUS_PENDING)


def with_gap(orders: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """Add ``gap``: sessions after the signal date up to T."""
    return trading_day_gap(orders, bars, "signal_date", as_of, "gap")


def expire(orders: DataFrame, bars: DataFrame, as_of, days: int = VALID_SESSIONS) -> DataFrame:
    """Pending orders whose gap exceeds ``days`` sessions become expired; all else unchanged."""
    gapped = with_gap(orders, bars, as_of)
    status = F.when(
        (F.col("status") == STATUS_PENDING) & (F.col("gap") > days), F.lit(STATUS_EXPIRED).cast("tinyint")
    ).otherwise(F.col("status"))
    return gapped.withColumn("status", status).select(*orders.columns)


def upsert(current: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Incoming rows replace current rows with the same key; other current rows stay."""
    kept = current.join(incoming.select(*key), key, "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def triggers(orders: DataFrame, positions: DataFrame, bars: DataFrame, as_of, days: int = VALID_SESSIONS) -> DataFrame:
    """The first session within validity whose raw bar fills each pending buy.

    Valid sessions are the first ``days`` sessions after the signal date, up
    to T; a session without a bar for the symbol is skipped.  A bar fills at
    the limit when its low reaches it ('limit'); otherwise at the open when the
    signal strength is at least 2 and the open is within 2% of the signal close
    ('open').  Returns ``ORDER_KEY + fill_date, price, kind, price_hfq``.
    """
    fresh = pending(orders).join(positions.select("account_id", "symbol"), ["account_id", "symbol"], "left_anti")
    return first_fills(fresh, bars, as_of, days)


def first_fills(orders: DataFrame, bars: DataFrame, as_of, days: int = VALID_SESSIONS) -> DataFrame:
    """The fills of ``triggers`` for every buy among ``orders``, whatever its status."""
    t = as_date(as_of)
    buys = orders.where(F.col("trade_type").isNull() | (F.col("trade_type") == TRADE_BUY))
    index = sessions_upto_index(bars, t, buys.select("signal_date"))
    lookup = F.broadcast(index.select(F.col("day").alias("signal_date"), F.col("sessions").alias("_s"),
                                      F.col("total").alias("_total")))
    sessions = F.broadcast(
        index.where(F.col("day") <= F.lit(t))
        .groupBy("sessions").agg(F.min("day").alias("fill_date"))
        .withColumnRenamed("sessions", "_k")
    )
    expanded = (
        buys.join(lookup, "signal_date", "left")
        .withColumn("_k", F.explode(F.sequence(F.col("_s") + 1, F.least(F.col("_s") + days, F.col("_total")))))
        .where(F.col("_k") > F.col("_s"))
        .join(sessions, "_k", "inner")
    )
    day_bars = bars.select("symbol", F.col("date").alias("fill_date"), "open", "low", "close", "adjclose")
    hits = expanded.join(day_bars, ["symbol", "fill_date"], "inner")
    base = F.coalesce(F.col("signal_close"), F.col("planned_buy_price"))
    by_limit = F.col("low") <= F.col("planned_buy_price")
    by_open = (F.coalesce(F.col("signal_strength"), F.lit(0.0)) >= OPEN_FILL_STRENGTH) & (
        F.col("open") <= F.lit(OPEN_FILL_GAP) * base
    )
    priced = hits.select(
        *ORDER_KEY, "fill_date", "close", "adjclose",
        F.when(by_limit, F.col("planned_buy_price")).when(by_open, F.col("open")).alias("price"),
        F.when(by_limit, F.lit("limit")).when(by_open, F.lit("open")).alias("kind"),
    ).where(F.col("price").isNotNull())
    first = priced.groupBy(*ORDER_KEY).agg(
        F.min_by(F.struct("fill_date", "price", "kind", "close", "adjclose"), F.col("fill_date")).alias("_f")
    )
    price_hfq = F.when(
        F.col("_f.close") > 0, round_half_away(F.col("_f.price") * F.col("_f.adjclose") / F.col("_f.close"), 2)
    ).otherwise(round_half_away(F.col("_f.price"), 2))
    return first.select(
        *ORDER_KEY, F.col("_f.fill_date").alias("fill_date"), F.col("_f.price").alias("price"),
        F.col("_f.kind").alias("kind"), price_hfq.alias("price_hfq"),
    )


def volatility_budget(orders: DataFrame, headroom: DataFrame, accounts: DataFrame,
                      budget_cap: float = 50000.0, slots: int = 5) -> DataFrame:
    """Inverse-volatility budget of each pending order, capped by headroom and cash.

    Both tables of accounts meet first, so that the orders, of which one account may hold many, are joined only once.
    """
    means = headroom.select("account_id", "headroom", "free_slots", "blocked").join(
        accounts.select("account_id", "total_assets", "available_cash"), "account_id", "inner"
    )
    j = pending(orders).join(means, "account_id", "inner")
    a = F.when(F.col("atr_pct").isNull() | (F.col("atr_pct") <= 0), F.lit(DEFAULT_ATR_PCT)).otherwise(F.col("atr_pct"))
    base = F.least(F.lit(budget_cap), F.col("total_assets") / F.lit(float(slots)))
    weight = F.least(F.lit(2.0), F.greatest(F.lit(0.5), F.lit(DEFAULT_ATR_PCT) / a))
    target = F.least(base * weight, F.col("headroom"))
    out = j.withColumn("weight", weight).withColumn("target", target)
    outcome = (
        F.when(F.col("blocked") | (F.col("free_slots") <= 0), F.lit("no capacity"))
        .when(F.col("available_cash") < F.lit(0.5) * F.col("target"), F.lit("no cash"))
        .otherwise(F.lit("ok"))
    )
    out = out.withColumn("outcome", outcome)
    return out.withColumn(
        "budget", F.when(F.col("outcome") == "ok", F.least(F.col("target"), F.col("available_cash")))
    )


def size_lots(df: DataFrame, fee_rate: float = 0.0005, lot: int = 100) -> DataFrame:
    """Whole lots from ``budget``, ``target``, ``price`` and ``available_cash``.

    Adds outcome ('skipped', 'expired', 'filled'), shares, gross, fee and total.
    """
    lot_cost = F.col("price") * F.lit(float(lot)) * F.lit(1.0 + fee_rate)

    def money(shares):
        gross = round_half_away(shares * F.col("price"), 2)
        fee = round_half_away(gross * F.lit(fee_rate), 2)
        return gross, fee, round_half_away(gross + fee, 2)

    first = (F.floor(F.col("budget") / lot_cost) * F.lit(lot)).cast("bigint")
    g1, f1, t1 = money(first)
    resized = (F.floor(F.col("available_cash") / lot_cost) * F.lit(lot)).cast("bigint")
    shares = F.when(t1 > F.col("available_cash"), resized).otherwise(first)
    df = df.withColumn("_lot_cost", lot_cost).withColumn("_shares", shares)
    g, f, t = money(F.col("_shares"))
    skipped = F.col("_lot_cost") > F.col("target")
    too_few = F.col("_shares") < lot
    outcome = F.when(skipped, F.lit("skipped")).when(too_few, F.lit("expired")).otherwise(F.lit("filled"))
    filled = ~skipped & ~too_few
    return (
        df.withColumn("outcome", outcome)
        .withColumn("shares", F.when(filled, F.col("_shares")).otherwise(F.lit(0)).cast("bigint"))
        .withColumn("gross", F.when(filled, g))
        .withColumn("fee", F.when(filled, f))
        .withColumn("total", F.when(filled, t))
        .drop("_lot_cost", "_shares")
    )


def fill_histories(fills: DataFrame, bars: DataFrame, days: int) -> DataFrame:
    """qfq bars of each filled symbol over the ``days`` up to its fill date, anchored at that date.

    Bars meet fills by symbol and month, so each bar is copied only for the fills near it.
    Returns ``symbol, asof, date, close, volume``.
    """
    pairs = fills.select("symbol", F.col("fill_date").alias("asof")).distinct()
    months = pairs.withColumn("_from", F.date_sub("asof", days)).withColumn(
        "_month", F.explode(F.sequence(F.trunc("_from", "month"), F.trunc("asof", "month"), F.expr("interval 1 month")))
    )
    upto = Window.partitionBy("symbol").orderBy("date")
    factor = F.last(F.when(F.col("close") > 0, F.col("adjclose") / F.col("close")), ignorenulls=True).over(upto)
    history = bars.join(pairs.select("symbol").distinct(), "symbol", "left_semi").select(
        "symbol", "date", "volume", F.trunc("date", "month").alias("_month"), factor.alias("_factor"),
        (round_cents(F.col("close") * bar_factor()) / F.lit(100.0)).alias("_hfq"),
    )
    near = history.join(months, ["symbol", "_month"]).where(F.col("date").between(F.col("_from"), F.col("asof")))
    anchor = F.max_by("_factor", "date").over(Window.partitionBy("symbol", "asof"))
    return near.withColumn("_anchor", anchor).where(F.col("_anchor").isNotNull()).select(
        "symbol", "asof", "date", (round_cents(F.col("_hfq") / F.col("_anchor")) / F.lit(100.0)).alias("close"), "volume"
    )


def confirm_entries(limit_fills: DataFrame, slices: DataFrame) -> DataFrame:
    """Quality check of limit fills on each fill date's own qfq history (``slices`` keyed by ``asof``).

    The first failing rule gives the reason: 'few bars' (under 20), 'low
    volume' (under half the mean of the previous five), 'below ma20' (close
    under 99% of the 20-bar mean) or 'macd' (with 40 bars, a histogram that is
    not positive or fell twice running).
    """
    from barwise.operators import macd

    keyed = limit_fills.select(*ORDER_KEY, F.col("fill_date").alias("asof"))
    hist = slices.join(keyed.select("symbol", "asof").distinct(), ["symbol", "asof"], "left_semi")
    arrays = hist.groupBy("symbol", "asof").agg(
        F.array_sort(F.collect_list(F.struct("date", "close", "volume"))).alias("_h")
    )
    n = F.size("_h")
    closes = F.transform("_h", lambda s: s["close"])
    prev_vols = F.filter(
        F.transform(F.slice("_h", F.greatest(n - 5, F.lit(1)), F.least(n - 1, F.lit(5))), lambda s: s["volume"]),
        lambda v: v.isNotNull(),
    )
    prev_mean = F.aggregate(prev_vols, F.lit(0.0), lambda a, v: a + v) / F.size(prev_vols)
    last20 = F.slice(closes, -1 * F.least(n, F.lit(20)), F.least(n, F.lit(20)))
    # Summed in whole cents, so that the order of summation does not matter.
    ma20 = F.aggregate(last20, F.lit(0).cast("bigint"), lambda a, v: a + to_cents(v)) / (F.size(last20) * 100.0)
    last = F.element_at("_h", -1)
    m = macd.seeded_fold(closes)
    feats = arrays.select(
        "symbol", "asof", n.alias("_n"), F.when(F.size(prev_vols) > 0, prev_mean).alias("_pv"),
        ma20.alias("_ma20"), last["close"].alias("_c"), last["volume"].alias("_v"),
        m["macd_hist"].alias("_h0"), m["hist_1"].alias("_h1"), m["hist_2"].alias("_h2"),
    )
    j = keyed.join(feats, ["symbol", "asof"], "left")
    low_vol = (F.col("_n") > 5) & (F.col("_pv") > 0) & (F.col("_v") / F.col("_pv") < 0.5)
    below = F.col("_c") < F.lit(0.99) * F.col("_ma20")
    bad_macd = (
        (F.col("_n") >= 40) & F.col("_h0").isNotNull() & F.col("_h1").isNotNull() & F.col("_h2").isNotNull()
        & ((F.col("_h0") <= 0) | ((F.col("_h0") < F.col("_h1")) & (F.col("_h1") < F.col("_h2"))))
    )
    reason = (
        F.when(F.coalesce(F.col("_n"), F.lit(0)) < 20, F.lit("few bars"))
        .when(F.coalesce(low_vol, F.lit(False)), F.lit("low volume"))
        .when(F.coalesce(below, F.lit(False)), F.lit("below ma20"))
        .when(F.coalesce(bad_macd, F.lit(False)), F.lit("macd"))
    )
    return j.select(*ORDER_KEY, reason.isNull().alias("confirmed"), reason.alias("reason"))


def picks_to_orders(accounts: DataFrame, positions: DataFrame, picks: list, as_of) -> DataFrame:
    """One pending buy per account for each pick the account does not hold.

    ``picks`` is the day's short pick list (at most top-N rows), attached to
    every account as a literal array, so no join pairs grow with the data.
    """
    t = as_date(as_of)
    if not picks:
        empty = accounts.select(F.col("account_id").cast("bigint")).where(F.lit(False))
        return empty.select(
            "account_id", *[F.lit(None).cast(typ).alias(c) for c, typ in ORDER_COLUMNS if c != "account_id"]
        )
    structs = [
        F.struct(
            F.lit(p["symbol"]).alias("symbol"),
            F.lit(p["planned_buy_price"]).cast("double").alias("planned_buy_price"),
            F.lit(p["close"]).cast("double").alias("signal_close"),
            F.lit(p["signal_strength"]).cast("double").alias("signal_strength"),
            F.lit(p["atr_pct"]).cast("double").alias("atr_pct"),
        )
        for p in picks
    ]
    per_account = accounts.select(F.col("account_id").cast("bigint"), F.explode(F.array(*structs)).alias("p"))
    orders = per_account.select(
        "account_id",
        F.col("p.symbol").alias("symbol"),
        F.lit(t).alias("signal_date"),
        F.col("p.planned_buy_price").alias("planned_buy_price"),
        F.col("p.signal_close").alias("signal_close"),
        F.lit(TRADE_BUY).cast("tinyint").alias("trade_type"),
        F.lit(STATUS_PENDING).cast("tinyint").alias("status"),
        F.col("p.signal_strength").alias("signal_strength"),
        F.coalesce(F.col("p.atr_pct"), F.lit(DEFAULT_ATR_PCT)).alias("atr_pct"),
    )
    return orders.join(positions.select("account_id", "symbol"), ["account_id", "symbol"], "left_anti").select(
        *ORDER_NAMES
    )
