"""Per-bar technical indicators over a price panel.

All windows are per symbol ordered by date and count rows, so suspended days
are skipped, and a short frame at the start of a series still yields a value.
Prices in a panel are whole cents, so means and variances are computed from
exact integer sums of cents: a strict comparison such as ``ma20 > ma20[-1]`` is
then false exactly when the entering and leaving closes are equal, whatever the
summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.rounding import to_cents


def add_indicators(panel: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Every per-bar screen feature of a qfq panel, in one pass over one partitioning.

    ``keys`` adds partition keys beyond ``symbol`` (the as-of date of a replay).
    Written as a few SQL projections, one per dependency level, so the plan is
    assembled with a handful of calls however many features it holds.
    """
    part = ", ".join(["symbol", *keys])
    w = f"OVER (PARTITION BY {part} ORDER BY date"

    def rows(lo: int, hi: int = 0) -> str:
        hi_text = "CURRENT ROW" if hi == 0 else f"{-hi} PRECEDING"
        return f"{w} ROWS BETWEEN {-lo} PRECEDING AND {hi_text})"

    cents = panel.selectExpr(
        "*",
        "CAST(round(close * 100) AS BIGINT) AS _cc",
        "CAST(round(high * 100) AS BIGINT) AS _hc",
        "CAST(round(low * 100) AS BIGINT) AS _lc",
    )
    prev_c = f"coalesce(lag(_cc, 1) {w}), _cc)"
    with_tr = cents.selectExpr(
        "*", f"greatest(_hc - _lc, abs(_hc - {prev_c}), abs(_lc - {prev_c})) AS _trc"
    )
    w20 = rows(-19)
    means = with_tr.selectExpr(
        "*",
        f"sum(_cc) {w20} / count(_cc) {w20} / 100.0D AS ma20",
        f"avg(volume) {rows(-4)} AS vol_ma5",
        f"avg(volume) {w20} AS vol_ma20",
        f"CASE WHEN count(_cc) {w20} > 1 THEN sqrt((count(_cc) {w20} * sum(_cc * _cc) {w20} "
        f"- sum(_cc) {w20} * sum(_cc) {w20}) / (count(_cc) {w20} * (count(_cc) {w20} - 1)) / 10000.0D) END AS std20",
        "_trc / 100.0D AS tr",
        f"sum(_trc) {rows(-13)} / count(_trc) {rows(-13)} / 100.0D AS atr14",
        f"lag(close, 1) {w}) AS c1",
        f"lag(close, 5) {w}) AS close_5",
        f"lag(close, 20) {w}) AS close_20",
        f"avg(volume) {rows(-5, -1)} AS prev5",
        f"sum(_cc) {rows(-9)} / count(_cc) {rows(-9)} / 100.0D AS m10",
    )
    derived = means.selectExpr(
        "*",
        "ma20 - 2.0D * std20 AS lower",
        "4.0D * std20 AS band_width",
        "CASE WHEN 4.0D * std20 > 0 THEN (close - (ma20 - 2.0D * std20)) / (4.0D * std20) ELSE 0.0D END AS bb_breakout",
        "CASE WHEN close > 0 THEN sign(atr14 / close) * floor(abs(atr14 / close) * 10000.0D + 0.5D) / 10000.0D END"
        " AS atr_pct",
        "CASE WHEN close_5 > 0 THEN close / close_5 - 1.0D ELSE 0.0D END AS ret_5d",
        "CASE WHEN close_20 > 0 THEN close / close_20 - 1.0D ELSE 0.0D END AS ret_20d",
        "CASE WHEN prev5 > 0 AND volume IS NOT NULL THEN volume / prev5 ELSE 1.0D END AS vol_ratio",
    )
    lagged = derived.selectExpr(
        "*",
        f"lag(ma20, 1) {w}) AS ma20_1",
        f"lag(ma20, 2) {w}) AS ma20_2",
        f"lag(band_width, 1) {w}) AS band_width_1",
        f"lag(band_width, 2) {w}) AS band_width_2",
    )
    keep = [f"`{c}`" for c in lagged.columns if c not in ("_cc", "_hc", "_lc", "_trc")]
    return lagged.selectExpr(
        *keep,
        "coalesce(ma20 > ma20_1 AND ma20_1 > ma20_2, false) AS ma20_rising",
        "coalesce(band_width > band_width_1 AND band_width_1 > band_width_2, false) AS band_rising",
        "coalesce(ma20 > 0 AND c1 > ma20 AND close < ma20, false) AS cross_below",
    )


INDICATOR_PANEL_COLUMNS = [
    "symbol", "date", "close", "volume", "ma20", "vol_ma5", "std20", "lower", "band_width",
    "bb_breakout", "tr", "atr14", "atr_pct", "ret_5d", "ret_20d", "prev5", "vol_ratio",
    "ma20_rising", "band_rising", "cross_below",
]


def market_regime(panel: DataFrame, index_symbol: str = "000001.SH", dates: DataFrame | None = None) -> DataFrame:
    """Exposure cap for every panel date from the index's last 20 closes <= that date.

    With the panel's ``dates`` given, the panel needs to hold the index alone.

    1.0 when MA5 >= MA20, 0.5 when MA5 >= 0.98 * MA20, else 0.3; 1.0 with fewer
    than 20 index bars.  The index series is forward-filled onto every panel
    date, so a date without an index bar uses the index's latest earlier bars.
    """
    dates = dates if dates is not None else panel.select("date").distinct()
    index = panel.where(F.col("symbol") == index_symbol).select("date", to_cents(F.col("close")).alias("_c"))
    w = Window.orderBy("date")
    stats = index.select(
        "date",
        F.count("_c").over(w.rowsBetween(-19, 0)).alias("_n"),
        (F.sum("_c").over(w.rowsBetween(-4, 0)) / F.lit(5) / F.lit(100.0)).alias("_ma5"),
        (F.sum("_c").over(w.rowsBetween(-19, 0)) / F.lit(20) / F.lit(100.0)).alias("_ma20"),
    )
    filled = dates.join(stats, "date", "left").select(
        "date",
        *[
            F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
            for c in ["_n", "_ma5", "_ma20"]
        ],
    )
    full = F.col("_n") >= 20
    ma5 = F.when(full, F.col("_ma5"))
    ma20 = F.when(full, F.col("_ma20"))
    ratio = (
        F.when(~F.coalesce(full, F.lit(False)), F.lit(1.0))
        .when(ma5 >= ma20, F.lit(1.0))
        .when(ma5 >= F.lit(0.98) * ma20, F.lit(0.5))
        .otherwise(F.lit(0.3))
    )
    return filled.select("date", ma5.alias("ma5"), ma20.alias("ma20"), ratio.alias("ratio"))
