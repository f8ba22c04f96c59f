"""The companion screen: vendor forward-adjusted bars appended daily, then a momentum breakout screen."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import DEFAULT_AS_OF
from barwise.functions.rounding import round_half_away
from barwise.operators.calendar import as_date
from barwise.sources import landed
from barwise.sources.tables import read_table
from barwise.storage import read_written, run_folder

ADJUSTED_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "amount"]
BOOTSTRAP_DAYS = 90
TOP_K = 15
MIN_AMOUNT = 30_000_000.0
VOLUME_SURGE = 1.5
FORWARD_FLAG = "2"
BACKWARD_FLAG = "1"


def listed_universe(securities: DataFrame) -> DataFrame:
    """Codes of listed stocks: type exactly "1" and status exactly "1"."""
    return securities.where((F.col("type") == "1") & (F.col("status") == "1")).select(F.col("code").alias("symbol"))


def update_window(stored: DataFrame, as_of, bootstrap_days: int = BOOTSTRAP_DAYS):
    """(start, T) of the incremental load, or None when nothing is to be added.

    Start is the day after the stored maximum date, or T minus 90 days for an
    empty table; nothing is added on a weekend or when start is after T.
    """
    t = as_date(as_of)
    last = stored.agg(F.max("date").alias("d")).first()["d"]
    start = (last + _dt.timedelta(days=1)) if last is not None else t - _dt.timedelta(days=bootstrap_days)
    if t.weekday() >= 5 or start > t:
        return None
    return start, t


def new_rows(vendor: DataFrame, universe: DataFrame, stored: DataFrame, flag: str, window) -> DataFrame:
    """Vendor rows of one adjustment flag for the universe in the window, skipping stored keys."""
    start, t = window
    cleaned = landed.clean_vendor_bars(vendor.where(F.col("adjustflag") == flag))
    incoming = cleaned.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(t))).join(
        universe, "symbol", "left_semi"
    )
    overlap = stored.where(F.col("date") >= F.lit(start)).select("symbol", "date")
    return incoming.join(overlap, ["symbol", "date"], "left_anti").select(*ADJUSTED_COLUMNS)


def _with_added(spark: SparkSession, stored: DataFrame, folder: str) -> DataFrame:
    """The stored table and the rows that runs have added to ``folder``."""
    added = read_written(spark, folder)
    return stored if added is None else stored.unionByName(added)


def incremental_update(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                       stored_hfq: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Append new qfq and hfq vendor bars after the stored table's last date; only the new rows are written.

    They go to ``out_dir``, and a later run with the same folder goes on from them.
    """
    out = out_dir or run_folder(spark, "companion_incremental_update")
    base = read_table(spark, data_dir, "daily_qfq").select(*ADJUSTED_COLUMNS)
    base_hfq = stored_hfq if stored_hfq is not None else base.where(F.lit(False))
    qfq, hfq = _with_added(spark, base, f"{out}/daily_qfq"), _with_added(spark, base_hfq, f"{out}/daily_hfq")
    window = update_window(qfq, as_of)
    if window is not None:
        vendor = read_table(spark, data_dir, "vendor_rows")
        universe = listed_universe(read_table(spark, data_dir, "securities"))
        # The qfq table tells the next run where to start, so its rows are written last.
        new_rows(vendor, universe, hfq, BACKWARD_FLAG, window).write.mode("append").parquet(f"{out}/daily_hfq")
        new_rows(vendor, universe, qfq, FORWARD_FLAG, window).write.mode("append").parquet(f"{out}/daily_qfq")
    return _with_added(spark, base, f"{out}/daily_qfq"), _with_added(spark, base_hfq, f"{out}/daily_hfq")


def companion_incremental_update(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                                 stored_hfq: DataFrame | None = None) -> DataFrame:
    """The updated forward-adjusted table, one row per (symbol, date).

    ``stored_hfq`` is the backward-adjusted table of the last run, which the new rows are added to.
    """
    return incremental_update(spark, data_dir, as_of, out_dir, stored_hfq)[0]


def momentum_screen(adjusted: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Liquid volume breakouts on the table's latest date, ranked by 20-day momentum.

    Only each symbol's 21 latest rows can matter, so they are cut first; the
    per-symbol limit runs before the shuffle (a window group limit), so the
    whole history is never sorted per symbol.
    """
    t = adjusted.agg(F.max("date").alias("t"))
    t_value = t.first()["t"]
    if t_value is None:
        return adjusted.select(
            "symbol", "close", *[F.lit(None).cast("double").alias(c) for c in ["momentum_pct", "volume_ratio", "amount_m"]]
        ).where(F.lit(False))
    newest = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    recent = adjusted.where(F.col("date") <= F.lit(t_value)).withColumn("_r", F.row_number().over(newest)).where(
        F.col("_r") <= 21
    )
    w = Window.partitionBy("symbol").orderBy("date")
    w20 = w.rowsBetween(-19, 0)
    feats = (
        recent.withColumn("ma20", F.avg("close").over(w20))
        .withColumn("vma20", F.avg("volume").over(w20))
        .withColumn("close_20", F.lag("close", 20).over(w))
        .where(F.col("date") == F.lit(t_value))
    )
    passing = feats.where(
        F.coalesce(
            (F.col("close") > F.col("ma20")) & (F.col("volume") > F.lit(VOLUME_SURGE) * F.col("vma20"))
            & (F.col("amount") > F.lit(MIN_AMOUNT)) & (F.col("close_20") > 0),
            F.lit(False),
        )
    )
    scored = passing.select(
        "symbol",
        "close",
        round_half_away(F.lit(100.0) * (F.col("close") / F.col("close_20") - F.lit(1.0)), 2).alias("momentum_pct"),
        F.when(F.col("vma20") != 0, round_half_away(F.col("volume") / F.col("vma20"), 2)).alias("volume_ratio"),
        round_half_away(F.col("amount") / F.lit(1_000_000.0), 2).alias("amount_m"),
    )
    return scored.orderBy(F.col("momentum_pct").desc(), F.col("symbol").asc()).limit(top_k)


def companion_momentum_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The momentum screen over the stored forward-adjusted table."""
    return momentum_screen(read_table(spark, data_dir, "daily_qfq"))


def companion_daily_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                        stored_hfq: DataFrame | None = None) -> DataFrame:
    """Append the day's vendor bars to both tables, then screen the updated table."""
    qfq, _ = incremental_update(spark, data_dir, as_of, out_dir, stored_hfq)
    return momentum_screen(qfq)
