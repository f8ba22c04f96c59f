"""The retention sweep on made-up tables over its limits, and the screen without growth boards."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators import screens as screen_steps
from barwise.operators.calendar import last_n_dates
from barwise.plans import reports, screens
from barwise.sources.tables import stored_bars

from brute import daily_screen
from conftest import sf_dir

T = dt.date(2026, 12, 31)


def test_retention_sweep_keeps_the_newest_rows_and_then_changes_nothing(spark, tmp_path):
    def day(column, back):
        return F.date_sub(F.lit(T), (F.col(column) + back).cast("int"))

    # Account 1 is over every limit, account 2 under them. Every 50th order is pending, and the oldest one too.
    ids = spark.range(10_050)
    orders = ids.select(
        F.lit(1).cast("long").alias("account_id"), F.format_string("S%05d", "id").alias("symbol"), day("id", 0).alias("signal_date"),
        F.lit(9.5).alias("planned_buy_price"), F.lit(10.0).alias("signal_close"), F.lit(0).cast("tinyint").alias("trade_type"),
        F.when((F.col("id") % 50 == 0) | (F.col("id") == 10_049), 0).otherwise(1).cast("tinyint").alias("status"),
        F.lit(1.0).alias("signal_strength"), F.lit(0.02).alias("atr_pct"))
    history = spark.range(2_010).select(
        F.lit(1).cast("long").alias("account_id"), day("id", 0).alias("date"),
        *[F.lit(1.0).alias(c) for c in ["total_assets", "available_cash", "daily_pnl", "daily_ret", "market_value"]])
    # Two trades on each of 505 dates, and one without a date.
    trades = spark.range(1_011).select(
        F.lit(1).cast("long").alias("account_id"), F.lit("A").alias("symbol"), F.lit(0).cast("tinyint").alias("trade_type"),
        F.lit(None).cast("date").alias("signal_date"),
        F.when(F.col("id") < 1_010, F.date_sub(F.lit(T), F.floor(F.col("id") / 2).cast("int"))).alias("trade_date"),
        F.lit(1.0).alias("price"), F.lit(100).cast("long").alias("shares"), F.lit(0).alias("reason"),
        F.lit(None).cast("double").alias("pnl_pct"), F.lit(None).cast("double").alias("fee"))
    tables = {"pending_orders": orders, "account_history": history, "trade_history": trades}
    for name, table in tables.items():
        small = table.limit(3).withColumn("account_id", F.lit(2).cast("long"))
        table.unionByName(small).write.parquet(f"{tmp_path}/first/{name}.parquet")

    def swept(folder):
        found = reports.retention_sweep(spark, f"{tmp_path}/{folder}", f"{tmp_path}/{folder}-kept").collect()
        return {(r["account_id"], r["table_name"]): (r["kept"], r["removed"]) for r in found}

    small = {(2, name): (3, 0) for name in tables}
    assert swept("first") == small | {(1, "pending_orders"): (10_000, 50), (1, "account_history"): (2_000, 10), (1, "trade_history"): (1_001, 10)}
    kept = {name: spark.read.parquet(f"{tmp_path}/first-kept/{name}").where("account_id = 1") for name in tables}
    assert kept["pending_orders"].where("status = 0").count() == 202
    assert kept["account_history"].agg(F.min("date")).first()[0] == T - dt.timedelta(1_999)
    assert kept["trade_history"].agg(F.min("trade_date")).first()[0] == T - dt.timedelta(499)
    for name in tables:
        spark.read.parquet(f"{tmp_path}/first-kept/{name}").write.parquet(f"{tmp_path}/second/{name}.parquet")
    assert all(removed == 0 for _, removed in swept("second").values())


def test_screen_without_growth_boards_equals_the_screen_of_the_other_symbols(spark):
    stock = pd.read_parquet(f"{sf_dir('sf0.1')}/stock_prices.parquet")
    growth = stock["symbol"].str.startswith(("300", "301", "688"))
    assert growth.any()
    want = daily_screen(stock[~growth], T)
    got = {r["symbol"]: r["total_score"] for r in screens.exclude_growth_boards(spark, sf_dir("sf0.1")).collect()}
    assert want and got == {w[0]: pytest.approx(w[6]) for w in want}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_candidate_is_ruled_out_before_its_slice_is_copied(spark, scale):
    bars = stored_bars(spark, sf_dir(scale))
    dates = last_n_dates(bars, T, 90)
    asof = screen_steps.as_of_table(spark, bars, dates)

    def found(likely_only):
        frame = screen_steps.slice_frame(bars, asof, dates, likely_only=likely_only)
        return sorted(map(tuple, screen_steps.candidates(screen_steps.slice_features(frame)).select("symbol", "asof", "ma20", "std20").collect()))

    assert found(True) == found(False)
