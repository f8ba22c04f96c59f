"""Hand-made cases for rules that hang on equal prices, stored nulls and tables in several files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barwise.operators import patterns, positions
from barwise.plans import trading
from conftest import sf_dir

T = dt.date(2026, 12, 31)


def test_flat_prices_give_no_exit_and_no_propeller(spark):
    closes = [0.07, 1.62, 3.33, 10.1, 16.35, 29.99, 77.77]
    rows = [(f"60000{k}.SH", T - dt.timedelta(days=d), c) for k, c in enumerate(closes) for d in range(30)]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    held = spark.createDataFrame(
        [(1, f"60000{k}.SH", T - dt.timedelta(days=20), c, c, 100, 0.03) for k, c in enumerate(closes)],
        "account_id long, symbol string, buy_date date, buy_price double, buy_price_hfq double, shares long, atr_pct_buy double",
    )
    assert positions.exit_signals(held, bars, bars, T).count() == 0
    candles = bars.select(
        "*", (F.col("close") - 0.01).alias("open"), (F.col("close") + 0.05).alias("high"), (F.col("close") - 0.06).alias("low"),
        F.lit(100.0).alias("volume"),
    )
    assert patterns.add_custom_patterns(candles).where("pat_LOWPROPELLER").count() == 0


def test_expiry_leaves_other_columns_as_stored(spark):
    data = sf_dir("sf0.001")
    key = ["account_id", "symbol", "signal_date"]
    stored = spark.read.parquet(os.path.join(data, "pending_orders.parquet"))
    joined = trading.expire_orders(spark, data).alias("n").join(stored.alias("o"), key)
    same = F.col("n.trade_type").eqNullSafe(F.col("o.trade_type")) & F.col("n.atr_pct").eqNullSafe(F.col("o.atr_pct"))
    assert stored.where("trade_type is null").count() > 0
    assert joined.where(~same).count() == 0


def test_applied_trades_have_one_position_per_symbol(spark):
    found = trading.apply_trade_batch(spark, sf_dir("sf0.01"))
    assert found.groupBy("account_id", "symbol").count().where("count > 1").count() == 0


@pytest.fixture
def split_feed(spark, tmp_path):
    """The smallest tables, with the landed feed stored as a folder of several files."""
    source = sf_dir("sf0.001")
    for name in os.listdir(source):
        if name != "bar_feed.parquet":
            os.symlink(os.path.join(source, name), tmp_path / name)
    spark.read.parquet(os.path.join(source, "bar_feed.parquet")).repartition(3).write.parquet(str(tmp_path / "bar_feed.parquet"))
    return str(tmp_path)
