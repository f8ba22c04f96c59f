"""Bring a store written by an older version to the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.rounding import round_half_away
from barwise.operators import adjust
from barwise.operators.orders import conform_orders
from barwise.sources.tables import BAR_VALUE_COLUMNS, as_bars
from barwise.storage import run_folder, write_table

STORED_COLUMNS = ["tradedate", "symbol", "high", "low", "open", "close", "adjclose", "volume", "amount"]


def upgrade_bars(old: DataFrame) -> DataFrame:
    """Bars with a plain date and FLOAT numbers: prices and amount in cents, volume whole.

    A timestamp becomes the date as written.  Numbers that are FLOAT already stay as they are.
    """
    types = dict(old.dtypes)

    def value(name: str) -> F.Column:
        if types[name] == "float":
            return F.col(name)
        return round_half_away(F.col(name).cast("double"), 0 if name == "volume" else 2).cast("float").alias(name)

    return old.select(
        F.col("tradedate").cast("date").alias("tradedate"), "symbol", *[value(c) for c in STORED_COLUMNS if c in BAR_VALUE_COLUMNS]
    )


def upgrade_positions(old: DataFrame) -> DataFrame:
    """Positions with the entry's ATR ratio, NULL where it was not recorded."""
    return old if "atr_pct_buy" in old.columns else old.withColumn("atr_pct_buy", F.lit(None).cast("double"))


def upgrade_orders(old: DataFrame) -> DataFrame:
    """Orders with all current columns; without recorded trade types, all are buys."""
    return conform_orders(old, fill_trade_type="trade_type" not in old.columns)


def upgrade_store(bars: DataFrame, positions: DataFrame, orders: DataFrame, factors: DataFrame | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Write the upgraded tables and return the bars.

    Adjustment factors missing from ``factors`` are derived from the bars; stored ones are kept.
    """
    out = out_dir or run_folder(bars.sparkSession, "upgrade_store")
    upgraded = write_table(upgrade_bars(bars), f"{out}/stock_prices")
    write_table(upgrade_positions(positions), f"{out}/virtual_portfolio")
    write_table(upgrade_orders(orders), f"{out}/pending_orders")
    derived = adjust.adjustment_factors(as_bars(upgraded))
    if factors is not None:
        key = ["symbol", "date"]
        derived = factors.select(*derived.columns).unionByName(derived.join(factors.select(*key), key, "left_anti"))
    write_table(derived, f"{out}/factors")
    return upgraded
