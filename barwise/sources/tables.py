"""Typed access to the stored tables.

Tables are Parquet files named after the table (``<dir>/<name>.parquet``).
Bars are exposed with the date column named ``date`` and every price widened
from FLOAT to DOUBLE, which is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRICE_COLUMNS = ["open", "high", "low", "close", "adjclose"]
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "adjclose", "volume", "amount"]
BAR_COLUMNS = ["symbol", "date"] + BAR_VALUE_COLUMNS
BAR_SCHEMA = (
    "symbol string, date date, open double, high double, low double, close double, "
    "adjclose double, volume double, amount double"
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def as_bars(stored: DataFrame) -> DataFrame:
    """Stored bar rows (``tradedate``) as canonical bars (``date``, DOUBLE values)."""
    date_col = "tradedate" if "tradedate" in stored.columns else "date"
    return stored.select(
        F.col("symbol"),
        F.col(date_col).cast("date").alias("date"),
        *[F.col(c).cast("double").alias(c) for c in BAR_VALUE_COLUMNS],
    )


def stored_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return as_bars(read_table(spark, base_dir, "stock_prices"))
