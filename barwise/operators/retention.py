"""Retention of the growing account tables.

Each rule keeps the newest rows per account.  An account may hold far more
rows than the others, so no rule sorts an account's rows in one task: counts
are pre-aggregated per (account, date), the cut-off date is found on those
small per-date counts, and only the rows of the boundary date are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.labels import STATUS_PENDING


def _keep_newest(df: DataFrame, date_col: str, n: int, group_cols: list, tie_cols: list) -> DataFrame:
    """Keep per account the first ``n`` rows ordered by ``group_cols`` (then ``tie_cols``).

    ``group_cols`` are (column, descending) pairs that define buckets; rows of
    buckets wholly inside the first ``n`` are kept without ranking.
    """
    keys = [c for c, _ in group_cols]
    counts = df.groupBy("account_id", *keys).agg(F.count(F.lit(1)).alias("_cnt"))
    order = [F.col(c).desc() if desc else F.col(c).asc() for c, desc in group_cols]
    w = Window.partitionBy("account_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    counts = counts.where(F.col("_before") < n)
    tagged = df.join(counts.select("account_id", *keys, "_before", "_cnt"), ["account_id", *keys], "inner")
    whole = tagged.where(F.col("_before") + F.col("_cnt") <= n)
    edge = tagged.where(F.col("_before") + F.col("_cnt") > n)
    if tie_cols:
        we = Window.partitionBy("account_id", *keys).orderBy(*tie_cols)
        edge = edge.withColumn("_r", F.row_number().over(we)).where(F.col("_before") + F.col("_r") <= n).drop("_r")
    return whole.unionByName(edge).drop("_before", "_cnt")


def retain_orders(orders: DataFrame, n: int = 10000) -> DataFrame:
    """Per account: pending first, then newest signal date, then symbol; keep ``n``."""
    flagged = orders.withColumn("_pending_last", F.when(F.col("status") == STATUS_PENDING, 0).otherwise(1))
    kept = _keep_newest(
        flagged, "signal_date", n, [("_pending_last", False), ("signal_date", True)], [F.col("symbol").asc()]
    )
    return kept.drop("_pending_last").select(*orders.columns)


def retain_history(history: DataFrame, n: int = 2000) -> DataFrame:
    """Per account the rows of the ``n`` latest dates (one row per date)."""
    return _keep_newest(history, "date", n, [("date", True)], [F.col("date").asc()]).select(*history.columns)


def retain_trades(trades: DataFrame, days: int = 500) -> DataFrame:
    """Per account every row on its ``days`` newest distinct trade dates, plus rows with no date."""
    dates = trades.where(F.col("trade_date").isNotNull()).select("account_id", "trade_date").distinct()
    w = Window.partitionBy("account_id").orderBy(F.col("trade_date").desc())
    newest = dates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= days).drop("_r")
    dated = trades.join(newest, ["account_id", "trade_date"], "left_semi")
    return dated.unionByName(trades.where(F.col("trade_date").isNull())).select(*trades.columns)
