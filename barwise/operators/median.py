"""The exact median of a column of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.storage import write_table


def exact_median(values: DataFrame, column: str, scratch: str) -> DataFrame:
    """One row with the count and the exact median of ``column`` (the mean of both middle values).

    Distinct values are split by range, so only the one or two ranges that hold a middle rank are sorted.
    The split is written to the folder ``scratch``.
    """
    counted = values.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    split = write_table(counted.repartitionByRange("_v").withColumn("_range", F.spark_partition_id()), scratch)
    # one row per range: as many as there are shuffle partitions
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = split.groupBy("_range").agg(F.sum("_c").alias("_size")).select(
        "_range", "_size", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_skipped"),
        F.sum("_size").over(Window.partitionBy()).alias("_n"),
    )
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = ranges.where((F.col("_skipped") < high) & (F.col("_skipped") + F.col("_size") >= low))
    upto = Window.partitionBy("_range").orderBy("_v")
    ranked = split.join(F.broadcast(middle), "_range").withColumn("_last", F.col("_skipped") + F.sum("_c").over(upto))

    def at(rank):
        return F.min(F.when(F.col("_last") >= rank, F.col("_v")))

    return ranked.agg(F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("n"), ((at(low) + at(high)) / 2).alias("median"))
