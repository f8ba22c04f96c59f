"""Landed end-of-day rows as a restartable stream.

Each micro-batch cleans its rows and writes them, with their arrival
``(landed_at, file_name, line_no)``, to its own folder of a change log
(``log/batch=<id>``).  A replayed batch overwrites the same folder, so a restart
after a failure, or a file loaded twice, changes nothing.  The bar store then takes
in the batches it has not seen, and keeps each bar's arrival: a row that arrived earlier than the
stored one never replaces it, so the result does not depend on batch boundaries
or on how often the job stopped.  There is no watermark, because a correction of
any old date is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from barwise.sources import landed
from barwise.sources.bar_store import BarStore
from barwise.sources.tables import BAR_COLUMNS
from barwise.storage import read_written

LANDED_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in landed.CSV_FIELDS]
    + [
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("landed_at", TimestampType(), True),
    ]
)


def start_ingest(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Start the stream over the landed Parquet files of ``landing_dir``; returns the running query.

    ``file_glob`` restricts which file names are landed rows.

    ``trigger(availableNow=True)`` consumes everything landed so far in
    bounded batches and stops, which suits a scheduled daily run.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = landed.clean_csv_bars(batch)
        cleaned.write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def merge_new_batches(store: BarStore, log_dir: str) -> None:
    """Merge the batches that the store hasn't taken in yet; the last arrival per (symbol, date) wins.

    The store records the last batch together with the merge, so a run that stopped before that merges the same batches
    again, and one that stopped after it merges none of them twice.
    """
    log = read_written(store.spark, log_dir)
    if log is None:
        return
    new = log.where(F.col("batch") > store.last_batch)
    last = new.agg(F.max("batch")).first()[0]
    if last is not None:
        bars = landed.last_arrival(new.select(*BAR_COLUMNS, *landed.ARRIVAL))
        store.merge(bars, by_arrival=True, batch=last)
