"""Small helpers shared by the text operators: column selection, keyed joins and Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from barwise.storage import run_folder, write_table

#: A table of this many rows of a few numbers each is a few tens of MB, and may be broadcast.
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keyed_text(df: DataFrame, id_col: str, text_col: str, as_bytes: bool = False) -> DataFrame:
    """Only the id and the text, so that further columns of any name do no harm; null texts are empty."""
    text = F.coalesce(df[text_col], F.lit(""))
    return df.select(df[id_col].alias("id"), (text.cast(BinaryType()) if as_bytes else text).alias("text"))


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back: it is computed once and its lineage ends there."""
    return write_table(df, run_folder(df.sparkSession, job))


def hinted(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a written table for broadcast if its counted rows stay below the bound; else leave it to be shuffled."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


def schema_with(df: DataFrame, *fields: StructField, of: str = "id") -> StructType:
    return StructType([df.schema[of], *fields])


def lists(values, lengths, kind: pa.DataType) -> pa.ListArray:
    """A list column out of all its values and the length of each row's list."""
    import numpy as np

    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def slices(batches: Iterator[pa.RecordBatch], column: str | int = "text", max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, as words and numbers made of a text take many times its size."""
    for batch in batches:
        parts = max(1, -(-batch.column(column).nbytes // max_bytes))
        step = max(1, -(-batch.num_rows // parts))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows, and never over twice as many, chosen by a hash of their ids: the same ones each time."""
    share = max(1, df.count() // rows)
    return df.where(F.pmod(F.xxhash64(df[id_col].cast("string"), F.lit(17)), F.lit(share)) == 0).limit(2 * rows)


def with_text(docs: DataFrame, text_col: str, change) -> DataFrame:
    """``docs`` with another text in each row; all columns stay, whatever their names.

    ``change`` takes an iterator of lists of texts and yields lists as long.
    """
    at = docs.columns.index(text_col)

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def texts():
            for batch in slices(batches, at):
                held.append(batch)
                yield batch.column(at).to_pylist()

        for new in change(texts()):
            batch = held.pop()
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    return docs.mapInArrow(changed, docs.schema)
