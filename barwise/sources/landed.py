"""Landed end-of-day rows (CSV text), the feature store's binary files, and vendor rows.

Everything here turns raw text or bytes into canonical bars
``(symbol, date, open, high, low, close, adjclose, volume, amount)``; dirt
becomes NULL and incomplete rows are dropped, never repaired.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.rounding import round_half_away
from barwise.functions.symbols import canonical_symbol, normalize_feed_symbol
from barwise.functions.text import nan_to_null, parse_decimal, parse_iso_date, parse_number_lenient
from barwise.operators.median import exact_median
from barwise.sources.tables import BAR_COLUMNS, PRICE_COLUMNS
from barwise.storage import run_folder

log = logging.getLogger(__name__)

CSV_FIELDS = ["tradedate", "symbol", "high", "low", "open", "close", "adjclose", "volume", "amount"]
ARRIVAL = ["landed_at", "file_name", "line_no"]
FEATURE_FIELDS = ["open", "high", "low", "close", "adjclose", "volume", "amount"]
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def scan_bar_csv(spark: SparkSession, path: str, max_columns: int = 64) -> DataFrame:
    """End-of-day CSV files as text rows, with columns found by each file's header names.

    Files may order their columns differently and hold up to ``max_columns`` of them.  A file without
    ``adjclose`` takes its ``close``, one without ``volume`` or ``amount`` has 0 there; any other missing
    column is NULL.  Without arrival columns, the file's name and time and the row's position stand in.
    Quoted fields may hold commas, doubled quotes and line breaks.
    """
    cells = [f"_c{i}" for i in range(max_columns)]
    # Feeds often keep each small file in its own folder. Spark would list every folder in a task of its own, which takes
    # longer than reading the files, so a few tasks list many folders each.
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        files = spark.read.csv(
            path, schema=", ".join(f"{c} string" for c in cells), header=False, multiLine=True, escape='"',
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, recursiveFileLookup=True,
        )
    finally:
        spark.conf.set(LISTING_TASKS, before)
    # A file with line breaks in fields is read by one task, from its header on.
    rows = files.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_time"),
                        F.monotonically_increasing_id().alias("_line"))
    text = ", ".join(f"{c} string" for c in [*CSV_FIELDS, *ARRIVAL])
    named = rows.mapInArrow(_header_reader(max_columns), f"{text}, _time timestamp, _line bigint")
    return named.select(
        *CSV_FIELDS,
        F.coalesce(F.col("landed_at").try_cast("timestamp"), F.col("_time")).alias("landed_at"),
        "file_name",
        F.coalesce(F.col("line_no").try_cast("bigint"), F.col("_line")).alias("line_no"),
    )


def _header_reader(width: int):
    """Picks the columns of each file by the names in its first row, and leaves out rows that equal it."""
    fields = [*CSV_FIELDS, *ARRIVAL]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, header, names = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            paths = np.asarray(batch.column("_file").dictionary_encode().indices)
            edges = [0, *(np.flatnonzero(np.diff(paths)) + 1).tolist(), batch.num_rows]
            parts = []
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                if part.column("_file")[0].as_py() != file:
                    file = part.column("_file")[0].as_py()
                    header = [part.column(k)[0].as_py() for k in range(width)]
                    names = [(c or "").removeprefix("\ufeff").strip(" ").lower() for c in header]
                alike = [k for k, first in enumerate(part.column(0).to_pylist()) if first == header[0]]
                repeated = [k for k in alike if all(part.column(c)[k].as_py() == header[c] for c in range(width))]
                if repeated:
                    part = part.take(pa.array(np.delete(np.arange(part.num_rows), repeated)))
                found = {c: part.column(names.index(c)) for c in fields if c in names}
                zero, null = (pa.array([value] * part.num_rows, pa.string()) for value in ("0", None))
                absent = {"adjclose": found.get("close", null), "volume": zero, "amount": zero, "file_name": part.column("_file")}
                columns = [found.get(c, absent.get(c, null)) for c in fields]
                parts.append(pa.RecordBatch.from_arrays([*columns, part.column("_time"), part.column("_line")], [*fields, "_time", "_line"]))
            yield from pa.Table.from_batches(parts).combine_chunks().to_batches()

    return read


def as_text(rows: DataFrame) -> DataFrame:
    """Landed rows with every bar field as text, whatever the storage type; arrival columns kept."""
    cols = [
        (F.col(c).cast("string") if c in rows.columns else F.lit(None).cast("string")).alias(c) for c in CSV_FIELDS
    ]
    extra = [c for c in ARRIVAL if c in rows.columns]
    return rows.select(*cols, *extra)


def _round_bar_values(df: DataFrame) -> DataFrame:
    return df.select(
        "symbol", "date",
        *[round_half_away(F.col(c), 2).alias(c) for c in PRICE_COLUMNS],
        round_half_away(F.col("volume"), 0).alias("volume"),
        round_half_away(F.col("amount"), 2).alias("amount"),
        *[c for c in df.columns if c not in BAR_COLUMNS],
    )


def clean_csv_bars(rows: DataFrame) -> DataFrame:
    """Parse landed text rows into bars; rows lacking a date, symbol or any of the five prices are dropped.

    Non-positive prices are kept; missing volume or amount stays NULL.  An
    absent ``adjclose`` column means ``close``; absent volume or amount are NULL.
    """
    text = as_text(rows)
    if "adjclose" not in rows.columns:
        text = text.withColumn("adjclose", F.col("close"))
    # One short expression parses all numbers, and the generator keeps the filter below from parsing them again:
    # written out per column, the generated code is too long for the JVM to compile.
    parsed = F.struct(
        canonical_symbol("symbol").alias("symbol"), parse_iso_date("tradedate").alias("date"),
        F.transform(F.array(*FEATURE_FIELDS), parse_decimal).alias("_values"),
    )
    arrival = [c for c in ARRIVAL if c in rows.columns]
    typed = text.select(F.inline(F.array(parsed)), *arrival)
    named = typed.select("symbol", "date", *[F.get("_values", F.lit(k)).alias(c) for k, c in enumerate(FEATURE_FIELDS)], *arrival)
    return _round_bar_values(named).dropna(subset=["symbol", "date", *PRICE_COLUMNS])


def last_arrival(bars: DataFrame, key=("symbol", "date"), order=ARRIVAL) -> DataFrame:
    """One row per key: the row with the greatest arrival ``order``.

    A grouping with map-side partial aggregation, so a key repeated many times
    (the index bar sent with every file) is reduced before the shuffle.
    """
    values = [c for c in bars.columns if c not in key]
    best = bars.groupBy(*key).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_v"))
    return best.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def _instrument_decoder(fields: list[str], first_line: int):
    """The per-instrument decoder, built as a closure so Python workers need only NumPy and pandas."""

    def decode(pdf: pd.DataFrame) -> pd.DataFrame:
        """All field files of one instrument into wide daily rows ``(instrument, line_no, fields...)``."""
        columns = {}
        for field, content in zip(pdf["field"], pdf["content"]):
            values = np.frombuffer(bytes(content), dtype="<f4")
            if values.size == 0 or np.isnan(values[0]):
                continue
            start = int(values[0])
            series = values[1 + max(first_line - start, 0):].astype("float64")
            start = max(start, first_line)
            columns[field] = pd.Series(series, index=np.arange(start, start + series.size))
        if not columns:
            return pd.DataFrame({"instrument": [], "line_no": [], **{f: [] for f in fields}})
        wide = pd.DataFrame(columns)
        for f in fields:
            if f not in wide.columns:
                wide[f] = np.nan
        wide = wide[fields]
        wide = wide[wide.notna().any(axis=1)]
        out = wide.reset_index().rename(columns={"index": "line_no"})
        out.insert(0, "instrument", pdf["instrument"].iloc[0])
        out["line_no"] = out["line_no"].astype("int64")
        return out

    return decode


DECODED_SCHEMA = "instrument string, line_no bigint, " + ", ".join(f"{f} double" for f in FEATURE_FIELDS)


def decode_feature_files(files: DataFrame, calendar: DataFrame, first_line: int = 0) -> DataFrame:
    """Decode ``features/<instrument>/<field>.day.bin`` files to daily rows with a ``date``.

    Files are grouped by instrument (at most one file per field, each bounded
    by the calendar span) and decoded with NumPy; the calendar line then maps
    to its day with a broadcast join (the calendar grows with the span only).
    Values before calendar line ``first_line`` are left undecoded.
    """
    parts = F.split(F.col("path"), "/")
    named = files.select(
        F.element_at(parts, -2).alias("instrument"),
        F.regexp_extract(F.element_at(parts, -1), r"^(.*)\.day\.bin$", 1).alias("field"),
        "content",
    ).where(F.col("field").isin(FEATURE_FIELDS))
    decoded = named.groupBy("instrument").applyInPandas(_instrument_decoder(list(FEATURE_FIELDS), first_line), DECODED_SCHEMA)
    days = F.broadcast(
        calendar.select(F.col("line_no").cast("bigint").alias("line_no"), parse_iso_date(F.col("day")).alias("date"))
    )
    return decoded.join(days, "line_no", "inner").select(
        "instrument", "date", *[nan_to_null(F.col(f)).alias(f) for f in FEATURE_FIELDS]
    )


def clean_feature_bars(decoded: DataFrame) -> DataFrame:
    """Canonical symbol, non-positive prices to NULL, rounding, and rows missing a price dropped."""
    typed = decoded.select(
        normalize_feed_symbol(F.col("instrument")).alias("symbol"),
        "date",
        *[F.when(F.col(c) > 0, F.col(c)).alias(c) for c in PRICE_COLUMNS],
        "volume",
        "amount",
        F.col("instrument").alias("_instrument"),
    )
    cleaned = _round_bar_values(typed).dropna(subset=["symbol", "date", *PRICE_COLUMNS])
    # two spellings of one instrument would give one key twice; keep one deterministically
    return last_arrival(cleaned, order=["_instrument"]).drop("_instrument")


def warn_if_not_backward_adjusted(bars: DataFrame) -> float | None:
    """Exact median of adjclose/close over non-zero closes; logs a warning when under 1."""
    ratios = bars.where(F.col("close") != 0).select((F.col("adjclose") / F.col("close")).alias("r"))
    median = exact_median(ratios, "r", run_folder(bars.sparkSession, "ratios")).first()["median"]
    if median is not None and median < 1.0:
        log.warning("median adjclose/close is %.4f (< 1): prices may not be backward-adjusted", median)
    return median


def clean_vendor_bars(rows: DataFrame) -> DataFrame:
    """Vendor rows: numbers parsed without rounding (empty is NULL), date parsed, rows without close dropped."""
    parsed = rows.select(
        F.col("symbol"),
        parse_iso_date(F.col("date")).alias("date"),
        *[parse_number_lenient(F.col(c)).alias(c) for c in ["open", "high", "low", "close", "volume", "amount"]],
        F.col("adjustflag"),
    )
    return parsed.where(F.col("close").isNotNull() & F.col("date").isNotNull())
