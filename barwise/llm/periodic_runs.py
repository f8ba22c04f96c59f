"""Stretches of text that repeat with a period, such as a phrase said over and over.

The search uses a dictionary of basic factors: level k numbers the 2**k words from each position on, with equal numbers
for equal words. Two occurrences of one factor, at least its length and less than twice its length apart, propose a
period. Proposals are extended to both sides, level by level, as far as words one period apart are equal.

Occurrences that overlap by half or more stand at even distances: they are a progression. In a run whose smallest period
is q, the factor at its start comes again q words later, in another progression. Then q leads to the first occurrence of
that progression, or from the last one of the earlier progression. So each occurrence needs only a few proposals, and no
run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from barwise.llm.frames import keyed_text, lists, schema_with, slices

#: Shorter stretches are no runs.
LEAST_WORDS = 12
BATCH_BYTES = 4 << 20
#: Progressions of one factor start over half its length apart, so at most three more start within twice its length.
PROGRESSIONS = 3


def numbered(keys: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Equal numbers for positions ``at`` with equal keys; a negative one of its own for every other position."""
    names = -1 - np.arange(size)
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = count[number] > 1
    names[at[again]] = number[again]
    return names


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """Numbers of the factors of 1, 2, 4, ... words from each position on, up to the last length that occurs twice."""
    levels, half = [numbered(words, np.arange(len(words)), len(words))], 1
    while (levels[-1] >= 0).any():
        names = levels[-1]
        at = np.flatnonzero((names[:-half] >= 0) & (names[half:] >= 0))
        levels.append(numbered(names[at] * (len(words) + 1) + names[at + half], at, len(words)))
        half *= 2
    return levels[:-1]


def proposals(names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods, from ``length`` to below twice that, at which a factor of that length comes again."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    apart = (names[at[1:]] != names[at[:-1]]) | (2 * np.diff(at) > length)
    starts = np.concatenate([[0], np.flatnonzero(apart) + 1])
    firsts, lasts = at[starts], at[np.append(starts[1:], len(at)) - 1]
    own = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(at))))
    found = []
    for step in range(1, PROGRESSIONS + 1):
        ahead, behind = own + step < len(starts), own >= step
        found += [(at[ahead], firsts[own[ahead] + step]), (lasts[own[behind] - step], at[behind])]
    left, right = (np.concatenate(side) for side in zip(*found))
    fits = (names[left] == names[right]) & (right - left >= length) & (right - left < 2 * length)
    return left[fits], (right - left)[fits]


def extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest stretch around ``at`` in which words one period apart are equal."""
    start, end = at.copy(), at.copy()
    for k in range(len(levels) - 1, -1, -1):
        names, step = levels[k], 1 << k
        end += step * (names[end] == names[end + period])
        before = np.maximum(start - step, 0)
        start -= step * ((start >= step) & (names[before] == names[before + period]))
    return start, end - start + period


def runs_of(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and smallest period of all runs, by start and then period.

    The first and the last word must occur nowhere else; they stop the extension.
    """
    levels = basic_factors(words)
    found = [proposals(names, 1 << k) for k, names in enumerate(levels)]
    if not found:
        return np.zeros((0, 3), np.int64)
    at, period = (np.concatenate(side) for side in zip(*found))
    start, length = extended(levels, at, period)
    long = length >= np.maximum(least, 2 * period)
    rows = np.unique(np.stack([start[long], length[long], period[long]], axis=1), axis=0)
    # A multiple of the period gives the same stretch again, further down.
    rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=BATCH_BYTES):
        split = pc.ascii_split_whitespace(batch.column("text"))
        words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
        real = pc.greater(pc.binary_length(words), 0)
        words, owner = words.filter(real), owner[real.to_numpy(zero_copy_only=False)]
        sizes = np.bincount(owner, minlength=batch.num_rows)
        # Words count as equal only within a document, and a word of its own stands around each document.
        place = np.arange(len(words)) + owner + 1
        keys = np.arange(-1, -2 - len(words) - batch.num_rows, -1)
        keys[place] = words.dictionary_encode().indices.to_numpy() + (owner.astype(np.int64) << 32)
        begin, length, period = runs_of(keys).T
        edges = np.zeros(len(keys) + 1, np.int64)
        np.add.at(edges, begin + period, 1)
        np.add.at(edges, begin + length, -1)
        kept = np.cumsum(edges)[place] == 0
        collapsed = pc.binary_join(lists(words.filter(pa.array(kept)), np.bincount(owner[kept], minlength=batch.num_rows), pa.string()), " ")
        starts = np.cumsum(sizes + 1) - sizes
        home = np.searchsorted(starts, begin, "right") - 1
        runs = [lists(values, np.bincount(home, minlength=batch.num_rows), pa.int64()) for values in (begin - starts[home], length, period)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), *runs, collapsed], ["id", "n_words", "starts", "lengths", "periods", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document its runs, and its text with each run cut down to one period.

    Returns ``id``, ``n_words``, ``runs`` (``start``, ``length``, ``period``, counted in words, by start and then period)
    and ``collapsed`` (the words left, joined by one space). Words stand between white space and count as they are. A run
    has at least 12 words and two periods, and no neighbouring word continues it. Null and empty texts have no words.
    Every row gets a row, also where ids repeat or are null.
    """
    rows = keyed_text(docs, id_col, text_col)
    parts = [StructField(name, ArrayType(LongType())) for name in ("starts", "lengths", "periods")]
    found = rows.mapInArrow(_search, schema_with(rows, StructField("n_words", LongType()), *parts, StructField("collapsed", StringType())))
    runs = F.transform(
        F.arrays_zip("starts", "lengths", "periods"),
        lambda r: F.struct(r["starts"].alias("start"), r["lengths"].alias("length"), r["periods"].alias("period")),
    )
    return found.select("id", "n_words", runs.alias("runs"), "collapsed")


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs, id_col, text_col)
    # The greatest length, then the smallest start, then the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    rows = found.withColumn("top", longest)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return rows.select(
        F.col("id").alias(id_col), F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"), "top.length",
        (-F.col("top.shorter")).alias("period"), F.expr("1000 * top.length div -top.shorter").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
