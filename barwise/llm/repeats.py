"""Removal of passages that repeat an earlier one, with suffix trees split by prefix.

Each position of a text starts a suffix, and suffixes that share their first words lie in one subtree. How many begin
with which words is counted first. Rare beginnings are packed together. Frequent ones are counted again with more words,
until each group of suffixes fits in memory. A subtree is kept as its sorted suffixes, told apart down to the
depth of a window; a node there with several suffixes is a repeat, and all but the earliest of them are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from barwise.llm.frames import hinted, keyed_text, lists, saved, schema_with, slices, table
from barwise.llm.words import WordHashes, space_words, window_hashes

WINDOW = 20
#: Suffixes in one group; a task needs about 100 bytes for each.
GROUP_SUFFIXES = 3_000_000
#: Bytes of text whose suffixes are packed together. The fewer they are, the more packs travel.
PACKED_BYTES = 16 << 20
#: Beginnings are counted by this many hash buckets.
BUCKETS = 1 << 14
#: Lengths that a prefix grows to, in words; what is still too frequent then is split by the whole window.
LENGTHS = (1, 4, 16)


class Prefixes:
    """Which group a suffix belongs to, by the shortest prefix that is rare enough."""

    def __init__(self, window: int, limit: int):
        self.window, self.limit = window, limit
        #: For each length so far, the group of each bucket; -1 where the beginning is too frequent.
        self.levels: list[tuple[int, np.ndarray]] = []
        self.groups, self.parts = 0, 1

    def add(self, length: int, counts: np.ndarray) -> bool:
        """Take in how many open suffixes begin with each bucket of ``length`` words; whether some stay open."""
        rare = np.where(counts <= self.limit, counts, 0)
        packed = np.cumsum(rare) // self.limit
        self.levels.append((length, np.where(counts <= self.limit, self.groups + packed, -1)))
        self.groups += int(packed[-1]) + 1
        self.parts = max(1, -(-int((counts - rare).sum()) // self.limit))
        return bool((counts > self.limit).any())

    def of(self, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The group of each suffix of a text, -1 if open; ``keys`` are the hashes of its windows."""
        group = np.full(len(keys), -1)
        for length, groups in self.levels:
            still = np.flatnonzero(group < 0)
            if len(still):
                group[still] = groups[buckets(words, length)[still]]
        return group

    def split(self, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The same, with open suffixes dealt by their whole window."""
        group = self.of(words, keys)
        return np.where(group < 0, self.groups + (keys >> np.uint64(20)).astype(np.int64) % self.parts, group)


def buckets(words: np.ndarray, length: int) -> np.ndarray:
    return (window_hashes(words, length) % np.uint64(BUCKETS)).astype(np.int64)


def grown_prefixes(docs: DataFrame, window: int, limit: int) -> Prefixes:
    """Prefixes that are lengthened, in one pass over the texts for each length, until no group is too large."""
    prefixes = Prefixes(window, limit)
    for length in (x for x in LENGTHS if x <= window):

        def count(batches: Iterator[pa.RecordBatch], length=length) -> Iterator[pa.RecordBatch]:
            hashes, total = WordHashes(), np.zeros(BUCKETS, np.int64)
            for batch in slices(batches):
                for text in batch.column("text").to_pylist():
                    words = hashes.of(space_words(text))
                    if len(words) >= window:
                        # Only the number of windows matters here, not their hashes.
                        still = prefixes.of(words, words[: len(words) - window + 1]) < 0
                        total += np.bincount(buckets(words, length)[: len(still)][still], minlength=BUCKETS)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

        found = docs.mapInArrow(count, StructType([StructField("bucket", LongType()), StructField("n", LongType())]))
        total = np.zeros(BUCKETS, np.int64)
        for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
            total[bucket] = n
        if not prefixes.add(length, total):
            break
    return prefixes


def repeated(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each suffix's key also stands at an earlier place, by id and then by start."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    several = order[np.append(same, False) | np.append(False, same)]
    several = several[np.lexsort((starts[several], ids[several], keys[several]))]
    out = np.zeros(len(keys), bool)
    out[several[1:]] = keys[several][1:] == keys[several][:-1]
    return out


def repeated_spans(docs: DataFrame, window: int = WINDOW, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``id`` and ``bounds``: start and end of each stretch of words to remove, for the ids that have any.

    ``docs`` has ``id`` and ``text``. Suffixes travel in packs, one for each batch of texts and group, and the repeats among
    them travel back to their batch.
    """
    prefixes = grown_prefixes(docs, window, group_suffixes)
    groups_in_all = prefixes.groups + prefixes.parts
    id_field = docs.schema["id"]
    pack = [StructField("batch", LongType()), StructField("ids", ArrayType(id_field.dataType)), StructField("sizes", ArrayType(IntegerType())), StructField("starts", ArrayType(IntegerType()))]

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, max_bytes=PACKED_BYTES):
            ids = batch.column("id")
            number = int(pd.util.hash_array(ids.to_numpy(zero_copy_only=False)).sum().astype(np.int64))
            keys, groups = [], []
            for text in batch.column("text").to_pylist():
                words = hashes.of(space_words(text))
                keys.append(window_hashes(words, window))
                groups.append(prefixes.split(words, keys[-1]))
            counts = np.array([len(k) for k in keys], np.int64)
            if not counts.sum():
                continue
            key, group = np.concatenate(keys), np.concatenate(groups)
            row = np.repeat(np.arange(len(counts)), counts)
            start = np.arange(len(key)) - np.repeat(np.cumsum(counts) - counts, counts)
            # Repeats within the batch are settled here, so a frequent passage sends one suffix and not thousands.
            settled = repeated(key, ids.to_numpy(zero_copy_only=False)[row], start)
            group[settled] = -1
            order = np.argsort(group, kind="stable")
            key, group, start, row = key[order], group[order], start[order], row[order]
            ends = np.flatnonzero(np.diff(group, append=-2)) + 1
            for a, b in zip([0, *ends[:-1]], ends):
                cuts = np.flatnonzero(np.diff(row[a:b], prepend=-1))
                told = key[a:b].astype(np.int64) if group[a] >= 0 else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]),
                    lists(ids.take(pa.array(row[a:b][cuts])), [len(cuts)], ids.type),
                    lists(np.diff(cuts, append=b - a), [len(cuts)], pa.int32()),
                    lists(start[a:b], [b - a], pa.int32()),
                    pa.array([group[a] if group[a] >= 0 else number % groups_in_all], pa.int32()),
                    lists(told, [len(told)], pa.int64()),
                ], ["batch", "ids", "sizes", "starts", "group", "keys"])

    def later(group: pd.DataFrame) -> pd.DataFrame:
        settled = group["keys"].map(len) == 0
        packs = group[~settled]
        if not len(packs):
            return group[["batch", "ids", "sizes", "starts"]]
        keys, starts = np.concatenate(packs["keys"].to_numpy()), np.concatenate(packs["starts"].to_numpy())
        ids, sizes = np.concatenate(packs["ids"].to_numpy()), np.concatenate(packs["sizes"].to_numpy())
        found = repeated(keys, np.repeat(ids, sizes), starts)
        left = np.add.reduceat(found.astype(np.int32), np.cumsum(sizes) - sizes)
        texts, places = np.cumsum(packs["ids"].map(len)), np.cumsum(packs["keys"].map(len))
        rows = []
        for number, a, b, c, d in zip(packs["batch"], [0, *texts[:-1]], texts, [0, *places[:-1]], places):
            if found[c:d].any():
                rows.append((number, ids[a:b][left[a:b] > 0], left[a:b][left[a:b] > 0], starts[c:d][found[c:d]]))
        return pd.concat([group.loc[settled, ["batch", "ids", "sizes", "starts"]], pd.DataFrame(rows, columns=["batch", "ids", "sizes", "starts"])])

    def joined(batch: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, starts = (np.concatenate(batch[c].to_numpy()) for c in ("ids", "sizes", "starts"))
        codes, names = pd.factorize(np.repeat(ids, sizes))
        order = np.lexsort((starts, codes))
        bounds = []
        for at in np.split(starts[order], np.cumsum(np.bincount(codes))[:-1]):
            gaps = np.flatnonzero(np.diff(at) > window)
            bounds.append(np.stack([at[np.append(0, gaps + 1)], at[np.append(gaps, len(at) - 1)] + window], 1).ravel())
        return pd.DataFrame({"id": names, "bounds": bounds})

    sent = docs.mapInArrow(suffixes, StructType([*pack, StructField("group", IntegerType()), StructField("keys", ArrayType(LongType()))]))
    back = sent.groupBy("group").applyInPandas(later, StructType(pack))
    return back.groupBy("batch").applyInPandas(joined, schema_with(docs, StructField("bounds", ArrayType(IntegerType()))))


def without_repeats(docs: DataFrame, window: int = WINDOW, group_suffixes: int = GROUP_SUFFIXES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces; one row per row of ``docs``.

    A word goes if a run of ``window`` words around it also starts earlier in the corpus. Words stand between white
    space. Null texts and short ones lose nothing. Earlier means a smaller id. Null ids come last, and rows that share an id
    follow one another, so that one of two equal rows keeps its text.
    """
    source = keyed_text(docs, id_col, text_col, as_bytes=True).withColumn("name", F.col("id"))
    rows, distinct = source.agg(F.count("*"), F.count_distinct("id")).first()
    if rows != distinct:
        # Rows get numbers in the order of their ids, in a written copy, as the numbers have to stay the same.
        ordered = source.orderBy(F.col("id").asc_nulls_last(), F.xxhash64("text"))
        source = saved(ordered.select(F.monotonically_increasing_id().alias("id"), "text", "name"), "documents")
    spans = saved(repeated_spans(source.select("id", "text"), window, group_suffixes), "repeats").withColumnRenamed("id", "_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, removed, texts = [], [], []
            for text, bounds in zip(batch.column("text").to_pylist(), batch.column("bounds").to_pylist()):
                words, at, kept = space_words(text), 0, []
                for start, end in zip((bounds or [])[::2], (bounds or [])[1::2]):
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                sizes.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["id", "n_words", "n_removed", "kept"])

    known = source.join(hinted(spans), source["id"] == spans["_id"], "left").select("name", "text", "bounds")
    id_field = StructField("id", source.schema["name"].dataType)
    return known.mapInArrow(cut, StructType([id_field, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())]))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeat an earlier passage, and a digest of what is left without them."""
    found = without_repeats(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
