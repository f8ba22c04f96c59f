"""Removal of benchmark passages with a generalised suffix automaton.

The automaton is built over the words of all benchmark items. Document words stream through it, and its state always
tells the longest run of words, ending here, that occurs in some item. A run as long as the window is a leak.

The benchmark is split into blocks of a bounded number of words. Each block gives one automaton that a task can hold,
and every document is streamed through each of them, so a larger benchmark costs time and not memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from barwise.llm.frames import hinted, keyed_text, lists, saved, schema_with, slices, table
from barwise.llm.words import alnum_words

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

WINDOW = 10
#: Benchmark words in one automaton, about 100 MB.
BLOCK_WORDS = 100_000
#: A document with more than this share of leaked words is dropped as a whole.
MAX_COVERAGE = 0.5
PAIR_BITS = 22


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items in which each state's runs occur."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.names = [name for name, _ in items]
        self.words: dict[bytes, int] = {}
        sequences = [[self.words.setdefault(w, len(self.words)) for w in words] for _, words in items]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.items: list[set[int]] = [set() for _ in self.next]
        self.short: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for k, sequence in enumerate(sequences):
            state = 0
            for word in sequence:
                state = up = self.next[state][word]
                while up > 0 and k not in self.items[up]:
                    self.items[up].add(k)
                    up = self.link[up]
            if 0 < len(sequence) < window:
                self.short[state].append((len(sequence), k))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = self.short[state] + self.short[self.link[state]]
        self.least = min([window, *(len(s) for s in sequences if s)])
        pairs = np.array([(a, b) for s in sequences for a, b in zip(s, s[1:])], np.int64).reshape(-1, 2)
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        self.pairs[self.place(pairs[:, 0], pairs[:, 1])] = True

    def _extend(self, last: int, word: int) -> int:
        """Add one word after the run that ends in state ``last``."""
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new, at = len(self.next) - 1, last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, state: int) -> int:
        """Give the shorter runs of ``state`` a state of their own, as they now end in more places."""
        self.next.append(dict(self.next[state]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[state])
        self.link[state] = copy = len(self.next) - 1
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    @staticmethod
    def place(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 0x9E3779B1 + b * 0x85EBCA77) >> 7 & (1 << PAIR_BITS) - 1

    def stretches(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Parts of a text that can hold a match: known words, each pair of them next to each other in some item."""
        good = ids >= 0
        if self.least > 1:
            linked = good[:-1] & good[1:]
            linked[linked] = self.pairs[self.place(ids[:-1][linked], ids[1:][linked])]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], linked.view(np.int8), [0]])))
            return [(a, b + 1) for a, b in zip(edges[::2], edges[1::2]) if b + 1 - a >= self.least]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], good.view(np.int8), [0]])))
        return list(zip(edges[::2], edges[1::2]))

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Joined stretches of words that occur in items, as (start, end), and the items they occur in."""
        ids = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for start, end in self.stretches(ids):
            state = longest = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    longest = self.length[state]
                if word in self.next[state]:
                    state, longest = self.next[state][word], longest + 1
                size = 0
                if longest >= self.window:
                    holds = state
                    while self.length[self.link[holds]] >= self.window:
                        holds = self.link[holds]
                    found |= self.items[holds]
                    size = self.window
                for length, item in self.short[state]:
                    if length <= longest:
                        found.add(item)
                        size = max(size, length)
                if size:
                    first = at - size
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at))
        return spans, found


def benchmark_blocks(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", block_words: int = BLOCK_WORDS) -> tuple[int, Iterator[list]]:
    """How many blocks of about ``block_words`` words the benchmark has, and their items as (id, words), read one by one."""
    source = keyed_text(benchmark, item_col, text_col, as_bytes=True)
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (6 * block_words)))

    def read() -> Iterator[list]:
        for k in range(blocks):
            rows = source.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
            yield [(r["id"], alnum_words(bytes(r["text"]))) for r in rows]

    return blocks, read()


def _scan(batches: Iterator[pa.RecordBatch], items: list, window: int, item_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    automaton = ItemAutomaton(items, window)
    for batch in slices(batches):
        sizes, spans, found = [], [], []
        for text in batch.column("text").to_pylist():
            words = alnum_words(text)
            matched, occurring = automaton.matches(words)
            sizes.append(len(words))
            spans.append([x for span in matched for x in span])
            found.append([automaton.names[k] for k in occurring])
        columns = [lists(list(chain.from_iterable(x)), [len(y) for y in x], kind) for x, kind in ((spans, pa.int64()), (found, item_type))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *columns], ["id", "n_words", "bounds", "items"])


def _covered(bounds: Column) -> Column:
    """Number of words inside any of the stretches, which may overlap if they come from several blocks."""
    stretches = F.transform(F.sequence(F.lit(0), (F.size(bounds) / 2).cast("int") - 1), lambda k: F.sequence(bounds[2 * k], bounds[2 * k + 1] - 1))
    return F.when(F.size(bounds) > 0, F.size(F.array_distinct(F.flatten(stretches)))).otherwise(0).cast("long")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", block_words: int = BLOCK_WORDS, unique: bool = False
) -> DataFrame:
    """``id``, ``n_words``, ``n_hit`` (words inside leaked runs), ``bounds`` (start and end of each stretch of them, in
    words) and ``items`` (ids of the items that occur).

    A run counts if it has ``window`` words, or is a whole item of fewer. Words are lower-cased runs of letters, digits
    and characters outside ASCII; a null or empty text has none, and an item without words never occurs. Items that share
    an id count as one. Each row of
    ``docs`` comes back as one row, also where ids are null or repeat. For that, a benchmark of several blocks needs a
    written copy of the texts with a key for each row, unless the caller knows that ids are ``unique``.
    """
    source = keyed_text(docs, id_col, text_col, as_bytes=True)
    number, blocks = benchmark_blocks(benchmark, item_col, text_col, block_words)
    keyed = number > 1 and not unique
    if keyed:
        source = saved(source.select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text"), "documents")
    kind = benchmark.schema[item_col].dataType
    item_type = to_arrow_type(kind)
    schema = schema_with(source, StructField("n_words", LongType()), StructField("bounds", ArrayType(LongType())), StructField("items", ArrayType(kind)))
    parts = (source.mapInArrow(lambda it, items=items: _scan(it, items, window, item_type), schema) for items in blocks)
    if number == 1:
        found = next(parts).withColumn("items", F.array_distinct("items"))
    else:
        # What each block finds is written before the next one is read, so that only one is in memory at a time.
        joined = {c: F.flatten(F.collect_list(c)) for c in ("bounds", "items")}
        written = reduce(DataFrame.unionAll, (saved(part, "leaks") for part in parts))
        found = written.groupBy("id").agg(F.max("n_words").alias("n_words"), joined["bounds"].alias("bounds"), F.array_distinct(joined["items"]).alias("items"))
    return found.select(F.col("id.id" if keyed else "id").alias("id"), "n_words", _covered(F.col("bounds")).alias("n_hit"), "bounds", "items")


def without_words(text: str | None, bounds: list[int] | None) -> str | None:
    """The text without these stretches of words and what stands between their words."""
    if not bounds:
        return text
    raw = text.encode()
    places = [m.span() for m in WORD.finditer(raw)]
    kept, at = [], 0
    for start, end in sorted(zip(bounds[::2], bounds[1::2])):
        kept.append(raw[at : max(at, places[start][0])])
        at = max(at, places[end - 1][1])
    return b"".join([*kept, raw[at:]]).decode()


def remove_leaks(docs: DataFrame, benchmark: DataFrame, max_coverage: float = MAX_COVERAGE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with leaked stretches cut out of their texts, and without documents that are leaks for the most part.

    Documents without a leak come back unchanged, null texts included. All columns stay. Rows are told apart by a key of
    their own, so ids may be null or repeat.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")
    text = F.col("doc")[text_col]
    found = find_leaks(rows.select("row", text.alias(text_col)), benchmark, id_col="row", text_col=text_col, unique=True).where("n_hit > 0")
    leaks = saved(found.select(F.col("id").alias("row"), "bounds", (F.col("n_hit") > max_coverage * F.col("n_words")).alias("most")), "leaks")
    joined = rows.join(hinted(leaks), "row", "left").where(~F.coalesce("most", F.lit(False)))
    cut = F.udf(without_words, StringType())
    return joined.select(*[(cut(text, "bounds") if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark passages, and which items they come from."""
    found = find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
