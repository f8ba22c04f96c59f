"""Quality classifier taught by weak labels.

Simple heuristics each call a document good, poor, or don't say. They overlap and err, each in its own way. Expectation
maximisation over the counts of all vote patterns in the corpus estimates how far to trust each one, and gives every
pattern a probability of being good. These are the labels from which a linear scorer over hashed word forms is trained;
it then scores every document, also where the heuristics are silent.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from barwise.llm.frames import keyed_text, sample, schema_with, slices, table
from barwise.llm.words import Distinct

SYMBOLS = b"#$%&*<>{}[]|~^=_\\@+"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + CAPITALS.lower() + bytes(range(128, 256))

PROSE = LETTERS + b"0123456789 \n.,;:'()+@-"

#: For each measure: a document is poor from the first value on and good up to the second; else the rule says nothing.
#: Rules for one fault can't vouch for a document that lacks it, so they have no second value.
RULES = {"symbols": (0.08, -1), "capitals": (0.4, -1), "repeats": (0.3, -1), "bars": (0.25, -1), "marks": (0.3, -1), "sameness": (0.75, 0.5), "other characters": (0.15, 0.05)}
POOR, GOOD, SILENT = range(3)
SAMPLE_DOCS = 3_000
BUCKETS = 1 << 16
TABLE_WORDS = 200_000
#: Words in which repeated ones are counted: more words repeat in a longer run, however good the text.
RUN = 200


def sameness(words: list[bytes]) -> float:
    """Share of repeated words in runs of ``RUN`` words, as a mean over the whole text.

    The last run reaches back to be as long as the others, and counts for the words that only it holds.
    """
    n, total = len(words), 0.0
    for start in range(0, n, RUN):
        first = max(0, min(start, n - RUN))
        run = words[first : first + RUN]
        total += min(RUN, n - start) * (1 - len(set(run)) / len(run))
    return total / max(1, n)


def measures(text: bytes, words: list[bytes]) -> list[float]:
    """The values that ``RULES`` judges, each from 0 (fine) to 1."""
    n, size = max(1, len(words)), max(1, len(text))
    letters = max(1, size - len(text.translate(None, LETTERS)))
    return [
        (size - len(text.translate(None, SYMBOLS))) / size,
        (size - len(text.translate(None, CAPITALS))) / letters,
        sum(map(eq, words, words[1:])) / n,
        text.count(b"|") / n,
        (text.count(b"!!") + text.count(b"??")) / n,
        sameness(words),
        len(text.translate(None, PROSE)) / size,
    ]


def votes(values: list[float]) -> list[int]:
    return [POOR if v >= poor else GOOD if v <= good else SILENT for v, (poor, good) in zip(values, RULES.values())]


def believed(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of being good for each pattern of votes (one row each), by expectation maximisation.

    A labeller's rates of each vote, given a good or a poor document, are estimated together with the labels.
    """
    against = (patterns == POOR).any(1)
    good = np.where(against, 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        log = np.log(weight.sum(1) + 1)[:, None] + np.zeros(len(patterns))
        for labeller in patterns.T:
            rates = np.stack([np.bincount(labeller, w, 3) for w in weight]) + 0.5
            log += np.log(rates / rates.sum(1, keepdims=True))[:, labeller]
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return good


def form_features(word: bytes) -> tuple[int, int, int]:
    """Buckets of a word's shape, its ending and the word itself."""
    shape = re.sub(rb"[A-Z]+", b"A", re.sub(rb"[a-z\x80-\xff]+", b"a", re.sub(rb"\d+", b"0", word)))
    return zlib.crc32(b"s" + shape) % BUCKETS, zlib.crc32(b"e" + word[-2:]) % BUCKETS, zlib.crc32(b"w" + word) % BUCKETS


class Scorer:
    """Mean weight of a document's words plus the weights of its measures, as a probability of being good."""

    def __init__(self, words: np.ndarray, extra: np.ndarray):
        self.words, self.extra, self.known, self.scores = words, extra, Distinct(), np.zeros(0)

    def __call__(self, text: bytes) -> float:
        words = text.split()
        if len(self.known) > TABLE_WORDS:
            self.known, self.scores = Distinct(), np.zeros(0)
        rows = self.known.rows(words)
        if self.known.new:
            if len(self.known) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros(max(1024, len(self.known)))])
            first = len(self.known) - len(self.known.new)
            self.scores[first : len(self.known)] = self.words[np.array([form_features(w) for w in self.known.new])].sum(1)
            self.known.new.clear()
        total = (self.scores[rows].mean() if len(rows) else 0.0) + self.extra @ [1.0, *np.sqrt(measures(text, words))]
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def example(text: bytes) -> tuple[list[int], list[float], list[float]]:
    """A whole text as training sees it: buckets of its words' features, how often a word has each, and its measures."""
    words = text.split()
    counts = np.bincount(np.array([f for w in words for f in form_features(w)], np.int64), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found.tolist(), (counts[found] / max(1, len(words))).tolist(), measures(text, words)


def train(examples: list[tuple], good: np.ndarray, rounds: int = 200) -> Scorer:
    """Logistic regression on probable labels, both classes weighing the same. ``examples`` are as ``example`` gives them."""
    weights, more = np.zeros(BUCKETS), np.zeros(len(RULES) + 1)
    if not examples:
        return Scorer(weights, more)
    row = np.repeat(np.arange(len(examples)), [len(e[0]) for e in examples])
    col, part = (np.concatenate([np.array(e[k], kind) for e in examples]) for k, kind in ((0, np.int64), (1, float)))
    extra = np.array([[1.0, *np.sqrt(e[2])] for e in examples])
    share = np.where(good > 0.5, 0.5 / max(1, (good > 0.5).sum()), 0.5 / max(1, (good <= 0.5).sum()))
    seen, seen_more = np.full(BUCKETS, 1e-8), np.full(len(more), 1e-8)
    for _ in range(rounds):
        total = np.bincount(row, weights[col] * part, len(examples)) + extra @ more
        error = (good - 1 / (1 + np.exp(-np.clip(total, -50, 50)))) * share
        step = np.bincount(col, error[row] * part, BUCKETS) - 1e-6 * weights
        step_more = error @ extra
        seen += step**2
        seen_more += step_more**2
        weights += 0.3 * step / np.sqrt(seen)
        more += 0.3 * step_more / np.sqrt(seen_more)
    return Scorer(weights, more)


def weak_votes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``votes``, what each rule says of the whole text; empty and null texts get votes like others."""
    source = keyed_text(docs, id_col, text_col, as_bytes=True)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [votes(measures(t, t.split())) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int32()))], ["id", "votes"])

    return source.mapInArrow(scan, schema_with(source, StructField("votes", ArrayType(IntegerType()))))


def fitted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Scorer:
    """The scorer trained on ``SAMPLE_DOCS`` to twice as many documents; the votes of all documents give its labels.

    Tasks read the chosen texts whole and send only counts, at most ``BUCKETS`` for a text of any length.
    """
    patterns = weak_votes(docs, id_col, text_col).groupBy("votes").count().orderBy("votes").collect()
    found = np.array([r["votes"] for r in patterns], np.int64).reshape(-1, len(RULES))
    belief = dict(zip(map(tuple, found.tolist()), believed(found, np.array([r["count"] for r in patterns], float))))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = zip(*map(example, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.list_(k)) for c, k in zip(found, (pa.int32(), pa.float64(), pa.float64()))], ["buckets", "shares", "measures"])

    chosen = keyed_text(sample(docs, id_col, SAMPLE_DOCS), id_col, text_col, as_bytes=True)
    examples = [tuple(r) for r in chosen.mapInArrow(counted, "buckets array<int>, shares array<double>, measures array<double>").collect()]
    return train(examples, np.array([belief.get(tuple(votes(e[2])), 0.5) for e in examples]))


def score_quality(docs: DataFrame, scorer: Scorer | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score``, the probability that the whole text is good, for every row of ``docs``.

    Null and empty texts all get one score: that of a text without words, which training sets. Repeated rows come back as
    they are.
    """
    source = keyed_text(docs, id_col, text_col, as_bytes=True)
    scorer = scorer or fitted(docs, id_col, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(scorer, batch.column("text").to_pylist()), pa.float64())], ["id", "score"])

    return source.mapInArrow(scan, schema_with(source, StructField("score", DoubleType())))


def keep_good(docs: DataFrame, scorer: Scorer | None = None, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    scorer = scorer or fitted(docs, id_col, text_col)
    at = docs.columns.index(text_col)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            yield batch.filter(pa.array([scorer((t or "").encode()) >= least for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(chosen, docs.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is kept."""
    return score_quality(table(spark, data_dir, "documents")).select(F.col("id").alias("doc_id"), "score", (F.col("score") >= 0.5).alias("kept"))
