"""Toxicity classifier: a small convolutional network over hashed word embeddings.

A word's embedding is the mean of the vectors that its hashed spelling parts point to, so that inflected and unseen
forms of an insult lie near the known one. Filters of one to three words run over the text, and the highest value of each
filter, wherever it stands, decides. All labelled documents train the network: they are dealt to shards, each shard goes
on from the same weights, and what the shards make of them is averaged before the next turn. A fifth of the documents is
kept back to set the threshold for each language, which is told from common words of the text itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField

from barwise.llm.frames import hinted, keyed_text, saved, schema_with, slices, table
from barwise.llm.words import Distinct, alnum_words

SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
BUCKETS = 1 << 15
PARTS = 6
#: Most labelled documents, and bytes of their text, that a shard is to have.
SHARD_DOCS = 6_000
SHARD_BYTES = 64 << 20
#: Documents that training in a shard looks at in all; a small shard is gone through more often.
VISITS = 24_000
#: Times that a shard is gone through before the weights are averaged.
TOGETHER = 2
BATCH = 32
#: Shards send their weights as whole numbers of this fraction, so that a sum doesn't depend on the order.
FRACTION = 1 << 24
#: Steps between 0 and 1 in which results are counted for the thresholds.
GRAIN = 64
#: Words of a text that the filters run over at a time.
STEP = 50_000
TABLE_WORDS = 300_000
#: Frequent words that tell a text's language.
COMMON_WORDS = {"en": "the and of to with that this was", "de": "der die und das ist nicht mit von", "fr": "le les des et une dans qui pour", "es": "el los las del una para con por"}
LANGUAGE = {word.encode(): k for k, words in enumerate(COMMON_WORDS.values(), 1) for word in words.split()}
TAPS = [(width, tap) for width in WIDTHS for tap in range(width)]
#: For each place in a filter width, the numbers of its filters, and how far it is from where a filter begins.
FILTER = np.array([WIDTHS.index(width) * FILTERS + np.arange(FILTERS) for width, _ in TAPS])
OFFSET = np.array([[tap] for _, tap in TAPS])


def parts(word: bytes) -> list[int]:
    """Buckets of a word and of its beginnings."""
    return [zlib.crc32(b"w" + word) % BUCKETS, *(zlib.crc32(word[:n]) % BUCKETS for n in (3, 4, 5, 6, 8))]


@dataclass
class Network:
    """Weights, and the threshold (as a shift of the result) for each language; 0 is an unknown language."""

    embedding: np.ndarray
    filters: np.ndarray  # one matrix for each place in a filter width
    bias: np.ndarray
    out: np.ndarray
    shift: np.ndarray = field(default_factory=lambda: np.zeros(len(COMMON_WORDS) + 1))

    @classmethod
    def new(cls) -> Network:
        rng = np.random.default_rng(5)
        total = FILTERS * len(WIDTHS)
        return cls(rng.normal(0, 0.5, (BUCKETS, SIZE)), rng.normal(0, 0.5, (len(TAPS), SIZE, FILTERS)), np.zeros(total), np.append(rng.normal(0, 0.3, total), 0.0))

    def pooled(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest value of each filter over a text, and the place where it begins.

        ``values`` has, for each word, what each place of each filter makes of it.
        """
        best, places, k = [], [], 0
        for width in WIDTHS:
            if len(values) < width:  # the text is shorter than the filter
                best.append(np.zeros(FILTERS))
                places.append(np.full(FILTERS, -1))
            else:
                n = len(values) - width + 1
                total = sum(values[tap : tap + n, k + tap] for tap in range(width))
                at = total.argmax(0)
                best.append(total[at, np.arange(FILTERS)])
                places.append(at)
            k += width
        return np.concatenate(best), np.concatenate(places)

    def highest(self, values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``pooled`` over the words in ``rows``; long texts are read in parts that share their edge words."""
        best, places = self.pooled(values[rows[: STEP + max(WIDTHS) - 1]])
        for start in range(STEP, len(rows), STEP):
            top, at = self.pooled(values[rows[start : start + STEP + max(WIDTHS) - 1]])
            higher = (at >= 0) & (top > best)
            best, places = np.where(higher, top, best), np.where(higher, at + start, places)
        return best, places

    def filtered(self, vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(vectors, self.filters, (1, 1))

    def word_values(self, buckets: np.ndarray) -> np.ndarray:
        return self.filtered(self.embedding[buckets].mean(1))


def flat(arrays: list[np.ndarray]) -> np.ndarray:
    """All numbers in rows of ``SIZE``; an embedding is one row."""
    joined = np.concatenate([a.ravel() for a in arrays])
    return np.pad(joined, (0, -len(joined) % SIZE)).reshape(-1, SIZE)


def unflat(rows: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    ends = np.cumsum([a.size for a in like])
    return [part.reshape(a.shape).copy() for part, a in zip(np.split(rows.ravel(), ends), like)]


def train(net: Network, state: list[np.ndarray], texts: list[bytes], toxic: np.ndarray, weights: tuple[float, float], passes: int, seed: int) -> None:
    """Go over the texts with Adagrad, ``passes`` times. Changes the network and ``state``, its sums of squared steps.

    ``weights`` are those of a clean and of a toxic document.
    """
    known = Distinct()
    docs = [known.rows(alnum_words(t)) for t in texts]
    buckets = np.array([parts(w) for w in known.new], np.int64).reshape(-1, PARTS)
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for chosen in np.array_split(rng.permutation(len(docs)), -(-len(docs) // BATCH)):
            words, inverse = np.unique(np.concatenate([docs[i] for i in chosen]), return_inverse=True)
            vectors = net.embedding[buckets[words]].mean(1)
            values, ends = net.filtered(vectors), np.cumsum([len(docs[i]) for i in chosen])
            steps = [np.zeros_like(net.filters), np.zeros_like(net.bias), np.zeros_like(net.out)]
            word_step = np.zeros((len(words), SIZE))
            at, errors = [], []
            for i, end in zip(chosen, ends):
                rows = inverse[end - len(docs[i]) : end]
                top, places = net.highest(values, rows)
                active = np.maximum(top + net.bias, 0)
                error = weights[toxic[i]] * (toxic[i] - 1 / (1 + np.exp(-np.clip(active @ net.out[:-1] + net.out[-1], -30, 30))))
                steps[2] += error * np.append(active, 1.0)
                back = error * net.out[:-1] * (active > 0) * (places >= 0)
                steps[1] += back
                if back.any():
                    # Filters wider than the text have no error, so any row will do for them.
                    at.append(rows[np.minimum(np.maximum(places, 0)[FILTER] + OFFSET, len(rows) - 1)])
                    errors.append(back[FILTER])
            if at:
                rows, back = np.array(at), np.array(errors)[..., None]
                steps[0] += (back * vectors[rows]).sum(0).transpose(0, 2, 1)
                np.add.at(word_step, rows, back * net.filters.transpose(0, 2, 1))
            moved = np.flatnonzero(word_step.any(1))
            spread = np.zeros_like(net.embedding)
            np.add.at(spread, buckets[words[moved]], word_step[moved][:, None, :] / PARTS)
            for kept, step, seen in zip((net.embedding, net.filters, net.bias, net.out), [spread, *steps], state):
                seen += step**2
                kept += 0.15 * step / np.sqrt(seen)


def threshold(values: np.ndarray, bad: np.ndarray, fine: np.ndarray) -> float:
    """The cut with the fewest errors, in the middle of its gap, given how many toxic and clean documents have each value.

    Without enough examples the cut stays at zero.
    """
    if bad.sum() < 5 or fine.sum() < 5 or len(values) < 2:
        return 0.0
    errors = np.cumsum(bad)[:-1] + fine.sum() - np.cumsum(fine)[:-1]
    best = np.flatnonzero(errors == errors.min())
    at = best[np.diff(values)[best].argmax()]
    return float(values[at] + values[at + 1]) / 2


class ToxicityScorer:
    """Scores texts, and remembers what the filters make of each distinct word."""

    def __init__(self, net: Network):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.known = Distinct()
        self.values = np.zeros((0, len(TAPS), FILTERS), np.float32)
        self.languages = np.zeros(0, np.int64)

    def learn(self) -> None:
        first, last = len(self.known) - len(self.known.new), len(self.known)
        if last > len(self.values):
            more = max(4096, last)
            self.values = np.concatenate([self.values, np.zeros((more, len(TAPS), FILTERS), np.float32)])
            self.languages = np.concatenate([self.languages, np.zeros(more, np.int64)])
        self.values[first:last] = self.net.word_values(np.array([parts(w) for w in self.known.new], np.int64))
        self.languages[first:last] = [LANGUAGE.get(w, 0) for w in self.known.new]
        self.known.new.clear()

    def raw(self, text: bytes) -> tuple[float, int]:
        """The network's result before the threshold, and the language."""
        if len(self.known) > TABLE_WORDS:
            self.forget()
        rows = self.known.rows(alnum_words(text))
        if self.known.new:
            self.learn()
        active = np.maximum(self.net.highest(self.values, rows)[0] + self.net.bias, 0)
        seen = np.bincount(self.languages[rows], minlength=len(COMMON_WORDS) + 1)[1:]
        return float(active @ self.net.out[:-1] + self.net.out[-1]), int(seen.argmax()) + 1 if seen.any() else 0

    def __call__(self, text: bytes) -> float:
        if not alnum_words(text[:1000]) and not alnum_words(text):
            return 0.0
        value, language = self.raw(text)
        return float(1 / (1 + np.exp(-np.clip(value - self.net.shift[language], -50, 50))))


def averaged(shards: DataFrame, net: Network, state: list[np.ndarray], weights: tuple[float, float], passes: int, seed: int) -> tuple[Network, list[np.ndarray]]:
    """The network and its state after each shard went on from them; a row of weights is the mean of the shards that moved it."""
    like = [net.embedding, net.filters, net.bias, net.out]
    before, names = np.hstack([flat(like), flat(state)]), [f"n{k}" for k in range(2 * SIZE)]

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((s, t, x) for batch in batches for s, t, x in zip(*(batch.column(c).to_pylist() for c in ("shard", "text", "toxic"))))
        for shard, own in groupby(rows, itemgetter(0)):
            _, texts, toxic = zip(*own)
            new, seen = Network(*unflat(before[:, :SIZE], like)), unflat(before[:, SIZE:], like)
            train(new, seen, list(texts), np.array(toxic), weights, passes, seed + shard)
            after = np.hstack([flat([new.embedding, new.filters, new.bias, new.out]), flat(seen)])
            moved = np.flatnonzero((after != before).any(1))
            numbers = np.rint(after[moved] * FRACTION).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(moved), *map(pa.array, numbers.T.copy())], ["row", *names])

    sums = shards.mapInArrow(trained, ", ".join(f"{c} long" for c in ["row", *names])).groupBy("row").agg(F.count("*").alias("shards"), *[F.sum(c).alias(c) for c in names]).toArrow()
    after = before.copy()
    after[sums["row"].to_numpy()] = np.stack([sums[c].to_numpy() for c in names], 1) / FRACTION / sums["shards"].to_numpy()[:, None]
    return Network(*unflat(after[:, :SIZE], like)), unflat(after[:, SIZE:], like)


def fitted(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Network:
    """The network trained on the whole texts of all labelled documents; both classes weigh the same.

    Without both classes it finds nothing toxic.
    """
    net = Network.new()
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic")).where("toxic in (0, 1)")
    found = keyed_text(docs, id_col, text_col, as_bytes=True).join(hinted(known), "id")
    total = found.agg(F.count("*").alias("docs"), F.count_if(F.col("toxic") == 1).alias("toxic"), F.sum(F.octet_length("text")).alias("size")).first()
    if not 0 < total["toxic"] < total["docs"]:
        net.out[:] = 0
        net.out[-1] = -3.0
        return net
    weights = (total["docs"] / 2 / (total["docs"] - total["toxic"]), total["docs"] / 2 / total["toxic"])
    count = max(-(-total["docs"] // SHARD_DOCS), -(-total["size"] // SHARD_BYTES))
    draw = F.xxhash64(F.col("id").cast("string"), F.lit(23))
    dealt = found.withColumn("checked", F.pmod(draw, F.lit(5)) == 0).withColumn("shard", F.pmod(F.shiftright(draw, 8), F.lit(count)))
    dealt = saved(dealt.repartitionById(count, F.col("shard").cast("int")).sortWithinPartitions("shard", "id", "toxic").drop("id"), "labelled")

    passes = max(1, min(60, VISITS * count // total["docs"]))
    together = passes if count == 1 else TOGETHER
    state = [np.full(x.shape, 1e-2) for x in (net.embedding, net.filters, net.bias, net.out)]
    for turn in range(-(-passes // together)):
        net, state = averaged(dealt.where("not checked"), net, state, weights, together, 7 + turn * count)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(net)
        for batch in slices(batches):
            values, languages = zip(*map(scorer.raw, batch.column("text").to_pylist())) if batch.num_rows else ((), ())
            steps = np.rint(np.clip(values, -50, 50) * GRAIN).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(languages, pa.int64()), batch.column("toxic")], ["value", "language", "toxic"])

    results = dealt.where("checked").mapInArrow(judged, "value long, language long, toxic int")
    counts = results.groupBy("value", "language").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("fine")).toPandas()
    for language in range(len(net.shift)):
        own = counts[(counts["language"] == language) | (not language)].groupby("value")[["bad", "fine"]].sum()
        net.shift[language] = threshold(own.index.to_numpy() / GRAIN, own["bad"].to_numpy(), own["fine"].to_numpy())
    return net


def score_toxicity(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score``, the probability that the whole text is toxic, for every row of ``docs``.

    Only the text counts. Null and empty texts and those without words score 0.
    """
    source = keyed_text(docs, id_col, text_col, as_bytes=True)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(net)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(scorer, batch.column("text").to_pylist()), pa.float64())], ["id", "score"])

    return source.mapInArrow(scan, schema_with(source, StructField("score", DoubleType())))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document. A fifth of the ids, told by a checksum, is held out from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")

    def held_out(column):
        return F.crc32(column.cast("string").cast("binary")) % 5 == 0

    net = fitted(docs, labels.where(~held_out(labels["doc_id"])))
    scored = score_toxicity(docs, net)
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
