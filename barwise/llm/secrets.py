"""Finding credentials with patterns and a linear-chain conditional random field.

Patterns find the common forms. The random field reads the text as tokens and tags each as the beginning of a secret,
its inside, or outside. A token's score comes from its own shape, from the words and shapes around it, and from the
kind of file; Viterbi finds the best tags of the whole text. It adds what the patterns miss, such as a bearer token.

The field is trained on a bounded sample of the corpus: what the patterns find there is labelled, and further secrets
are random strings put into the sampled lines in the ways people write them. Links, ids and file names with random parts
are put in as well, as examples of what is no secret.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from barwise.llm.frames import keyed_text, sample, schema_with, slices, table, with_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "model")

TOKEN = re.compile(r"""[^\s"'=:]+|[=:]""")
#: Links, paths and names with an ending, and tokens that start with a short mark of their issuer.
LINK = re.compile(r"//|www\.|/?[\w-]+(?:\.[\w-]+)*/[\w./?&%#-]*$|[\w-]+\.[a-z]{2,4}$")
MARK = re.compile(r"[a-z]{2,6}[-_](?:[a-z]{2,5}[-_])?(?=\w*\d)[\w-]{12,}$")
OUTSIDE, BEGIN, INSIDE = range(3)
SAMPLE_DOCS = 800
SNIPPET = 40
ROUNDS = 60
#: A word is a feature of its own if so many sampled stretches hold it.
COMMON = 8


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the known forms, by start and then in the order of the kinds."""
    lower = text.lower()
    found = []
    if any(word in lower for word in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(token: str) -> tuple[str, ...]:
    """What a token looks like: its length, its kinds of characters and how often they change."""
    size = f"n{min(len(token), 40) // 4}"
    if token.isalpha() or token.rstrip(".,;!?)").isalpha():
        return (f"word{size}", "upper" if len(token) > 3 and token.isupper() else "plain")
    kinds = ["d" if c.isdigit() else "U" if c.isupper() else "l" if c.isalpha() else "p" for c in token]
    turns = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return (
        f"{''.join(sorted(set(kinds)))}{size}",
        f"turns{min(turns, 12) // 2}",
        f"has{''.join(sorted(set(kinds)))}{min(10 * turns // len(token), 5)}",
        "mark" if MARK.match(token) else "link" if LINK.match(token) else "mail" if "@" in token else "hex" if len(token) > 11 and not token.strip("0123456789abcdef") else "other",
    )


def file_kind(separators: int, tokens: int) -> str:
    """Whether a text reads like settings or like prose, by its share of ``=`` and ``:``."""
    return "settings" if separators > 0.05 * tokens else "prose"


@dataclass
class Field:
    """A trained model: scores of the three tags by feature, and of each tag after another."""

    weights: dict[str, np.ndarray]
    moves: np.ndarray


class Scores(dict):
    """Row numbers by token. Tokens with the same features share a row of scores: their own and those they lend.

    Only short tokens are kept, and not too many, as each task of a machine holds such a table. Others are looked at anew.
    """

    PLACES = ("", "-1", "-2", "+1")
    LIMIT = 100_000
    LONGEST = 40

    def __init__(self, field: Field):
        super().__init__()
        self.field, self.by_features = field, {}
        self.words = {f[5:] for f in field.weights if f.startswith("is:")} | {f[5:] for f in field.weights if f[2:5] == "is:"}
        self.table = np.zeros((1024, 4, 3))

    def __missing__(self, token: str) -> int:
        word = token.lower()
        key = (shape(token), word if word in self.words else "")
        if key not in self.by_features:
            names = [*key[0], f"is:{key[1]}"]
            none = np.zeros(3)
            self.by_features[key] = row = len(self.by_features)
            if row == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[row] = [sum((self.field.weights.get(place + n, none) for n in names), none) for place in self.PLACES]
        row = self.by_features[key]
        if len(token) <= self.LONGEST and len(self) < self.LIMIT:
            self[token] = row
        return row

    def of(self, tokens: list[str]) -> np.ndarray:
        """Scores of the three tags for each token of a text."""
        if len(self) >= self.LIMIT:
            self.clear()
        at = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        t = self.table
        out = t[at, 0]
        out[1:] += t[at[:-1], 1]
        out[2:] += t[at[:-2], 2]
        out[:-1] += t[at[1:], 3]
        return out + self.field.weights.get(f"file:{file_kind(tokens.count('=') + tokens.count(':'), len(tokens))}", 0.0)


def viterbi(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """The best tags; before the first and after the last token the text is outside."""
    best, back = scores[0] + moves[OUTSIDE], []
    for row in scores[1:]:
        ways = best[:, None] + moves
        back.append(ways.argmax(0))
        best = ways.max(0) + row
    tags = [int((best + moves[:, OUTSIDE]).argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def tagged(scores: np.ndarray, moves: np.ndarray) -> Iterator[tuple[int, int]]:
    """Secrets as (first token, token after the last).

    Viterbi runs only where a secret can beat plain text at all: on tokens inside some stretch whose gains, taken as
    high as the moves between tags allow, add up to more than nothing. Elsewhere the best tag is known to be outside.
    """
    stay = moves[OUTSIDE, OUTSIDE]
    bonus = max(0.0, moves[:, BEGIN:].max() - stay) + max(0.0, moves[BEGIN:, OUTSIDE].max() - stay)
    total = np.concatenate([[0.0], np.cumsum(scores[:, BEGIN:].max(1) - scores[:, OUTSIDE] + bonus)])
    hot = np.maximum.accumulate(total[:0:-1])[::-1] > np.minimum.accumulate(total[:-1])
    if not hot.any():
        return
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hot.view(np.int8), [0]])))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        tags = viterbi(scores[start:end], moves) + [OUTSIDE]
        for k, tag in enumerate(tags[:-1]):
            if tag == BEGIN:
                last = k + 1
                while tags[last] == INSIDE:
                    last += 1
                yield start + k, start + last


def made_secret(rng: random.Random) -> str:
    """A line part that holds a random credential, as people write them."""
    letters = rng.choice([string.ascii_letters + string.digits, string.hexdigits.lower()[:16], string.ascii_letters + string.digits + "+/", string.ascii_uppercase + string.digits])
    value = "".join(rng.choices(letters, k=rng.randint(16, 44)))
    if rng.random() < 0.25:
        # Tokens of services start with a short mark, such as xoxb- or ghp_.
        mark = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 5)))
        value = mark + rng.choice(["-{}-{}", "_{}{}", "_live_{}{}", "-{}{}"]).format("".join(rng.choices(string.digits, k=rng.randint(1, 12))), "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 36))))
    form = rng.choice(["pwd = {}", "passphrase: {}", "Authorization: Bearer {}", "bearer {}", "credential = '{}'", 'private_key: "{}"', "auth={}", "access_key={}", "client key {}", "{}"])
    return form.format(f"\x00{value}\x00")


def made_decoy(rng: random.Random) -> str:
    """A link, id or file name with a random part, which is no secret."""
    code = "".join(rng.choices(string.ascii_letters + string.digits + "-_", k=rng.randint(6, 24)))
    number = "".join(rng.choices(string.digits, k=rng.randint(5, 20)))
    digest = "".join(rng.choices("0123456789abcdef", k=32))
    form = rng.choice([
        "https://example.com/watch/{c}?v=2", "https://example.com/watch?v={c}", "see http://www.example.org/{c}/index.html", "https://example.com/a/{c}", "www.example.com/{n}",
        "order {n}", "id: {n}", "IMG_{n}.jpg", "{c}.png", "ISBN {n}", "id {d8}-{d4}-{d4}-{d4}-{d12}", "version {n}-{d4}",
    ])
    return form.format(c=code, n=number, d4=digest[:4], d8=digest[4:12], d12=digest[12:24])


def stretch(text: str | None) -> str:
    """The part of a text that training sees: around one of its known secrets, or else anywhere in it."""
    text = text or ""
    rng, spans = random.Random(zlib.crc32(text.encode())), pattern_spans(text)
    begin = max(0, (rng.choice(spans)[0] if spans else rng.randint(0, len(text))) - 90)
    return text[begin : begin + 280]


def examples(parts: list[str]) -> list[tuple[list[str], list[int], str]]:
    """Tokens, tags and file kind of each stretch of text; a made secret is put into every second one, and a decoy into the others."""
    rng = random.Random(11)
    found = []
    for k, part in enumerate(parts):
        secret = made_secret(rng) if k % 2 else made_decoy(rng)
        cut = part.find(" ", rng.randint(0, len(part))) + 1
        part = f"{part[:cut].replace(chr(0), ' ')}{secret} {part[cut:].replace(chr(0), ' ')}"
        marks = [i - n for n, i in enumerate(m.start() for m in re.finditer("\x00", part))]
        part = part.replace("\x00", "")
        values = [(marks[0], marks[1])] if marks else []
        values += [m.span(2) for m in ASSIGN.finditer(part) if len(m[2]) >= 6] + [m.span() for p in (ACCESS, HEX) for m in p.finditer(part)]
        tokens, tags = [], []
        for m in list(TOKEN.finditer(part))[:SNIPPET]:
            inside = [s for s in values if s[0] < m.end() and m.start() < s[1]]
            tokens.append(m.group())
            tags.append(OUTSIDE if not inside else INSIDE if tags and tags[-1] != OUTSIDE and min(s[0] for s in inside) < m.start() else BEGIN)
        if tokens:
            found.append((tokens, tags, file_kind(tokens.count("=") + tokens.count(":"), len(tokens))))
    return found


def train(parts: list[str]) -> Field:
    """Fit the field by gradient ascent on the likelihood of the tags; without any text it tags nothing."""
    data = examples(parts)
    moves = np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -1e3
    if not data:
        return Field({"file:prose": np.array([9.0, 0, 0]), "file:settings": np.array([9.0, 0, 0])}, moves)
    often = {w for w, k in Counter(t.lower() for tokens, _, _ in data for t in set(tokens)).items() if k >= COMMON}
    names: dict[str, int] = {"": 0}
    n, width = len(data), 4 * 5 + 1
    features = np.zeros((n, SNIPPET, width), np.int64)
    gold, real = np.zeros((n, SNIPPET), np.int64), np.zeros((n, SNIPPET), bool)
    for i, (tokens, tags, kind) in enumerate(data):
        own = [[*shape(t), *([f"is:{t.lower()}"] if t.lower() in often else [])] for t in tokens]
        for t in range(len(tokens)):
            near = [(place, own[t + d]) for place, d in zip(Scores.PLACES, (0, -1, -2, 1)) if 0 <= t + d < len(tokens)]
            keys = [place + f for place, fs in near for f in fs] + [f"file:{kind}"]
            features[i, t, : len(keys)] = [names.setdefault(f, len(names)) for f in keys]
        gold[i, : len(tags)], real[i, : len(tags)] = tags, True
    weights, seen, seen_moves = np.zeros((len(names), 3)), np.full((len(names), 3), 1e-6), np.full((3, 3), 1e-6)
    want = np.eye(3)[gold] * real[..., None]
    before = np.concatenate([np.zeros((n, 1), np.int64), gold[:, :-1]], 1)
    want_moves = np.zeros((3, 3))
    np.add.at(want_moves, (before[real], gold[real]), 1)
    for _ in range(ROUNDS):
        scores = np.where(real[..., None], weights[features].sum(2), [0, -1e3, -1e3])
        ahead, behind = np.zeros((n, SNIPPET, 3)), np.zeros((n, SNIPPET, 3))
        ahead[:, 0] = scores[:, 0] + moves[OUTSIDE]
        for t in range(1, SNIPPET):
            ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, 1)
            behind[:, -1 - t] = np.logaddexp.reduce(moves + (scores[:, -t] + behind[:, -t])[:, None, :], 2)
        whole = np.logaddexp.reduce(ahead[:, -1], 1)[:, None, None]
        share = np.exp(ahead + behind - whole) * real[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - whole[..., None]) * real[:, 1:, None, None]
        step = np.stack([np.bincount(features.ravel(), np.repeat((want - share)[..., y].ravel(), width), len(names)) for y in range(3)], 1) - 0.05 * weights
        step[0] = 0
        first = np.zeros((3, 3))
        first[OUTSIDE] = share[:, 0].sum(0)
        step_moves = want_moves - pairs.sum((0, 1)) - first
        step_moves[OUTSIDE, INSIDE] = 0
        seen += step**2
        seen_moves += step_moves**2
        weights += 0.5 * step / np.sqrt(seen)
        moves += 0.5 * step_moves / np.sqrt(seen_moves)
    return Field({name: weights[k] for name, k in names.items() if k and np.abs(weights[k]).max() > 0.02}, moves)


def covered(start: int, end: int, spans: list[tuple[int, int, str]]) -> bool:
    """Whether spans, sorted by start, leave nothing of this stretch open."""
    for a, b, _ in spans:
        if a <= start < b:
            start = b
    return start >= end


def secret_spans(text: str, scores: Scores) -> list[tuple[int, int, str]]:
    """All spans of a text: those of the patterns, and those of the field that hold more than the patterns found."""
    spans = pattern_spans(text)
    tokens = TOKEN.findall(text)
    if not tokens:
        return spans
    added = list(tagged(scores.of(tokens), scores.field.moves))
    if added:
        places, known = [m.span() for m in TOKEN.finditer(text)], list(spans)
        for first, last in added:
            start, end = places[first][0], places[last - 1][1]
            if not covered(start, end, known):
                spans.append((start, end, "model"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def fitted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Field:
    """The field trained on a stretch of each of ``SAMPLE_DOCS`` to twice as many documents, chosen by a hash of their ids.

    Tasks search these texts whole, and a stretch may lie anywhere in them.
    """
    part = F.udf(stretch, StringType())
    return train([r[0] for r in sample(docs, id_col, SAMPLE_DOCS).select(part(docs[text_col])).collect()])


def find_secrets(docs: DataFrame, field: Field | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans``, an array of (start, end, kind) in characters, end exclusive, for every row of ``docs``.

    Null and empty texts have no spans. Repeated rows and null ids come back as they are.
    """
    source = keyed_text(docs, id_col, text_col)
    field = field or fitted(docs, id_col, text_col)
    span = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("kind", StringType())])
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Scores(field)
        for batch in slices(batches):
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in secret_spans(text, scores)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, span_type)], ["id", "spans"])

    return source.mapInArrow(scan, schema_with(source, StructField("spans", ArrayType(span))))


def redact_secrets(docs: DataFrame, field: Field | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by its kind in brackets; other texts, nulls included, stay as they are."""
    field = field or fitted(docs, id_col, text_col)

    def redacted(text: str | None, scores: Scores) -> str | None:
        parts, at = [], 0
        for start, end, kind in secret_spans(text or "", scores):
            if end > at:
                parts += [text[at : max(at, start)], f"[{kind} secret]" if start >= at else ""]
                at = end
        return "".join([*parts, text[at:]]) if parts else text

    def change(texts):
        scores = Scores(field)
        for batch in texts:
            yield [redacted(text, scores) for text in batch]

    return with_text(docs, text_col, change)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many secrets of each form it holds, and where all of them stand."""
    found = find_secrets(table(spark, data_dir, "documents"))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        F.col("id").alias("doc_id"),
        *map(number, KINDS),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
