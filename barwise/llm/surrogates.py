"""Replacement of personal data by keyed surrogates.

The same entity gets the same surrogate everywhere, so a text still tells who is who, and two entities never share one.
A surrogate has its entity's type and format: digits for digits, a valid checksum for a valid one, a given name of the same
gender and script. Nothing can be turned back without the key.

Surrogates are a function of key, entity and number of the draw. All distinct entities of the corpus are checked for
collisions, and those that collide draw again. Only the few entities with later draws must be told to the tasks.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField

from barwise.llm.frames import hinted, keyed_text, saved, schema_with, slices, table

#: Names by script and gender. They are found in texts, and given as surrogates.
GIVEN = {
    ("latin", "f"): "Anna Maria Emma Laura Sophie Julia Clara Elena Marie Alice Carmen Lucia Ingrid Helga Claire Jeanne Sarah Emily Jane Mary Susan Linda Karen Nancy",
    ("latin", "m"): "John James Robert Michael David William Thomas Peter Paul Jean Pierre Louis Hans Karl Jürgen Stefan Carlos Juan Miguel José Antonio Daniel Mark George",
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия",
    ("cyrillic", "m"): "Иван Пётр Сергей Алексей Дмитрий Николай Андрей Михаил Владимир Юрий",
}
TITLES = {"f": "Mrs Ms Miss Frau Mme Madame Mlle Señora Sra Госпожа", "m": "Mr Herr Monsieur Señor Sr Господин", "": "Dr Prof"}
SYLLABLES = {"latin": "bel dor fen gar hol kem lan mor nev pal rin sol tam vor wel zan".split(), "cyrillic": "бел дор фен гар хол кем лан мор нев пал рин сол там вор зел".split()}
GENDER = {name.lower(): gender for (_, gender), names in GIVEN.items() for name in names.split()}
TITLE_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles.split()}

#: Words that can follow a given name as "The" does in "William The Conqueror", but are no name where they stand alone.
COMMON = frozenset("the and or but in on at to of for with from is was has he she it we you they this that und oder der die das ist hat mit von et ou le la les des est avec y el los las con es и в на с он она".split())

_CAPITALISED = r"[^\W\d_a-zà-ÿа-я][^\W\d_]+(?:[-'](?!s\b)[^\W\d_]+)?"
#: Phone numbers as written within a country: pairs of digits after a zero, an area code and the rest in one part or several,
#: and nine digits that begin with 6 to 9, in pairs after the first three or after an area code of two.
NATIONAL = (
    r"0[1-9](?P<pair>[ .-]?)\d\d(?:(?P=pair)\d\d){3}",
    r"(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}(?: ?/ ?|[ -]))\d{5,8}(?:-\d{1,4})?",
    r"0[1-9]\d{1,3}[ /-]\d{2,4}(?: \d{2,4}){1,3}",
    r"[6-9]\d\d(?P<part>[ .-])\d\d(?P=part)\d\d(?P=part)\d\d",
    r"[89]\d(?P<space>[ .-])\d{3}(?P=space)\d\d(?P=space)\d\d",
)
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w+-][\w.+-]{0,63}@(?:[\w-]{1,63}\.)+[A-Za-z]{2,24}"),
    "ip": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)", re.ASCII),
    "card": re.compile(r"(?<![\w-])[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])", re.ASCII),
    "ssn": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", re.ASCII),
    "phone": re.compile(rf"(?<![\w.+])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ .-]?|\d{{2,4}}[ .-])\d{{3,4}}[ .-]\d{{3,4}}(?![\w-])|(?<!\w)\+\d(?:[ .-]?\d){{7,13}}(?!\w)|(?<![\w.,+/-])(?:{'|'.join(NATIONAL)})(?![\w/-]|[.,]\d)", re.ASCII),
    "name": re.compile(rf"\b(?:({'|'.join(TITLE_GENDER)})\b\.? +)?({_CAPITALISED})(?: +({_CAPITALISED}))?"),
}
NAME_HINT = re.compile(rf"\b(?=[A-ZА-Я])(?:{'|'.join([*TITLE_GENDER, *' '.join(GIVEN.values()).split()])})\b")
DIGITS = re.compile(r"\d", re.ASCII)
MAX_DRAWS = 60


def names_in(text: str) -> Iterator[tuple[int, int, str]]:
    """Parts of names that follow a title or begin with a known given name; a kind holds the gender."""
    last = -1
    for hint in NAME_HINT.finditer(text):
        if hint.start() < last or not (m := PATTERNS["name"].match(text, hint.start())):
            continue
        title, first, second = m.groups()
        gender = GENDER.get(first.lower())
        if not title and not (gender and second):
            continue
        last = m.end()
        if gender or second:
            yield (*m.span(2), f"given_{gender or TITLE_GENDER.get(title, '') or 'f'}")
        if second or not gender:
            yield (*m.span(3 if second else 2), "family")


def mentions(text: str) -> list[tuple[int, int, str]]:
    """Parts of names, and where else in the text the same words stand alone."""
    named = list(names_in(text))
    kinds: dict[str, str] = {}
    for start, end, kind in named:
        word = text[start:end]
        if word.lower() not in COMMON:
            for form in (word, word.upper(), word.title()):
                kinds.setdefault(form, kind)
    if not kinds:
        return named
    alone = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(kinds, key=len, reverse=True)))})\b")
    edges = [0, *(x for start, end, _ in named for x in (start, end)), len(text)]
    return named + [(*m.span(), kinds[m[0]]) for a, b in zip(edges[::2], edges[1::2]) for m in alone.finditer(text, a, b)]


def entities(text: str) -> list[tuple[int, int, str]]:
    """Entities as (start, end, kind), by start; of two that overlap, the one whose kind is listed first stays."""
    found: list[tuple[int, int, str]] = []
    numbers = DIGITS.search(text)
    for kind, pattern in PATTERNS.items():
        if "@" not in text if kind == "email" else not numbers and kind != "name":
            continue
        spans = mentions(text) if kind == "name" else ((*m.span(), kind) for m in pattern.finditer(text))
        found += [s for s in spans if not any(s[0] < b and a < s[1] for a, b, _ in found)] if found else list(spans)
    return sorted(found)


def plain(kind: str, value: str) -> str:
    """The form in which spellings of one entity agree: digits alone for numbers, lower case for the rest."""
    return "".join(DIGITS.findall(value)) if kind in ("card", "ssn", "phone") else value.lower()


def luhn(digits: str) -> int:
    """Sum that a card number's check digit brings to a multiple of ten."""
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10


def surrogate(key: bytes, kind: str, value: str, draw: int = 0) -> str:
    """The draw-th surrogate of an entity in its plain form."""
    seed = hashlib.shake_256(key + f"|{kind}|{value}|{draw}".encode()).digest(8 + 2 * len(value))
    number = int.from_bytes(seed[:8], "big")
    if kind.startswith("given") or kind == "family":
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        pool = GIVEN[script, kind[-1]].lower().split() if kind.startswith("given") else []
        if draw < 3 and pool:
            return pool[number % len(pool)]
        syllables = SYLLABLES[script]
        tail = ("а" if script == "cyrillic" else "a") if kind == "given_f" else ""
        return "".join(syllables[b % len(syllables)] for b in seed[: min(8, 3 + draw // 8)]) + tail
    if kind == "ip":
        return str(ipaddress.IPv4Address((1 + number % 222 << 24) + (number >> 16 & 0xFFFFFF))) if ":" not in value else value
    fixed = {"card": 1, "phone": max(value[:1] == "0", len(value) - 10)}.get(kind, 0)
    ending = value.rfind(".") if kind == "email" else len(value)
    new = [c if k < fixed or k >= ending else str(b % 10) if c.isdigit() else chr(97 + b % 26) if c.isalpha() else c for k, (c, b) in enumerate(zip(value, seed[8:]))]
    if kind == "card" and luhn(value) == 0:
        new[-1] = "0"
        new[-1] = str(-luhn("".join(new)) % 10)
    return "".join(new)


def dressed(kind: str, original: str, new: str) -> str:
    """A plain surrogate in the format of the entity as it was written."""
    if kind in ("card", "ssn", "phone"):
        digits = iter(new)
        return DIGITS.sub(lambda _: next(digits), original)
    if kind == "email":
        return "".join(n.upper() if o.isupper() else n for o, n in zip(original, new))
    return new if kind == "ip" else new.upper() if original.isupper() and len(original) > 1 else new.title()


def replaced(text: str, key: bytes, draws: dict[tuple[str, str], int]) -> tuple[str, int]:
    parts, at, found = [], 0, entities(text)
    for start, end, kind in found:
        value = plain(kind, text[start:end])
        parts += [text[at:start], dressed(kind, text[start:end], surrogate(key, kind, value, draws.get((kind, value), 0)))]
        at = end
    return "".join([*parts, text[at:]]), len(found)


def document_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``kind`` and plain ``value``, one row for each distinct entity of a row's text."""
    source = keyed_text(docs, id_col, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            rows = [(k, *e) for k, t in enumerate(texts) for e in sorted({(kind, plain(kind, t[a:b])) for a, b, kind in entities(t)})]
            at = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), *(pa.array([r[k] for r in rows], pa.string()) for k in (1, 2))], ["id", "kind", "value"])

    return source.mapInArrow(scan, schema_with(source, StructField("kind", StringType()), StructField("value", StringType())))


def later_draws(found: DataFrame, key: bytes) -> DataFrame:
    """Entities whose first surrogate won't do, with the number of the ``draw`` that does.

    A surrogate must be nobody else's and no entity of the corpus. Of several that drew the same, one keeps it.
    """
    draw = F.udf(partial(surrogate, key), StringType(), useArrow=False)
    known = saved(found.groupBy("kind", "value").agg(F.lit(0).alias("draw")).withColumn("new", draw("kind", "value", "draw")), "surrogates")
    for _ in range(MAX_DRAWS):
        holder = known.groupBy("kind", "new").agg(F.count("*").alias("n"), F.max(F.struct("draw", "value")).alias("keeps")).where("n > 1").drop("n")
        real = known.select("kind", F.col("value").alias("new"))
        taken = holder.unionByName(known.join(real, ["kind", "new"], "left_semi").select("kind", "new").distinct().withColumn("keeps", F.lit(None)), allowMissingColumns=True)
        taken = saved(taken.groupBy("kind", "new").agg(F.min(F.when(F.col("keeps").isNull(), 0).otherwise(1)).alias("any"), F.max("keeps.value").alias("keeps")), "taken")
        if taken.isEmpty():
            break
        again = known.join(hinted(taken), ["kind", "new"], "left")
        next_draw = F.col("draw") + F.when(F.col("any").isNull() | ((F.col("any") == 1) & (F.col("value") == F.col("keeps"))), 0).otherwise(1)
        known = saved(again.select("kind", "value", next_draw.alias("draw")).withColumn("new", draw("kind", "value", "draw")), "surrogates")
    return known.where("draw > 0").select("kind", "value", "draw")


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_entities`` and ``text`` with surrogates, for every row; a null text comes back empty.

    Texts without personal data come back unchanged.
    """
    found = saved(document_entities(docs, id_col, text_col), "entities")
    draws = later_draws(found, key)
    drawn = F.when(F.col("draw").isNotNull(), F.struct("kind", "value", "draw"))
    later = saved(found.join(hinted(draws), ["kind", "value"], "left").groupBy("id").agg(F.collect_set(drawn).alias("draws")), "draws")
    source = keyed_text(docs, id_col, text_col)
    known = later.select(F.col("id").alias("_id"), "draws")
    joined = source.join(hinted(known), source["id"].eqNullSafe(known["_id"]), "left").select("id", "text", "draws")

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            # Texts in which nothing was found have no list of draws, and are not searched again.
            rows = [(t, 0) if ds is None else replaced(t, key, {(d["kind"], d["value"]): d["draw"] for d in ds}) for t, ds in zip(batch.column("text").to_pylist(), batch.column("draws").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([n for _, n in rows], pa.int64()), pa.array([t for t, _ in rows], pa.string())], ["id", "n_entities", "text"])

    return joined.mapInArrow(change, schema_with(source, StructField("n_entities", LongType()), StructField("text", StringType())))


def private_documents(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """Every document with its personal data replaced, and the number of entities found in it."""
    return replace_personal_data(table(spark, data_dir, "documents"), key.encode()).withColumnRenamed("id", "doc_id")
