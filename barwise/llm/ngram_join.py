"""Near duplicates by the Jaccard similarity of word n-grams, exactly, with a T-occurrence search.

1. Documents with the same set of n-grams are one node from the start.
2. Which sets can be similar at all? Two similar sets differ in few n-grams. If each set is cut by hash into half as many
   parts again, at least a third of the parts are the same in both. A set that doesn't share as many parts with any others
   is out, which clears away texts that have only a passage in common. Two sets with enough equal parts are tied, and tied
   sets make a block. Equal parts with different partners don't add up, so blocks stay as small as groups of near copies.
3. In a block, each set asks the inverted lists for the sets that share enough n-grams with it. Short lists are merged and
   counted; the long ones are only probed, by binary search, for sets that can still reach the number (DivideSkip).

The answers join sets to components, so no table of all similar pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from barwise.llm.components import Union, components, pair_blocks
from barwise.llm.frames import hinted, keyed_text, saved, schema_with, slices, table
from barwise.llm.words import WordHashes, mixed, window_hashes

SHINGLE = 4
#: Least similarity, in hundredths.
SIMILAR = 85
#: Bytes of text in one block of a search; about 1 GB of memory would be reached at 20 times this.
BLOCK_BYTES = 8 << 20
#: Bytes of text whose signatures are compared at once; each byte gives less than half a signature of twelve bytes.
BUCKET_BYTES = 4 << 20
#: Bytes of text whose signatures are packed together. The fewer they are, the more packs travel.
PACKED_BYTES = 4 << 20
#: Times that sets without enough equal parts are put aside.
PRUNINGS = 2
#: Sets with an equal part whose pairs are counted one by one. If more have it, it ties them only where it has to.
PAIRED = 64
#: Weight of list lengths when DivideSkip chooses how many lists count as long.
SKIP = 0.0085
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingles(text: bytes, hashes: WordHashes, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; a shorter text is one n-gram, and one without words has none."""
    words = hashes.of(text.translate(LOWER).split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def most_different(sizes: int, similar: int) -> int:
    """How many n-grams two similar sets, with so many in all, can have that the other lacks."""
    return sizes * (100 - similar) // (100 + similar)


def size_classes(n: int, similar: int) -> list[tuple[int, int]]:
    """Number and upper bound of the classes in which a set of size ``n`` can meet a partner: its own, and perhaps the next."""
    k, bound = 0, 8
    while bound <= n:
        k, bound = k + 1, bound + bound // 2
    return [(k, bound), (k + 1, bound + bound // 2)] if n * 100 // similar >= bound else [(k, bound)]


def signatures(found: np.ndarray, similar: int) -> tuple[np.ndarray, list[int]]:
    """One number for each part of the set, for each size class, and how many of them a similar set shares at least.

    The last five bits of both are the class.
    """
    out, least = [found[:0]], []
    for k, bound in size_classes(len(found), similar):
        different = most_different(2 * (bound - 1), similar)
        if not different:
            continue  # only equal sets are similar here
        parts = different + different // 2 + 2
        part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        made = mixed(np.add.reduceat(mixed(found), starts) + mixed(part[starts]))
        least.append(32 * max(1, len(starts) - different) + k % 32)
        if len(starts) <= different:
            # The only equal part may be an empty one, if so few parts hold anything.
            made = np.append(made, mixed(np.setdiff1d(np.arange(parts, dtype=np.uint64), part) + np.uint64(1 << 60)))
        out.append(made & ~np.uint64(31) | np.uint64(k % 32))
    return np.concatenate(out), least


def document_sets(docs: DataFrame, id_col: str, text_col: str, size: int, similar: int) -> DataFrame:
    """Two kinds of rows: the sets, and the signatures that several different sets have.

    A row of ``docs`` gives its ``id``, ``n`` (size of the set), ``set`` (a number for its content) and ``least`` shares; of
    copies in a batch only the first has shares. The other rows have only ``set`` and ``signature``. Most signatures belong
    to one set and are of no use. They travel once, in packs of their last four bytes, and are never stored.
    """
    source = keyed_text(docs, id_col, text_col, as_bytes=True)
    buckets = 1 + (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    empty = np.zeros(0, np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, task = WordHashes(), -1 - TaskContext.get().partitionId()
        for batch in slices(batches, max_bytes=PACKED_BYTES):
            sizes, keys, signed, least, met = [], [], [], [], set()
            for text in batch.column("text").to_pylist():
                found = shingles(text, hashes, size)
                key = int(mixed(mixed(found).sum(dtype=np.uint64) + np.uint64(len(found))).astype(np.int64)) if len(found) else None
                sizes.append(len(found))
                keys.append(key)
                made, shares = (empty, []) if key in met or key is None else signatures(found, similar)
                signed.append(made)
                least.append(shares)
                met.add(key)
            rows = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(least, pa.list_(pa.int64()))], ["id", "n", "set", "least"])
            yield packed(rows, np.full(batch.num_rows, task), [None] * batch.num_rows, [None] * batch.num_rows)
            values = np.concatenate([empty, *signed])
            owners = np.repeat(np.array([k or 0 for k in keys], np.int64), [len(s) for s in signed])
            # Small numbers are sorted much faster.
            bucket = ((values >> np.uint64(32)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
            order = np.argsort(bucket, kind="stable")
            starts = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
            places = bucket[order[starts]]
            parts = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
            nothing = pa.RecordBatch.from_arrays([pa.nulls(len(parts), f.type) for f in rows.schema], rows.schema.names)
            yield packed(nothing, places, [owners[k].tobytes() for k in parts], [values[k].astype(np.uint32).tobytes() for k in parts])

    def packed(rows: pa.RecordBatch, places: np.ndarray, owners: list, ends: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(places, pa.int64()), pa.array(owners, pa.binary()), pa.array(ends, pa.binary())], [*rows.schema.names, "bucket", "owners", "ends"])

    def shared(group: pa.Table) -> pa.Table:
        rows, bucket = group.select(["id", "n", "set", "least"]), group["bucket"][0].as_py()
        if bucket < 0:
            return rows.append_column("signature", pa.nulls(len(rows), pa.int64()))
        owners, ends = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in (("owners", np.int64), ("ends", np.uint32)))
        order = np.argsort(ends)
        owners, ends = owners[order], ends[order]
        starts = np.flatnonzero(np.diff(ends, prepend=ends[0] ^ np.uint32(1)))
        several = np.minimum.reduceat(owners, starts) < np.maximum.reduceat(owners, starts)
        kept = np.repeat(several, np.diff(starts, append=len(ends)))
        owners, found = owners[kept], ends[kept].astype(np.int64) + (bucket << 32)
        nothing = {c: pa.nulls(len(found), rows.schema.field(c).type) for c in ("id", "n", "least")}
        return pa.table({"id": nothing["id"], "n": nothing["n"], "set": owners, "least": nothing["least"], "signature": found})

    fields = [StructField("n", LongType()), StructField("set", LongType()), StructField("least", ArrayType(LongType()))]
    packs = [StructField("bucket", LongType()), StructField("owners", BinaryType()), StructField("ends", BinaryType())]
    sent = source.mapInArrow(scan, schema_with(source, *fields, *packs))
    return sent.groupBy("bucket").applyInArrow(shared, schema_with(source, *fields, StructField("signature", LongType())))


def tied_sets(found: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) such that similar sets are in one component. ``found`` is as ``document_sets`` gives it."""
    own, kind = Window.partitionBy("signature"), F.col("signature").bitwiseAND(31).alias("class")
    met = found.where("signature is not null").select("set", "signature")
    least = found.select("set", F.explode("least").alias("signature")).select("set", kind, F.shiftright("signature", 5).alias("least"))
    least = saved(least.distinct(), "least")
    for turn in range(PRUNINGS):
        if turn:
            near = met.withColumn("a", F.min("set").over(own)).withColumn("b", F.max("set").over(own))
            met = saved(near.where("a < b").select("set", "signature"), "met")
        shares = met.groupBy("set", kind).agg(F.count_distinct("signature").alias("shares"))
        able = saved(shares.join(least, ["set", "class"]).where("shares >= least").select("set", "class", "least"), "able")
        met = met.withColumn("class", kind).join(hinted(able), ["set", "class"]).select("set", "class", "signature", "least")
    held = met.distinct().withColumn("holders", F.count("*").over(own)).where("holders > 1")
    # A similar set shares at least ``rare`` signatures that few sets have.
    common, of_set = F.col("holders") > PAIRED, Window.partitionBy("set", "class")
    held = saved(held.withColumn("rare", F.col("least") - F.count_if(common).over(of_set)), "held")
    one, other = (held.where(~common).select("signature", "class", F.col("set").alias(s), F.col("rare").alias(f"rare_{s}")) for s in "ab")
    pairs = one.join(other.drop("class"), "signature").where("a < b").groupBy("a", "b", "class")
    paired = pairs.agg(F.count("*").alias("shares"), F.max(F.greatest("rare_a", "rare_b")).alias("rare")).where("shares >= rare")
    # Where that may be none, the first common signature that both have, from the rarest on, is among these of each set.
    order = F.row_number().over(of_set.orderBy("holders", "signature"))
    crowded = held.where(common & (F.col("rare") <= 0)).withColumn("order", order).where("order <= 1 - rare")
    tied = crowded.withColumn("a", F.min("set").over(own)).where("set <> a")
    return paired.select("a", "b").unionAll(tied.select("a", F.col("set").alias("b")))


def search(sets: list[np.ndarray], parts: np.ndarray, left: int, right: int, similar: int) -> Iterator[tuple[int, int]]:
    """Pairs (row numbers) of similar sets, one from part ``left`` and one from part ``right``."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    parts = parts[order]
    owner = np.repeat(np.arange(len(order)), sizes)
    _, gram = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    by_gram = np.argsort(gram, kind="stable")
    holders, lengths = owner[by_gram], np.bincount(gram)
    starts, ends = np.cumsum(lengths) - lengths, np.cumsum(sizes)
    for q in range(1, len(order)):
        n = sizes[q]
        first = np.searchsorted(sizes, -(-similar * n // 100))
        if first == q:
            continue
        grams = gram[ends[q] - n : ends[q]]
        grams = grams[np.argsort(lengths[grams], kind="stable")]
        need = -(-similar * n // 100)  # shared n-grams with the smallest partner
        long = min(need - 1, int(need / (SKIP * np.log(lengths[grams[-1]] + 1) + 1)))
        short, probed = grams[: n - long], grams[n - long :]
        k = lengths[short]
        merged = holders[np.repeat(starts[short] - (np.cumsum(k) - k), k) + np.arange(k.sum())]
        merged = merged[(merged >= first) & (merged < q)]
        counts = np.bincount(merged - first, minlength=q - first)
        reached = np.flatnonzero(counts >= need - long)
        reached = reached[(parts[reached + first] != parts[q]) | (left == right)]
        if not len(reached):
            continue
        shared = counts[reached]
        for g in probed:
            own = holders[starts[g] : starts[g] + lengths[g]]
            at = np.searchsorted(own, reached + first)
            shared = shared + (own[np.minimum(at, len(own) - 1)] == reached + first)
        for other in reached[100 * shared >= similar * (n + sizes[reached + first] - shared)]:
            yield int(order[other + first]), int(order[q])


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """``id``, ``n`` (distinct n-grams) and ``component``, the smallest id that links lead to, for every row of ``docs``.

    Words stand between white space and are lower-cased from A to Z. Two texts link if their sets have ``similar`` hundredths
    of their union in common. Null texts and texts without words link with nothing. Repeated rows are copies of one text.
    """
    stored = saved(document_sets(docs, id_col, text_col, size, similar), "sets")
    found = stored.where("signature is null")
    first = saved(found.where("set is not null").groupBy("set").agg(F.min("id").alias("first")), "firsts")
    tied = components(tied_sets(stored))
    blocks = saved(tied.select(F.col("node").alias("set"), "root").unionAll(tied.select(F.col("root").alias("set"), "root").distinct()).join(first, "set"), "blocks")
    chosen = keyed_text(docs, id_col, text_col, as_bytes=True).join(hinted(blocks.select(F.col("first").alias("id"), "set", "root")), "id").dropDuplicates(["set"])
    dealt = pair_blocks(chosen.select("root", "set", "text"), "root", F.octet_length("text"), BLOCK_BYTES)

    def linked(block: pd.DataFrame) -> pd.DataFrame:
        hashes, near = WordHashes(), Union(len(block))
        sets = [shingles(text, hashes, size) for text in block["text"]]
        for a, b in search(sets, block["part"].to_numpy(), block["left"][0], block["right"][0], similar):
            near.join(a, b)
        keys = block["set"].to_numpy()
        return pd.DataFrame({"a": keys, "b": keys[[near.root(k) for k in range(len(keys))]]}).query("a != b")

    links = dealt.groupBy("root", "left", "right").applyInPandas(linked, StructType([StructField("a", LongType()), StructField("b", LongType())]))
    joined = components(links)
    grouped = first.join(joined.withColumnRenamed("node", "set"), "set", "left").select("set", "first", F.coalesce("root", "set").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    known = saved(grouped.join(smallest, "root").select("set", "component"), "components")
    return found.select("id", "n", "set").join(hinted(known), "set", "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, similar: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each group of similar texts; all columns stay."""
    groups = similar_groups(docs, id_col, text_col, size, similar)
    dropped = saved(groups.where("id <> component").select(F.col("id").alias("_dropped")).distinct(), "dropped")
    return docs.join(hinted(dropped), docs[id_col] == dropped["_dropped"], "left_anti")


def ngram_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of distinct n-grams of every document, and the group of near duplicates that it is in."""
    found = similar_groups(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
