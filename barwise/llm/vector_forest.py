"""Near-duplicate vectors with a forest of random-projection trees.

A tree splits the unit vectors again and again: by a random direction, at the median of a sample. Vectors near the cut go
to both sides, so that close ones seldom part, and where two part in one tree they meet in another. Vectors are compared,
exactly, only within leaves. A pair may meet in several leaves; it counts in the first one that both have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from barwise.llm.components import Union, components, pair_blocks
from barwise.llm.frames import hinted, saved, sample, table

TREES = 4
#: Half the width of the zone around a cut whose vectors go to both sides, as a share of how far apart two vectors that just
#: count as near lie along a random direction.
OVERLAP = 0.8
#: Vectors of one label that a leaf is to have, and those that one task compares at once.
LEAF_ROWS = 1_000
BLOCK_ROWS = 4_000
SAMPLE_ROWS = 8_000
#: A cut that sends more than this share of the sample to both sides gains nothing, and the node stays a leaf.
MOST_SHARED = 0.5


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def grow(points: np.ndarray, labels: np.ndarray, share: float, overlap: float, rng: np.random.Generator, numbers: Iterator[int]) -> tuple:
    """A tree over a sample whose points stand for ``share`` vectors each: a leaf is (number,), a node (direction, bottom, top, low, high).

    Vectors up to ``top`` go to the low side and those above ``bottom`` to the high one. As only vectors of one label (numbers
    from 0) are compared, a node is cut for the sake of its most frequent label.
    """
    if len(points) >= 16 and share * np.bincount(labels).max() > LEAF_ROWS:
        for _ in range(4):
            direction = np.subtract(*points[rng.choice(len(points), 2, replace=False)]) if rng.random() < 0.5 else rng.normal(size=points.shape[1])
            size = np.linalg.norm(direction)
            if size:
                at = points @ (direction / size)
                cut = float(np.median(at))
                low, high = at <= cut + overlap, at > cut - overlap
                if (low & high).mean() <= MOST_SHARED:
                    sides = [grow(points[side], labels[side], share, overlap, rng, numbers) for side in (low, high)]
                    return direction / size, cut - overlap, cut + overlap, *sides
    return (next(numbers),)


def leaves(tree: tuple, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and leaf numbers; a row may be in several leaves."""
    found, left = [], [(tree, np.arange(len(points)))]
    while left:
        node, rows = left.pop()
        if len(node) == 1:
            found.append((rows, np.full(len(rows), node[0])))
        else:
            at = points[rows] @ node[0]
            left += [(node[3], rows[at <= node[2]]), (node[4], rows[at > node[1]])]
    return np.concatenate([r for r, _ in found]), np.concatenate([n for _, n in found])


def forest(chosen: list[tuple], total: int, width: int, least: float, seed: int = 3) -> list[tuple]:
    """Trees over ``chosen``, a sample (vector, label) of ``total`` vectors of one length."""
    points, labels = unit(np.array([r[0] for r in chosen], float).reshape(-1, width)), np.unique([str(r[1]) for r in chosen], return_inverse=True)[1]
    rng, numbers, overlap = np.random.default_rng(seed), iter(range(1 << 62)), OVERLAP * np.sqrt(max(0.0, 2 - 2 * least) / width)
    return [grow(points, labels, total / max(1, len(points)), overlap, rng, numbers) for _ in range(TREES)]


def fitted(classes: DataFrame, least: float) -> dict[int, list[tuple]]:
    """A forest for each length that more vectors have than fit a leaf, from a bounded sample of its distinct vectors."""
    forests = {}
    sizes = classes.groupBy(F.size("vector").alias("width")).count().where(F.col("count") > LEAF_ROWS).orderBy("width").collect()
    for width, total in sizes:
        chosen = sample(classes.where(F.size("vector") == width), "node", SAMPLE_ROWS).orderBy("node").select("vector", "label").collect()
        forests[width] = forest(chosen, total, width, least)
    return forests


def near_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id``, ``links`` (other vectors with a cosine of ``least`` or more) and ``component`` (smallest id that links lead to).

    Only vectors of the same label and length are compared. Vectors without a label, null or zero ones, and those with
    null or non-finite parts link with nothing. Repeated vectors link with each other.
    """
    values = vectors[vector_col].cast(ArrayType(DoubleType()))
    rows = vectors.select(vectors[id_col].alias("id"), vectors[label_col].alias("label"), values.alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = saved(rows.withColumn("vector", F.when(F.col("label").isNotNull() & fine, F.col("vector"))), "vectors")
    classes = saved(rows.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "classes")
    forests = fitted(classes, least)

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("vector").to_pylist()
            widths = np.array([len(v) for v in values])
            own: list[list[int]] = [[] for _ in values]
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                points = unit(np.array([values[k] for k in rows], float))
                for tree in forests.get(width, [(0,)]):
                    found, numbers = leaves(tree, points)
                    for row, leaf in zip(rows[found].tolist(), numbers.tolist()):
                        own[row].append(leaf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([sorted(x) for x in own], pa.list_(pa.int64()))], [*batch.schema.names, "leaves"])

    placed = classes.mapInArrow(planted, StructType([*classes.schema, StructField("leaves", ArrayType(LongType()))]))
    met = placed.withColumn("leaf", F.explode("leaves")).withColumn("place", F.struct("label", F.size("vector").alias("width"), "leaf"))
    dealt = pair_blocks(met.select("place", "node", "copies", "vector", "leaves"), "place", F.lit(1), BLOCK_ROWS // 2)

    def compared(block: pd.DataFrame) -> pd.DataFrame:
        points, copies, parts = unit(np.stack(block["vector"].to_numpy())), block["copies"].to_numpy(), block["part"].to_numpy()
        left, right, leaf = block["left"][0], block["right"][0], block["place"][0]["leaf"]
        earlier = [{x for x in own if x < leaf} for own in block["leaves"]]
        links, near = np.zeros(len(points), np.int64), Union(len(points))
        for start in range(0, len(points), 500):
            a, b = np.nonzero(points[start : start + 500] @ points.T >= least - 1e-9)
            a += start
            pick = (a < b) & ((parts[a] != parts[b]) | (left == right))
            a, b = a[pick], b[pick]
            exact = np.einsum("ij,ij->i", points[a], points[b]) >= least
            for i, j in zip(a[exact].tolist(), b[exact].tolist()):
                near.join(i, j)
                if earlier[i].isdisjoint(earlier[j]):
                    links[i] += copies[j]
                    links[j] += copies[i]
        nodes = block["node"].to_numpy()
        roots = nodes[[near.root(k) for k in range(len(nodes))]]
        return pd.DataFrame({"node": nodes, "root": roots, "links": links}).query("links > 0 or node != root")

    fields = [StructField("node", classes.schema["node"].dataType), StructField("root", classes.schema["node"].dataType), StructField("links", LongType())]
    found = saved(dealt.groupBy("place", "left", "right").applyInPandas(compared, StructType(fields)), "found")
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links")).join(joined, "node", "left")
    known = classes.join(hinted(saved(counted, "counted")), "node", "left")
    known = saved(known.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "node").alias("component")), "known")
    return rows.join(known, ["label", "vector"], "left").select("id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding, how many others are near copies, its group, and whether it is the one to keep."""
    found = near_vectors(table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
