"""Nearest neighbours with a hierarchical k-means tree.

The tree splits a sample into clusters, each of these again, and so on. Every vector of the table goes to one leaf. A
query visits leaves best bin first: a priority queue holds the branches not taken yet by the distance to their centres.
How many leaves it visits is calibrated: trial queries are compared with all vectors, and visits are widened until they
would have found the wanted share of the true neighbours.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from barwise.llm.frames import sample, saved, table

BRANCHES = 8
#: Vectors that a leaf is to have. Large tables have larger leaves, as the tree is grown from a bounded sample.
LEAF_ROWS = 400
SAMPLE_ROWS = 20_000
TRIALS = 200
#: Share of the true neighbours that trial queries must find; above the 0.9 that users are promised.
RECALL = 0.97
#: Vectors and queries that one task compares at once.
BLOCK_ROWS = 8_000
BLOCK_QUERIES = 4_000


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``, up to rounding."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


class Tree:
    """Nodes by number: 0 is the root, ``below`` lists the children of a node and ``leaf`` the leaves."""

    def __init__(self, points: np.ndarray, rows: int, seed: int = 5):
        self.centres, self.below, self.leaf = [points.mean(axis=0)], [[]], []
        rng, left = np.random.default_rng(seed), [(0, points)]
        while left:
            node, own = left.pop()
            parts = self.clusters(own, rng) if len(own) * rows > LEAF_ROWS * len(points) and len(own) >= 2 * BRANCHES else []
            if len(parts) < 2:
                self.leaf.append(node)
            for part in parts if len(parts) > 1 else []:
                self.below[node].append(len(self.centres))
                left.append((len(self.centres), part))
                self.centres.append(part.mean(axis=0))
                self.below.append([])
        self.centres = np.array(self.centres)

    @staticmethod
    def clusters(points: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
        centres = points[rng.choice(len(points), BRANCHES, replace=False)]
        for _ in range(8):
            own = squares(points, centres).argmin(axis=1)
            centres = np.array([points[own == k].mean(axis=0) for k in np.unique(own)])
        return [points[own == k] for k in np.unique(own)]

    def place(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point: at every node it goes to the nearest child."""
        found, left = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while left:
            node, rows = left.pop()
            if not self.below[node] or not len(rows):
                found[rows] = node
                continue
            own = squares(points[rows], self.centres[self.below[node]]).argmin(axis=1)
            left += [(child, rows[own == k]) for k, child in enumerate(self.below[node])]
        return found

    def visits(self, queries: np.ndarray, sizes: dict[int, int], count: int, least_rows: int) -> Iterator[list[int]]:
        """For each query its first ``count`` leaves, best bin first, and more until they hold ``least_rows`` vectors."""
        for near in squares(queries, self.centres):
            waiting, found, held = [(0.0, 0)], [], 0
            while waiting and (len(found) < count or held < least_rows):
                _, node = heapq.heappop(waiting)
                if self.below[node]:
                    for child in self.below[node]:
                        heapq.heappush(waiting, (near[child], child))
                elif node in sizes:
                    found.append(node)
                    held += sizes[node]
            yield found


def nearest_in(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, count: int) -> pd.DataFrame:
    """The nearest points of each query but itself: exact distances, ties to the smaller id."""
    found = []
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        near = squares(part, points)
        near[query_ids[start : start + 256, None] == ids] = np.inf
        edge = np.partition(near, min(count, near.shape[1]) - 1, axis=1)[:, min(count, near.shape[1]) - 1 :][:, :1]
        # A little slack, so that rounding can't decide; exact distances do.
        q, p = np.nonzero((near <= edge * (1 + 1e-9) + 1e-9) & (near < np.inf))
        score = np.sqrt(((part[q] - points[p]) ** 2).sum(axis=1))
        order = np.lexsort((ids[p], score, q))
        q, p, score = q[order], p[order], score[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < count
        found.append(pd.DataFrame({"query_id": query_ids[start + q[top]], "id": ids[p[top]], "score": score[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` finds of each query, out of those of all tasks."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def matrix(column) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()).astype(float)


def true_neighbours(trials: tuple[np.ndarray, np.ndarray], placed: DataFrame, count: int) -> DataFrame:
    """Trial queries against every vector: each task keeps its nearest ones, and the best of all tasks remain."""
    ids, queries = trials

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = pd.DataFrame()
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                new = nearest_in(queries, ids, matrix(part.column("vector")), part.column("id").to_numpy(), count)
                leaf = dict(zip(part.column("id").to_pylist(), part.column("leaf").to_pylist()))
                both = pd.concat([best, new.assign(leaf=new["id"].map(leaf))]).sort_values(["query_id", "score", "id"])
                best = both.groupby("query_id").head(count)
        if len(best):
            yield pa.RecordBatch.from_pandas(best.astype({"query_id": "int64", "id": "int64", "leaf": "int64"}), preserve_index=False)

    schema = StructType([StructField("query_id", LongType()), StructField("id", LongType()), StructField("score", DoubleType()), StructField("leaf", LongType())])
    return ranked(placed.mapInArrow(compared, schema), count)


def calibrated(tree: Tree, placed: DataFrame, sizes: dict[int, int], count: int) -> int:
    """The fewest visits with which trial queries find ``RECALL`` of their true neighbours."""
    chosen = sample(placed, "id", TRIALS).select("id", "vector").orderBy("id").toPandas()
    ids, queries = chosen["id"].to_numpy(), matrix(chosen["vector"])
    order = dict(zip(ids.tolist(), tree.visits(queries, sizes, len(sizes), 0)))
    truth = true_neighbours((ids, queries), placed, count).select("query_id", "leaf").collect()
    needed = sorted(order[r["query_id"]].index(r["leaf"]) + 1 for r in truth)
    return needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))] if needed else 1


def packed(tree: Tree, sizes: dict[int, int]) -> dict[int, int]:
    """The block of each leaf. Neighbouring leaves share one, so that a query is sent, and answered, once for all of them."""
    found, number, held = {}, 0, 0
    for leaf in tree.leaf:
        if leaf in sizes:
            if held and held + sizes[leaf] > BLOCK_ROWS:
                number, held = number + 1, 0
            found[leaf] = number
            held += sizes[leaf]
    return found


def searched(points: DataFrame, is_query: Column, count: int) -> DataFrame:
    """``query_id``, ``id``, ``score`` and ``rank`` within vectors (``id``, ``vector``) of one length."""
    # Of equal vectors only those with the smallest ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index = points.withColumn("copy", copy).where(F.col("copy") <= count + 1).drop("copy")
    rows = points.count()
    grown = sample(points, "id", SAMPLE_ROWS).select("vector").toPandas()
    tree = Tree(matrix(grown["vector"]), rows)

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.place(matrix(batch.column("vector"))))], [*batch.schema.names, "leaf"])

    placed = saved(index.mapInArrow(planted, StructType([*index.schema, StructField("leaf", LongType())])), "tree")
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    visits = calibrated(tree, placed, sizes, count)

    block = packed(tree, sizes)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("block", pa.int64()), ("leaves", pa.list_(pa.int64()))]))
        for batch in batches:
            found = []
            for leaves in tree.visits(matrix(batch.column("vector")), sizes, visits, count + 1) if batch.num_rows else ():
                own: dict[int, list[int]] = {}
                for leaf in leaves:
                    own.setdefault(block[leaf], []).append(leaf)
                found.append([{"block": k, "leaves": v} for k, v in own.items()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "visits"])

    queries = points.where(is_query)
    sent_to = StructType([*queries.schema, *StructType.fromDDL("visits array<struct<block: long, leaves: array<long>>>")])
    asked = saved(queries.mapInArrow(sent, sent_to), "queries").select("id", "vector", F.inline("visits"))
    # Leaves are as few as the sample allows, so these tables are small whatever the input.
    spark, held = points.sparkSession, Counter()
    for leaf, number in block.items():
        held[number] += sizes[leaf]
    loads = asked.groupBy("block").count().collect()
    cuts = [(r["block"], -(-held[r["block"]] // BLOCK_ROWS), -(-r["count"] // BLOCK_QUERIES)) for r in loads]
    cuts = F.broadcast(spark.createDataFrame(cuts, "block long, row_parts int, query_parts int"))
    homes = F.broadcast(spark.createDataFrame(list(block.items()), "leaf long, block long"))

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(of)).cast("int")

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    key = ["block", "row_part", "query_part"]
    left = asked.join(cuts, "block").withColumn("query_part", part("query_parts")).withColumn("row_part", every("row_parts"))
    right = placed.join(homes, "leaf").join(cuts, "block").withColumn("row_part", part("row_parts")).withColumn("query_part", every("query_parts"))

    def compared(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The nearest rows of a block for each query, in the leaves that the query visits."""
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        if len(asked) and len(held):
            queries, query_ids = matrix(asked["vector"]), asked["id"].to_numpy()
            visitors = pd.Series(np.arange(len(asked)).repeat(asked["leaves"].map(len)), np.concatenate(asked["leaves"].to_numpy()))
            visitors = visitors.groupby(level=0).agg(list)
            for leaf, own in held.groupby("leaf"):
                if leaf in visitors.index:
                    rows = np.array(visitors[leaf])
                    found.append(nearest_in(queries[rows], query_ids[rows], matrix(own["vector"]), own["id"].to_numpy(), count))
        return pd.concat(found[1:] or found).sort_values(["query_id", "score", "id"]).groupby("query_id").head(count)

    blocks = left.select(*key, "id", "vector", "leaves").groupBy(*key).cogroup(right.select(*key, "id", "vector", "leaf").groupBy(*key))
    found = blocks.applyInPandas(compared, "query_id long, id long, score double")
    return ranked(found.groupBy("query_id", "id").agg(F.min("score").alias("score")), count)


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest other vectors of every row for which ``is_query`` (a condition on ``id``) holds.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the Euclidean distance; ties go to the smaller id. All rows
    are candidates, and about ``RECALL`` of the true neighbours are found. A query gets all candidates if there are fewer.
    Rows without an id, null and zero vectors and those with null or non-finite parts take no part. Vectors are compared
    with those of their own length. Ids are integers. Ids that repeat are as near as their nearest rows, never
    neighbours of themselves, and may leave a query with fewer neighbours.
    """
    values = vectors[vector_col].cast(ArrayType(DoubleType()))
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), values.alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    points = saved(rows.where(F.col("id").isNotNull() & fine), "vectors")
    widths = [r[0] for r in points.select(F.size("vector")).distinct().orderBy(F.size("vector")).collect()]
    found = [searched(points.where(F.size("vector") == width), is_query, count) for width in widths]
    empty = vectors.sparkSession.createDataFrame([], "query_id long, id long, score double, rank int")
    return reduce(DataFrame.unionByName, found, empty).select("query_id", "rank", "id", "score")


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    found = nearest_vectors(table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
