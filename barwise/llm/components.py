"""Connected components of a graph given as a table of links, and even blocks out of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from barwise.llm.frames import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node in ``links`` (``a``, ``b``) but the roots.

    Nodes are tied to the smallest node near them, in turn among larger and among smaller neighbours, until nothing
    changes. That takes about as many turns as the logarithm of the component's size, also for long chains.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        large = saved(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        near = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(near.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def pair_blocks(rows: DataFrame, group: str, size: Column, limit: int) -> DataFrame:
    """Copies of ``rows`` such that the rows of one (group, ``left``, ``right``) fit one task.

    A group whose sizes add up to over ``limit`` is cut into parts, and each two parts meet in one block. ``part`` is a
    row's own part: two rows are to be compared where their parts are ``left`` and ``right``. So no pair is missed and
    none is met twice. Most groups are one block with each row once.
    """
    cuts = rows.groupBy(group).agg(F.ceil(F.sum(size) / limit).cast("int").alias("parts")).where("parts > 1")
    cut = rows.join(cuts, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = cut.withColumn("part", F.pmod(F.xxhash64(*[c for c in rows.columns if c != group]), F.col("parts")).cast("int"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return other.withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other")).drop("other", "parts")


class Union:
    """Components of the rows within a task."""

    def __init__(self, size: int):
        self.up = list(range(size))

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)
