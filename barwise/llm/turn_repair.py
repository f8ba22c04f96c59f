"""Cheapest repair of damaged conversations.

A conversation should be an optional system turn and then pairs of a user's and an assistant's turn. Faulty turns are
deleted, given another role, or completed by inserted ones, at the least total cost. This is a shortest path in a lattice
whose nodes are (turns dealt with, state of the sequence so far), with a small whole cost on each arc.

An auction finds it. Every node has a price, a lower bound of its distance from the goal. A path grows from an origin along
its cheapest arc as long as prices allow, and shrinks where a node's price can rise. It ends at a node whose price is known
to be final, and then the prices along the path are final too. With final prices, an arc whose cost equals the fall in
price ("tight") lies on a shortest path. Following tight arcs by their smallest letter gives the first of the cheapest repairs.

Long conversations are cut into blocks. Each block is reduced to its costs from every state to every other one, the
blocks of a conversation form a lattice of the same kind, and an auction picks the states between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from barwise.llm.frames import saved

#: Turns in one block.
BLOCK_TURNS = 2_000
WHITE = " \t\n\x0b\x0c\r"
#: States of the repaired sequence: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Initials that may follow each state.
ALLOWED = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
FAULTS = {"-": "blank", "=": "duplicate"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = float("inf")

#: An arc: its label (smaller labels are preferred), its cost and the node it leads to.
Arc = tuple[object, float, int]


def auction(arcs: list[list[Arc]], goal: int, hopeless: set[int]) -> list[float]:
    """Final prices of all nodes: their distances from ``goal``. ``hopeless`` nodes are known not to reach it.

    Origins take their turns from the last node to the first, so that paths soon meet final prices.
    """
    price = [NEVER if node in hopeless else 0.0 for node in range(len(arcs))]
    final = set(hopeless) | {goal}
    for origin in range(len(arcs) - 1, -1, -1):
        path = [origin]
        while path[-1] not in final:
            node = path[-1]
            cost, ahead = min(((cost + price[to], to) for _, cost, to in arcs[node]), default=(NEVER, node))
            if price[node] < cost:
                price[node] = cost
                if len(path) > 1:
                    path.pop()
            elif cost == NEVER:
                final.add(node)
            else:
                path.append(ahead)
        final.update(path)
    return price


def traced(arcs: list[list[Arc]], price: list[float], origin: int, goal: int) -> list[Arc]:
    """The tight arcs from ``origin`` to ``goal`` with the smallest labels."""
    found = []
    while origin != goal:
        found.append(min(arc for arc in arcs[origin] if arc[1] + price[arc[2]] == price[origin]))
        origin = found[-1][2]
    return found


def edits(codes: str) -> list[list[Arc]]:
    """The lattice of some turns. A code is the initial of the role: upper-case if the text is truncated, and ``-`` or ``=`` if the turn must go, being blank or a duplicate."""
    arcs: list[list[Arc]] = []
    for k, code in enumerate(codes):
        for state in range(4):
            here, after = 4 * k, 4 * k + 4
            own: list[Arc] = [("D", DELETE, after + state), ("I", INSERT, here + FOLLOWING[state])]
            if code not in FAULTS:
                extra = TRUNCATED * code.isupper()
                own.append(("R", REROLE + extra, after + FOLLOWING[state]))
                if code.lower() in ALLOWED[state]:
                    own.append(("K", extra, after + ALLOWED[state][code.lower()]))
            arcs.append(own)
    return arcs + [[] for _ in range(4)]


@lru_cache(maxsize=20_000)
def crossings(codes: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and edits of the best way through some turns, from each state to each state that can be reached from it."""
    arcs, found = edits(codes), {}
    for end in range(4):
        # Nothing leads back to the empty sequence or to the system turn.
        hopeless = {node for node in range(len(arcs)) if end < USER and node % 4 > end} | {len(arcs) - 4 + s for s in range(4) if s != end}
        price = auction(arcs, len(arcs) - 4 + end, hopeless)
        for start in range(4):
            if price[start] < NEVER:
                found[start, end] = int(price[start]), "".join(arc[0] for arc in traced(arcs, price, start, len(arcs) - 4 + end))
    return found


def ways(codes: pd.Series) -> pd.Series:
    """For each block its crossings as (start, end, cost, place of the edits in alphabetical order), without the edits."""
    found = []
    for text in codes:
        known = crossings(text)
        order = {own: k for k, own in enumerate(sorted({own for _, own in known.values()}))}
        found.append([(start, end, cost, order[own]) for (start, end), (cost, own) in known.items()])
    return pd.Series(found)


def states(blocks: list[list[tuple[int, int, int, int]]]) -> list[int]:
    """The state before each block and after the last one, on the first of the cheapest ways through a conversation."""
    arcs: list[list[Arc]] = [[] for _ in range(4 * len(blocks) + 5)]
    for k, block in enumerate(blocks):
        for start, end, cost, label in block:
            arcs[4 * k + start].append((label, cost, 4 * k + 4 + end))
    goal = len(arcs) - 1
    for end, missing in enumerate((0, 2, 1, 0)):
        arcs[goal - 4 + end].append((0, missing * INSERT, goal))
    return [0, *(arc[2] % 4 for arc in traced(arcs, auction(arcs, goal, set()), 0, goal)[:-1])]


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for blocks in batch.column("blocks").to_pylist():
            passed = states([[tuple(way.values()) for way in b["ways"]] for b in blocks])
            rows += [(b["block"], passed[k], passed[k + 1], k + 1 == len(blocks)) for k, b in enumerate(blocks)]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "start", "end", "last"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, in order. Inserted turns have no place."""
    for batch in batches:
        found: list[tuple] = []
        for row in batch.to_pylist():
            state, own = row["start"], iter(zip(row["codes"], row["places"]))
            missing = {SYSTEM: "II", USER: "I"}.get(row["end"], "") if row["last"] else ""
            for step, edit in enumerate(crossings(row["codes"])[row["start"], row["end"]][1] + missing):
                code, place = ("", None) if edit == "I" else next(own)
                if edit != "D":
                    state = ALLOWED[state][code.lower()] if edit == "K" else FOLLOWING[state]
                role = {USER: "user", ASSISTANT: "assistant"}[state] if edit in "RI" else None
                found.append((row["conv"], row["block"], step, edit, FAULTS.get(code, "truncated" if code.isupper() else None), role, place))
        columns = list(zip(*found)) or [[]] * 7
        kinds = (batch.schema.field("conv").type, pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv", "block", "step", "edit", "fault", "new_role", "place"])


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn and what becomes of it, with the inserted turns.

    Returns ``conv``, ``block`` and ``step`` (their order within the conversation), ``turn``, ``fault``, ``edit``, ``old_role``,
    ``role`` and ``text``. Turns are taken by number, null first, and equal numbers by role and text. A null role or text
    counts as one space. The first fault counts: ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated``
    (does not end in ``.``, ``!`` or ``?``). Edits are K (keep, free), R (make it the user's or assistant's turn, 1), D (delete,
    2; blank and duplicate turns must go) and I (insert an empty turn, 5); a truncated turn that stays costs 5 more. Of the
    cheapest repairs, the alphabetically first is taken. Turns of a null conversation form one conversation.
    """
    rows = turns.select(
        turns[conv_col].alias("conv"), turns[turn_col].alias("turn"),
        F.coalesce(turns[role_col], F.lit(" ")).alias("role"), F.coalesce(turns[text_col], F.lit(" ")).alias("text"),
    )
    order = ["conv", "turn", "role", "text"]
    # Sorted over all tasks, so that a conversation of any size is spread, and numbered in that order.
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    rows = saved(sorted_rows, "turns")
    firsts = rows.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("fresh"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    judged = rows.select("conv", "place", end.alias("end"), known.alias("initial")).join(firsts, "place", "left")
    code = F.when(F.col("end") == "", "-").when(F.col("fresh").isNull(), "=").when(F.col("end").isin(".", "!", "?"), F.col("initial")).otherwise(F.upper("initial"))

    own = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    blocks = judged.groupBy("conv", F.expr(f"place div {BLOCK_TURNS}")).agg(F.min("place").alias("block"), own.alias("own"))
    blocks = saved(blocks.select("conv", "block", F.col("own.place").alias("places"), F.array_join("own.code", "").alias("codes")), "blocks")
    way = F.pandas_udf(ways, "array<struct<start: int, end: int, cost: int, label: int>>")
    chains = blocks.select("conv", "block", way("codes").alias("ways")).groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", "ways"))).alias("blocks"))
    picked = chains.select("blocks").mapInArrow(_picked, "block long, start int, end int, last boolean")
    listed = StructType([blocks.schema["conv"], *StructType.fromDDL("block long, step int, edit string, fault string, new_role string, place long")])
    edited = blocks.join(picked, "block").mapInArrow(_listed, listed)
    return edited.join(rows.drop("conv"), "place", "left").select(
        "conv", "block", "step", "turn", "fault", "edit", F.col("role").alias("old_role"),
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Summary:
    """What is reported of one conversation, taken in turn by turn."""

    def __init__(self):
        self.counts, self.edits, self.digest = dict.fromkeys(COUNTS, 0), [], hashlib.sha256()
        self.turn = self.role = None
        self.some = False

    def add(self, turn, fault, edit, old_role, role, text) -> None:
        self.edits.append(edit)
        self.counts["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if fault:
            self.counts[fault] += 1
            self.counts["cost"] += TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            self.counts["illegal"] += self.role is not None and (self.role + old_role[:1]) not in ("su", "ua", "au")
            self.role = old_role[:1]
            if turn is not None:
                self.counts["gaps"] += max(0, turn - self.turn - 1) if self.turn is not None else 0
                self.turn = turn
        if edit != "D":
            self.digest.update(f"{chr(10) * self.some}{role}:{text}".encode())
            self.some = True


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted edits to one row per conversation; only the conversation at hand is held, without its texts."""
    last, own = None, None
    for batch in batches:
        kind, done = batch.schema.field("conv").type, []
        for conv, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if own is None or conv != last:
                done += [(last, own)] if own else []
                last, own = conv, Summary()
            own.add(*edit)
        yield _rows(done, kind)
    if own:
        yield _rows([(last, own)], kind)


def _rows(done: list[tuple[object, Summary]], kind: pa.DataType) -> pa.RecordBatch:
    counts = [pa.array([own.counts[name] for _, own in done], pa.int64()) for name in COUNTS]
    texts = [pa.array(column, pa.string()) for column in (["".join(own.edits) for _, own in done], [own.digest.hexdigest() for _, own in done])]
    return pa.RecordBatch.from_arrays([pa.array([conv for conv, _ in done], kind), *counts, *texts], ["conv", *COUNTS, "audit", "repaired_sha256"])


def repair_report(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: missing turn numbers, faults, neighbouring roles out of order, and the cheapest repair.

    ``audit`` lists the edits' initials, and ``repaired_sha256`` is a digest of the repaired turns as ``role:text`` lines. A digest
    has to be taken in order, so one task reads all turns of a conversation, but holds only one of them at a time.
    """
    edits = repaired_turns(turns, conv_col, turn_col, role_col, text_col)
    rows = edits.repartition("conv").sortWithinPartitions("conv", "block", "step").select("conv", "turn", "fault", "edit", "old_role", "role", "text")
    fields = ", ".join(f"{name} long" for name in COUNTS)
    found = rows.mapInArrow(_summed, StructType([rows.schema["conv"], *StructType.fromDDL(f"{fields}, audit string, repaired_sha256 string")]))
    return found.withColumnRenamed("conv", conv_col)
