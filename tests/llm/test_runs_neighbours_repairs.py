"""Periodic runs, nearest vectors and conversation repairs against plain searches, on rows made up here."""

import hashlib
import heapq
import random

import numpy as np
import pytest

from barwise.llm import kmeans_tree, periodic_runs, turn_repair


def plain_runs(words, least=12):
    """Every stretch in which words one period apart are equal, for all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng, size):
    words = [rng.choice("abcd"[: rng.choice([1, 2, 2, 3, 4])]) for _ in range(size)]
    if words and rng.random() < 0.4:
        start = rng.randrange(size)
        period = rng.randint(1, max(1, (size - start) // 2))
        words = [words[k] if k < start else words[start + (k - start) % period] for k in range(size)]
    if rng.random() < 0.2:
        words = ["a", "b"] * rng.randint(1, 30) + ["b", "a"] * rng.randint(1, 30)
    return words


def test_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(1)
    texts = [" ".join(repetitive(rng, rng.randint(0, 60))) for _ in range(1500)]
    texts += [None, "", " \n", "ü " * 12, "x\x00y " * 40, "one word " * 3, " a\tb\nc " * 5000, "z" * 50_000]
    docs = spark.createDataFrame([(k if k % 9 else None, t, "clash", k) for k, t in enumerate(texts)], "doc_id long, text string, runs string, row int")
    found = periodic_runs.periodic_runs(docs.coalesce(1)).collect()
    assert len(found) == len(texts)
    for row, text in zip(found, texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 3)]
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in again).decode()
        assert ([tuple(r) for r in row["runs"]], row["n_words"], row["collapsed"]) == (runs, len(words), kept)
    assert periodic_runs.run_report(docs.where("false")).count() == 0


def test_run_report_names_the_longest_run(spark):
    text = "a b " * 10 + "c d e f " + "g h i " * 8
    row = periodic_runs.run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 2, 24, 24, 3, 8000)
    assert row[0]["runs_sha256"] == hashlib.sha256(b"0,20,2\n24,24,3\n").hexdigest()
    assert row[0]["collapsed_sha256"] == hashlib.sha256(b"a b c d e f g h i").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, empty, empty)


@pytest.mark.parametrize("clusters", [12, 3000])
def test_nearest_vectors_against_all_pairs(spark, monkeypatch, clusters):
    monkeypatch.setattr(kmeans_tree, "LEAF_ROWS", 60)
    monkeypatch.setattr(kmeans_tree, "BLOCK_ROWS", 100)
    monkeypatch.setattr(kmeans_tree, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(clusters, 12))[rng.integers(0, clusters, 2500)] + 0.3 * rng.normal(size=(2500, 12)), np.ones((500, 12))])
    odd = [None, [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(k, p) for k, p in enumerate([*points.tolist(), *odd])] + [(None, [1.0] * 12)]
    found = {}
    for r in kmeans_tree.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), kmeans_tree.F.col("id") % 7 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["score"], r["id"])
    hits = total = 0
    for query in range(0, 3000, 7):
        apart = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        true = [(apart[k], k) for k in np.lexsort((np.arange(3000), apart))[:10]]
        own = [found[query][rank] for rank in range(1, 11)]
        assert own == sorted(own) and all(score == apart[k] for score, k in own)
        if query >= 2500:
            assert own == true
        hits, total = hits + len(set(own) & set(true)), total + 10
    assert hits >= 0.9 * total
    assert set(found) == set(range(0, 3000, 7))


def test_few_vectors_get_all_others(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 4.0]), (2, [1.0, 0.0]), (3, [5.0])], "vec_id long, embedding array<float>")
    found = kmeans_tree.nearest_vectors(rows, kmeans_tree.F.col("id") % 3 == 0).orderBy("query_id", "rank")
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert kmeans_tree.nearest_vectors(rows.where("false"), kmeans_tree.F.col("id") == 0).count() == 0


def plain_repair(rows):
    """All repairs in order of cost and then edits, until one is complete."""
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, edits, at, state, kept = heapq.heappop(waiting)
        if at == len(rows) and state in ("", "a"):
            return cost, edits, kept, faults
        if (at, state) in done:
            continue
        done.add((at, state))
        wanted = "assistant" if state == "u" else "user"
        heapq.heappush(waiting, (cost + 5, edits + "I", at, wanted[0], (*kept, f"{wanted}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, state, kept))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + 5 * (faults[at] == "truncated")
                heapq.heappush(waiting, (more + 1, edits + "R", at + 1, wanted[0], (*kept, f"{wanted}:{text}")))
                if role[:1] == wanted[0] or (role[:1], state) == ("s", ""):
                    heapq.heappush(waiting, (more, edits + "K", at + 1, role[:1], (*kept, f"{role}:{text}")))


@pytest.mark.parametrize("block", [2000, 3])
def test_repairs_equal_a_search_of_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", block)
    rng = random.Random(2)
    # Made-up chat turns.
    texts = ["Hello.", "Why?", "cut off", "", " \n", "Yes! ", "One. Two", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [(c if c else None, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts), "clash") for c in range(300) for _ in range(rng.randint(1, 12))]
    rows += [(999, k, "ua"[k % 2], f"{k}.", "clash") for k in range(5001)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {r["conv_id"]: r for r in turn_repair.repair_report(table).collect()}
    groups = {}
    for conv, turn, role, text, _ in rows:
        groups.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert set(found) == set(groups)
    for conv, own in groups.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        cost, edits, kept, faults = plain_repair(own)
        row, turns = found[conv], {t for t, _, _ in own if t is not None}
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, edits, hashlib.sha256("\n".join(kept).encode()).hexdigest())
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert row["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
    assert turn_repair.repair_report(table.where("false")).count() == 0
