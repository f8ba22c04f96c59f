"""Web archives in a round trip, near-duplicate vectors against all pairs, and components of long chains."""

import numpy as np
import pytest

from barwise.llm import components, vector_forest, warc
from barwise.storage import run_folder


@pytest.mark.parametrize("least", [0, 5])
def test_archives_round_trip_over_any_ranges(spark, least):
    texts = [None, "", "abc", "abc", "a long payload \x1f\x8b\x08 " * 500, "a long payload \x1f\x8b\x08 " * 500, "ü"]
    pages = spark.createDataFrame([(k, None if k % 2 else f"http://a.example/{k} ü\n", t) for k, t in enumerate(texts)], "page_id long, url string, html string")
    files = warc.write_archives(pages, run_folder(spark, "test"), least)
    small, whole = (sorted(map(tuple, warc.read_archives(files, n).collect()), key=str) for n in (97, 1 << 20))
    assert small == whole and len(whole) == len(texts)
    for name, _, kind, first, digest, size, payload in whole:
        text = (texts[int(name[10:-1])] or "").encode()
        same = [k for k, t in enumerate(texts) if (t or "").encode() == text]
        revisit = len(text) >= least and int(name[10:-1]) != same[0]
        assert (kind, first) == (("revisit", f"<urn:page:{same[0]}>") if revisit else ("response", None))
        assert (digest, size, payload) == (warc.digest_of(text), len(text), None if revisit else text)


def test_near_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF_ROWS", 60)
    monkeypatch.setattr(vector_forest, "BLOCK_ROWS", 80)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    points = [(centres[k % 60] + rng.normal(size=16) * 0.05 * (k % 4)).tolist() for k in range(400)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(k, p, None if k == 7 else k % 2) for k, p in enumerate([*points, *odd])]
    found = {r["id"]: r for r in vector_forest.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2) & ~np.eye(400, dtype=bool)
    near[7], near[:, 7] = False, False
    links = np.array([found[k]["links"] for k in range(400)])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.95 * near.sum()
    assert all((found[k]["links"], found[k]["component"]) == (0, k) for k in [7, *range(400, 405)])
    assert len(found) == 405


def test_vectors_of_every_length_are_compared(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF_ROWS", 60)
    rng = np.random.default_rng(5)
    points = []
    for width, pairs in ((8, 100), (12, 50), (3, 1)):
        for centre in np.eye(width)[rng.integers(0, width, pairs)] + rng.normal(size=(pairs, width)):
            points += [centre.tolist(), (centre * 2 + 1e-4).tolist()]
    found = {r["id"]: r for r in vector_forest.near_vectors(spark.createDataFrame([(k, p, 1) for k, p in enumerate(points)], "vec_id long, embedding array<double>, label int")).collect()}
    for k, point in enumerate(points):
        near = [j for j, other in enumerate(points) if j != k and len(other) == len(point) and np.dot(point, other) >= 0.98 * np.linalg.norm(point) * np.linalg.norm(other)]
        assert k ^ 1 in near and found[k]["links"] == len(near)


def test_more_vectors_hardly_meet_in_more_leaves():
    rng = np.random.default_rng(4)
    points = vector_forest.unit(rng.normal(size=(8_000, 64)))
    labels = np.arange(8_000) % 10
    copies = []
    for total in (50_000, 800_000):
        rows = [(p.tolist(), k) for p, k in zip(points, labels.tolist())]
        tree = vector_forest.forest(rows, total, 64, 0.98, seed=3)[0]
        copies.append(len(vector_forest.leaves(tree, points)[0]) / len(points))
    assert copies[0] < 2.5 and copies[1] < 2 * copies[0]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(5, k) for k in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (9, 9)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.components(links).collect()}
    assert found == {k + 1: 100 for k in range(100, 160)} | {k: 5 for k in range(200, 260)}
    assert components.components(links.where("false")).count() == 0
