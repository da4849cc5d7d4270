"""Searches over vectors against brute force, on invented vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import hard_negatives, neighbours, vectors
from marquee.llm.hard_negatives import spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"
ODD = [(900, None, 1, "x"), (901, [1.0, None], 1, "x"), (902, [math.nan, 1.0], 1, "x"), (903, [math.inf, 1.0], 1, "x"), (905, [0.0] * 8, 1, "x"),
       (None, [1.0] * 8, 1, "x"), (906, [0.5, 0.25], None, "x"), (907, [0.5, 0.25], 2, "x"), (907, [0.5, 0.25], 2, "x"), (908, [], 2, "x")]


def made_up(size, width=8, groups=6, seed=2):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, width))
    group = rng.integers(0, groups, size)
    points = centres[group] + 0.3 * rng.normal(size=(size, width))
    points[::5] = points[3]  # a fifth are copies of one vector
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return [(i, [float(np.float32(x)) for x in p], int(g % 3), "x") for i, (p, g) in enumerate(zip(points, group))]


def usable(rows, width=8):
    found = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            found[vec_id] = np.array(vector + [0.0] * (width - len(vector))), label
    return found


@pytest.fixture()
def small_blocks(monkeypatch):
    """Many blocks for few rows."""
    monkeypatch.setattr(vectors, "ROWS", 150)
    monkeypatch.setattr(vectors, "QUERIES", 16)


def test_hard_negatives_equal_brute_force(spark, small_blocks):
    rows = made_up(700) + ODD
    got = sorted(tuple(r) for r in hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect())
    whole = {i: (np.floor(256 * v), label) for i, (v, label) in usable(rows).items() if label is not None}
    expected = []
    for anchor, (own, label) in whole.items():
        if anchor % 20:
            continue
        scored = sorted((-int(v @ own), i, other == label) for i, (v, other) in whole.items() if i != anchor)
        for positive, p, _ in [s for s in scored if s[2]][:5]:
            fits = [(i, -score) for score, i, alike in scored if not alike and 30 * -positive <= 100 * -score <= 90 * -positive][:10]
            expected += [(anchor, p, rank, i, -positive, score) for rank, (i, score) in enumerate(fits, 1)]
    assert len(expected) > 500 and got == sorted(expected)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame(made_up(9)[:1], SCHEMA)
    for table in (empty, one):
        assert hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect() == []
        assert neighbours.nearest_neighbours(table, F.col("vec_id") == 0).collect() == []


def test_tree_has_shortest_edges():
    points = np.array([[10.0, 0], [1, 0], [2, 0], [11, 0], [2, 1]])
    assert [(a, p) for a, p, _ in spanning_tree(points)] == [(1, -1), (2, 1), (4, 2), (0, 2), (3, 0)]


def exact_neighbours(rows, every, k):
    own = {i: v for i, (v, _) in usable(rows).items() if v.any()}
    return {(q, rank, i): d for q, v in own.items() if q % every == 0
            for rank, (d, i) in enumerate(sorted((float(np.sqrt(((w - v) ** 2).sum())), i) for i, w in own.items() if i != q)[:k], 1)}


def test_small_tables_are_searched_exactly(spark, small_blocks):
    rows = made_up(400) + ODD
    expected = exact_neighbours(rows, 20, 10)
    got = {tuple(r)[:3]: r.score for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()}
    assert got.keys() == expected.keys() and all(math.isclose(got[k], expected[k], abs_tol=1e-12) for k in got)


@pytest.mark.parametrize("spread", [0.3, 30.0])
def test_recall_beyond_the_sample(spark, monkeypatch, spread):
    """Also for vectors without any structure, where near ones are hardly nearer than others."""
    monkeypatch.setattr(neighbours, "SAMPLE", 200)
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(40, 32))[rng.integers(0, 40, 4000)] + spread * rng.normal(size=(4000, 32))).astype(np.float32)
    rows = [(i, p.tolist(), 0, "x") for i, p in enumerate(points)]
    expected = exact_neighbours(rows, 50, 10)
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert len(got) == len(expected) == 800
    assert len({(r.query_id, r.vec_id) for r in got} & {(q, i) for q, _, i in expected}) >= 0.9 * len(expected)


def test_every_code_within_the_radius_is_found():
    codes = np.random.default_rng(1).integers(0, 1 << 16, (3000, 4)).astype(np.uint16)
    codes[::3] = codes[0] ^ (np.uint16(1) << np.random.default_rng(2).integers(0, 16, (1000, 4)).astype(np.uint16))
    index = neighbours.SubstringIndex(codes)
    for radius in (0, 1, 3, 4, 7, 9, 20, 30, 64):
        apart = np.bitwise_count(codes ^ codes[5]).sum(axis=1)
        assert index.within(codes[5], radius).tolist() == np.flatnonzero(apart <= radius).tolist()
