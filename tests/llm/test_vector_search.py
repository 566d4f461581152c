import math
import random

import pytest

from rivulet.llm import vector_search
from rivulet.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, cell int, score string"


def whole(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(64 * x) for x in vector]


def expected(rows, asked, k):
    data = [(i, whole(v)) for i, v in rows if i is not None and whole(v) is not None]
    out = set()
    for q, vector in data:
        if asked(q):
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in data if i != q)
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


def search(spark, rows, asked, k):
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA).repartition(3)
    return {tuple(r) for r in top_inner_products(table, table.where(asked), k=k).collect()}


def clusters(seed, n, dims=6, hot=0.4):
    """Vectors around a few centres, a large part around one; many are equal. Quarters are exact as floats."""
    rnd = random.Random(seed)
    centres = [[rnd.randrange(-40, 40) / 4 for _ in range(dims)] for _ in range(8)]
    rows = []
    for i in range(n):
        centre = centres[0] if rnd.random() < hot else rnd.choice(centres)
        rows.append((i, [c + rnd.randrange(3) / 4 for c in centre]))
    return rows


@pytest.mark.parametrize("seed,k,pivots,group,block", [(1, 20, 64, 16_384, 8_192), (2, 3, 5, 7, 50), (3, 1, 1, 1_000, 20), (4, 400, 9, 10, 100)])
def test_same_as_a_search_of_all_pairs(spark, monkeypatch, seed, k, pivots, group, block):
    for name, value in {"PIVOTS": pivots, "GROUP_QUERIES": group, "BLOCK_VECTORS": block}.items():
        monkeypatch.setattr(vector_search, name, value)
    rows = clusters(seed, 300)
    assert search(spark, rows, "vec_id % 5 = 0", k) == expected(rows, lambda i: i % 5 == 0, k)


def test_odd_vectors(spark):
    odd = [None, [None], [1.0, None], [float("nan")], [float("inf"), 1.0], [], [0.0], [-0.0, 0.0], [2.0], [1e30, 1.0], [1.5, 2.5, 3.5], [-1e-3]]
    rows = [(i, v) for i, v in enumerate(odd)] + [(None, [1.0, 1.0]), (100, [3e4, -3e4]), (101, [3e4, 3e4])]
    fits = [(i, v) for i, v in rows if v != [1e30, 1.0]]  # 64e30 has no place in 64 bits
    assert search(spark, rows, "true", 4) == expected(fits, lambda i: True, 4)


def test_large_whole_numbers_are_exact(spark):
    rows = [(i, [float(2**24 - i), float(2**22 + i), 1.0]) for i in range(30)]
    assert search(spark, rows, "vec_id < 9", 5) == expected(rows, lambda i: i < 9, 5)


def test_equal_vectors_and_shared_ids(spark):
    rows = [(i, [1.0, 2.0]) for i in range(50)]
    assert search(spark, rows, "vec_id = 3", 4) == {(3, 1, 0, 20_480), (3, 2, 1, 20_480), (3, 3, 2, 20_480), (3, 4, 4, 20_480)}
    shared = [(1, [1.0]), (1, [2.0]), (2, [1.0]), (2, [3.0])]
    assert search(spark, shared, "vec_id = 1", 3) == {(1, 1, 2, 3 * 2 * 4_096), (1, 2, 2, 3 * 4_096), (1, 3, 2, 2 * 4_096)}


def test_no_data(spark):
    assert search(spark, [], "true", 3) == set()
    assert search(spark, [(1, [1.0])], "true", 3) == set()
    assert search(spark, [(1, [1.0]), (2, [1.0])], "false", 3) == set()


def test_vectors_out_of_reach_are_not_sent(spark, monkeypatch):
    """Far clusters: most data vectors can't be an answer to most query groups."""
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 20)
    sent = []
    needed = vector_search._Space.bound

    def bound(space, cells, noted, n):
        needed(space, cells, noted, n)
        sent.append(space)

    monkeypatch.setattr(vector_search._Space, "bound", bound)
    angle = [2 * math.pi * (i % 8) / 8 for i in range(400)]
    rows = [(i, [10 * math.cos(a) + i / 4_000, 10 * math.sin(a)]) for i, a in enumerate(angle)]
    rows = [(i, [round(x, 2) for x in v]) for i, v in rows]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA)
    top_inner_products(table, table, k=5)
    points = vector_search._whole_vectors(table, "vec_id", "embedding", 64, 2)
    copies = points.mapInArrow(sent[0].needed, "group long, id long, vector binary, norm double").count()
    assert copies < 0.5 * 400 * len(sent[0].members)
