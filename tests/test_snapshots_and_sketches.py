import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.operators.graph import triangle_counts
from rivulet.operators.sketches import merge_sketches, rolling_distinct
from rivulet.operators.snapshots import apply_changes, snapshot_changes


def test_changes_lead_from_one_snapshot_to_the_other_and_back(spark):
    rnd = random.Random(1)
    schema = "id string, n int, change string"
    before, after = ([(rnd.choice("abc"), rnd.choice([1, 2, None]), rnd.choice(["x", None])) for _ in range(60)] for _ in range(2))
    old, new = spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)
    old, new = (t.withColumnRenamed("change", "note") for t in (old, new))
    changes = snapshot_changes(old, new)
    got = Counter({tuple(r)[2:]: r["copies"] * (1 if r["change"] == "inserted" else -1) for r in changes.collect()})
    wanted = Counter(after)
    wanted.subtract(Counter(before))
    assert got == {row: n for row, n in wanted.items() if n}
    assert Counter(tuple(r) for r in apply_changes(old, changes).collect()) == Counter(after)
    assert Counter(tuple(r) for r in apply_changes(new, changes, undo=True).collect()) == Counter(before)
    assert snapshot_changes(old, old).count() == 0


@pytest.mark.parametrize("spans", [{"a": 1, "b": 5}, {"a": 3, "b": 40}])
def test_rolling_counts_across_blocks(spark, spans):
    rnd = random.Random(2)
    seen = [(rnd.randrange(60), rnd.randrange(30)) for _ in range(150)]
    events = spark.createDataFrame(seen, "hour bigint, who int")
    parts = [events.where(F.col("who") % 2 == i).groupBy("hour").agg(F.hll_sketch_agg("who").alias("seen")) for i in (0, 1)]
    got = {r["hour"]: (r["a"], r["b"]) for r in rolling_distinct(merge_sketches(parts[0].unionByName(parts[1])), spans).collect()}
    # Sketches of so few values are exact.
    assert got == {h: tuple(len({w for x, w in seen if h - n < x <= h}) for n in spans.values()) for h, _ in seen}


@pytest.mark.parametrize("seed,nodes,links", [(1, 12, 60), (2, 40, 120), (3, 5, 3)])
def test_triangles(spark, seed, nodes, links):
    rnd = random.Random(seed)
    edges = [(f"n{rnd.randrange(nodes)}", rnd.choice(["hub", f"n{rnd.randrange(nodes)}"])) for _ in range(links)] + [("alone", "alone")]
    near = {n: {b if a == n else a for a, b in edges if n in (a, b) and a != b} for e in edges for n in e}
    expected = {}
    for node, around in near.items():
        triangles = sum(b in near[a] for a in around for b in around if a < b)
        pairs = len(around) * (len(around) - 1) // 2
        expected[node] = (len(around), triangles, triangles / pairs if pairs else None)
    got = triangle_counts(spark.createDataFrame(edges, "a string, b string"), "a", "b").collect()
    assert len(got) == len(expected) and {r["node"]: tuple(r)[1:] for r in got} == expected
