import datetime as dt
import random

import pytest

from rivulet.operators.asof import asof_join
from rivulet.operators.ranks import rank_by

START = dt.datetime(2025, 3, 1, 23)


def rows(rnd, n, groups):
    return [
        (i, rnd.choice(groups), None if rnd.random() < 0.05 else START + dt.timedelta(minutes=rnd.randrange(300))) for i in range(n)
    ]


@pytest.mark.parametrize("seed,bucket", [(1, 30), (2, 1), (3, 10_000)])
def test_latest_earlier_row_of_the_group(spark, seed, bucket):
    rnd = random.Random(seed)
    clicks, shown = rows(rnd, 300, ["hot", "hot", "hot", "b", None]), rows(rnd, 60, ["hot", "b", "c", None])
    left = spark.createDataFrame(clicks, "click bigint, place string, at timestamp")
    right = spark.createDataFrame(shown, "id bigint, place string, seen timestamp")
    got = asof_join(left, right, "place", "at", "seen", "id", ["id", "seen"], dt.timedelta(minutes=bucket)).collect()
    expected = set()
    for i, place, at in clicks:
        earlier = [(t, s) for s, p, t in shown if None not in (place, at, t) and p == place and t <= at]
        best = max(earlier, default=(None, None))
        expected.add((i, place, at, best[1], best[0]))
    assert len(got) == len(clicks) and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("range_values", [1, 3, 1_000_000])
def test_rank_and_percentile(spark, range_values):
    rnd = random.Random(range_values)
    values = [None if rnd.random() < 0.1 else rnd.choice([5, 5, rnd.randrange(-20, 20)]) for _ in range(120)]
    table = spark.createDataFrame(list(enumerate(values)), "id bigint, v bigint")
    known = [v for v in values if v is not None]
    expected = {
        i: (None, None) if v is None else (1 + sum(x > v for x in known), 100 * sum(x <= v for x in known) / len(known)) for i, v in enumerate(values)
    }
    got = rank_by(table, "v", range_values).collect()
    assert len(got) == len(values) and {r["id"]: (r["rank"], pytest.approx(r["percentile"]) if r["rank"] else None) for r in got} == expected


def test_rank_without_values(spark):
    table = spark.createDataFrame([(1, None)], "id bigint, v bigint")
    assert [tuple(r) for r in rank_by(table, "v").collect()] == [(1, None, None, None)]
    assert rank_by(table.limit(0), "v").count() == 0
