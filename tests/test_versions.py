import datetime as dt
import random
import threading

import pytest
from pyspark.sql import functions as F

from rivulet.streaming.versions import VersionedLog, VersionedStore

NOON = dt.datetime(2025, 3, 1, 12)


def minutes(n):
    return NOON + dt.timedelta(minutes=n)


def summed(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def log(spark, root, **options):
    return VersionedLog(spark, root, "k string, n bigint", summed, **options)


def part(spark, *rows):
    return spark.createDataFrame(rows, "k string, n bigint")


def content(rows):
    return {r["k"]: r["n"] for r in rows.collect()}


def test_replayed_and_half_written_batches_change_nothing(spark, scratch):
    table = log(spark, scratch)
    assert content(table.read()) == {}
    table.write(part(spark, ("a", 1), ("b", 2)), 0)
    table.write(part(spark, ("a", 10)), 1)
    table.write(part(spark, ("a", 10)), 1)
    part(spark, ("a", 99)).write.parquet(f"{scratch}/parts/batch-2-stopped")  # never named in the manifest
    assert content(table.read()) == {"a": 11, "b": 2}
    table.compact()
    table.write(part(spark, ("a", 10)), 1)
    table.compact()
    table.write(part(spark, ("b", 5)), 2)
    assert content(log(spark, scratch).read()) == {"a": 11, "b": 7}


def test_reader_keeps_its_version_while_others_write(spark, scratch):
    table = log(spark, scratch, compact_every=2)
    table.write(part(spark, ("a", 1)), 0)
    earlier = table.read()
    table.write(part(spark, ("a", 2)), 1)
    table.write(part(spark, ("a", 3)), 2)
    assert content(earlier) == {"a": 1}
    assert content(table.read()) == {"a": 6}


def test_compaction_beside_a_writer(spark, scratch):
    table = log(spark, scratch)
    writer = threading.Thread(target=lambda: [table.write(part(spark, ("a", 1), ("b", i)), i) for i in range(4)])
    writer.start()
    seen = []
    while writer.is_alive():
        table.compact()
        seen.append(content(table.read()).get("a", 0))
    writer.join()
    assert seen == sorted(seen)
    assert content(table.read()) == {"a": 4, "b": 6}


@pytest.mark.parametrize("compact_every", [None, 2])
def test_store_as_of_any_moment(spark, scratch, compact_every):
    rnd = random.Random(4)
    people = [("u0", None), ("u1", minutes(-5)), ("u2", minutes(500)), ("u3", None)]
    base = spark.createDataFrame([(k, "name", v) for k, v in people], "id string, name string, seen timestamp")
    store = VersionedStore(base, scratch, "id", "seen", "recorded", compact_every)
    events = [(f"u{rnd.choice([0, 1, 2, 9])}", minutes(i - rnd.randrange(30)), minutes(i)) for i in range(0, 100, 2)]
    for batch_id, low in enumerate(range(0, 60, 20)):
        store.write(spark.createDataFrame(events[low : low + 20], "id string, seen timestamp, recorded timestamp"), batch_id)

    def expected(before):
        return {k: max([x for x in [v, *(s for i, s, r in events if i == k and r < before)] if x], default=None) for k, v in people}

    now = expected(minutes(1_000))
    assert {r["id"]: r["seen"] for r in store.as_of().collect()} == now
    for at in (0, 20, 81, 99):
        then = expected(minutes(at))
        assert {r["id"]: r["seen"] for r in store.as_of(minutes(at)).collect()} == then
        changed = {r["id"]: (r["seen_then"], r["seen_now"]) for r in store.changes_since(minutes(at)).collect()}
        assert changed == {k: (then[k], now[k]) for k in now if then[k] != now[k]}
