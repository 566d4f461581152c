"""Late-record detection against a brute-force replay in arrival order."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from rivulet.operators.lateness import late_records
from rivulet.operators.messages import decode_pos
from rivulet.plans.message_jobs import pos_watermark_late_rows
from rivulet.sources.tables import read_table

DELAY = dt.timedelta(minutes=10)
FIVE = dt.timedelta(minutes=5)


def _window_end(t):
    start = t - dt.timedelta(minutes=t.minute % 5, seconds=t.second, microseconds=t.microsecond)
    return start + FIVE


def _brute_force(rows):
    """rows: (arrival, partition, offset, event); returns {(partition, offset): late}."""
    out, seen = {}, None
    for arrival, part, off, event in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if event is None:
            continue
        out[(part, off)] = seen is not None and _window_end(event) <= seen - DELAY
        seen = event if seen is None else max(seen, event)
    return out


def test_late_records_match_replay(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(400):
        arrival = base + dt.timedelta(seconds=rnd.randint(0, 3600), microseconds=rnd.choice([0, 500000]))
        lag = rnd.choice([0, 5, 30, 700, 1500, 4000])
        event = None if i % 37 == 0 else (arrival - dt.timedelta(seconds=lag)).replace(microsecond=0)
        rows.append((arrival, i % 3, i, event))
    # Made-up records, including equal arrival times broken by partition and offset.
    rows.append((base + dt.timedelta(seconds=10), 0, 1000, base + dt.timedelta(seconds=5)))
    rows.append((base + dt.timedelta(seconds=10), 1, 1001, base - dt.timedelta(hours=1)))
    df = spark.createDataFrame(rows, "arrival timestamp, p int, o long, event timestamp")
    got = {(r["p"], r["o"]): r["late"] for r in late_records(df, "event", ["arrival", "p", "o"], DELAY, "5 minutes").collect()}
    assert got == _brute_force(rows)


def test_late_rows_job_matches_replay(spark, sf001):
    decoded = decode_pos(read_table(spark, sf001, "pos_msgs"), keep=["kafka_ts", "kafka_partition", "kafka_offset"])
    rows = [(r[0].replace(tzinfo=None), r[1], r[2], r[3]) for r in
            decoded.select("kafka_ts", "kafka_partition", "kafka_offset", "create_date").collect()]
    expected_late = _brute_force(rows)
    events = {(p, o): e for _, p, o, e in rows if e is not None}
    expected = Counter()
    for key, late in expected_late.items():
        end = _window_end(events[key])
        expected[(end, "records")] += 1
        expected[(end, "late")] += int(late)
    got = pos_watermark_late_rows(spark, sf001).collect()
    assert sum(r["records"] for r in got) == len(expected_late)
    for r in got:
        end = r["window_end"]
        assert (r["records"], r["late_records"]) == (expected[(end, "records")], expected[(end, "late")])
