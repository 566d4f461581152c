"""Stream-stream joins of impressions and clicks, on made-up ad records written as a topic table."""

import datetime as dt
import json

from pyspark.sql import functions as F

from rivulet.plans.stream_jobs import impression_click_matches, impression_click_within_5min

UTC = dt.timezone.utc
RECORD_SCHEMA = ("record_id long, topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                 "msg_key binary, msg_value binary")


def _write_ads(spark, folder):
    def rec(i, topic, body):
        return (i, topic, 0, i, dt.datetime(2025, 3, 1, 12, tzinfo=UTC), None, bytearray(json.dumps(body).encode()))

    impressions = [
        {"placement_id": "1", "uuid": "u1", "create_date": "2025-03-01 10:00:00", "campaign": "c1"},
        {"placement_id": "2", "uuid": "u2", "create_date": "2025-03-01 10:00:00", "campaign": "c1"},
        {"placement_id": "3", "uuid": "u3", "create_date": "2025-03-01 10:00:00", "campaign": "c2"},
        {"placement_id": "4", "uuid": None, "create_date": "2025-03-01 10:00:00", "campaign": "c2"},
        {"placement_id": "5", "uuid": "u5", "create_date": "not-a-date", "campaign": "c2"},
        {"placement_id": "6", "uuid": "u6", "create_date": "2025-03-01 11:00:00", "campaign": None},
    ]
    clicks = [
        {"placement_id": "1", "uuid": "u1", "create_date": "2025-03-01 10:00:00"},
        {"placement_id": "1", "uuid": "u1", "create_date": "2025-03-01 10:05:00"},
        {"placement_id": "2", "uuid": "u2", "create_date": "2025-03-01 10:05:01"},
        {"placement_id": "3", "uuid": "u3", "create_date": "2025-03-01 09:59:59"},
        {"placement_id": "9", "uuid": "u9", "create_date": "2025-03-01 10:01:00"},
        {"placement_id": "5", "uuid": "u5", "create_date": "2025-03-01 10:01:00"},
    ]
    rows = [rec(i, "impression", b) for i, b in enumerate(impressions)]
    rows += [rec(100 + i, "click", b) for i, b in enumerate(clicks)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/ad_msgs.parquet")


def test_interval_left_join_releases_every_impression(spark, scratch):
    _write_ads(spark, scratch)
    got = sorted((r["placement_id"], r["impr_uuid"], r["click_date"] is not None) for r in impression_click_within_5min(spark, scratch).collect())
    assert got == sorted([
        ("1", "u1", True), ("1", "u1", True),
        ("2", "u2", False), ("3", "u3", False), ("4", None, False), ("5", "u5", False), ("6", "u6", False),
    ])


def test_inner_join_on_uuid_alone(spark, scratch):
    _write_ads(spark, scratch)
    got = sorted((r["uuid"], r["click_placement_id"]) for r in impression_click_matches(spark, scratch).collect())
    assert got == [("u1", "1"), ("u1", "1"), ("u2", "2"), ("u3", "3"), ("u5", "5")]


def test_inner_join_with_optional_time_bound(spark, scratch):
    from rivulet.streaming.joins import match_on_key
    from rivulet.streaming.sinks import run_until_caught_up, start

    # Made-up impressions and clicks as two small record folders.
    base = dt.datetime(2025, 3, 1, 10)
    impr = [("u1", base), ("u2", base)]
    clicks = [("u1", base + dt.timedelta(minutes=4)), ("u2", base + dt.timedelta(minutes=6)), ("u1", base - dt.timedelta(minutes=1))]
    spark.createDataFrame(impr, "uuid string, t timestamp").write.parquet(f"{scratch}/i")
    spark.createDataFrame(clicks, "uuid string, t timestamp").write.parquet(f"{scratch}/c")
    li = spark.readStream.schema("uuid string, t timestamp").parquet(f"{scratch}/i")
    rc = spark.readStream.schema("uuid string, t timestamp").parquet(f"{scratch}/c")
    pairs = match_on_key(li, rc, "uuid", "t", "t", "10 minutes", "10 minutes", within=dt.timedelta(minutes=5))
    out = pairs.select(F.col("l.uuid").alias("uuid"), F.col("r.t").alias("click"))
    run_until_caught_up(start(out, f"{scratch}/ck", output_mode="append", format="parquet", path=f"{scratch}/o",
                              trigger={"availableNow": True}))
    got = [(r["uuid"], r["click"]) for r in spark.read.parquet(f"{scratch}/o").collect()]
    assert got == [("u1", base + dt.timedelta(minutes=4))]
