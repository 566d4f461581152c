import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from rivulet.plans.login_jobs import (
    BOUNDED, LoginSessions, login_users_rolling, start_login_sessions, start_login_silence_alerts,
)
from rivulet.streaming.sinks import run_until_caught_up
from tests.oracle import duckdb_rows
from rivulet.plans.message_jobs import LOGINS_DECODED_SQL

START = dt.datetime(2025, 3, 1)
HOUR = dt.timedelta(hours=1)
RECORDS = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key binary, msg_value binary"


def arrive(spark, folder, logins):
    """Adds made-up login records to the topic's folder."""
    rows = [
        ("login_event", 0, i, START, None, bytearray(json.dumps({"login_id": user, "create_date": f"{at:%Y-%m-%d %H:%M:%S}"}), "utf-8"))
        for i, (user, at) in enumerate(logins)
    ]
    spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(f"{folder}/login_msgs.parquet")


def test_silence_is_reported_once_when_its_time_is_up(spark, scratch):
    def alerts():
        run_until_caught_up(start_login_silence_alerts(spark, scratch, f"{scratch}/alerts", f"{scratch}/checkpoint", trigger=BOUNDED))
        rows = spark.read.schema("login_id string, last_login timestamp").parquet(f"{scratch}/alerts").collect()
        return sorted((r["login_id"], (r["last_login"] - START) / HOUR) for r in rows)

    # "edge" returns after exactly a day, which is no silence yet.
    arrive(spark, scratch, [("gone", START), ("edge", START), ("edge", START + 24 * HOUR), ("busy", START + 24 * HOUR)])
    assert alerts() == []
    arrive(spark, scratch, [("busy", START + 24.5 * HOUR)])
    assert alerts() == [("gone", 0)]
    # Nobody comes back, but time goes on; the query was stopped meanwhile.
    arrive(spark, scratch, [("gone", START + 30 * HOUR), ("other", START + 60 * HOUR)])
    assert alerts() == [("busy", 24.5), ("edge", 24), ("gone", 0), ("gone", 30)]


def test_sessions_do_not_depend_on_batches(spark, scratch):
    rnd = random.Random(8)
    logins = [(rnd.choice("aaab"), START + dt.timedelta(minutes=rnd.randrange(900))) for _ in range(80)]
    found = []
    for name, parts in (("one", 1), ("many", 4)):
        sessions = LoginSessions(spark, f"{scratch}/{name}/sessions", compact_every=2)
        for i in range(parts):
            arrive(spark, f"{scratch}/{name}", logins[i::parts])
            run_until_caught_up(start_login_sessions(spark, f"{scratch}/{name}", sessions, f"{scratch}/{name}/checkpoint", BOUNDED))
        found.append(sorted(tuple(r) for r in sessions.read().collect()))
    assert found[0] == found[1]
    assert sum(r[3] for r in found[0]) == len(logins)


def test_rolling_users_within_the_stated_error(spark, sf001):
    _, logins = duckdb_rows(sf001, f"SELECT login_id, create_date FROM ({LOGINS_DECODED_SQL}) WHERE login_id IS NOT NULL AND create_date IS NOT NULL")
    users = defaultdict(set)
    for user, at in logins:
        users[at.replace(minute=0, second=0)].add(user)
    rows = {r["hour_start"]: r for r in login_users_rolling(spark, sf001).collect()}
    assert set(rows) == set(users)
    for hour, row in rows.items():
        for name, hours in (("users_24h", 24), ("users_7d", 168)):
            exact = len(set().union(*(seen for h, seen in users.items() if hour - hours * HOUR < h <= hour)))
            assert row[name] == pytest.approx(exact, rel=0.05)
