import datetime as dt
import random

import pytest

from rivulet.operators.sessions import as_sessions, daily_peak, merge_sessions

HALF_HOUR = dt.timedelta(minutes=30)
START = dt.datetime(2025, 3, 1, 20)


def events(seed, n=250, keys="aaab"):
    rnd = random.Random(seed)
    return [(rnd.choice(keys), START + dt.timedelta(minutes=rnd.choice([1, 10, 30]) * rnd.randrange(200))) for _ in range(n)]


def sessions(rows):
    out = []
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key)
        first = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > HALF_HOUR:
                out.append((key, times[first], times[i - 1], i - first))
                first = i
    return sorted(out)


@pytest.mark.parametrize("seed,keys", [(1, "aaab"), (2, "abcdefgh"), (3, "a")])
def test_merged_in_any_order(spark, seed, keys):
    rows = events(seed, 120, keys)
    parts = [merge_sessions(as_sessions(spark.createDataFrame(rows[i::3], "k string, t timestamp"), "k", "t"), "k", HALF_HOUR) for i in range(3)]
    merged = merge_sessions(merge_sessions(parts[0].unionByName(parts[2]), "k", HALF_HOUR).unionByName(parts[1]), "k", HALF_HOUR)
    assert sorted(tuple(r) for r in merged.collect()) == sessions(rows)


def test_a_late_event_joins_two_sessions(spark):
    def at(*hours):
        return as_sessions(spark.createDataFrame([("a", START + h * dt.timedelta(hours=1)) for h in hours], "k string, t timestamp"), "k", "t")

    apart = merge_sessions(at(0, 1), "k", HALF_HOUR)
    assert apart.count() == 2
    assert [tuple(r) for r in merge_sessions(apart.unionByName(at(0.5)), "k", HALF_HOUR).collect()] == [("a", START, START + dt.timedelta(hours=1), 3)]


def peaks(rows, stay):
    """Looks at every minute, as all times are whole minutes."""
    out = {}
    moment = min(t for _, t in rows)
    moment = moment.replace(hour=0, minute=0)
    while moment < max(t for _, t in rows) + stay:
        active = len({k for k, t in rows if t <= moment < t + stay})
        if active > out.get(moment.date(), (0, None))[0]:
            out[moment.date()] = (active, moment)
        moment += dt.timedelta(minutes=1)
    return out


@pytest.mark.parametrize("seed,keys,stay", [(4, "abcdef", 30), (5, "aab", 7), (6, "abcd", 1_500)])
def test_daily_peak(spark, seed, keys, stay):
    rows, stay = events(seed, 60, keys), dt.timedelta(minutes=stay)
    got = daily_peak(spark.createDataFrame(rows, "k string, t timestamp"), "k", "t", stay).collect()
    assert {r["day"]: (r["peak"], r["peak_start"]) for r in got} == peaks(rows, stay)


def test_no_events(spark):
    none = spark.createDataFrame([], "k string, t timestamp")
    assert daily_peak(none, "k", "t", HALF_HOUR).count() == 0
