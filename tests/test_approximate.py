"""Approximate aggregates stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from rivulet.operators.messages import valid_pos
from rivulet.plans.message_jobs import pos_amount_quantiles_approx, pos_daily_distinct_products_approx
from rivulet.plans.stream_jobs import login_window_users_approx
from rivulet.sources.tables import read_table


def test_daily_distinct_products_within_5_percent(spark, sf001):
    est = {r["day"]: r["distinct_products"] for r in pos_daily_distinct_products_approx(spark, sf001).collect()}
    valid = valid_pos(read_table(spark, sf001, "pos_msgs"))
    exact = {r["day"]: r["n"] for r in valid.groupBy(F.to_date("create_date").alias("day")).agg(F.count_distinct("product_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["product_id"]: r for r in pos_amount_quantiles_approx(spark, sf001).collect()}
    valid = valid_pos(read_table(spark, sf001, "pos_msgs"))
    amounts = {r["product_id"]: sorted(r["a"]) for r in valid.groupBy("product_id").agg(F.collect_list("amount").alias("a")).collect()}
    assert got.keys() == amounts.keys()
    for pid, values in amounts.items():
        n = len(values)
        assert got[pid]["records"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[pid][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (pid, col)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (pid, col)


def test_window_users_within_5_percent(spark, sf001):
    est = login_window_users_approx(spark, sf001).collect()
    from rivulet.operators.messages import decode_login

    logins = decode_login(read_table(spark, sf001, "login_msgs")).where(F.col("login_id").isNotNull() & F.col("create_date").isNotNull())
    top = logins.agg(F.max("create_date")).collect()[0][0]
    exact = {
        r["start"]: (r["events"], r["users"])
        for r in logins.groupBy(F.window("create_date", "5 minutes").start.alias("start"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("login_id").alias("users"))
        .collect()
    }
    import datetime as dt

    closed = {k: v for k, v in exact.items() if k + dt.timedelta(minutes=5) <= top - dt.timedelta(minutes=10)}
    assert {r["window_start"] for r in est} == set(closed)
    for r in est:
        events, users = closed[r["window_start"]]
        assert r["events"] == events
        assert abs(r["users"] - users) <= 0.05 * users
