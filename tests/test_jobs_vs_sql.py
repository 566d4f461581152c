"""Every job that has oracle SQL beside it returns the same rows as DuckDB on the sf0.01 tables
and on the small table copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from rivulet.plans import hero_jobs, login_jobs, message_jobs, people_jobs, purchase_jobs, stream_jobs, text_jobs, weather_jobs
from tests.oracle import assert_same

MODULES = [text_jobs, purchase_jobs, people_jobs, weather_jobs, hero_jobs, message_jobs, login_jobs, stream_jobs]


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(module, job) and callable(getattr(module, job)):
                    yield pytest.param(module, job, getattr(module, name), id=job)


@pytest.mark.parametrize("module,job,sql", list(_pairs()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, module, job, sql, folder):
    table_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(table_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(getattr(module, job)(spark, table_dir), table_dir, sql)


TIME_JOBS = [
    (message_jobs, "pos_hourly_product_totals"), (message_jobs, "pos_lateness_profile"),
    (message_jobs, "daily_login_activity"), (message_jobs, "pos_sliding_totals"),
    (message_jobs, "pos_watermark_late_rows"), (message_jobs, "campaign_click_through"),
    (login_jobs, "users_online_peak"), (login_jobs, "login_silence_alerts"),
    (stream_jobs, "pos_watermark_totals"), (stream_jobs, "login_events_enriched"),
]


@pytest.mark.parametrize("module,job", TIME_JOBS, ids=[j for _, j in TIME_JOBS])
def test_time_jobs_do_not_depend_on_session_zone(spark, sf001, module, job):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = getattr(module, job)(spark, sf001)
        assert_same(df, sf001, getattr(module, job.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
