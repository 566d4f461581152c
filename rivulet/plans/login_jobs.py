"""What the login topic says about users: sessions, silences, peaks, rolling counts and the store's history.

The streaming jobs follow the pattern of :mod:`rivulet.plans.stream_jobs`: a ``start_*`` function for a
running query, and a bounded form that returns the result of everything present.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.messages import decode_login
from rivulet.operators.sessions import as_sessions, daily_peak, merge_sessions
from rivulet.operators.sketches import hourly_sketches, merge_sketches, rolling_distinct
from rivulet.plans.message_jobs import LOGINS_DECODED_SQL
from rivulet.session import work_dir
from rivulet.sources.tables import read_table
from rivulet.sources.topics import KafkaTopics, record_stream, record_table
from rivulet.streaming.sinks import SESSIONS_IN_TASKS, STATE_ON_DISK, run_until_caught_up, start
from rivulet.streaming.versions import VersionedLog, VersionedStore

BOUNDED = {"availableNow": True}
STAY = _dt.timedelta(minutes=30)


def _dated_logins(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return decode_login(records, keep).where(F.col("login_id").isNotNull() & F.col("create_date").isNotNull())


# ---- sessions -------------------------------------------------------------------------------

class LoginSessions:
    """Sessions of every user, kept by a stream under ``root``. A session ends after ``gap`` without a
    login. Each batch stores the sessions of its own logins; they are joined with the earlier ones when
    read or compacted, so a late login still counts and can make one session out of two."""

    def __init__(self, spark: SparkSession, root: str, gap: _dt.timedelta = STAY, compact_every: int | None = 100):
        self.gap = gap
        schema = "login_id string, session_start timestamp, session_end timestamp, logins bigint"
        self.log = VersionedLog(spark, root, schema, self._merge, compact_every=compact_every)

    def _merge(self, sessions: DataFrame) -> DataFrame:
        return merge_sessions(sessions, "login_id", self.gap, "logins")

    def write(self, logins: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function, for rows of login_id and create_date."""
        self.log.write(self._merge(as_sessions(logins, "login_id", "create_date", "logins")), batch_id)

    def read(self) -> DataFrame:
        return self.log.read()


def start_login_sessions(
    spark: SparkSession, source_dir: str | KafkaTopics, sessions: LoginSessions, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the sessions of all users up to date."""
    logins = _dated_logins(record_stream(spark, source_dir, "login_msgs", files_per_trigger))
    return start(logins, checkpoint, foreach_batch=sessions.write, trigger=trigger)


def login_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run: every user's sessions, which end after half an hour without a login."""
    root = work_dir(spark, "login_sessions")
    sessions = LoginSessions(spark, f"{root}/sessions")
    run_until_caught_up(start_login_sessions(spark, base_dir, sessions, f"{root}/checkpoint", BOUNDED))
    return sessions.read()


LOGIN_SESSIONS_SQL = f"""
SELECT login_id, min(create_date) AS session_start, max(create_date) AS session_end, count(*)::BIGINT AS logins
FROM (SELECT *, sum(fresh) OVER (PARTITION BY login_id ORDER BY create_date) AS session
      FROM (SELECT *, CASE WHEN create_date - lag(create_date) OVER (PARTITION BY login_id ORDER BY create_date)
                             <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
            FROM ({LOGINS_DECODED_SQL}) WHERE login_id IS NOT NULL AND create_date IS NOT NULL))
GROUP BY login_id, session
"""


# ---- silences -------------------------------------------------------------------------------

def start_login_silence_alerts(
    spark: SparkSession, source_dir: str | KafkaTopics, sink: str, checkpoint: str, silence: str = "24 hours",
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Report each user who has not logged in for ``silence``, as soon as event time less 10 minutes gets
    there; the user need not return. The state holds one open span per active user. It lies on disk and in
    the checkpoint, so that a restarted query reports what fell due meanwhile, and nothing twice."""
    logins = _dated_logins(record_stream(spark, source_dir, "login_msgs", files_per_trigger)).withWatermark("create_date", "10 minutes")
    active = logins.groupBy("login_id", F.session_window("create_date", silence)).agg(F.max("create_date").alias("last_login"))
    alerts = active.select("login_id", "last_login", F.col("session_window.end").alias("silent_at"))
    return start(alerts, checkpoint, format="parquet", path=sink, trigger=trigger, settings=STATE_ON_DISK | SESSIONS_IN_TASKS)


def login_silence_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run: users who fell silent for a day, each silence once."""
    root = work_dir(spark, "login_silence_alerts")
    run_until_caught_up(start_login_silence_alerts(spark, base_dir, f"{root}/sink", f"{root}/checkpoint", trigger=BOUNDED))
    return spark.read.schema("login_id string, last_login timestamp, silent_at timestamp").parquet(f"{root}/sink")


LOGIN_SILENCE_ALERTS_SQL = f"""
WITH logins AS (SELECT DISTINCT login_id, create_date FROM ({LOGINS_DECODED_SQL}) WHERE login_id IS NOT NULL AND create_date IS NOT NULL)
SELECT login_id, create_date AS last_login, create_date + INTERVAL 24 HOUR AS silent_at
FROM (SELECT *, lead(create_date) OVER (PARTITION BY login_id ORDER BY create_date) AS following FROM logins)
WHERE coalesce(following > create_date + INTERVAL 24 HOUR, true)
  AND create_date + INTERVAL 24 HOUR <= (SELECT max(create_date) FROM logins) - INTERVAL 10 MINUTE
"""


# ---- users at a time ------------------------------------------------------------------------

def users_online_peak(spark: SparkSession, base_dir: str, stay: _dt.timedelta = STAY) -> DataFrame:
    """The most users online at one moment of each day, when a login keeps its user online for ``stay``."""
    logins = _dated_logins(record_table(spark, base_dir, "login_msgs"))
    return daily_peak(logins, "login_id", "create_date", stay).withColumnRenamed("peak", "peak_users")


USERS_ONLINE_PEAK_SQL = f"""
WITH logins AS (
  SELECT DISTINCT login_id, create_date AS t FROM ({LOGINS_DECODED_SQL}) WHERE login_id IS NOT NULL AND create_date IS NOT NULL),
moments AS (SELECT t AS m FROM logins UNION SELECT date_trunc('day', t + INTERVAL 30 MINUTE) FROM logins),
online AS (
  SELECT m, count(DISTINCT login_id) AS users FROM moments JOIN logins ON t <= m AND m < t + INTERVAL 30 MINUTE GROUP BY m)
SELECT m::DATE AS day, max(users)::BIGINT AS peak_users, arg_min(m, (-users, m)) AS peak_start FROM online GROUP BY 1
"""


def store_login_sketches(spark: SparkSession, records: DataFrame, root: str, batch_id: int = 0) -> VersionedLog:
    """Add the distinct users per hour of some login records to the sketches stored under ``root``."""
    stored = VersionedLog(spark, root, "hour bigint, seen binary", merge_sketches, compact_every=100)
    stored.write(hourly_sketches(_dated_logins(records), "login_id", "create_date"), batch_id)
    return stored


def login_users_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users of the last 24 hours and the last 7 days per hour, within 5 %, from stored sketches."""
    stored = store_login_sketches(spark, record_table(spark, base_dir, "login_msgs"), f"{work_dir(spark, 'login_users_rolling')}/sketches")
    counts = rolling_distinct(stored.read(), {"users_24h": 24, "users_7d": 168})
    return counts.select(F.timestamp_seconds(F.col("hour") * 3_600).alias("hour_start"), "users_24h", "users_7d")


# ---- history of the user store --------------------------------------------------------------

def user_store_versions(spark: SparkSession, store_dir: str, root: str, compact_every: int | None = 100) -> VersionedStore:
    """The user store with the last logins that :func:`start_user_store_versions` keeps under ``root``."""
    users = read_table(spark, store_dir, "user_logins").select("login_id", "user_name", "last_login")
    return VersionedStore(users, root, "login_id", "last_login", "kafka_ts", compact_every)


def start_user_store_versions(
    spark: SparkSession, source_dir: str | KafkaTopics, store: VersionedStore, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Move each user's last login forward as logins arrive. The store stays readable as of any broker time."""
    logins = _dated_logins(record_stream(spark, source_dir, "login_msgs", files_per_trigger), keep=["kafka_ts"])
    return start(logins.withColumnRenamed("create_date", "last_login"), checkpoint, foreach_batch=store.write, trigger=trigger)
