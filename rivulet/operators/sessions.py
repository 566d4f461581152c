"""Sessions of activity per key, and how many keys are active at the same time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.values import utc_date

_DAY = 86_400_000_000


def as_sessions(events: DataFrame, key: str, time: str, count: str = "events") -> DataFrame:
    """Each event as a session of its own, for :func:`merge_sessions`."""
    return events.select(key, F.col(time).alias("session_start"), F.col(time).alias("session_end"), F.lit(1).cast("bigint").alias(count))


def merge_sessions(sessions: DataFrame, key: str, gap: _dt.timedelta, count: str = "events") -> DataFrame:
    """Join sessions of one key that follow each other by at most ``gap``: ``session_start``,
    ``session_end`` (first and last event) and the sum of ``count``.

    Sessions that are already merged may be merged again with others, so a late event can still join
    two of them. Those that start within the same stretch of length ``gap`` belong together
    whatever else there is, and are combined before any sorting: a very active key brings at most one
    row per stretch to its task.
    """
    micros = gap // _dt.timedelta(microseconds=1)
    merged = [F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum(count).alias(count)]
    stretches = sessions.groupBy(key, F.floor(F.unix_micros("session_start") / micros).alias("__stretch")).agg(*merged)
    in_order = Window.partitionBy(key).orderBy("session_start")
    earlier_end = F.max(F.unix_micros("session_end")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("session_start") - earlier_end > micros, F.lit(True))
    numbered = stretches.withColumn("__starts", starts.cast("int")).withColumn("__session", F.sum("__starts").over(in_order))
    return numbered.groupBy(key, "__session").agg(*merged).drop("__session")


def daily_peak(events: DataFrame, key: str, time: str, stay: _dt.timedelta) -> DataFrame:
    """Per UTC day, the most keys active at one moment (``peak``) and the first such moment (``peak_start``).

    An event keeps its key active for ``stay``, its end excluded; a key with several events counts once.
    Active spans are cut at midnight, so that each day is summed on its own, over one row per moment at
    which anything changes. No pairs of spans are compared.
    """
    micros = stay // _dt.timedelta(microseconds=1)
    spans = merge_sessions(as_sessions(events, key, time), key, stay).select(
        F.unix_micros("session_start").alias("start"), (F.unix_micros("session_end") + micros).alias("end")
    )
    first_day, last_day = F.floor(F.col("start") / _DAY), F.floor((F.col("end") - 1) / _DAY)
    days = spans.select("start", "end", F.explode(F.sequence(first_day, last_day)).alias("day"))
    opens = F.struct(F.greatest(F.col("start"), F.col("day") * _DAY).alias("moment"), F.lit(1).alias("change"))
    closes = F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"))
    # A span that goes on after midnight doesn't close on this day.
    changes = F.when(F.col("end") < (F.col("day") + 1) * _DAY, F.array(opens, closes)).otherwise(F.array(opens))
    moments = days.select("day", F.inline(changes)).groupBy("day", "moment").agg(F.sum("change").alias("change"))
    active = moments.withColumn("active", F.sum("change").over(Window.partitionBy("day").orderBy("moment")))
    top = active.groupBy("day").agg(F.max(F.struct("active", -F.col("moment"))).alias("top"), F.max("active").alias("peak"))
    peak_start = F.timestamp_micros(-F.col("top")["col2"])
    return top.select(utc_date(peak_start).alias("day"), "peak", peak_start.alias("peak_start"))
