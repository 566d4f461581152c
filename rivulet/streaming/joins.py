"""Stream-static and stream-stream joins of impressions, clicks and users."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_from_table(stream: DataFrame, table: DataFrame, key: str, table_key: str) -> DataFrame:
    """Stream-static inner join: events whose key is in the table get its columns; others drop.

    Stateless. Catalyst broadcasts the table when its size estimate is small and shuffles it otherwise.
    """
    return stream.join(table, stream[key] == table[table_key], "inner")


def match_on_key(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                 left_delay: str, right_delay: str, within: _dt.timedelta | None = None) -> DataFrame:
    """Stream-stream inner join on key. Watermarks bound lateness, but with no time bound
    state is never evicted, so this suits bounded inputs or small key spaces; pass ``within``
    to match only right rows in ``[left_time, left_time + within]`` and let state expire."""
    if within is not None:
        return match_within(left, right, key, left_time, right_time, within, left_delay, right_delay, "inner")
    l = left.withWatermark(left_time, left_delay).alias("l")
    r = right.withWatermark(right_time, right_delay).alias("r")
    return l.join(r, F.col(f"l.{key}") == F.col(f"r.{key}"), "inner")


def match_within(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, within: _dt.timedelta,
    left_delay: str, right_delay: str, how: str = "left",
) -> DataFrame:
    """Each left row with every right row of the same key whose time lies in
    ``[left_time, left_time + within]``. In a stream, a left row without a match is emitted
    NULL-padded once the watermark passes its bound, and state behind the watermark is dropped. A
    left row without a key or a time can never match: it is emitted at once and not kept as state.

    Rows are also matched on a time bucket of width ``within`` (a right row is copied to its own
    bucket and the one before, the only ones whose left rows it can match), so a busy key does
    not compare every left row with every right row. Each matching pair is produced once.
    """
    micros = int(within.total_seconds() * 1_000_000)
    bucket = lambda c: F.floor(F.unix_micros(F.col(c)) / F.lit(micros))
    l = left.withColumn("__b", bucket(left_time)).withWatermark(left_time, left_delay).alias("l")
    r = (
        right.withColumn("__b", F.explode(F.array(bucket(right_time), bucket(right_time) - F.lit(1))))
        .withWatermark(right_time, right_delay)
        .alias("r")
    )
    cond = (
        F.col(f"l.{key}").isNotNull() & F.col(f"l.{left_time}").isNotNull()
        & (F.col(f"l.{key}") == F.col(f"r.{key}"))
        & (F.col("l.__b") == F.col("r.__b"))
        & (F.col(f"r.{right_time}") >= F.col(f"l.{left_time}"))
        & (F.col(f"r.{right_time}") <= F.col(f"l.{left_time}") + F.lit(within))
    )
    return l.join(r, cond, how)
