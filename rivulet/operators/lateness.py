"""What a watermark costs: which records would arrive after their event-time window closed.

A streaming aggregation with watermark ``delay`` keeps a window open until the largest event
time seen so far, minus the delay, passes the window's end; a record arriving after that is
dropped. Replaying a topic in arrival order, record r is late when

    window_end(r) <= max(event time of every record that arrived before r) - delay.

The running maximum over arrival order is computed as a parallel prefix: records are grouped
into arrival buckets (one second by default), each bucket's maximum is carried forward in two
steps, within blocks of buckets and from block to block, and only the order inside one bucket
needs a sorted window. The work is spread over all buckets; no global sort runs in one task, and
whole records are shuffled once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Arrival buckets in a block: an hour of seconds.
BLOCK_BUCKETS = 3_600


def late_records(
    records: DataFrame, event_col: str, arrival_order: list[str], delay: _dt.timedelta, window: str,
    bucket_seconds: int = 1,
) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``late`` to records with a non-NULL event time.

    ``arrival_order`` lists the columns that order arrivals, the first being the arrival
    timestamp (e.g. broker time, partition, offset).
    """
    arrival = arrival_order[0]
    timed = records.where(F.col(event_col).isNotNull())
    w = F.window(event_col, window)
    timed = timed.withColumns({
        "window_start": w.start,
        "window_end": w.end,
        "__bucket": F.floor(F.unix_micros(arrival) / F.lit(bucket_seconds * 1_000_000)),
    })
    within = Window.partitionBy("__bucket").orderBy(*arrival_order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = timed.withColumn("__within", F.max(event_col).over(within))
    # One row per arrival second, combined before its shuffle, is carried forward within its block of
    # seconds. Only one row per block is carried over all blocks.
    buckets = timed.groupBy("__bucket").agg(F.max(event_col).alias("__max")).withColumn("__block", F.floor(F.col("__bucket") / BLOCK_BUCKETS))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = buckets.groupBy("__block").agg(F.max("__max").alias("__max")).select("__block", F.max("__max").over(earlier).alias("__before"))
    in_block = Window.partitionBy("__block").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumn("__in_block", F.max("__max").over(in_block)).join(blocks, "__block").select(
        "__bucket", F.greatest("__before", "__in_block").alias("__carry")
    )
    # Adaptive execution sees the bucket table's real size and broadcasts it when small.
    seen = ranked.join(carried, "__bucket").withColumn("__seen", F.greatest(F.col("__carry"), F.col("__within")))
    late = F.coalesce(F.col("window_end") <= F.col("__seen") - F.lit(delay), F.lit(False))
    return seen.withColumn("late", late).drop("__bucket", "__carry", "__seen", "__within")


def late_rows_per_window(records: DataFrame, event_col: str, arrival_order: list[str], delay: _dt.timedelta,
                         window: str) -> DataFrame:
    """Per event-time window: records with an event time, and how many of them arrive late."""
    flagged = late_records(records, event_col, arrival_order, delay, window)
    return flagged.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("late"), F.lit(1))).alias("late_records")
    )
