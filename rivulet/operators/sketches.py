"""Distinct counts over any span of hours from stored summaries, without the events themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000
# Binary logarithm of a sketch's size in bytes, at most. The standard error is about 0.8 %.
SKETCH_SIZE = 14


def hourly_sketches(events: DataFrame, what: str, time: str) -> DataFrame:
    """One row per hour with events: ``hour`` (hours since 1970 in UTC) and ``seen``, a HyperLogLog
    sketch of the distinct values of ``what``. Sketches are combined within each task first."""
    hour = F.floor(F.unix_micros(time) / _HOUR)
    return events.groupBy(hour.alias("hour")).agg(F.hll_sketch_agg(what, F.lit(SKETCH_SIZE)).alias("seen"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per hour from several; values that were counted in more than one count once."""
    return sketches.groupBy("hour").agg(F.hll_union_agg("seen").alias("seen"))


def rolling_distinct(sketches: DataFrame, hours: dict[str, int]) -> DataFrame:
    """Estimated distinct values in the last n hours, for each hour that has a sketch.

    ``hours`` gives n for each result column; the hour itself is included. Time is cut into blocks
    as long as the longest span. A sketch is needed in its own block and the next one, so blocks are
    worked on side by side and each holds a bounded number of sketches.
    """
    longest = max(hours.values())
    own = F.floor(F.col("hour") / longest)
    blocks = sketches.withColumn("__block", F.explode(F.array(own, own + 1)))
    in_order = Window.partitionBy("__block").orderBy("hour")
    counts = [F.hll_sketch_estimate(F.hll_union_agg("seen").over(in_order.rangeBetween(1 - n, 0))).alias(name) for name, n in hours.items()]
    return blocks.select("hour", "__block", *counts).where(F.col("__block") == own).drop("__block")
