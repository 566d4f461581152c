"""As-of join: each row gets the latest earlier row of its group from another table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str, right_order: str, values: list[str],
    bucket: _dt.timedelta = _dt.timedelta(minutes=30),
) -> DataFrame:
    """Every row of ``left`` with ``values`` of the latest row of ``right`` that has the same ``by`` and a
    time at or before its own; of several at that time, the one with the largest ``right_order``.

    ``values`` are NULL where there is no such row, and where ``by`` or the time is NULL. Time is cut into
    buckets, and the last ``right`` row of each bucket is carried forward over the later ones of its
    group. Beyond that, rows only meet those of their own bucket: a group that holds most of the rows is
    spread over as many tasks as it has buckets.
    """
    micros = bucket // _dt.timedelta(microseconds=1)

    def number(time: str):
        return F.floor(F.unix_micros(time) / micros)

    found = F.struct(F.col(right_time).alias("__time"), F.col(right_order).alias("__order"), *values)
    right = right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(by).alias("__by"), number(right_time).alias("__bucket"), F.col(right_time).alias("__at"), F.lit(0).alias("__is_left"), found.alias("__found")
    )
    complete = F.col(by).isNotNull() & F.col(left_time).isNotNull()
    asked = left.where(complete).select(
        F.col(by).alias("__by"), number(left_time).alias("__bucket"), F.col(left_time).alias("__at"), F.lit(1).alias("__is_left"),
        F.struct(*left.columns).alias("__row"),
    )
    events = asked.unionByName(right, allowMissingColumns=True)

    # The order is by time, and at the same time answers come first, the best one last.
    order = [F.col("__at"), F.col("__is_left"), F.col("__found.__order")]
    so_far = Window.partitionBy("__by", "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumn("__within", F.last("__found", ignorenulls=True).over(so_far)).where("__is_left = 1")

    last = events.groupBy("__by", "__bucket").agg(F.max("__found").alias("__last"))
    before = Window.partitionBy("__by").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("__by", "__bucket", F.last("__last", ignorenulls=True).over(before).alias("__carried"))

    answered = within.join(carried, ["__by", "__bucket"]).withColumn("__answer", F.coalesce("__within", "__carried"))
    answered = answered.select("__row.*", *[F.col("__answer")[v].alias(v) for v in values])
    return answered.unionByName(left.where(~complete), allowMissingColumns=True)
