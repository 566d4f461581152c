"""Event-time windows that close under a watermark and are corrected by the records that come later.

A watermark lets a live report close its windows, but drops what arrives after that. Here late
records go to a side table instead, and reading the result adds them to their windows again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = "window_start timestamp, window_end timestamp"


class CorrectedTotals:
    """Record count and total amount per window, in three tables under ``root``, each with a folder
    per micro-batch that a replay of the batch writes anew:

    * ``live``: what each batch adds to the windows that are still open;
    * ``closed``: each window's live total, once, in the batch that closes it;
    * ``late``: the records of windows that an earlier batch closed.

    A window closes when the largest event time so far, less ``delay``, reaches its end.
    """

    def __init__(self, spark: SparkSession, root: str, time: str, amount: str, size: str, delay: _dt.timedelta):
        self.spark, self.root, self.time, self.amount, self.size = spark, root, time, amount, size
        self.delay_micros = int(delay.total_seconds() * 1_000_000)

    def _read(self, table: str, columns: str) -> DataFrame:
        return self.spark.read.schema(f"{WINDOW}, {columns}, batch_id bigint").parquet(f"{self.root}/{table}")

    def _live(self) -> DataFrame:
        return self._read("live", "records bigint, total_amount bigint, latest bigint")

    def _closed_until(self, live: DataFrame) -> int | None:
        """Windows that end at or before this time (in microseconds) are closed."""
        latest = live.agg(F.max("latest")).first()[0]
        return None if latest is None else latest - self.delay_micros

    @staticmethod
    def _ended(until: int | None):
        return F.lit(False) if until is None else F.unix_micros("window_end") <= F.lit(until)

    @staticmethod
    def _totals(parts: DataFrame) -> DataFrame:
        return parts.groupBy("window_start", "window_end").agg(
            F.sum("records").alias("records"), F.sum("total_amount").alias("total_amount")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function."""
        before = self._closed_until(self._live().where(F.col("batch_id") < batch_id)) if batch_id else None
        window = F.window(self.time, self.size)
        records = batch.select(
            window["start"].alias("window_start"), window["end"].alias("window_end"),
            F.col(self.time).alias("event_time"), F.col(self.amount).cast("bigint").alias("amount"),
        ).persist()
        try:
            late = records.where(self._ended(before))
            late.write.mode("overwrite").parquet(f"{self.root}/late/batch_id={batch_id}")
            added = records.where(~self._ended(before)).groupBy("window_start", "window_end").agg(
                F.count(F.lit(1)).alias("records"), F.sum("amount").alias("total_amount"),
                F.max(F.unix_micros("event_time")).alias("latest"),
            )
            added.write.mode("overwrite").parquet(f"{self.root}/live/batch_id={batch_id}")
        finally:
            records.unpersist()
        live = self._live().where(F.col("batch_id") <= batch_id)
        closing = live.where(self._ended(self._closed_until(live)) & ~self._ended(before))
        self._totals(closing).write.mode("overwrite").parquet(f"{self.root}/closed/batch_id={batch_id}")

    def closed(self) -> DataFrame:
        """The live totals of closed windows, as they were emitted."""
        return self._read("closed", "records bigint, total_amount bigint").drop("batch_id")

    def late(self) -> DataFrame:
        """The side table: every record that came after its window had closed."""
        return self._read("late", "event_time timestamp, amount bigint").drop("batch_id")

    def corrected(self) -> DataFrame:
        """Every window, closed or open, with all of its records, and how many of them were late."""
        live = self._live()
        still_open = self._totals(live.where(~self._ended(self._closed_until(live))))
        on_time = self.closed().unionByName(still_open).withColumn("late_records", F.lit(0).cast("bigint"))
        late = self.late().groupBy("window_start", "window_end").agg(
            F.count(F.lit(1)).alias("records"), F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("late_records")
        )
        return on_time.unionByName(late).groupBy("window_start", "window_end").agg(
            *[F.sum(c).alias(c) for c in ("records", "total_amount", "late_records")]
        )
