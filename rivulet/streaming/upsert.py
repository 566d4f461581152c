"""A keyed store updated from a stream by primary key.

The store is a base table plus a log of changes (:class:`rivulet.streaming.versions.VersionedLog`).
Each micro-batch adds only its own changed keys, reduced to one row per key, so a batch costs work in
proportion to its own size, not the store's. A replayed batch changes nothing. Compacting the log
keeps reads short; it runs every so many batches, or at any time beside the stream.

For a store with native upserts, such as a Cassandra table, use :func:`upsert_writer` with the
connector's format and options instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.streaming.versions import VersionedLog

ARRIVAL = "arrival"
EVENT_TIME = "event_time"


class KeyedStore:
    """``policy='arrival'``: a later batch overwrites a key's value even with an earlier time.
    ``policy='event_time'``: a key's value only moves forward in time."""

    def __init__(
        self, spark: SparkSession, base: DataFrame, changes_path: str, key: str, value: str, policy: str = ARRIVAL,
        compact_every: int | None = 100,
    ):
        if policy not in (ARRIVAL, EVENT_TIME):
            raise ValueError(f"unknown policy {policy!r}")
        self.base, self.key, self.value, self.policy = base, key, value, policy
        schema = StructType([base.schema[key], base.schema[value]]).add("batch_id", "long")
        self.changes = VersionedLog(spark, changes_path, schema, self._newest, compact_every=compact_every)

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = F.max_by(self.value, "batch_id") if self.policy == ARRIVAL else F.max(self.value)
        return rows.groupBy(self.key).agg(newest.alias(self.value), F.max("batch_id").alias("batch_id"))

    def current(self) -> DataFrame:
        """The store as of now."""
        changes = self.changes.read().select(self.key, F.col(self.value).alias("__new"))
        value = F.coalesce("__new", self.value) if self.policy == ARRIVAL else F.greatest(self.value, "__new")
        return self.base.join(changes, self.key, "left").withColumn(self.value, value).drop("__new")

    def compact(self) -> None:
        """Reduce the changes so far to one row per key. Streams and readers go on meanwhile."""
        self.changes.compact()

    def writer(self):
        """A ``foreachBatch`` function taking rows of (key, value) for keys present in the store."""

        def write(batch: DataFrame, batch_id: int) -> None:
            latest = batch.groupBy(self.key).agg(F.max(self.value).alias(self.value))
            self.changes.write(latest.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

        return write


def upsert_writer(format: str, key: str, value: str, **options):
    """``foreachBatch`` function for a store with native upserts (e.g. Cassandra, where an append
    with the same primary key overwrites). Each batch is first reduced to one row per key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(key).agg(F.max(value).alias(value))
        latest.write.format(format).mode("append").options(**options).save()

    return write
