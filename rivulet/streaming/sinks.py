"""Streaming sinks and micro-batch writers.

Each writer is idempotent per batch id: a batch replayed after a failure rewrites the same
folder instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rivulet.streaming.versions import VersionedLog

BatchWriter = Callable[[DataFrame, int], None]

# Ids of queries started with the availableNow trigger, which stop by themselves.
_SELF_STOPPING: set[str] = set()

# Settings for single queries: keep state in RocksDB, on the executors' disks instead of in their memory;
# and join the sessions of a key within each task, so that a very active key sends few rows to its own.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
SESSIONS_IN_TASKS = {"spark.sql.sessionWindow.merge.sessions.in.local.partition": "true"}


def start(
    stream: DataFrame, checkpoint: str, *, output_mode: str = "append", format: str | None = None, path: str | None = None,
    foreach_batch: BatchWriter | None = None, query_name: str | None = None, trigger: dict | None = None,
    settings: dict[str, str] | None = None, **options,
) -> StreamingQuery:
    """Start one streaming query with its own checkpoint folder.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g. ``{"processingTime": "5 seconds"}``
    or ``{"availableNow": True}``. ``settings`` are session settings for this query alone.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif format is not None:
        writer = writer.format(format)
    if options:
        writer = writer.options(**options)
    with _session_settings(stream.sparkSession, settings or {}):  # a query keeps those it was started with
        query = writer.start(path) if path is not None else writer.start()
    if trigger and trigger.get("availableNow"):
        _SELF_STOPPING.add(query.id)
    return query


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Drive a query over everything available now, then stop it.

    A query started with ``availableNow`` is left to stop by itself, after the final no-data
    batch that closes windows; any other trigger is stopped after all available input is
    committed.
    """
    try:
        if query.id in _SELF_STOPPING:
            query.awaitTermination()
        elif query.isActive:
            query.processAllAvailable()
    finally:
        query.stop()
        _SELF_STOPPING.discard(query.id)
    exc = query.exception()
    if exc is not None:
        raise exc


def complete_result_writer(path: str) -> BatchWriter:
    """For complete mode: each trigger's result becomes the current version of the table at ``path``.
    Until it is whole, and after a failure, :func:`read_complete_result` gives the one before."""

    def write(batch: DataFrame, batch_id: int) -> None:
        VersionedLog(batch.sparkSession, path).replace(batch, batch_id)

    return write


def read_complete_result(spark: SparkSession, path: str) -> DataFrame:
    """The last whole result written by :func:`complete_result_writer`."""
    return VersionedLog(spark, path).read()


def batch_folder_writer(path: str) -> BatchWriter:
    """Append each micro-batch as folder ``<path>/batch_id=<id>``; a replayed id overwrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


class ChangedRows:
    """For update mode: a log of the rows that differ from the last one written for their key.

    A batch is compared with the last rows of the earlier batches. Every ``compact_every`` batches these
    are stored as one part, so that neither writing nor reading goes through the whole log.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType | None = None, compact_every: int = 100):
        self.keys = keys
        schema = schema and StructType([*schema.fields]).add("batch_id", "long")
        self.log = VersionedLog(spark, path, schema, self._last, compact_every=compact_every)

    def _last(self, rows: DataFrame) -> DataFrame:
        return _latest(rows.withColumn("__order", F.col("batch_id")), self.keys, "__order").drop("__order")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the changed rows of a batch."""
        before = self.log.before_batch(batch_id).select(*[F.col(c).alias(f"__{c}") for c in batch.columns])
        changed = batch.join(before, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in batch.columns], "left_anti")
        self.log.write(changed.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    def latest(self) -> DataFrame:
        """Each key's last row."""
        return self.log.read().drop("batch_id")


def changed_rows_writer(path: str, keys: list[str], compact_every: int = 100) -> BatchWriter:
    """``foreachBatch`` function that keeps a log of :class:`ChangedRows` at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        ChangedRows(batch.sparkSession, path, keys, batch.schema, compact_every).write(batch, batch_id)

    return write


def read_batch_folders(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Rows written by :func:`batch_folder_writer`, without the batch column."""
    reader = spark.read
    try:
        df = reader.parquet(path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """From an update log written by :func:`batch_folder_writer`, each key's row from its last batch."""
    return _latest(spark.read.parquet(path), keys)


def _latest(log: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != order]
    last = F.max_by(F.struct(*values), F.col(order))
    return log.groupBy(*keys).agg(last.alias("__last")).select(*keys, *[F.col(f"__last.{v}").alias(v) for v in values])


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows that stateful operators discarded as later than the watermark, over the query's
    recent progress reports (the late rows a watermark costs)."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []):
            total += int(op.get("numRowsDroppedByWatermark", 0))
    return total


def console_sink_options(truncate: bool = False, num_rows: int = 20) -> dict:
    """Options for ``format='console'``: print each micro-batch's rows on the driver (debugging)."""
    return {"format": "console", "truncate": str(truncate).lower(), "numRows": str(num_rows)}
