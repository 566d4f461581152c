"""Tables that a stream keeps up to date, readable in every version while it writes and compacts.

Nothing is ever overwritten. Each micro-batch, and each compaction, writes a folder of its own and
then names it in the manifest, in one small file that appears whole or not at all. Readers follow
the manifest only, so they never see a missing or half-written version.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

BATCH, SNAPSHOT = "batch", "snapshot"
# ``first`` and ``last`` are the moments of the earliest and the latest row, in microseconds.
MANIFEST = "kind string, batch_id bigint, folder string, first bigint, last bigint"


class VersionedLog:
    """Rows added by one stream, stored as parts that ``merge`` combines.

    ``merge`` takes rows of several parts and returns fewer rows with the same columns and the same
    meaning, whatever the order and grouping in which parts are merged. Reading merges the newest
    fitting snapshot with the batches after it, and :meth:`compact` stores the result of that as a new
    snapshot. It may run beside the stream, in another process too; batches that arrive meanwhile are
    read from their own parts.

    With ``moment``, a timestamp column, the log can be read as of any time: that version holds the rows
    whose moment is earlier. A merged row must carry the latest moment of its parts.

    ``schema`` may be left out where nothing is read before the first batch.

    A replayed batch has the id of its first attempt and counts once. All batches must come from one
    stream with one checkpoint, as their ids say which of them a snapshot holds.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str | StructType | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, moment: str | None = None, compact_every: int | None = None,
    ) -> None:
        self.spark, self.root, self.schema, self.merge = spark, root, schema, merge
        self.moment, self.compact_every = moment, compact_every

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function. With ``compact_every`` n, each n-th batch ends with a compaction."""
        self._add(batch, BATCH, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """A ``foreachBatch`` function for batches that each hold the whole result so far."""
        self._add(rows, SNAPSHOT, batch_id)

    def compact(self) -> None:
        """Store the current version as one snapshot. Older versions stay readable."""
        entries = self._entries()
        done = max((e["batch_id"] for e in entries if e["kind"] == SNAPSHOT), default=-1)
        last = max((e["batch_id"] for e in entries), default=-1)
        if last > done:
            self._add(self.merge(self._parts(entries, None)), SNAPSHOT, last)

    def before_batch(self, batch_id: int) -> DataFrame:
        """The version that a batch finds, also when it is replayed."""
        return self.merge(self._parts([e for e in self._entries() if e["batch_id"] < batch_id], None))

    def read(self, before: _dt.datetime | None = None) -> DataFrame:
        """The current version, or the one that holds only rows from ``before`` a moment (UTC if it has no zone)."""
        if before is None:
            return self.merge(self._parts(self._entries(), None))
        if self.moment is None:
            raise ValueError("this log keeps no moments")
        before = before if before.tzinfo else before.replace(tzinfo=_dt.timezone.utc)
        micros = (before - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
        rows = self._parts(self._entries(), micros)
        return self.merge(rows.where(F.unix_micros(self.moment) < micros))

    def _add(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        folder = f"{self.root}/parts/{kind}-{batch_id}-{uuid.uuid4().hex[:12]}"
        span = {"first": None, "last": None}
        if self.moment:
            micros, seen = F.unix_micros(self.moment), Observation()
            rows.observe(seen, F.min(micros).alias("first"), F.max(micros).alias("last")).write.parquet(folder)
            span = seen.get
        else:
            rows.write.parquet(folder)
        entry = {"kind": kind, "batch_id": batch_id, "folder": folder, **span}
        entry = self.spark.range(1, numPartitions=1).select(*[F.lit(v).alias(k) for k, v in entry.items()])
        entry.write.mode("append").json(f"{self.root}/manifest")

    def _entries(self) -> list[Row]:
        """One entry per batch and snapshot: there are as many as the stream had triggers, not rows."""
        try:
            return self.spark.read.schema(MANIFEST).option("mode", "FAILFAST").json(f"{self.root}/manifest").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # nothing has been written yet

    def _parts(self, entries: list[Row], before: int | None) -> DataFrame:
        """The rows of the newest snapshot that holds nothing too new, and of the batches after it."""
        fits = [e for e in entries if e["kind"] == SNAPSHOT and (before is None or e["last"] is None or e["last"] < before)]
        start = max(fits, key=lambda e: (e["batch_id"], e["folder"]), default=None)
        batches = {
            e["batch_id"]: e["folder"] for e in sorted(entries, key=lambda e: e["folder"])
            if e["kind"] == BATCH and (start is None or e["batch_id"] > start["batch_id"])
            and (before is None or (e["first"] is not None and e["first"] < before))
        }
        folders = [*([start["folder"]] if start else []), *batches.values()]
        if not folders:
            if self.schema is None:
                raise ValueError(f"nothing has been written to {self.root} yet")
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema) if self.schema else self.spark.read).parquet(*folders)


class VersionedStore:
    """A keyed store whose ``value`` only moves forward, updated from a stream and kept in versions.

    ``base`` holds the store as it was before the stream. The log holds new values, each with the
    moment it was recorded; a version is the base with the largest value of each key up to then.
    """

    def __init__(
        self, base: DataFrame, root: str, key: str, value: str, moment: str, compact_every: int | None = None,
    ) -> None:
        self.base, self.key, self.value, self.moment = base, key, value, moment
        schema = StructType([base.schema[key], base.schema[value]]).add(moment, "timestamp")
        self.log = VersionedLog(base.sparkSession, root, schema, self._latest, moment, compact_every)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(F.max(self.value).alias(self.value), F.max(self.moment).alias(self.moment))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function, for rows of key, value and moment. Keys outside the base are ignored."""
        rows = batch.groupBy(self.key, self.moment).agg(F.max(self.value).alias(self.value))
        self.log.write(rows.select(self.key, self.value, self.moment), batch_id)

    def as_of(self, before: _dt.datetime | None = None) -> DataFrame:
        """The whole store, now or with what was recorded ``before`` a moment."""
        new = self.log.read(before).select(self.key, F.col(self.value).alias("__new"))
        return self.base.join(new, self.key, "left").withColumn(self.value, F.greatest(self.value, "__new")).drop("__new")

    def changes_since(self, before: _dt.datetime) -> DataFrame:
        """Rows whose value differs now from the version of ``before``: the columns of the base, with
        ``<value>_then`` and ``<value>_now`` in place of the value.

        Only keys in the log can differ, so the base is joined to these alone.
        """
        then = self.log.read(before).select(self.key, F.col(self.value).alias("__then"))
        now = self.log.read().select(self.key, F.col(self.value).alias("__now"))
        both = self.base.join(now.join(then, self.key, "left"), self.key)
        both = both.withColumns({
            f"{self.value}_then": F.greatest(self.value, "__then"), f"{self.value}_now": F.greatest(self.value, "__now"),
        }).drop(self.value, "__then", "__now")
        return both.where(~F.col(f"{self.value}_then").eqNullSafe(F.col(f"{self.value}_now")))
