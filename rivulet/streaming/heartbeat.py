"""Heartbeat records: advance event time on a stream whose input has ended or gone idle.

Watermarked operators release rows (closed windows, unmatched outer-join rows) only when event
time moves past them. A heartbeat is a record whose only job is to carry a late-enough event
time; it enters through a small side folder that the query watches next to its real source,
and the query removes heartbeat rows from its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def heartbeat_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Create the side folder (empty) unless it exists, and return it as a stream with the source's schema."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def emit_heartbeat(spark: SparkSession, folder: str, rows: list, schema: T.StructType) -> None:
    """Append heartbeat records to the side folder; the next trigger picks them up."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
