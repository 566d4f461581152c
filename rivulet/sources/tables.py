"""Loading named tables from a folder of parquet files, as a batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and column choices reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet table as an unbounded stream.

    A file source needs a folder, so the parent folder is watched and only ``<name>.parquet``
    (a file, or a folder of part files) is picked up. The schema is pinned from a batch read.
    """
    path = table_path(base_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
