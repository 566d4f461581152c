"""Batch writers. Every writer fails when the target exists unless told otherwise, so a job never
overwrites a folder it (or another job) is reading."""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV dialect used for writing and reading back: RFC 4180 quote doubling, and values written
# exactly as they are (no trimming of leading or trailing spaces).
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists", **options) -> None:
    """CSV part files, one per task. NULL is an empty field and '' a quoted empty field."""
    df.write.mode(mode).options(header=header, **CSV_WRITE_OPTIONS, **options).csv(path)


def write_single_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Exactly one CSV part file. All rows pass through one task, so use it for small results."""
    write_csv(df.repartition(1), path, header=header, mode=mode)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per row of the single string column, each ended by a newline."""
    df.write.mode(mode).text(path)


def write_snapshot(df: DataFrame, root: str, label: str, format: str = "parquet") -> str:
    """Write ``df`` to a new folder ``<root>/snapshot=<label>`` and return its path; never overwrites."""
    path = f"{root.rstrip('/')}/snapshot={label}"
    df.write.mode("errorifexists").format(format).save(path)
    return path


def publish(df: DataFrame, topic: str, format: str = "parquet", root: str | None = None, **options) -> None:
    """Publish rows with ``key`` and ``value`` columns to a topic.

    ``format='kafka'`` hands them to the Kafka connector (options such as
    ``kafka.bootstrap.servers``); otherwise they are appended to the file-backed topic
    ``<root>/<topic>``.
    """
    if format == "kafka":
        df.select("key", "value").write.format("kafka").option("topic", topic).options(**options).save()
    else:
        df.select("key", "value").write.mode("append").format(format).save(f"{root.rstrip('/')}/{topic}")
