"""Running and event-time aggregates. Each works on a batch DataFrame too."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def running_sum(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Total per key over everything seen so far (streaming state is kept for every key)."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def windowed(
    df: DataFrame, time_col: str, size: str, aggs: list[Column], slide: str | None = None,
    keys: list[str] | None = None, watermark: str | None = None,
) -> DataFrame:
    """Aggregates per event-time window ``[start, start + size)``, starts aligned to the epoch.

    With ``slide`` windows overlap; with ``watermark`` windows older than the maximum event time
    minus the delay are closed (append mode emits each once) and their state dropped.
    """
    if watermark:
        df = df.withWatermark(time_col, watermark)
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    grouped = df.groupBy(*(keys or []), w.alias("window")).agg(*aggs)
    return grouped.select(
        *(keys or []), F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        *[c for c in grouped.columns if c not in (keys or []) and c != "window"],
    )
