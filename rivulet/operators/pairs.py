"""Key-value bag operators on a DataFrame with a key column and a value column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """The keys, duplicates kept."""
    return df.select(key)


def pair_values(df: DataFrame, value: str = "value") -> DataFrame:
    """The values, duplicates kept."""
    return df.select(value)


def pair_map_values(df: DataFrame, value: str, fn: Column) -> DataFrame:
    """Replace the value with an expression of it, keeping the key."""
    return df.withColumn(value, fn)


def map_entries_rows(df: DataFrame, map_col: str, keep: list[str] | None = None) -> DataFrame:
    """One (key, value) row per map entry; an empty or NULL map gives no rows."""
    return df.select(*(keep or []), F.explode(map_col).alias("key", "value"))
