"""Keyed aggregation, token counts, sorts and top-k.

All of these are built-in aggregates, so Spark combines per task before the shuffle: a key that
holds a third of the rows is reduced map-side and costs one row per task, not one row per input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import space_tokens, whitespace_tokens


def word_count(df: DataFrame, col: str = "value", split: str = "space") -> DataFrame:
    """Token frequencies as (word, count).

    ``split='space'`` cuts on every single space and keeps empty tokens; ``split='whitespace'``
    takes runs of non-white-space characters. Tokens keep case and punctuation.
    """
    tokens = space_tokens(col) if split == "space" else whitespace_tokens(col)
    return df.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rank_by_count(counts: DataFrame, key: str = "word", measure: str = "count") -> DataFrame:
    """Order by the measure descending, then the key ascending (a range-partitioned global sort)."""
    return counts.orderBy(F.col(measure).desc(), F.col(key).asc())


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows of an ordering, numbered 1..k.

    ``orderBy().limit()`` plans as a per-task top-k followed by a k-row merge, never a full sort;
    the numbering runs over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def count_by_value(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Histogram of one column; NULL is its own value. The result stays distributed."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def reduce_by_key(df: DataFrame, key: str, value: str, fn=F.sum, name: str | None = None) -> DataFrame:
    """Fold each key's values with an associative built-in aggregate (sum, min, max, ...)."""
    return df.groupBy(key).agg(fn(value).alias(name or value))


def mean_by_key(df: DataFrame, key: str, value: str, prefix: str | None = None) -> DataFrame:
    """Mergeable (sum, count) per key, then the mean as a double; NULL when no values."""
    p = prefix or value
    return (
        df.groupBy(key)
        .agg(F.sum(value).cast("bigint").alias(f"{p}_sum"), F.count(value).alias(f"{p}_count"))
        .withColumn(f"mean_{p}", F.col(f"{p}_sum").cast("double") / F.col(f"{p}_count").cast("double"))
    )


def min_by_key(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.min(value).alias(name))


def group_count(df: DataFrame, key: str, name: str = "count", null_last: bool = True) -> DataFrame:
    """Rows per group, largest first, then key."""
    key_order = F.col(key).asc_nulls_last() if null_last else F.col(key).asc()
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), key_order)


def group_sum(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum(value).alias(name))


def group_mean(df: DataFrame, key: str | Column, value: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.avg(value).alias(name))


def global_mean(df: DataFrame, value: str, name: str = "mean", count_name: str | None = None) -> DataFrame:
    aggs = [F.avg(value).alias(name)]
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    return df.agg(*aggs)


def group_list(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Every value of each key as an ascending list, duplicates and NULLs kept (NULLs first).

    Rows are first counted per (key, value), so the shuffle carries one row per distinct pair and a
    hot key with millions of repeats of few values moves a handful of rows; the list is rebuilt
    from the counts afterwards.
    """
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    entries = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("__n").alias("n"))))
    expanded = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    return pairs.groupBy(key).agg(expanded.alias(name))


def sort_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.orderBy(*keys)


def first_by_key(df: DataFrame, key: str) -> DataFrame:
    """The row with the smallest key (a top-1, not a sort)."""
    return df.orderBy(F.col(key).asc()).limit(1)
