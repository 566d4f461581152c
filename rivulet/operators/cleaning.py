"""Projections, filters and missing-data handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, *cols: str | Column, exprs: Iterable[str] = ()) -> DataFrame:
    """Choose, alias or compute columns; ``exprs`` are SQL expressions as in ``selectExpr``."""
    return df.select(*cols, *[F.expr(e) for e in exprs])


def derive(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed columns in one projection."""
    return df.withColumns(dict(columns))


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def flatten_struct(df: DataFrame, struct_col: str, fields: Iterable[str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Lift struct fields to top-level columns, keeping the named other columns."""
    lifted = [F.col(f"{struct_col}.{f}").alias(f) for f in fields] if fields is not None else [F.col(f"{struct_col}.*")]
    return df.select(*keep, *lifted)


def filter_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """Rows with ``low <= col <= high``; NULL is outside every range."""
    return df.where(F.col(col).between(F.lit(low), F.lit(high)))


def filter_equals_text(df: DataFrame, col: str, value: str) -> DataFrame:
    """Exact text equality; a number is compared as its text, so a non-numeric id never raises."""
    return df.where(F.col(col).cast("string") == F.lit(str(value)))


def filter_missing_marker(df: DataFrame, col: str, marker: str = "NA") -> DataFrame:
    """Drop rows whose text is NULL or contains the marker as a substring (case-sensitive)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).contains(marker))


def drop_header_copies(df: DataFrame, col: str, header_value: str) -> DataFrame:
    """Drop every row that repeats the header line, wherever it occurs."""
    return df.where(F.col(col).isNull() | (F.col(col) != F.lit(header_value)))


def drop_rows_with_nulls(
    df: DataFrame, how: str = "any", thresh: int | None = None, subset: list[str] | None = None,
) -> DataFrame:
    """``how='any'`` drops rows with a NULL, ``thresh=n`` keeps rows with at least n non-NULLs,
    ``subset`` limits the check to named columns. Empty strings are values.

    ``how='any'`` is written as ``IS NOT NULL`` tests, which reach the parquet scan and let it
    skip row groups; a threshold is counted per row.
    """
    if thresh is None and how == "any":
        cols = subset or df.columns
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return df.where(cond)
    return df.dropna(how=how, thresh=thresh, subset=subset)


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def fill_text_nulls(df: DataFrame, value: str, subset: list[str] | None = None) -> DataFrame:
    """Fill NULLs in string columns only; other types keep their NULLs."""
    names = subset or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna(value, subset=names)


def fill_number_nulls(df: DataFrame, value: int | float, subset: list[str] | None = None) -> DataFrame:
    """Fill NULLs in numeric columns only, each keeping its type."""
    names = subset or [f.name for f in df.schema.fields if _is_numeric(f.dataType)]
    return df.withColumns({n: F.coalesce(F.col(n), F.lit(value).cast(df.schema[n].dataType)) for n in names})


def fill_nulls(df: DataFrame, value, subset: list[str]) -> DataFrame:
    """Fill NULLs in the named columns only."""
    return df.fillna(value, subset=subset)


def impute_mean(df: DataFrame, col: str, widen: bool = False) -> DataFrame:
    """Replace NULLs with the column's mean over the whole table.

    The mean is one global aggregate (partial per task, then one row) used as a scalar
    subquery, so the table is scanned twice and nothing is collected. An integer column keeps
    its type, so the mean is truncated toward zero; ``widen`` returns a double.
    """
    dtype = df.schema[col].dataType
    mean = df.agg(F.avg(col)).scalar()
    target = T.DoubleType() if widen else dtype
    return df.withColumn(col, F.coalesce(F.col(col).cast(target), mean.cast(target)))
