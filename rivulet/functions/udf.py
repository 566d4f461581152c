"""Applying a user's Python function to a column.

Built-in expressions are preferred everywhere; when a function has no built-in form it runs as an
Arrow-batched Python UDF, which moves column batches to the Python worker instead of single rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_column(fn: Callable, col: str | Column, return_type: T.DataType | str = T.StringType()) -> Column:
    """``fn`` applied to each value of ``col`` (string result by default), Arrow-batched."""
    udf = F.udf(fn, return_type, useArrow=True)
    return udf(F.col(col) if isinstance(col, str) else col)
