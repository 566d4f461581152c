"""SQL over named views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, views: Mapping[str, DataFrame], cache: bool = False) -> DataFrame:
    """Register each DataFrame as a session temporary view under its name and run ``query``.

    ``cache=True`` marks the views' data for caching first, for a table queried repeatedly.
    Comma joins with the condition in WHERE are planned as equi-joins like explicit JOIN ... ON.
    """
    for name, df in views.items():
        (df.cache() if cache else df).createOrReplaceTempView(name)
    return spark.sql(query)
