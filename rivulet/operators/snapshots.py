"""Differences between two snapshots of a table in which rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMOVED, INSERTED = "removed", "inserted"


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Whole rows that occur more often in one snapshot: ``change``, ``copies`` (by how many) and the columns.

    NULL equals NULL. Both snapshots are read once, and repeated rows are counted before the shuffle.
    """
    columns = before.columns
    both = before.withColumn("__n", F.lit(-1)).unionByName(after.withColumn("__n", F.lit(1)))
    moved = both.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n != 0")
    change = F.when(F.col("__n") < 0, F.lit(REMOVED)).otherwise(F.lit(INSERTED))
    return moved.select(change.alias("change"), F.abs("__n").alias("copies"), *columns)


def apply_changes(snapshot: DataFrame, changes: DataFrame, undo: bool = False) -> DataFrame:
    """The later snapshot from the earlier one and its changes, or with ``undo`` the earlier from the later."""
    columns = snapshot.columns
    added = REMOVED if undo else INSERTED
    copies = changes.withColumn("__n", F.when(F.col("change") == added, F.col("copies")).otherwise(-F.col("copies")))
    both = snapshot.withColumn("__n", F.lit(1).cast("bigint")).unionByName(copies.select(*columns, "__n"))
    left = both.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n > 0")
    return left.withColumn("__n", F.explode(F.sequence(F.lit(1).cast("bigint"), "__n"))).drop("__n")
