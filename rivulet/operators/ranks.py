"""Exact ranks and shares over a whole table, without a sort in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values that are ranked in one task.
RANGE_VALUES = 1_000_000


def rank_by(rows: DataFrame, value: str, range_values: int = RANGE_VALUES) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows with a larger ``value``) and ``percentile`` (100 times the
    share of rows whose value is at most the row's own). Both are NULL where the value is, and such rows
    don't count for others.

    Equal values are counted first. The distinct values are cut into ranges of about equal size, each
    range is summed on its own, and the totals of the larger ranges are added to it.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("__value")).agg(F.count(F.lit(1)).alias("__rows")).checkpoint()
    ranges = counts.count() // range_values + 1
    cuts = counts.agg(F.percentile_approx("__value", [i / ranges for i in range(1, ranges)])).first()[0] if ranges > 1 else []
    number = F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col("__value"))) if cuts else F.lit(0)
    counts = counts.withColumn("__range", number)

    totals = {r["__range"]: r["rows"] for r in counts.groupBy("__range").agg(F.sum("__rows").alias("rows")).collect()}
    all_rows = sum(totals.values())
    larger = [sum(n for other, n in totals.items() if other > i) for i in range(ranges)]
    from_top = F.sum("__rows").over(Window.partitionBy("__range").orderBy(F.desc("__value")))
    reached = F.element_at(F.lit(larger), F.col("__range") + 1) + from_top
    ranked = counts.select(
        "__value", (reached - F.col("__rows") + 1).alias("rank"),
        (F.lit(100.0) * (F.lit(all_rows) - reached + F.col("__rows")) / F.lit(all_rows)).alias("percentile"),
    )
    return rows.join(ranked, F.col(value) == F.col("__value"), "left").drop("__value")
