"""Numbering the rows of a sorted table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.storage import stored

#: Spark's row ids hold the partition above these bits and the row's place in it below them.
_PLACE_BITS = 33


def numbered(df: DataFrame, order: list[str], group: list[str] | None = None) -> DataFrame:
    """Add ``position`` (from 0) and ``total``, the place of a row in its group and the group's size.

    The table is stored in sorted order, cut into ranges of about equal size
    whatever the groups' sizes, so a group that holds most rows spans many
    tasks. Each range then needs only the number of its group's rows in the
    ranges before it. Nulls come first; rows equal in all sort columns get
    consecutive numbers in any order. ``df`` is read twice, so store it first
    if it is costly to compute.
    """
    group = group or []
    keys = [*group, *order]
    ordered = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("__id", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("__range", F.shiftright("__id", _PLACE_BITS))
    runs = ordered.groupBy("__range", *group).agg(F.min("__id").alias("__first"), F.count("*").alias("__rows"))
    # One row for every range and group that meet: a few more rows than there are ranges or groups.
    whole = Window.partitionBy(*(group or [F.lit(0)]))
    before = whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("__range").alias("__run"), *(F.col(name).alias(f"__{name}") for name in group), "__first",
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"), F.sum("__rows").over(whole).alias("total"))
    same = F.col("__range") == F.col("__run")
    for name in group:
        same &= F.col(name).eqNullSafe(F.col(f"__{name}"))
    return ordered.join(runs, same).select(
        *df.columns, (F.col("__before") + F.col("__id") - F.col("__first")).alias("position"), "total")
