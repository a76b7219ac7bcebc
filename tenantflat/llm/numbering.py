"""Gapless numbers within groups of rows, whatever the size of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tenantflat.llm.storage import stored


def number_in_groups(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``number`` (from 0, by ``order`` within ``group``) and ``size`` (rows of the group).

    Rows are dealt out in ranges of group and order, so many tasks share a large group.  What a
    group has in earlier tasks is read from a table with one row for each task and one for each
    group, which is broadcast; ``group`` must have few values, none of them null.  Rows that
    are equal in group and order are numbered in any order.
    """
    rows = stored(rows)  # finding the ranges reads all rows once more
    ranged = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumn("_at", F.monotonically_increasing_id()))
    ranged = stored(ranged).withColumn("_task", F.shiftright("_at", 33))
    parts = ranged.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "_task", "_first",
                          F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                          F.sum("_rows").over(Window.partitionBy(group)).alias("size"))
    return (ranged.join(F.broadcast(starts), [group, "_task"])
            .withColumn("number", F.col("_before") + F.col("_at") - F.col("_first"))
            .select(*(F.col(f"`{c}`") for c in rows.columns), "number", "size"))
