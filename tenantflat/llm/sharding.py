"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered from 0 to n - 1 in an order that only their content decides,
and a keyed permutation of these numbers gives each row its place in the
shuffle.  The place alone says shard (place modulo shards) and slot (place
divided by shards), so counts differ by one at most, slots have no gaps, and anyone who knows
a row's number can compute where it lies under any seed.

The permutation is a Feistel network over the smallest square power of two
that holds n; places beyond n are permuted again until they fall inside
("cycle walking"), which takes four steps on average at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType

from tenantflat.llm.words import mix

ROUNDS = 6
# Rows are numbered within this many even ranges of a row hash at once.
RANGES = 4096
# So many equal rows at most are multiplied out by one task.
COPIES_AT_ONCE = 1_000_000


def permute(numbers: np.ndarray, size: np.ndarray | int, seed: int) -> np.ndarray:
    """The keyed permutation of 0 .. size - 1, applied to ``numbers``."""
    size = np.broadcast_to(np.asarray(size, np.uint64), len(numbers))
    if not len(numbers):
        return np.zeros(0, np.int64)
    half = np.uint64(max(1, (int(size.max() - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed], np.uint64)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size[walking]]
    return out.astype(np.int64)


def row_numbers(rows: DataFrame, number: str, total: str) -> DataFrame:
    """Add a number from 0 to n - 1 to each row, and n itself.

    The order is that of a hash over all columns, then of the columns.  Equal
    rows are counted before the shuffle and multiplied out afterwards, so no
    value, however frequent, gathers its rows in one task; the only table
    without a partition key has one row for each of ``RANGES`` hash ranges.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    kinds = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    kinds = (kinds.withColumn("_hash", F.xxhash64(*columns))
             .withColumn("_range", F.pmod("_hash", F.lit(RANGES))))
    sizes = kinds.groupBy("_range").agg(F.sum("_copies").alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy()).alias(total))
    earlier = (Window.partitionBy("_range").orderBy("_hash", *columns)
               .rowsBetween(Window.unboundedPreceding, -1))
    numbered = kinds.join(F.broadcast(starts), "_range").withColumn(
        "_first", F.col("_start") + F.coalesce(F.sum("_copies").over(earlier), F.lit(0)))
    last = F.col("_copies") - 1
    chunk = F.col("_chunk") * COPIES_AT_ONCE
    spread = numbered.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / COPIES_AT_ONCE))))
    return (spread.withColumn("_copy", F.explode(F.sequence(
                chunk, F.least(last, chunk + COPIES_AT_ONCE - 1))))
            .select(*columns, (F.col("_first") + F.col("_copy")).alias(number), total))


def shuffled_place(number: Column, total: Column, seed: int) -> Column:
    """Place of a row number in the shuffle that ``seed`` selects."""
    @F.pandas_udf(LongType())
    def place(numbers: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), totals.to_numpy(), seed))
    return place(number, total)


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0) to every row.

    Null values are values like others.  Equal rows get places of their own,
    and which of them gets which makes no difference.  An empty table stays empty.  Columns of
    ``rows`` named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    placed = row_numbers(rows, "_number", "_total").withColumn(
        "_place", shuffled_place(F.col("_number"), F.col("_total"), seed))
    return placed.select(
        *(F.col(f"`{c}`") for c in rows.columns),
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"))
