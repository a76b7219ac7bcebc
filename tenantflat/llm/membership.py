"""Keep the rows of a wide table whose key may be in another one, before a join.

A join on keys shuffles both sides whole, even if few rows of the wide side
have a partner.  A bitmap of key hashes has a fixed size, whatever the number
of keys, so it can always be broadcast.  It lets every row with a partner pass, and few
others while keys are not many times more than its 16 million bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

SLOTS = 1 << 18


def _bit(keys: Sequence[str]) -> tuple[Column, Column]:
    digest = F.xxhash64(*keys)
    return F.pmod(digest, F.lit(SLOTS)), F.shiftrightunsigned(digest, 58).cast("int")


def mark_members(rows: DataFrame, members: DataFrame, keys: Sequence[str],
                 mark: str = "may_match") -> DataFrame:
    """Add a boolean that is true for each row whose ``keys`` are in ``members``."""
    slot, bit = _bit(keys)
    bitmap = (members.select(slot.alias("_slot"), F.call_function(
                  "shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
              .groupBy("_slot").agg(F.bit_or("_bit").alias("_bits")))
    found = F.col("_bits").bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit)) != 0
    return (rows.withColumn("_slot", slot).join(F.broadcast(bitmap), "_slot", "left")
            .withColumn(mark, F.coalesce(found, F.lit(False))).drop("_slot", "_bits"))


def possible_members(rows: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows whose ``keys`` are in ``members``, and a few others."""
    return mark_members(rows, members, keys, "_match").where("_match").drop("_match")


def without_members(rows: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``keys`` are not in ``members``; only doubtful ones are shuffled."""
    marked = mark_members(rows, members, keys, "_match")
    doubtful = marked.where("_match").join(members.select(*keys).distinct(), list(keys), "left_anti")
    return marked.where("not _match").unionByName(doubtful).select(*(F.col(f"`{c}`") for c in rows.columns))
