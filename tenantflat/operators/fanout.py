"""Skew-safe many-to-many fan-out.

A programme document with ``m`` agency links and ``n`` partner links becomes
``max(1, m) * max(1, n)`` warehouse rows.  A few documents collect links
from all over the data, and their share grows with it, so a plain
hash-partitioned join would build a hot document's rows in one task.  Join
sizes are measured first: link counts per parent are pre-aggregated (partial
aggregation before the shuffle keeps even a hot key cheap), and every parent
whose rows exceed the budget of a task is split into a grid of ``a x b``
buckets.  Left rows are dealt to ``a`` rows of the grid and copied along it,
right rows to ``b`` columns, so either side may hold the many links and each output row is
produced by exactly one task.  Buckets come from a hash of the whole row, so a recomputed
task puts every row in the same bucket again.

Links are first counted for groups of keys, which takes little to shuffle; parents are counted one by
one only if a group exceeds the budget.

The budget grows with the output: at most 100,000 keys can exceed it, whatever
the data, so the table of split keys is always small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000
MOST_SPLIT_KEYS = 100_000
KEY_GROUPS = 100_000


def _row_hash(frame: DataFrame) -> Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in frame.columns])


def _copies(buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(buckets, F.lit(1)) - 1))


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str], splits: DataFrame,
              how: str = "left") -> DataFrame:
    """Join ``left`` to ``right`` on ``keys``, splitting hot keys into a grid of buckets.

    ``splits`` holds ``keys``, ``_a`` and ``_b`` (buckets of the left and the right
    side) for hot keys only; it is small and broadcast.  ``how`` is ``"inner"``
    or ``"left"``; both keep exact multiplicities.
    """
    keys = list(keys)
    splits = F.broadcast(splits.select(*keys, F.col("_a").cast("long"), F.col("_b").cast("long")))
    dealt = (left.withColumn("_hash_row", _row_hash(left)).join(splits, keys, "left")
             .withColumn("_row", F.pmod("_hash_row", F.coalesce("_a", F.lit(1))))
             .withColumn("_column", _copies(F.col("_b")))
             .withColumn("_split", F.coalesce("_b", F.lit(1)) > 1).drop("_a", "_b", "_hash_row"))
    copied = (right.withColumn("_hash_row", _row_hash(right)).join(splits, keys, "left")
              .withColumn("_column", F.pmod("_hash_row", F.coalesce("_b", F.lit(1))))
              .withColumn("_row", _copies(F.col("_a"))).withColumn("_found", F.lit(True))
              .drop("_a", "_b", "_hash_row"))
    # The copied side's size estimate ignores the copies, so the join is kept a
    # shuffle join rather than broadcast on that estimate.
    joined = dealt.join(copied.hint("shuffle_merge"), [*keys, "_row", "_column"], how)
    # A key whose right side is split has rows there, so a bucket without any adds none.
    return joined.where("_found or not _split").drop("_row", "_column", "_split", "_found")


def _splits(counts: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame | None:
    """Grids for keys with left and right counts ``_m`` and ``_n``; None if no key is hot."""
    rows = F.greatest("_m", F.lit(1)) * F.greatest("_n", F.lit(1))
    total, most = counts.agg(F.sum(rows.cast("double")), F.max(rows)).first()
    if not total or most <= rows_per_task:
        return None
    tasks = F.ceil(rows / F.lit(max(rows_per_task, int(total / MOST_SPLIT_KEYS))))
    a = F.least(F.greatest("_m", F.lit(1)), tasks)
    b = F.least(F.greatest("_n", F.lit(1)), F.ceil(tasks / a))
    hot = counts.select(*keys, a.cast("long").alias("_a"), b.cast("long").alias("_b")).where("_a * _b > 1")
    found = hot.collect()
    return counts.sparkSession.createDataFrame(found, hot.schema) if found else None


def _counts(links: DataFrame, keys: list[str], name: str) -> DataFrame:
    return links.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _may_be_hot(first: DataFrame, second: DataFrame, keys: list[str], rows_per_task: int) -> bool:
    """Whether a key can have more than ``rows_per_task`` rows: it can't if all keys of its group together don't."""
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).alias("_group")
    m, n = (_counts(links.select(group), ["_group"], name) for links, name in ((first, "_m"), (second, "_n")))
    rows = F.greatest("_m", F.lit(1)) * F.greatest("_n", F.lit(1))
    most = m.join(n, "_group", "full").agg(F.max(rows)).first()[0]
    return most is not None and most > rows_per_task


def multiply_links(parents: DataFrame, keys: Sequence[str], first: DataFrame,
                   second: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                   counted: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Each parent row times its ``first`` links times its ``second`` links.

    ``parents`` has one row per key; ``first`` and ``second`` hold ``keys`` plus
    the attributes to attach, one row per link (repeats kept).  A parent with
    no links on a side keeps one row with null attributes for that side.
    Links whose key matches no parent are dropped.  ``counted`` are the links as they are
    stored, with the same number of rows for each key, which are cheaper to count.
    """
    keys = list(keys)
    counted, second_splits = counted or (first, second), None
    if _may_be_hot(*counted, keys, rows_per_task):
        m, n = (_counts(links, keys, name) for links, name in zip(counted, ("_m", "_n")))
        second_splits = _splits(m.join(n, keys, "full").na.fill(0, ["_m", "_n"]), keys, rows_per_task)
    if second_splits is None:
        return parents.join(first, keys, "left").join(second, keys, "left")
    first_splits = _splits(m.withColumn("_n", F.lit(1)), keys, rows_per_task)
    if first_splits is None:
        with_first = parents.join(first, keys, "left")
    else:
        # Links are split; parents without any are found against the distinct link keys,
        # which a partial aggregation makes cheap even for a hot key.
        linked = grid_join(first, parents, keys, first_splits, "inner")
        unlinked = parents.join(first.select(*keys).distinct(), keys, "left_anti")
        with_first = (linked.select(*parents.columns, *[c for c in first.columns if c not in keys])
                      .unionByName(unlinked, allowMissingColumns=True))
    return grid_join(with_first, second, keys, second_splits, "left")


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
              rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Inner join of two many-rows-per-key sides, splitting keys with large products."""
    keys = list(keys)
    splits = _splits(_counts(left, keys, "_m").join(_counts(right, keys, "_n"), keys), keys, rows_per_task)
    return left.join(right, keys) if splits is None else grid_join(left, right, keys, splits, "inner")
