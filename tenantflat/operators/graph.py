"""Connected components on DataFrames.

Implements the alternating large-star / small-star algorithm of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round
is a handful of aggregations and joins on the edge list, and the number of
rounds grows with the logarithm of the component size, not its diameter.
Edges are oriented from larger to smaller node; at the fixed point every
node points to the smallest node of its component.

Groups are turned into edges without emitting all pairs: every member of a
group is linked to the group's smallest member (a star), which keeps the
edge count linear in the number of memberships.

Each round's edges are written with ``checkpoint()`` below the session's
checkpoint folder, which cuts the lineage (a lost executor recomputes at
most one round) and lets the convergence test read materialized data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tenantflat.session import ensure_checkpoint_dir


def _join_minima(rows: DataFrame, minima: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``rows`` to an aggregate over the same keys.

    The aggregate is dealt out anew.  Otherwise the join would take over its partitioning,
    and adaptive execution could not split a node or group that has very many rows.
    """
    return rows.join(minima.hint("rebalance"), keys)


def star_edges(memberships: DataFrame, group: Sequence[str], node: str) -> DataFrame:
    """Edges (src, dst) linking each member of a group to its smallest member."""
    group = list(group)
    mins = memberships.groupBy(*group).agg(F.min(node).alias("_root"))
    return (_join_minima(memberships, mins, group)
            .select(F.col(node).alias("src"), F.col("_root").alias("dst"))
            .where(F.col("src") != F.col("dst")))


def _orient(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (_join_minima(both, mins, ["u"]).where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    mins = edges.groupBy("src").agg(F.min("dst").alias("m"))
    leaves = (_join_minima(edges, mins, ["src"]).where(F.col("dst") != F.col("m"))
              .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
    return leaves.unionByName(mins.select("src", F.col("m").alias("dst"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    roots_with_parents = edges.join(edges.select(F.col("src").alias("dst")).distinct(),
                                    "dst", "left_semi")
    stats = edges.agg(F.count(F.lit(1)).alias("n"),
                      F.countDistinct("src").alias("srcs")).collect()[0]
    return stats.n == stats.srcs and roots_with_parents.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component = smallest node.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type (numbers,
    strings or structs); direction is ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = _orient(edges).checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("dst").alias("node")).distinct()
    return (current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def components_with_singletons(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Components for all ``nodes`` (column ``node``); unlinked nodes are their own."""
    linked = connected_components(edges)
    return (nodes.select("node").distinct().join(linked, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
