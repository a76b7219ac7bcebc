"""Merkle manifests of tables: one digest for all rows, and a proof for each row.

The rows of a group (such as a language) are the leaves of a tree, in the order of a key.
Every two neighbours are hashed together until one digest is left, and the digests of all groups
form a last tree, whose top is the root.  A proof holds the digests beside the way from a leaf to
the root.  Whoever trusts the root can check a row with the row's proof alone.

Of a tree's levels, only every tenth is stored.  Nodes are dealt out in aligned blocks of
1,024, each of which is a whole subtree up to the next stored level.  To extract
proofs, a task makes the missing levels of its subtree anew from the stored nodes below, gives each of
these the digests beside its way, and forgets them.  Blocks have a fixed size, so a
group may have any number of rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tenantflat.llm.numbering import number_in_groups

FAN = 2      # nodes that are hashed together
LEVELS = 10  # from one stored level to the next
BLOCK = FAN ** LEVELS
NODES = "tree string, number long, size long, digest string"
PATH = "path array<struct<before: string, after: string>>, subroot string, root string"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each with its length in bytes before it, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts)), 256)


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """A block's levels, from its nodes up to the next stored level or the top of a tree of ``size`` nodes."""
    levels = [digests]
    while len(levels) <= LEVELS and size > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("number") / BLOCK)).groupBy("tree", "block")


def _next_stored_level(nodes: DataFrame) -> DataFrame:
    def top(block: pa.Table) -> pa.Table:
        digests = block.sort_by("number")["digest"].to_pylist()
        tree, number, size = (block[c][0].as_py() for c in ("tree", "block", "size"))
        return pa.table({"tree": [tree], "number": [number], "size": [-(-size // BLOCK)],
                         "digest": [_levels(digests, size)[-1][0]]})

    return _blocks(nodes.select("tree", "number", "size", "digest")).applyInArrow(top, NODES)


def _grow(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Store the levels of all trees, until each has one node."""
    spark, levels = nodes.sparkSession, []
    while True:
        path = f"{folder}/level-{LEVELS * len(levels)}"
        nodes.write.parquet(path)
        levels.append(nodes := spark.read.schema(nodes.schema).parquet(path))
        if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
            return levels
        nodes = _next_stored_level(nodes)


def _open(spark: SparkSession, folder: str) -> list[DataFrame]:
    levels = [spark.read.parquet(f"{folder}/level-0")]
    size = levels[0].agg(F.max("size")).first()[0] or 1
    while size > 1:
        size = -(-size // BLOCK)
        levels.append(spark.read.schema(NODES).parquet(f"{folder}/level-{LEVELS * len(levels)}"))
    return levels


def write_manifest(rows: DataFrame, group: str, key: str, folder: str) -> None:
    """Store the trees of ``rows`` in the new ``folder``.

    ``rows`` has the row's digest as ``leaf``, its group (text, of which there are few) and its key.
    All its columns are kept beside the leaves, so it should not have the texts.  A null group comes
    first.  Rows with equal keys are ordered by their leaf.  No rows give no root.  Columns named
    tree, number, size, digest, block, path, subroot or root are not allowed.
    """
    named = rows.withColumn("tree", F.coalesce(F.concat(F.lit("+"), group), F.lit("")))  # null before all texts
    leaves = number_in_groups(named, "tree", [key, "leaf"]).withColumn("digest", F.col("leaf"))
    top = _grow(leaves, f"{folder}/rows")[-1]
    subroots = top.select(F.col("tree").alias("name"), F.lit("").alias("tree"), "digest")
    _grow(number_in_groups(subroots, "tree", ["name"]), f"{folder}/groups")


def _with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add to each node the digests beside its way to the root.

    ``above`` has the paths of the nodes of the next stored level, one for each block.
    """
    columns = nodes.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)

    def extract(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("number")
        levels = _levels(block["digest"].to_pylist(), block["size"][0].as_py())
        end = parent["path"][0].as_py()
        before, after = [], []
        for i in range(len(block)):
            for level in levels[:-1]:
                first = i - i % FAN
                before.append("".join(level[first:i]))
                after.append("".join(level[i + 1:first + FAN]))
                i //= FAN
            before += [step["before"] for step in end]
            after += [step["after"] for step in end]
        length = len(levels) - 1 + len(end)
        path = pa.ListArray.from_arrays(
            pa.array(range(0, length * len(block) + 1, length) if length else [0] * (len(block) + 1), pa.int32()),
            pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_STEP)))
        tops = {c: pa.array([parent[c][0].as_py()] * len(block), pa.string()) for c in ("subroot", "root")}
        return pa.table({c: block[c] for c in columns} | {"path": path} | tops)

    parents = above.select("tree", F.col("number").alias("block"), "path", "subroot", "root")
    return _blocks(nodes).cogroup(parents.groupBy("tree", "block")).applyInArrow(extract, f"{kinds}, {PATH}")


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    for nodes in reversed(levels):
        tops = _with_paths(nodes, tops)
    return tops


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the manifest in ``folder``, with its group's ``subroot``, the ``root`` and its ``path``.

    A step of the path has the digests that stand before and after the node when both are hashed;
    both are empty where a node had no neighbour.
    """
    groups, rows = _open(spark, f"{folder}/groups"), _open(spark, f"{folder}/rows")
    no_steps = F.array().cast(PATH.split(" ", 1)[1].split(", subroot")[0]).alias("path")
    top = groups[-1].select("tree", "number", no_steps, F.lit(None).cast("string").alias("subroot"),
                            F.col("digest").alias("root"))
    named = _descend(groups, top)
    found = _descend(rows, named.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("number"), "path",
                                        F.col("digest").alias("subroot"), "root"))
    return found.drop("tree", "number", "size", "digest", "block")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and a path; another leaf or path gives another root."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf's neighbours up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
