"""Groups of near-duplicate documents: a set-similarity join through count vectors.

A document is the set of its distinct five-word shingles.  Two documents link
if their sets have a Jaccard similarity of at least 0.8.  The join is exact:

1. Documents with equal sets fold into one *node* by a group-by.
2. Similar sets share at least one of their first n - 0.8 n + 1 shingles under any
   common order.  Nodes that do meet in a *cell*, named after the smallest node that any of
   them shares one with.  Shingles that many nodes have come last in the order, so passages
   found all over the corpus bring no cells together.
3. Inside a cell, every set is a point: shingles are hashed into 256 groups
   and counted.  The summed minima of two points' coordinates bound the
   overlap of the sets from above, and those of the upper corners of two boxes bound it
   for all points in them.  An R-tree over the points finds, for each cell, the nodes
   that may have a partner.
4. Only for these, the sets themselves are compared.  Pairs that are already in one
   group are skipped, so a cell gives fewer links than it has nodes.
5. Connected components join the links of all cells.

Cells are cut by set size and then into tiles of bounded size, so no task holds an
unbounded group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tenantflat.llm.membership import possible_members
from tenantflat.llm.storage import stored
from tenantflat.llm.words import SPACED_FOLDED, U64, Words, mix, slices, split_words
from tenantflat.operators.graph import connected_components

SHINGLE = 5
PERCENT = 80
GROUPS = 256
# A shingle is frequent from this many documents on that have it among their first ones.
FREQUENT = 10
# So many frequent shingles at most are sent to every task; others only cost time.
MOST_FREQUENT = 1_000_000
TILE = 2000
# What a node is in a tile.  Two nodes are compared where one is at home and one is in its own
# band of sizes (it may be the same); other pairs meet elsewhere.
AT_HOME, OWN_BAND = 1, 2
LEAF = 32


def shingle_sets(words: Words, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles.

    A text with fewer words is a single shingle; one without words has none.
    """
    runs = words.runs(size)
    for start, end in zip(words.first.tolist(), words.first[1:].tolist()):
        if end - start >= size:
            own = np.sort(runs[start:end - size + 1])
            yield own[np.r_[True, own[1:] != own[:-1]]]
        elif end > start:
            yield words.ranges(np.array([start]), np.array([end]))
        else:
            yield np.zeros(0, U64)


def _first_shingles(own: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Enough shingles, in a common order, to share one with every similar set."""
    count = len(own) - -(-PERCENT * len(own) // 100) + 1 if len(own) else 0
    order = mix(own)
    if len(frequent):
        near = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
        order = order >> U64(1) | (frequent[near] == own).astype(U64) << U64(63)
    return own[np.argpartition(order, count - 1)[:count]] if count < len(own) else own


def _longs(values) -> pa.Array:
    return pa.array(np.asarray(values, U64).view(np.int64))


def _fingerprint(own: np.ndarray) -> int:
    """Of a set, whatever its order."""
    return int(mix(own).sum())


def _nodes(batches):
    """Node, size and a second fingerprint of each text's set."""
    for batch in slices(batches):
        sets = list(shingle_sets(split_words(batch["text"], SPACED_FOLDED)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], _longs([_fingerprint(x) for x in sets]),
             _longs([_fingerprint(x ^ U64(0x5851F42D4C957F2D)) for x in sets]),
             pa.array([len(x) for x in sets], pa.int64())], ["doc_id", "node", "check", "size"])


def _all_first_shingles(batches):
    for batch in slices(batches):
        sets = shingle_sets(split_words(batch["text"], SPACED_FOLDED))
        firsts = [_first_shingles(x, np.zeros(0, U64)) for x in sets]
        yield pa.RecordBatch.from_arrays([_longs(np.concatenate(firsts))], ["shingle"])


def _sketches(frequent):
    """Node, size, first shingles and count vector of each text that has words."""
    def sketch(batches):
        for batch in slices(batches):
            sets = [x for x in shingle_sets(split_words(batch["text"], SPACED_FOLDED)) if len(x)]
            firsts = [_first_shingles(x, frequent.value) for x in sets]
            offsets = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [_longs([_fingerprint(x) for x in sets]), pa.array([len(x) for x in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), _longs(
                     np.concatenate([np.zeros(0, U64), *firsts]))),
                 pa.array([_group_counts(x) for x in sets], pa.binary())],
                ["node", "size", "first", "counts"])
    return sketch


def _group_counts(own: np.ndarray) -> bytes:
    """How many shingles fall into each group, one byte each; 255 stands for more too."""
    counts = np.bincount((own >> U64(56)).astype(np.int64), minlength=GROUPS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


class CountTree:
    """An R-tree over count vectors, bulk-loaded by halving the widest dimension."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, roles: np.ndarray):
        # What bytes can't count is one more coordinate, so the minima still bound the overlap.
        excess = sizes - counts.sum(axis=1, dtype=np.int64)
        self.counts, self.sizes = np.column_stack([counts, excess]).astype(np.int32), sizes
        self.roles = roles
        self.order = np.arange(len(sizes))
        self.nodes: list[tuple] = []  # rows of order, children, upper corner, least and most size
        self._load(0, len(sizes))

    def _load(self, start: int, end: int) -> int:
        own = self.order[start:end]
        points, sizes = self.counts[own], self.sizes[own]
        at = len(self.nodes)
        self.nodes.append(())
        children = ()
        if end - start > LEAF:
            widest = np.argmax(points.std(axis=0))
            self.order[start:end] = own[np.argsort(points[:, widest], kind="stable")]
            middle = (start + end) // 2
            children = self._load(start, middle), self._load(middle, end)
        self.nodes[at] = (start, end, children, points.max(axis=0), sizes.min(), sizes.max())
        return at

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of point pairs whose roles meet here and whose bound allows a link."""
        todo = [(0, 0)]
        while todo:
            a, b = todo.pop()
            start, end, below, corner, least, most = self.nodes[a]
            start2, end2, below2, corner2, least2, most2 = self.nodes[b]
            if (PERCENT * least > 100 * most2 or PERCENT * least2 > 100 * most
                    or (100 + PERCENT) * np.minimum(corner, corner2).sum() < PERCENT * (least + least2)):
                continue
            if below or below2:
                left, right = below or (a,), below2 or (b,)
                todo += [(x, y) for x in left for y in right if a != b or x <= y]
                continue
            rows, columns = self.order[start:end], self.order[start2:end2]
            bound = np.minimum(self.counts[rows][:, None], self.counts[columns][None]).sum(axis=2)
            fits = (100 + PERCENT) * bound >= PERCENT * (
                self.sizes[rows][:, None] + self.sizes[columns][None])
            fits &= (self.roles[rows][:, None] | self.roles[columns][None]) == AT_HOME | OWN_BAND
            i, j = np.nonzero(np.triu(fits, 1) if a == b else fits)
            yield rows[i], columns[j]


def _by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole tiles from batches that are sorted by tile."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        tile = table["tile"].to_numpy()
        cut = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of each tile that has two or more."""
    for table in _by_tile(batches):
        cuts = np.flatnonzero(np.diff(table["tile"].to_numpy())) + 1
        for own in np.split(np.arange(len(table)), cuts):
            if len(own) > 1:
                yield table, own


def _promising(batches):
    """Nodes of each tile that may have a partner there."""
    for table, own in _tiles(batches):
        at = pa.array(own)
        counts = np.frombuffer(b"".join(table["counts"].take(at).to_pylist()), np.uint8)
        tree = CountTree(counts.reshape(-1, GROUPS), table["size"].to_numpy()[own],
                         table["role"].to_numpy()[own])
        found = np.zeros(len(own), bool)
        for left, right in tree.pairs():
            found[left] = found[right] = True
        if found.any():
            yield pa.RecordBatch.from_pydict({
                k: table[k].take(at.filter(pa.array(found))).combine_chunks()
                for k in ("tile", "node", "role")})


def _links(batches):
    """Compare the sets of each tile's texts; links that span its groups."""
    for table, own in _tiles(batches):
        texts = table["text"].take(pa.array(own)).combine_chunks()
        sets = list(shingle_sets(split_words(texts, SPACED_FOLDED)))
        counts = np.frombuffer(b"".join(map(_group_counts, sets)), np.uint8).reshape(-1, GROUPS)
        tree = CountTree(counts, np.array([len(x) for x in sets]), table["role"].to_numpy()[own])
        ids, group = table["node"].to_numpy()[own], list(range(len(own)))

        def root(x):
            while group[x] != x:
                group[x] = x = group[group[x]]
            return x

        links = []
        for left, right in tree.pairs():
            for x, y in zip(left.tolist(), right.tolist()):
                a, b = root(x), root(y)
                if a == b:
                    continue
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if (100 + PERCENT) * both >= PERCENT * (len(sets[x]) + len(sets[y])):
                    group[a] = b
                    links.append((x, y))
        if links:
            ends = np.array(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[ends[:, 0]]), pa.array(ids[ends[:, 1]])],
                                             ["src", "dst"])


def _band(size: Column) -> Column:
    """Sizes of similar sets are in the same band or in neighbouring ones."""
    return F.floor(F.log(size) / math.log(100 / PERCENT * 1.0001))


def _cells(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cells (cell, node, role) where similar nodes with a common first shingle meet."""
    homes = (shared.groupBy("node").agg(F.min("centre").alias("cell"))
             .join(sizes.select("node", _band(F.col("size")).alias("band")), "node"))
    placed = shared.select("shingle", "node").join(homes, "node")
    # Of two nodes that are at home in different cells, one visits the other, if their sizes allow.
    near = F.explode(F.array(*(F.col("band") + i for i in (-1, 0, 1))))
    met = placed.select("shingle", F.col("cell").alias("other"), near.alias("band")).distinct()
    visits = (placed.join(met, ["shingle", "band"]).where("other < cell")
              .select(F.col("other").alias("cell"), "node").distinct())
    return (homes.select("cell", "node", F.lit(AT_HOME).alias("role"))
            .unionByName(visits.withColumn("role", F.lit(0))))


def _cut(cells: DataFrame) -> DataFrame:
    """Cut cells (cell, node, role, size) by set size, then into tiles of about ``TILE`` nodes."""
    band = _band(F.col("size"))
    banded = (cells.withColumn("lower", F.explode(F.array(F.lit(0), F.lit(1))))
              .withColumn("band", band - F.col("lower"))
              .withColumn("role", F.col("role") + (1 - F.col("lower")) * OWN_BAND))
    counts = banded.groupBy("cell", "band").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TILE)
    part = F.pmod(F.xxhash64("node"), parts)
    # Dealt out anew, so that the join can split a cell with very many nodes.
    return (banded.join(counts.hint("rebalance"), ["cell", "band"])
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .select(F.xxhash64("cell", "band", F.least(part, "other"), F.greatest(part, "other"))
                    .alias("tile"), "node", "role"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, n_shingles and component_id.

    Words are what white space (ASCII) parts, with A-Z in lower case.
    ``component_id`` is the smallest doc_id that links lead to, the own one
    included.  Null and empty texts have no shingles and no links.  Rows that share
    a doc_id count as one document; rows without a doc_id get the component of
    their text's equals, or null.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(texts.mapInArrow(_nodes, "doc_id long, node long, check long, size long"))
    frequent = (texts.mapInArrow(_all_first_shingles, "shingle long").groupBy("shingle").count()
                .where(F.col("count") > FREQUENT).orderBy(F.desc("count"), "shingle")
                .limit(MOST_FREQUENT).select("shingle").toPandas()["shingle"].to_numpy(np.int64))
    sketches = stored(texts.mapInArrow(
        _sketches(documents.sparkSession.sparkContext.broadcast(np.sort(frequent.view(U64)))),
        "node long, size long, first array<long>, counts binary"))

    firsts = sketches.select(F.explode("first").alias("shingle"), "node")
    common = (firsts.groupBy("shingle").agg(F.min("node").alias("centre"), F.max("node").alias("_last"))
              .where("centre != _last").drop("_last"))
    shared = stored(firsts.join(common, "shingle").distinct())
    points = stored(possible_members(sketches.select("node", "size", "counts"), shared, ["node"])
                    .dropDuplicates(["node"]))
    cells = stored(_cells(shared, points.select("node", "size")))
    tiles = _cut(cells.join(points.select("node", "size"), "node"))

    def sorted_by_tile(frame):
        return frame.repartition("tile").sortWithinPartitions("tile")

    near = stored(sorted_by_tile(tiles.join(points, "node")).mapInArrow(
        _promising, "tile long, node long, role int"))
    classes = rows.groupBy("node", "check", "size").agg(F.min("doc_id").alias("first_id"))
    wanted = stored(classes.where("first_id is not null").join(near, "node").select(
        F.col("first_id").alias("doc_id"), "tile", "role"))
    lists = wanted.groupBy("doc_id").agg(F.collect_set(F.struct("tile", "role")).alias("tiles"))
    compared = (possible_members(texts, wanted, ["doc_id"]).join(lists, "doc_id")
                .select(F.col("doc_id").alias("node"), "text", F.explode("tiles").alias("at"))
                .select("at.tile", "at.role", "node", "text"))
    links = sorted_by_tile(compared).mapInArrow(_links, "src long, dst long")
    groups = connected_components(links)
    named = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "node", "check", "size", F.coalesce("component", "first_id").alias("group"))
    return (rows.select("doc_id", "node", "check", "size").join(named, ["node", "check", "size"])
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("group"))
                    .alias("component_id")))
