"""Remove passages of many words that occur more than once in a corpus.

Every run of ``WINDOW`` consecutive words is an edge of a de Bruijn graph: it
leads from its first WINDOW - 1 words to its last.  The graph is never built
edge by edge.  Each text is cut into paths, the longest rows of edges that have
the same *anchor*, the run of ``ANCHOR`` words with the smallest hash among
those in the edge.  Equal edges have equal anchors, so it is enough to compare
paths that share one, and there is one path for about fifteen words of text.

* An anchor with a single path in the corpus lies in unrepeated text.
* Equal paths are compacted into one row by a group-by, however many
  texts have them; all their edges are repeated.
* Where different paths meet at an anchor, the graph branches.  Only there one
  occurrence of each path is opened into edges, which are counted by
  hash, to find where the texts part.

Repeated edges go back to their source coordinates (document and word
position), where overlapping ones merge into spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenantflat.llm.membership import mark_members, possible_members
from tenantflat.llm.storage import stored
from tenantflat.llm.words import SPACED, U64, mix, slices, sliding_min, split_words

WINDOW = 35
ANCHOR = 6

_POSITION_BITS = 28
PATHS = "id long, tag int, anchor long, path long, start int, edges int, times int"
EDGES = "id long, tag int, edge long, check long, path long, start int"
KEY = ["id", "tag"]


def _as_long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _paths(window: int, anchor: int):
    """Cut texts into paths.  A repetition of one single edge is one row, with ``times``."""
    def cut(batches):
        for batch in slices(batches):
            words = split_words(batch["text"], SPACED)
            runs = words.runs(anchor)
            # The leftmost of equal anchors counts, so a path never has one edge twice.
            low = U64((1 << _POSITION_BITS) - 1)
            ranked = (runs & ~low) | np.arange(len(runs), dtype=U64)
            chosen = (sliding_min(ranked, window - anchor + 1) & low).astype(np.int64)
            text_of = words.text_of()
            at = np.flatnonzero(text_of[:len(chosen)] == text_of[window - 1:]) if len(
                text_of) >= window else np.zeros(0, np.int64)
            if not len(at):
                continue
            begins = at[np.r_[True, chosen[at[1:]] != chosen[at[:-1]]]]
            counts = np.diff(np.r_[np.searchsorted(at, begins), len(at)])
            path = words.ranges(begins, begins + counts + window - 1)
            new = np.r_[True, (path[1:] != path[:-1]) | (counts[1:] != 1) | (counts[:-1] != 1)
                        | (begins[1:] != begins[:-1] + 1) | (text_of[begins[1:]] != text_of[begins[:-1]])]
            first = np.flatnonzero(new)
            begins, path, text = begins[first], path[first], text_of[begins[first]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(text)), batch["tag"].take(pa.array(text)),
                 _as_long(runs[chosen[begins]]), _as_long(path),
                 pa.array((begins - words.first[text]).astype(np.int32)),
                 pa.array(np.add.reduceat(counts, first).astype(np.int32)),
                 pa.array(np.diff(np.r_[first, len(new)]).astype(np.int32))],
                ["id", "tag", "anchor", "path", "start", "edges", "times"])
    return cut


def _edges(window: int):
    """Open the listed paths of each text: two hashes and the coordinates of every edge."""
    def opened(batches):
        for batch in slices(batches):
            words = split_words(batch["text"], SPACED)
            listed = batch["paths"]
            rows = np.repeat(np.arange(len(batch)), listed.value_lengths().to_numpy())
            path, start, edges = (x.to_numpy() for x in listed.flatten().flatten())
            each = np.repeat(np.arange(len(edges)), edges)
            offset = np.arange(len(each)) - np.repeat(np.cumsum(edges) - edges, edges)
            position, text = start[each] + offset, rows[each]
            at = words.first[text] + position
            second = words._replace(hashes=mix(words.hashes ^ U64(0x5851F42D4C957F2D)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(text)), batch["tag"].take(pa.array(text)),
                 _as_long(words.ranges(at, at + window)), _as_long(second.ranges(at, at + window)),
                 pa.array(path[each]), pa.array(position.astype(np.int32))],
                ["id", "tag", "edge", "check", "path", "start"])
    return opened


def repeated_spans(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Where ``documents`` (id, tag, text) repeat words: id, tag, start and edges.

    Every one of the ``edges`` windows from word ``start`` on also starts at
    another place of the corpus.
    """
    paths = documents.mapInArrow(_paths(window, anchor), PATHS)
    anchors = (paths.groupBy("anchor")
               .agg(F.sum("times").alias("_n"), (F.min("path") != F.max("path")).alias("branches"))
               .where("_n > 1").drop("_n"))
    # Aggregates are dealt out anew, so that a join can split an anchor or edge with very many rows.
    shared = stored(paths.join(anchors.hint("rebalance"), "anchor"))
    compact = shared.where("branches").groupBy("anchor", "path").agg(
        F.sum("times").alias("copies"), F.min("id").alias("home"))
    shared = shared.join(compact, ["anchor", "path"], "left")
    whole = shared.where("not branches or copies > 1").select(*KEY, "start", "edges")

    # A path with copies is opened in one document; a single edge that repeats, only once.
    lists = (shared.where("branches and id = home")
             .groupBy(*KEY).agg(F.collect_list(F.struct(
                 "path", "start", F.when(F.col("times") > 1, 1).otherwise(F.col("edges"))
                 .alias("edges"))).alias("paths")))
    edges = stored(possible_members(documents, lists, KEY).join(lists, KEY).mapInArrow(_edges(window), EDGES))
    repeated = (edges.groupBy("edge", "check").agg((F.min("path") != F.max("path")).alias("_many"))
                .where("_many").drop("_many"))
    single = edges.join(repeated.hint("rebalance"), ["edge", "check"]).select(*KEY, "start", F.lit(1).alias("edges"))
    return whole.unionByName(single)


def remove_passages(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Per row of ``documents``: doc_id, n_words, n_removed and the text that is left.

    A word goes if any window of ``window`` words over it starts anywhere else
    too, in the same text or another; all copies go, and windows are judged on
    the given texts, not on what is left.  Words are what white space (ASCII)
    parts, and one space joins those that stay.  Null and empty texts, and texts shorter than a
    window, lose nothing; null becomes an empty text.  Rows that share a doc_id
    are texts of their own.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                             F.coalesce("doc_id", F.lit(-1)).cast("long").alias("id"),
                             F.hash("doc_id", "text").alias("tag"))
    spans = stored(repeated_spans(texts.select(*KEY, "text"), window, anchor)
                   .groupBy(*KEY).agg(F.collect_list(F.struct("start", "edges")).alias("spans")))

    def remove(batches):
        for batch in slices(batches):
            counts, removed, kept = [], [], []
            for text, found in zip(batch["text"].cast(pa.binary()), batch["spans"]):
                words = text.as_py().split()
                gone = 0
                if found.is_valid:
                    start, edges = (x.to_numpy().astype(np.int64) for x in found.values.flatten())
                    change = np.bincount(start, minlength=len(words) + 1)
                    change -= np.bincount(start + edges + window - 1, minlength=len(words) + 1)
                    stays = np.cumsum(change[:-1]) == 0
                    gone = len(words) - int(stays.sum())
                    left = [words[i] for i in np.flatnonzero(stays)]
                counts.append(len(words))
                removed.append(gone)
                kept.append(b" ".join(left if gone else words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    marked = mark_members(texts, spans, KEY)
    whole = marked.where("not may_match").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    cut = marked.where("may_match").join(spans, KEY, "left")
    return whole.unionByName(cut).select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, text string")
