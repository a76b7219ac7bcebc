"""Find benchmark passages in training texts.

Both sides are lower-cased (A-Z) and cut into words of digits, ASCII letters
and all characters beyond ASCII.  A benchmark item gives one window for every
ten consecutive words, or a single shorter one if it has fewer.  The windows of the
benchmark, a small and fixed set of tests, go to every task as a sorted array
of hashes; each text is hashed the same way, and every hit is compared word by
word before it counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from tenantflat.session import ensure_checkpoint_dir
from tenantflat.llm.words import ALPHANUMERIC_FOLDED, Words, slices, split_words

WINDOW = 10
# Benchmark text that is sent to every task at most; more is scanned for in several goes.
BLOCK_BYTES = 32 << 20

HITS = "doc_id long, text string, n_words long, hit_words array<int>, item_ids array<string>"


def _spelling(words: Words, start: int, end: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes().lower()
                     for a, b in zip(words.starts[start:end], words.ends[start:end]))


class Windows:
    """Windows of benchmark items: by length, sorted hashes; by spelling, the items."""

    def __init__(self, items: list[tuple[str, str | None]], length: int = WINDOW):
        words = split_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC_FOLDED)
        self.items: dict[bytes, set[str]] = defaultdict(set)
        found: dict[int, list[int]] = defaultdict(list)
        runs = words.runs(length)
        for (item, _), a, b in zip(items, words.first, words.first[1:]):
            size = min(length, int(b - a))
            for at in range(a, b - size + 1) if size else ():
                own = runs[at] if size == length else words.ranges(
                    np.array([at]), np.array([at + size]))[0]
                found[size].append(own)
                self.items[_spelling(words, at, at + size)].add(item)
        self.hashes = {size: np.unique(np.array(x, np.uint64)) for size, x in found.items()}

    def scan(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words are inside a window's occurrence; the items found, by text."""
        hit, items = np.zeros(len(words.hashes), bool), defaultdict(set)
        text_of = words.text_of()
        for size, known in self.hashes.items():
            runs = words.runs(size)
            near = np.minimum(np.searchsorted(known, runs), len(known) - 1)
            for at in np.flatnonzero(known[near] == runs):
                if text_of[at] != text_of[at + size - 1]:
                    continue
                own = self.items.get(_spelling(words, at, at + size))
                if own:
                    hit[at:at + size] = True
                    items[int(text_of[at])] |= own
        return hit, items


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """The benchmark's windows, in broadcasts of bounded size."""
    context = benchmark.sparkSession.sparkContext
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if size >= block_bytes:
            yield context.broadcast(Windows(block))
            block, size = [], 0
        block.append((str(row.item_id), row.text))
        size += 4 * len(row.text or "")
    yield context.broadcast(Windows(block))


def find_passages(documents: DataFrame, benchmark: DataFrame,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``documents``: doc_id, text, n_words, hit_words, item_ids.

    ``hit_words`` has the positions of all words inside an occurrence of a
    benchmark window, ``item_ids`` the items of these windows, both sorted.
    Null and empty texts have no words and no hits, as do null and empty
    benchmark items.  Equal rows give equal results.  Other columns of
    ``documents`` are not read.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    found = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_words"),
        F.array().cast("array<string>").alias("item_ids"))
    for i, shared in enumerate(_blocks(benchmark, block_bytes)):
        def scan(batches, shared=shared):
            for batch in slices(batches):
                words = split_words(batch["text"], ALPHANUMERIC_FOLDED)
                hit, items = shared.value.scan(words)
                positions, names = [], []
                before = zip(batch["hit_words"].to_pylist(), batch["item_ids"].to_pylist())
                for i, (old_hits, old_items) in enumerate(before):
                    own = np.flatnonzero(hit[words.first[i]:words.first[i + 1]])
                    positions.append(np.union1d(own, old_hits).astype(np.int32) if old_hits else own)
                    names.append(sorted(items.get(i, set()) | set(old_items)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text"], pa.array(np.diff(words.first), pa.int64()),
                     pa.array(positions, pa.list_(pa.int32())),
                     pa.array(names, pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "hit_words", "item_ids"])

        # Tasks hold one block at a time: the one before ends before the next begins.
        found = (found.checkpoint() if i else found).mapInArrow(scan, HITS)
    return found


def without_passages(documents: DataFrame, benchmark: DataFrame,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` without those that hold a benchmark window; all columns stay."""
    ensure_checkpoint_dir(documents.sparkSession)
    for i, shared in enumerate(_blocks(benchmark, block_bytes)):
        def clean(batches, shared=shared):
            for batch in slices(batches):
                dirty = np.zeros(len(batch), bool)
                dirty[list(shared.value.scan(split_words(batch["text"], ALPHANUMERIC_FOLDED))[1])] = True
                yield batch.filter(pa.array(~dirty))

        documents = (documents.checkpoint() if i else documents).mapInArrow(clean, documents.schema)
    return documents
