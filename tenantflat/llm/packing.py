"""Pack documents into as few sequences of a fixed number of tokens as possible.

Only how many pieces there are of each length decides how they are packed.  These
counts have a fixed size, so one plan is made for the whole corpus, however large it is:

* the longest pieces open sequences, and what is still free in them is the gap;
* a gap is filled exactly if one, two or three lengths add up to it.  The sums of all pairs of
  lengths that are left are kept in an index, where the complement of a length is looked up;
* if nothing fills it exactly, the longest piece that fits goes in, and the smaller gap is tried.

A filling is used as often as its lengths last, so the plan stays short.  Pieces are then
numbered within their length, and the plan tells each number its sequence and offset.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenantflat.llm.numbering import number_in_groups
from tenantflat.llm.words import WHITE_SPACE, Words, byte_class, slices, split_words

END = 0  # the id that ends every document
# Tokenizers part letters from digits and marks.  Only "'s", "n't" and special tokens such as
# "<|endoftext|>" hold both, so words aren't cut beside their signs.
PARTS = byte_class(WHITE_SPACE, between=(string.ascii_letters.encode(),
                                         (string.digits + string.punctuation).translate({39: None, 124: None}).encode()))
CACHED_WORDS = 500_000
PIECES = "doc_id {}, piece int, start long, length long, ids_crc32 long, ids array<int>"


class _Lengths:
    """How many pieces of each length are left, and in how many ways two lengths give each sum."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self.pairs = np.zeros(2 * len(counts), np.int64)
        self.known = np.zeros(len(counts), bool)
        self.doubled = np.zeros(len(counts), bool)
        for length in np.flatnonzero(self.left):
            self._index(length)

    def _index(self, length: int) -> None:
        """Bring the pairs with ``length`` up to date."""
        has, twice = self.left[length] > 0, self.left[length] > 1
        if has != self.known[length]:
            others = np.flatnonzero(self.known)
            self.pairs[others[others != length] + length] += 1 if has else -1
            self.known[length] = has
        if twice != self.doubled[length]:
            self.pairs[2 * length] += 1 if twice else -1
            self.doubled[length] = twice

    def take(self, filling: Counter) -> int:
        """Use a filling as often as its lengths last."""
        times = min(self.left[length] // n for length, n in filling.items())
        for length, n in filling.items():
            self.left[length] -= times * n
            self._index(length)
        return int(times)

    def lasts(self, filling: Counter) -> bool:
        return all(self.left[length] >= n for length, n in filling.items())

    def complement(self, gap: int, own: Counter) -> tuple[int, ...]:
        """One, two or three lengths that fill ``gap`` exactly beside the pieces in ``own``; longest first."""
        if self.lasts(own + Counter([gap])):
            return (gap,)
        if self.pairs[gap]:
            lengths = np.arange(gap - 1, (gap - 1) // 2, -1)
            for length in lengths[self.known[lengths] & self.known[gap - lengths]].tolist():
                if self.lasts(own + Counter([length, gap - length])):
                    return length, gap - length
        lengths = np.arange(gap - 2, 0, -1)
        for length in lengths[self.known[lengths] & (self.pairs[gap - lengths] > 0)].tolist():
            rest = gap - length
            seconds = np.arange(min(length, rest - 1), (rest - 1) // 2, -1)
            for second in seconds[self.known[seconds] & self.known[rest - seconds]].tolist():
                if self.lasts(own + Counter([length, second, rest - second])):
                    return length, second, rest - second
        return ()

    def longest(self, gap: int, own: Counter) -> int:
        """The longest length that fits beside ``own``, or 0."""
        for length in np.flatnonzero(self.known[:gap + 1])[::-1].tolist():
            if self.left[length] > own[length]:
                return length
        return 0


class Plan(NamedTuple):
    """Runs of equally long pieces that go to consecutive sequences, by length and first number."""

    keys: np.ndarray       # length and number of a run's first piece, in one value
    sequences: np.ndarray  # where this piece goes
    offsets: np.ndarray

    @staticmethod
    def key(length, number):
        return (np.asarray(length, np.int64) << 42) + number


def make_plan(counts: dict[int, int], size: int) -> Plan:
    """Plan sequences of ``size`` tokens for ``counts`` pieces of each length up to it."""
    table = np.zeros(size + 1, np.int64)
    table[list(counts)] = list(counts.values())
    lengths, used, runs, sequence = _Lengths(table), Counter(), [], 0
    for longest in range(size, 0, -1):
        while lengths.left[longest]:
            filling, gap = [longest], size - longest
            while gap:
                own = Counter(filling)
                if exact := lengths.complement(gap, own):
                    filling += exact
                    break
                if not (fits := lengths.longest(gap, own)):
                    break
                filling.append(fits)
                gap -= fits
            times, offset = lengths.take(Counter(filling)), 0
            for length in filling:
                runs.append((Plan.key(length, used[length]), sequence, offset))
                used[length] += times
                offset += length
            sequence += times
    return Plan(*np.array(sorted(runs), np.int64).reshape(-1, 3).T)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``pieces``, which has its ``length`` (1 to ``size``).

    Every sequence is filled from 0 on without gaps.  Equal lengths are interchangeable, so
    equal rows get places of their own.  An empty table stays empty.  Columns of ``pieces``
    named number, size, sequence_id or offset are replaced.
    """
    pieces = pieces.drop("number", "size", "sequence_id", "offset").withColumn(
        "_order", F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns if c != "ids"]))
    numbered = number_in_groups(pieces, "length", ["_order"])
    counts = numbered.groupBy("length").count().collect()  # at most ``size`` rows
    plan = numbered.sparkSession.sparkContext.broadcast(make_plan(dict(map(tuple, counts)), size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys = Plan.key(length, number.to_numpy())
        run = np.searchsorted(plan.value.keys, keys, "right") - 1
        return pd.DataFrame({"sequence_id": plan.value.sequences[run] + keys - plan.value.keys[run],
                             "offset": plan.value.offsets[run]})

    return (numbered.withColumn("_place", place("length", "number"))
            .select("*", "_place.*").drop("_place", "_order", "number", "size"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, and where in it each document piece begins."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.flatten("_parts.ids").alias("ids"), F.col("_parts.offset").alias("starts"))


@cache
def _encoder(tokenizer_file: str) -> _WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return _WordEncoder(tokenizer_file)


class _WordEncoder:
    """Token ids of words, each distinct one of which is encoded once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _spell(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():  # nothing to normalize or to split
            return [token.id for token in self.tokenizer.model.tokenize(word.lower())]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, words: Words, at: np.ndarray) -> None:
        """Encode the words at the given places, whose hashes ascend."""
        found = [self._spell(words.data[a:b].tobytes().decode())
                 for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        sizes = np.array([len(x) for x in found])
        into = np.searchsorted(self.hashes, words.hashes[at])
        self.starts = np.insert(self.starts, into, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, into, sizes)
        self.hashes = np.insert(self.hashes, into, words.hashes[at])
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.int32)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        words = split_words(texts, PARTS)
        codes, distinct = pd.factorize(words.hashes)
        first = np.zeros(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        if len(self.hashes) > CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(~self._known(distinct))
        if len(new):
            self._learn(words, first[new[np.argsort(distinct[new])]])
        at = np.searchsorted(self.hashes, distinct)[codes]
        sizes = self.sizes[at]
        ends = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[words.first])

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes


def tokenize(documents: DataFrame, tokenizer_file: str, size: int) -> DataFrame:
    """Token ids of every document, ended by ``END`` and cut into pieces of ``size`` only if longer.

    One row per piece: doc_id, piece (from 0), start (the document's ids before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers) and ids.  Null and empty texts have the
    end alone.  The tokenizer must drop white space, ignore case and part letters from digits and marks.
    Equal rows give equal pieces; other columns are not read.
    """
    def cut(batches):
        encoder = _encoder(tokenizer_file)
        for batch in slices(batches):
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), END).astype(np.int32)
            counts = counts + 1
            pieces = -(-counts // size)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            lengths = np.minimum(counts[row] - piece * size, size)
            ends = np.r_[0, np.cumsum(lengths)].astype(np.int32)
            data = ids.astype("<u4").tobytes()
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * size),
                 pa.array(lengths), pa.array(sums, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, PIECES.format(kind))
