"""Encode texts into subword pieces, with the n best segmentations, and decode them.

A text's segmentations are the paths through a lattice whose edges are pieces
of a SentencePiece vocabulary, each with a log-probability.  Forward Viterbi scores
give the best path.  They are also the exact cost of the way that remains when one
searches from the end backwards, so A* search with them as its heuristic finds the
second, third, ... best path without a wrong step.

No piece crosses from a word into the space before the next word, so the lattice falls apart
into *units*: a word with the spaces before it.  Viterbi runs over all distinct
units of many texts at once in numpy.  It also yields the gap from the best to the second-best
path of each unit.  The n best paths of a text change the n - 1 units with the smallest gaps
at most, and only these are searched with A*.
"""

from __future__ import annotations

import heapq
import re
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenantflat.llm.words import U64, mix, slices

BEST = 3
# A lattice takes many times the memory of its text.
SLICE_BYTES = 1 << 19
SPACE = "▁"  # how vocabularies write a space
_UNITS = re.compile(f" *[^ \n{SPACE}]+| +|[\n{SPACE}]")
_UNKNOWN_PENALTY = 10.0
_BASE = 0x9E3779B97F4A7C15  # of the hash by which runs of characters are looked up

ENCODED = ("doc_id {}, pieces array<int>, score double, others array<struct<score: double, "
           "edits: array<struct<at: int, drop: int, pieces: array<int>>>>>")


class Path(NamedTuple):
    score: float
    pieces: tuple[int, ...]


class Vocabulary:
    """Pieces and their log-probabilities.

    Merge vocabularies (BPE) have ranks for scores.  By Zipf's law, a piece of rank r has
    a probability in proportion to 1 / r.  The most probable pieces are mostly not those that
    merging by rank gives, so the ids decode to the text but differ from the merge
    tokenizer's.  A character that no piece has is written as its
    UTF-8 bytes, at a penalty.
    """

    def __init__(self, pieces: list[str], scores: list[float], bytes_at: list[int]):
        scores = np.array(scores)
        if scores.min() < -1000:
            scores = -np.log(1 - scores) - np.log(np.log(len(scores)) + np.euler_gamma)
        self.byte_ids = np.array(bytes_at, np.int32)
        self.text = [p.replace(SPACE, " ").encode() for p in pieces]
        for byte, at in enumerate(bytes_at):
            self.text[at] = bytes([byte])
        self.ids = {p.replace(SPACE, " "): i for i, p in enumerate(pieces)
                    if p and i not in set(bytes_at) and not re.fullmatch(r"<(unk|s|/s|pad)>", p)}
        self.scores, self.unknown = scores, float(scores[list(self.ids.values())].min()) - _UNKNOWN_PENALTY
        self.longest = max(map(len, self.ids))
        letters = "".join(sorted(set("".join(self.ids))))
        values = dict(zip(letters, _characters(letters).tolist()))
        hashes = np.array([reduce(lambda h, c: (h * _BASE + values[c]) % (1 << 64), name, 0)
                           for name in self.ids], U64)
        order = np.argsort(hashes)
        self.hashes, self.known = hashes[order], np.array(list(self.ids.values()))[order]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[(self.hashes >> U64(42)).astype(np.int64)] = True

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        """Read a SentencePiece model."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        return Vocabulary([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                          [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def edges_from(self, unit: str, start: int):
        """(end, score, pieces) of every edge of a unit's lattice that leaves ``start``."""
        alone = False
        for end in range(start + 1, min(len(unit), start + self.longest) + 1):
            if (piece := self.ids.get(unit[start:end])) is not None:
                alone |= end == start + 1
                yield end, self.scores[piece], (piece,)
        if not alone:
            yield start + 1, self.unknown, tuple(self.byte_ids[list(unit[start].encode())].tolist())

    def best_paths(self, unit: str, count: int) -> list[Path]:
        """The ``count`` best paths through a unit, by A* from its end backwards."""
        ahead = [0.0] + [-np.inf] * len(unit)
        into: list[list[tuple]] = [[] for _ in range(len(unit) + 1)]
        for start in range(len(unit)):
            for end, score, pieces in self.edges_from(unit, start):
                into[end].append((start, score, pieces))
                ahead[end] = max(ahead[end], ahead[start] + score)
        found, queue = [], [(-ahead[-1], (), 0.0, len(unit))]
        while queue and len(found) < count:
            _, pieces, score, at = heapq.heappop(queue)
            if not at:
                found.append(Path(score, pieces))
                continue
            for start, own, before in into[at]:
                heapq.heappush(queue, (-(score + own + ahead[start]), before + pieces, score + own, start))
        return found


def _characters(text: str) -> np.ndarray:
    """A 64-bit value for each character."""
    return mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(U64) + U64(1))


def _viterbi(units: list[str], vocabulary: Vocabulary) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Best pieces and score of each unit, and how much worse its second-best path is.

    All units move on together, one character at a time.  They are sorted by
    falling length, so those that still have a character at some place come first.
    """
    lengths = np.array([len(x) for x in units])
    order = np.argsort(-lengths, kind="stable")
    starts, falling = (np.cumsum(lengths) - lengths)[order], lengths[order]
    values = _characters("".join(units))
    alive = np.searchsorted(-falling, -np.arange(falling[0] + 1)).tolist()  # longer than so many characters
    letters = [values[starts[:n] + at] for at, n in enumerate(alive[:-1])]
    sizes = [len(units), *alive[:-1]]
    best, second = ([np.full(n, -np.inf) for n in sizes] for _ in range(2))
    step, by = ([np.zeros(n, np.int32) for n in sizes] for _ in range(2))
    best[0][:] = 0
    for at in range(len(letters)):
        hashes = np.zeros(alive[at], U64)
        for length in range(1, min(vocabulary.longest, len(letters) - at) + 1):
            to, n = at + length, alive[at + length - 1]
            hashes = hashes[:n] * U64(_BASE) + letters[to - 1]
            near = np.flatnonzero(vocabulary.filter[(hashes >> U64(42)).view(np.int64)])
            slot = np.minimum(np.searchsorted(vocabulary.hashes, hashes[near]), len(vocabulary.hashes) - 1)
            same = vocabulary.hashes[slot] == hashes[near]
            own, piece = near[same], vocabulary.known[slot[same]]
            score = vocabulary.scores[piece]
            if length == 1 and len(own) < n:  # characters without a piece
                every = np.full(n, -1)
                every[own] = piece
                own, piece = np.arange(n), every
                score = np.where(every < 0, vocabulary.unknown, vocabulary.scores[every])
            reached, before = best[at][own] + score, best[to][own]
            second[to][own] = np.maximum(np.maximum(second[to][own], np.minimum(before, reached)),
                                         second[at][own] + score)
            won = reached > before
            own, piece = own[won], piece[won]
            best[to][own], step[to][own], by[to][own] = reached[won], length, piece

    # Nodes of one length follow each other in flat arrays, for the way back.
    node = np.cumsum([0, *sizes[:-1]])
    step, by = np.concatenate(step), np.concatenate(by)
    last = node[falling] + np.arange(len(units))
    totals, seconds = np.concatenate(best)[last], np.concatenate(second)[last]
    at, who, found = falling.copy(), np.arange(len(units)), []
    while len(who):
        here = node[at] + who
        at = at - step[here]
        found.append((who, by[here], at))
        who, at = who[at > 0], at[at > 0]
    who, piece, at = (np.concatenate(x[::-1]) for x in zip(*found))
    path = np.argsort(order[who], kind="stable")
    who, piece, at = order[who[path]], piece[path], at[path]

    text, unit_starts = "".join(units), np.cumsum(lengths) - lengths
    odd = np.flatnonzero(piece < 0)
    spelled = [vocabulary.byte_ids[list(text[i].encode())] for i in unit_starts[who[odd]] + at[odd]]
    counts = np.ones(len(piece), np.int64)
    counts[odd] = [len(x) for x in spelled]
    ids = np.repeat(piece, counts)
    if spelled:
        ids[ids < 0] = np.concatenate(spelled)
    offsets = np.r_[0, np.cumsum(np.bincount(who, counts, len(units)))].astype(np.int32)
    back = np.argsort(order)
    return (pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))),
            totals[back], (totals - seconds)[back])


def _others(units: list[str], at: np.ndarray, sizes: np.ndarray, gaps: np.ndarray, score: float,
            vocabulary: Vocabulary, known: dict[str, list[Path]], best: int) -> list[dict]:
    """Second to n-th best segmentation of a text, as edits of the best."""
    chosen = np.argsort(gaps, kind="stable")[:best - 1]
    plans = [(0.0, ())]
    for i in chosen[np.isfinite(gaps[chosen])].tolist():
        if units[i] not in known:
            known[units[i]] = vocabulary.best_paths(units[i], best)
        top, *rest = known[units[i]]
        plans = heapq.nsmallest(best, plans + [
            (loss + top.score - path.score, (*edits, (i, path.pieces)))
            for loss, edits in plans for path in rest])
    return [{"score": score - loss, "edits": [
        {"at": int(at[i]), "drop": int(sizes[i]), "pieces": list(pieces)} for i, pieces in sorted(edits)]}
        for loss, edits in plans[1:]]


def encode(documents: DataFrame, vocabulary: Vocabulary, best: int = BEST) -> DataFrame:
    """Per row of ``documents``: doc_id, pieces, score and others.

    ``others`` has the next best segmentations, each as edits of ``pieces``: at
    position ``at``, put other pieces in place of the next ``drop``.  Null and empty texts have
    no pieces, a score of 0 and no others.  Equal rows are encoded alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches):
        known: dict[str, list[Path]] = {}
        for batch in slices(batches, size=SLICE_BYTES):
            found = [_UNITS.findall(f" {x}") if x else [] for x in batch["text"].to_pylist()]
            counts = np.array([len(x) for x in found])
            flat = np.array([u for units in found for u in units], dtype=object)
            if len(known) > 100_000:
                known.clear()
            if len(flat):
                codes, distinct = pd.factorize(flat)
                lists, scores, gaps = _viterbi(distinct.tolist(), shared.value)
                sizes, scores, gaps = lists.value_lengths().to_numpy()[codes], scores[codes], gaps[codes]
                ids = lists.take(pa.array(codes)).flatten()
            else:
                sizes, scores, gaps, ids = np.zeros(0, np.int64), np.zeros(0), np.zeros(0), pa.array([], pa.int32())
            ends = np.r_[0, np.cumsum(sizes)].astype(np.int32)
            rows = np.r_[0, np.cumsum(counts)]
            totals, others = [], []
            for units, a, b in zip(found, rows[:-1], rows[1:]):
                totals.append(float(scores[a:b].sum()))
                others.append(_others(units, ends[a:b] - ends[a], sizes[a:b], gaps[a:b], totals[-1],
                                      shared.value, known, best))
            kind = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([
                ("at", pa.int32()), ("drop", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends[rows]), ids),
                 pa.array(totals, pa.float64()), pa.array(others, kind)],
                ["doc_id", "pieces", "score", "others"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encoded, ENCODED.format(kind))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and text of encoded documents; null pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decoded(batches):
        for batch in batches:
            texts = [b"".join([shared.value.text[i] for i in x or ()])[1:].decode(errors="replace")
                     for x in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(decoded, f"doc_id {kind}, text string")
