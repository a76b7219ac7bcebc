"""Rearrange documents so that a model learns to fill in their middle.

A text is cut in two places into prefix, middle and suffix, and the middle moves to the end:
``<P>prefix<S>suffix<M>middle``, or with the suffix first ``<S>suffix<P>prefix<M>middle``.  Some texts
stay plain.  Cuts and form depend on seed and doc_id only, so every run gives the same.

The texts of a batch lie one after the other in one array of bytes.  Each part is displaced by some
number of bytes.  The differences between neighbouring displacements are put where the parts
begin, and their running sum gives each byte its displacement.  The bytes are scattered
to their new places at once, and gathered from there to restore the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tenantflat.llm.words import slices

MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
MARK = 3  # bytes of each
# Bytes that are moved at once, to bound memory for long texts.
BLOCK = 1 << 18

TRANSFORMED = "doc_id {}, n long, form string, prefix_chars long, middle_chars long, output string"


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and the last ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[rows[0]:rows[-1]], rows - rows[0]


def _texts(data: np.ndarray, rows: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(rows) - 1,
                                 [None, pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _displaced(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For all bytes in turn: a block of them, and their places after each part has moved by its shift.

    ``starts`` ascend from 0.  Of parts that begin at one byte, all but the last are empty.
    """
    jumps, carried = np.diff(shifts, prepend=0), 0
    for first in range(0, size, BLOCK):
        end = min(first + BLOCK, size)
        own = slice(*np.searchsorted(starts, [first, end]))
        places = np.ones(end - first, np.int64)  # the next byte goes to the next place,
        places[0] += first - 1 + carried
        np.add.at(places, starts[own] - first, jumps[own])  # unless another part begins
        np.cumsum(places, out=places)
        carried = places[-1] - (end - 1)
        yield slice(first, end), places


def _byte_places(data: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Where the characters with these ascending numbers begin in ``data``."""
    out, before = np.full(len(numbers), len(data)), 0
    for first in range(0, len(data), BLOCK):
        begins = np.flatnonzero((data[first:first + BLOCK] & 0xC0) != 0x80)
        own = slice(*np.searchsorted(numbers, [before, before + len(begins)]))
        out[own] = first + begins[numbers[own] - before]
        before += len(begins)
    return out


def _draws(seed: int, ids: list) -> np.ndarray:
    """Four random 32-bit numbers for each id."""
    digests = b"".join(sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(documents: DataFrame, seed: int = 1, moved_percent: int = 90,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Per row of ``documents``: doc_id, n (characters), form, prefix_chars, middle_chars and output.

    ``form`` is ``psm`` (prefix first), ``spm`` (suffix first) or ``plain``.  Plain texts are put out as they
    are and have no cuts: the share that is left out, empty and null texts, and texts that hold a mark.
    A null doc_id draws like an empty one.  Equal rows give equal rows; other columns are not read.
    """
    def transform(batches):
        for batch in slices(batches):
            data, rows = _bytes(batch["text"])
            texts = pc.fill_null(batch["text"], "")
            n = pc.utf8_length(texts).to_numpy().astype(np.int64)
            draws = _draws(seed, batch["doc_id"].to_pylist())
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
            marked = np.any([pc.match_substring(texts, mark.decode()).to_numpy(zero_copy_only=False)
                             for mark in MARKS.values()], axis=0)
            plain = (n == 0) | marked | (draws[:, 2] % 100 >= moved_percent)
            suffix_first = ~plain & (draws[:, 3] % 100 < suffix_first_percent)

            # Parts as prefix, middle and suffix of each text.
            places = _byte_places(data, ((np.cumsum(n) - n)[:, None] + cuts).ravel()).reshape(-1, 2)
            starts = np.column_stack([rows[:-1], places])
            prefix, middle, suffix = np.diff(np.column_stack([starts, rows[1:]])).T
            new_rows = np.r_[0, np.cumsum(np.diff(rows) + np.where(plain, 0, 3 * MARK))]
            begin = new_rows[:-1]
            targets = np.column_stack([
                begin + MARK + np.where(suffix_first, suffix + MARK, 0),
                begin + 3 * MARK + prefix + suffix,
                begin + MARK + np.where(suffix_first, 0, prefix + MARK)])
            shifts = np.where(plain[:, None], (begin - rows[:-1])[:, None], targets - starts)
            out = np.zeros(new_rows[-1], np.uint8)
            for block, at in _displaced(starts.ravel(), shifts.ravel(), len(data)):
                out[at] = data[block]
            for column, part in enumerate(("prefix", "middle", "suffix")):
                for i, byte in enumerate(MARKS[part]):
                    out[targets[~plain, column] - MARK + i] = byte

            form = np.select([plain, suffix_first], ["plain", "spm"], "psm")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n), pa.array(form), pa.array(cuts[:, 0], mask=plain),
                 pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), _texts(out, new_rows)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(transform, TRANSFORMED.format(kind))


def restore(transformed: DataFrame) -> DataFrame:
    """Add ``text``, rebuilt from ``output`` and ``form`` alone.  Null output gives an empty text."""
    def gather(batches):
        for batch in slices(batches, "output"):
            data, rows = _bytes(batch["output"])
            moved = ~pc.is_in(batch["form"], pa.array(["plain", None])).to_numpy(zero_copy_only=False)
            marks = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">"))
                                   & np.isin(data[1:-1], [mark[1] for mark in MARKS.values()]))
            row = np.searchsorted(rows, marks, "right") - 1
            marks = marks[moved[row] & (marks + MARK <= rows[row + 1])].reshape(-1, 3)
            parts, ends = marks + MARK, np.column_stack([marks[:, 1:], rows[1:][moved]])
            suffix_first = pc.equal(batch["form"], "spm").to_numpy(zero_copy_only=False)[moved]
            order = np.where(suffix_first[:, None], [1, 2, 0], [0, 2, 1])  # of prefix, middle and suffix
            parts, ends = (np.take_along_axis(x, order, 1) for x in (parts, ends))

            # Each plain text is one part, with two empty ones behind it.
            sources = np.column_stack([rows[:-1], rows[1:], rows[1:]])
            lengths = np.column_stack([np.diff(rows), *[np.zeros(len(batch), np.int64)] * 2])
            sources[moved], lengths[moved] = parts, ends - parts
            starts = np.cumsum(lengths.ravel()) - lengths.ravel()
            new_rows = np.r_[0, np.cumsum(lengths.sum(axis=1))]
            out = np.zeros(new_rows[-1], np.uint8)
            for block, at in _displaced(starts, sources.ravel() - starts, len(out)):
                out[block] = data[at]
            yield batch.append_column("text", _texts(out, new_rows))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in transformed.schema if f.name != "text")
    return transformed.drop("text").mapInArrow(gather, f"{kinds}, text string")
