"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The text operators compare words and runs of words, never their spelling, so
a batch of texts is split and hashed in a few passes over its UTF-8 bytes, and
no Python object is made for a word.  A word's hash is a polynomial over random values of
its bytes, modulo 2**64, and a run of words has a polynomial over the hashes
of its words.  Differences of prefix sums give the hash of any run, whatever
its length.  Two different words or runs share a hash with odds of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 20
# Longer texts are hashed in blocks, so memory beyond the text itself grows with its words only.
BLOCK = 1 << 16

U64 = np.uint64
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_BYTE_BASE))


class ByteClass(NamedTuple):
    """Which bytes belong to words, and the value that each byte adds to a hash."""

    in_word: np.ndarray
    values: np.ndarray
    sides: np.ndarray | None = None


def byte_class(separators: bytes, fold_case: bool = False, between: tuple[bytes, bytes] | None = None) -> ByteClass:
    """Words are runs of bytes outside ``separators``; A-Z may count as a-z.

    A word also ends where a byte of the one set in ``between`` meets a byte of the other.
    """
    in_word = np.ones(256, bool)
    in_word[np.frombuffer(separators, np.uint8)] = False
    values = _BYTE_VALUES.copy()
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    sides = None
    if between:
        sides = np.zeros(256, np.uint8)
        for side, members in enumerate(between, 1):
            sides[np.frombuffer(members, np.uint8)] = side
    return ByteClass(in_word, values, sides)


WHITE_SPACE = b" \t\n\v\f\r"
#: Everything in ASCII but digits and letters.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

SPACED = byte_class(WHITE_SPACE)
SPACED_FOLDED = byte_class(WHITE_SPACE, fold_case=True)
ALPHANUMERIC_FOLDED = byte_class(PUNCTUATION, fold_case=True)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, up to a block's length."""

    def __init__(self, base: int):
        inverse = pow(base, -1, 1 << 64)
        self.up, self.down = (np.cumprod(np.r_[U64(1), np.full(BLOCK - 1, b, U64)]) for b in (base, inverse))
        self.leap, self.leap_back = (pow(b, BLOCK, 1 << 64) for b in (base, inverse))


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _sums(values: np.ndarray, at: np.ndarray, powers: _Powers, table: np.ndarray | None) -> np.ndarray:
    """Sum of value times power of its place, over all values before each of the ascending places ``at``."""
    out, total, scale = np.zeros(len(at), U64), np.zeros(1, U64), np.ones(1, U64)
    firsts = range(0, len(values) + 1, BLOCK)
    borders = np.searchsorted(at, [*firsts, len(values) + 1])
    for first, start, end in zip(firsts, borders[:-1], borders[1:]):
        block = values[first:first + BLOCK]
        sums = np.zeros(len(block) + 1, U64)
        np.cumsum((block if table is None else table[block]) * powers.up[:len(block)], out=sums[1:])
        out[start:end] = total + sums[at[start:end] - first] * scale
        total, scale = total + sums[-1:] * scale, scale * U64(powers.leap)
    return out


def _differences(before: np.ndarray, after: np.ndarray, starts: np.ndarray, powers: _Powers) -> np.ndarray:
    block = starts // BLOCK
    back = np.cumprod(np.r_[U64(1), np.full(block.max(initial=0), powers.leap_back, U64)])
    return mix((after - before) * powers.down[starts % BLOCK] * back[block])


def byte_hashes(data: np.ndarray, table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to before each end; both ascend.  ``table`` has each byte's value."""
    before, after = (_sums(data, at, _BYTE_POWERS, table) for at in (starts, ends))
    return _differences(before, after, starts, _BYTE_POWERS)


class Words(NamedTuple):
    """The words of some texts.  Text i has the words first[i] to first[i + 1]."""

    data: np.ndarray    # UTF-8 bytes of all texts
    starts: np.ndarray  # of words, in data
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray    # where each text begins in data, and the end of the last

    def runs(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on, across text borders too."""
        at = np.arange(max(0, len(self.hashes) - length + 1))
        return self.ranges(at, at + length)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words from each start to before each end."""
        sums = _sums(self.hashes, np.arange(len(self.hashes) + 1), _WORD_POWERS, None)
        return _differences(sums[starts], sums[ends], starts, _WORD_POWERS)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, kind: ByteClass) -> Words:
    """Split and hash the words of every text; null has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[rows[0]:rows[-1]]
    rows = rows - rows[0]
    inside = kind.in_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    if kind.sides is not None:
        sides = kind.sides[data]
        meet = sides[1:] * sides[:-1] == 2
        begins[1:] |= meet
        stops[:-1] |= meet
    cuts = rows[(rows > 0) & (rows < len(data))]  # a word never goes on in the next text
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = byte_hashes(data, kind.values, starts, ends)
    return Words(data, starts, ends, np.searchsorted(starts, rows), hashes, rows)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, and one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < len(lengths):
            done = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
