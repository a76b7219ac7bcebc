"""Packed documents: ids as the tokenizer gives them, no gaps, and hardly a sequence too many.

All texts are made up for these tests.
"""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tenantflat.llm import packing

SIZE = 32
SCHEMA = "doc_id long, text string, length string, sequence_id int, number int"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["don't", "can'T", "it's", "x", "Straße", "ΟΔΟΣ", "12a34", "a--b", "<|endoftext|>", "<|ENDOFTEXT|>a",
             "é", "éx", "≠", "日本語", " ", "a b", "...", "o'clock.", "🙂🙂", "ab|cd", "İ"]
    texts = [" ".join(draw.choice(words) + draw.choice(["", "", ",", "\n", "\t."]) for _ in range(draw.randrange(60)))
             for _ in range(150)]
    texts += [None, "", " \n", "long " * 40_000, "same", "same", "same"]
    out = [(i, t, "clash", 7, 8) for i, t in enumerate(texts)]
    return out + [(3, texts[3], None, None, None), (None, texts[4], "", 1, 1)]


def test_pieces_are_the_tokenizers_ids_without_gaps(spark, rows, tokenizer_file):
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    packed = packing.pack(packing.tokenize(documents, tokenizer_file, SIZE), SIZE).cache()
    found = packed.collect()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), SIZE)):
            own = ids[start:start + SIZE]
            expected[doc_id, piece, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()), tuple(own)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in found) == expected

    filled = defaultdict(list)
    for r in found:
        filled[r.sequence_id].append((r.offset, r.length, r.ids))
    for parts in filled.values():
        parts.sort(key=lambda part: part[0])
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= SIZE
    assert len(filled) <= 1.01 * sum(r.length for r in found) / SIZE + 1

    for r in packing.sequences(packed).collect():
        parts = filled[r.sequence_id]
        assert r.ids == [i for p in parts for i in p[2]] and r.starts == [p[0] for p in parts]


def test_no_documents(spark, tokenizer_file):
    nothing = spark.createDataFrame([], SCHEMA)
    assert packing.pack(packing.tokenize(nothing, tokenizer_file, SIZE), SIZE).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_plan_gives_every_piece_its_own_place(seed):
    draw = np.random.default_rng(seed)
    size = int(draw.integers(1, 40))
    lengths = draw.integers(1, size + 1, draw.integers(1, 300))
    counts = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True))}
    plan = packing.make_plan(counts, size)
    taken = defaultdict(list)
    for length, count in counts.items():
        keys = packing.Plan.key(length, np.arange(count))
        run = np.searchsorted(plan.keys, keys, "right") - 1
        for sequence, offset in zip(plan.sequences[run] + keys - plan.keys[run], plan.offsets[run]):
            taken[int(sequence)].append((int(offset), length))
    for parts in taken.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
        assert parts[0][0] == 0 and sum(parts[-1]) <= size
    assert sorted(taken) == list(range(len(taken)))


def test_large_counts_are_packed_almost_without_loss():
    draw = np.random.default_rng(1)
    lengths = np.arange(1, 2049)
    mostly_short = (10 ** 9 * np.exp(-lengths / 400) * draw.uniform(0.5, 1.5, 2048)).astype(int)
    for table, most in ((mostly_short, 1.0001), (draw.integers(0, 10 ** 8, 2048), 1.02)):
        plan = packing.make_plan({int(k): int(n) for k, n in zip(lengths, table) if n}, 2048)
        assert plan.sequences.max() < most * (lengths * table).sum() / 2048
        assert len(plan.keys) < 50_000
