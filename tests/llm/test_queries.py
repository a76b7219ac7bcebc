"""Queries over whole tables against plain computations, and the corpus pipeline on odd tables.

Texts that don't come from the given tables are made up for these tests.
"""

import collections
import hashlib
import re
import zlib

import pytest

from tenantflat.llm import queries
from tenantflat.session import new_run_dir

SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts(spark, folder, table="documents", key="doc_id"):
    return {r[0]: r[1] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()}


def test_training_shards_of_all_documents(spark, sf01):
    found = {r.doc_id: r for r in queries.training_shards(spark, sf01).collect()}
    plain = {i: (t or "").encode() for i, t in texts(spark, sf01).items()}
    assert {i: (r["size"], r.text_crc32) for i, r in found.items()} == {
        i: (len(t) + 16, zlib.crc32(t)) for i, t in plain.items()}
    sizes = collections.Counter(r.shard for r in found.values())
    assert sorted((r.shard, r.slot) for r in found.values()) == [(s, i) for s in range(40) for i in range(sizes[s])]
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_repeated_passages_of_all_documents(spark, sf01):
    words = {i: SPACED_WORD.findall(t or "") for i, t in texts(spark, sf01).items()}
    windows = collections.Counter(hash(tuple(w[i:i + 35])) for w in words.values() for i in range(len(w) - 34))
    want = set()
    for doc_id, own in words.items():
        gone = {j for i in range(len(own) - 34) if windows[hash(tuple(own[i:i + 35]))] > 1 for j in range(i, i + 35)}
        want.add((doc_id, len(own), len(gone), sha256(" ".join(w for i, w in enumerate(own) if i not in gone))))
    assert {tuple(r) for r in queries.repeated_passages(spark, sf01).collect()} == want


def test_benchmark_contamination_of_all_documents(spark, sf01):
    items = collections.defaultdict(set)
    for item, text in texts(spark, sf01, "benchmark", "item_id").items():
        words = PLAIN_WORD.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            items[tuple(words[i:i + 10])].add(str(item))
    lengths, want = {len(x) for x in items}, set()
    for doc_id, text in texts(spark, sf01).items():
        words, hit, names = PLAIN_WORD.findall(lower(text)), set(), set()
        for size in lengths:
            for i in range(len(words) - size + 1):
                if own := items.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    names |= own
        want.add((doc_id, len(words), len(hit), len(names), sha256(",".join(sorted(names))), bool(hit)))
    assert {tuple(r) for r in queries.benchmark_contamination(spark, sf01).collect()} == want


def test_archives_of_all_pages(spark, sf01):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    last = {}
    for page_id in sorted(pages):
        last[pages[page_id]] = page_id
    want = set()
    for page_id, body in pages.items():
        revisit = len(body) >= 1000 and last[body] != page_id
        want.add((page_id, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response",
                  last[body] if revisit else None))
    assert {tuple(r) for r in queries.page_archives(spark, sf01).collect()} == want


def corpus(spark, documents, labels=(), items=()):
    """A folder with these tables, in more than one file."""
    folder = new_run_dir(spark, "corpus-test")
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(list(rows), schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_pipeline_on_odd_rows(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    own = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(12)]
    leaked = own[5] + " " + " ".join(f"asked{j}" for j in range(20))
    rows = [(i, t, "en", None, len(t)) for i, t in enumerate(own[:5])]
    rows += [(20, own[0], None, "copy", None), (21, own[1] + " more", "en", "near", 0), (22, leaked, "en", "leaked", 1),
             (23, None, None, None, None), (24, "", "en", "s", 0), (25, " \n\t\n", "en", "s", 4), (26, "é", "fr", "s", 1),
             rows[2], (None, own[6], "en", "s", 1)]
    folder = corpus(spark, rows, [(None, None, None), (0, None, 1), (99, 1, 0)],
                    [(1, " ".join(f"Asked{j}" for j in range(20))), (2, None), (3, "")])
    found = collections.Counter(r.doc_id for r in pipeline.run(spark, folder).collect())
    # Without a good rating, the classifier keeps all.  Copies, leaks and texts without words go later.
    assert set(found) == {0, 1, 2, 3, 4, 26, None}


def test_pipeline_without_documents(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    assert pipeline.run(spark, corpus(spark, [])).count() == 0
