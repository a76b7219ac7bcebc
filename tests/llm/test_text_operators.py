"""Text operators against brute force, round trips and held-out ratings.

All texts are made up for these tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenantflat.llm import (archives, decontamination, licences, lines, passages, pieces, quality,
                            queries, rules, sharding, similarity)
from tenantflat.llm.words import SPACED, split_words

SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, tag string, id long, words string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(seed, n):
    """n words of a small invented vocabulary."""
    draw = random.Random(seed)
    return [f"{draw.choice('bdfgklm')}{draw.choice('aeiouöé')}{draw.choice('nrst')}{draw.randrange(300)}"
            for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, and odd rows; columns that operators use too."""
    passage, base = made_up(1, 60), made_up(2, 200)
    near = base.copy()
    near[50] = "other"
    texts = [" ".join(base), " ".join(base), " ".join(near), "\n".join(made_up(3, 80) + passage),
             " ".join(passage + made_up(4, 90)), "same " * 120, "", None, "x", "a b c", "A  b\tc ",
             " ".join(made_up(5, 30_000)), " nbsp kept " * 20, " \n \n"]
    out = [(i, t, "t", 7, "w") for i, t in enumerate(texts)]
    return out + [(3, texts[3], "t", 7, "w"), (None, texts[4], None, None, None), (5, "another text", "t", 1, "w")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(frame):
    return collections.Counter(map(tuple, frame.collect()))


def test_words_match_a_regular_expression(rows):
    texts = [r[1] for r in rows]
    words = split_words(pa.array(texts), SPACED)
    spelled = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
    found = [spelled[a:b] for a, b in zip(words.first, words.first[1:])]
    assert found == [SPACED_WORD.findall(t or "") for t in texts]
    assert len(set(words.hashes.tolist())) == len(set(spelled))


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation_hits_every_place_once(size):
    for seed in (0, 1):
        assert sorted(sharding.permute(np.arange(size), size, seed)) == list(range(size))
    assert size < 64 or (sharding.permute(np.arange(size), size, 0) != sharding.permute(np.arange(size), size, 1)).any()


def test_shards_are_even_gapless_and_repeatable(spark, documents, nothing, rows):
    out = sharding.assign_shards(documents, 5, seed=3)
    shards = collections.defaultdict(list)
    for row in out.collect():
        shards[row.shard].append(row.slot)
    assert all(sorted(x) == list(range(len(x))) for x in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert counted(out.select(*documents.columns)) == counted(documents)
    assert counted(out) == counted(sharding.assign_shards(documents.repartition(7), 5, seed=3))
    assert sharding.assign_shards(nothing, 5).count() == 0


def test_equal_rows_are_multiplied_out_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES_AT_ONCE", 7)
    out = sharding.row_numbers(spark.range(50).select(F.lit(1).alias("same")), "number", "total")
    assert sorted(r.number for r in out.collect()) == list(range(50))


def test_passages(documents, nothing, rows):
    found = [(r[0], SPACED_WORD.findall(r[1] or "")) for r in rows]
    windows = collections.Counter(tuple(w[i:i + 35]) for _, w in found for i in range(len(w) - 34))
    want = collections.Counter()
    for doc_id, words in found:
        gone = set()
        for i in range(len(words) - 34):
            if windows[tuple(words[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        want[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert counted(passages.remove_passages(documents)) == want
    assert passages.remove_passages(nothing).count() == 0


def components(rows):
    """doc_id, set size and smallest linked doc_id, by comparing all pairs of sets."""
    sets = []
    for doc_id, text, *_ in rows:
        words = SPACED_WORD.findall(lower(text))
        sets.append((doc_id, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    group = {doc_id: doc_id for doc_id, _ in sets if doc_id is not None}

    def root(x):
        return x if group[x] == x else root(group[x])
    for (a, x), (b, y) in itertools.combinations(sets, 2):
        if None not in (a, b) and x and y and 100 * len(x & y) >= 80 * len(x | y):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    equal = {frozenset(s): root(i) for i, s in sets if i is not None}
    return collections.Counter((i, len(s), (equal.get(frozenset(s)) if s else i) if i is None else root(i))
                               for i, s in sets)


def test_similar_documents(spark, documents, nothing, rows):
    assert counted(similarity.similar_documents(documents)) == components(rows)
    assert similarity.similar_documents(nothing).count() == 0


def test_chains_of_near_copies_in_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE", 5)
    monkeypatch.setattr(similarity, "FREQUENT", 3)
    draw, rows = random.Random(5), []
    for family in range(4):
        words = made_up(family, 60 + 20 * family)
        for _ in range(15):
            words = words.copy()
            words[draw.randrange(len(words))] = f"new{draw.random()}"
            rows.append((len(rows), " ".join(words[draw.randrange(6):])))
    found = similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert counted(found) == components(rows)


def test_count_tree_bounds_never_miss_a_pair():
    random_state = np.random.default_rng(0)
    counts = random_state.poisson(3, (200, 16)).astype(np.uint8)
    counts[100:] = counts[:100]
    counts[100:, 0] += 1
    sizes = counts.sum(axis=1).astype(np.int64)
    tree = similarity.CountTree(counts, sizes, np.full(200, 3))
    found = {tuple(sorted(p)) for a, b in tree.pairs() for p in zip(a.tolist(), b.tolist())}
    overlap = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    want = {(i, j) for i in range(200) for j in range(i + 1, 200)
            if 180 * overlap[i, j] >= 80 * (sizes[i] + sizes[j])}
    assert found == want and len(want) >= 100


def test_benchmark_passages(spark, documents, nothing, rows):
    items = [(1, " ".join(made_up(1, 60)[5:30]).upper()), (2, "B-c"), (3, None), (4, "..."), (2, "nothing like it")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = PLAIN_WORD.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item))
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        words, hit, names = PLAIN_WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    names |= own
        want[doc_id, len(words), tuple(sorted(hit)), tuple(sorted(names))] += 1
    for size in (decontamination.BLOCK_BYTES, 10):
        found = decontamination.find_passages(documents, benchmark, size)
        assert collections.Counter((r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids))
                                   for r in found.collect()) == want
        clean = decontamination.without_passages(documents, benchmark, size)
        assert clean.columns == documents.columns
        assert sum(counted(clean).values()) == sum(n for k, n in want.items() if not k[2])
    assert decontamination.find_passages(nothing, benchmark).count() == 0
    assert decontamination.find_passages(documents, benchmark.limit(0)).where("size(item_ids) > 0").count() == 0


def test_repeated_lines(spark, nothing):
    block = [f"shared line {i}" for i in range(40)]
    texts = {1: ["top"] + block, 2: ["a", "b", "c"] + block + ["end"], 3: block + block, 4: ["alone"], 5: ["alone"]}
    rows = [(i, "\n".join(t), "t", 0, "w") for i, t in texts.items()] + [(6, None, "t", 0, "w"), (7, "", "t", 0, "w"),
                                                                    (None, "\n".join(block), "t", 0, "w")]
    documents = spark.createDataFrame(rows, SCHEMA)
    left = lines.remove_repeated_lines(documents)
    assert left.columns == documents.columns
    found = {r.doc_id: r.text for r in left.collect()}
    assert found[1] == "\n".join(texts[1]) and found[None] == "\n".join(block)
    assert (found[2], found[3]) == ("a\nb\nc\nend", "")
    assert (found[4], found[5], found[6], found[7]) == ("alone", "alone", None, "")
    assert lines.remove_repeated_lines(nothing).count() == 0


def test_blocks_go_whole_and_an_earlier_line_stays_for_each(spark):
    draw = random.Random(8)
    blocks = [[f"line {draw.randrange(10 ** 6)}" for _ in range(draw.randrange(12, 60))] for _ in range(8)]
    texts = []
    for i in range(120):
        short = [f"line {draw.randrange(60)}" for _ in range(draw.randrange(1, 12))]
        texts.append(["begin", f"own {i}", *draw.choice(blocks), f"rest {i}", *short])
    texts += [["twice"] * 3, ["again"] * 50, texts[0], texts[1] + ["", ""], ["again"] * 50, ["x", "x"], ["x", "x"]]
    documents = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: r.text.split("\n") for r in lines.remove_repeated_lines(documents.repartition(5)).collect()}
    stays, seen, removed = set(), set(), 0
    for i, text in enumerate(texts):
        gone = collections.Counter(text) - collections.Counter(left[i])
        stays |= set(left[i])
        assert set(gone) <= stays
        removed += gone.total()
        for block in blocks:
            if block[0] in text:
                assert (block[5] in left[i]) == (block[5] not in seen) == (block[0] in left[i]) == (block[-1] in left[i])
        seen |= set(text)
        assert i >= 120 or left[i][1] == f"own {i}"
    assert left[122] == left[124] == left[126] == [""]
    assert removed > 3500


@pytest.mark.parametrize("text, licence", [
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("LICENCED UNDER the apache licence v2", "Apache-2.0"),
    ("Released under the MIT License", "MIT"), ("SPDX-License-Identifier: MIT", "MIT"),
    ("This work is licensed under the GNU General Public License, version 3.0", "GPL-3.0-only"),
    ("Copyright (c) 2020 Somebody\n\n" + licences.FULL_TEXTS["MIT"].replace(" ", "\n"), "MIT"),
    ("The MIT License is a licence", None), ("", None), (None, None), ("Copyright 2020 MIT", None)])
def test_licences(spark, text, licence):
    found = licences.find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert {r.licence for r in found} == ({licence} if licence else set())


def test_complete_licence_files(spark):
    owner = "Copyright (c) 2020 Somebody\nAll rights reserved.\n\n"
    files = [("MIT", "MIT License\n\n" + owner + licences.FULL_TEXTS["MIT"]),
             ("MIT", "The MIT License (MIT)\n\n" + owner + licences.FULL_TEXTS["MIT"]),
             ("ISC", "ISC License\n\n" + owner + licences.FULL_TEXTS["ISC"]),
             ("BSD-2-Clause", "BSD 2-Clause License\n\n" + owner + licences.FULL_TEXTS["BSD-2-Clause"]),
             ("BSD-3-Clause", owner + re.sub(r"(?m)^\d\.", "*", licences.FULL_TEXTS["BSD-3-Clause"]))]
    for path in licences.LONG_TEXTS.glob("*.txt"):
        text = path.read_text(encoding="utf-8").replace("[yyyy] [name of copyright owner]", "2020 Somebody")
        apart = re.sub(r"(?m)^( *Copyright \(C\).*)$", r"\n\1\n", text)
        files += [(path.stem, text), (path.stem, text.split("\n\n", 1)[1]),
                  (path.stem, "\n\n".join(" ".join(p.split()) for p in apart.split("\n\n")))]
    assert len({licence for licence, _ in files}) == 11
    header = "\n".join(f"# {line}" for line in textwrap.wrap(licences.APACHE_HEADER.split("\n")[0], 70))
    source = f"#!/bin/sh\n# Copyright 2020 Somebody\n#\n{header}\n#\n#     http://www.apache.org/\n\necho\n"
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(files)] + [(-1, source)],
                                      "doc_id long, text string")
    found = licences.find_licences(documents).collect()
    assert {r.doc_id: r.licence for r in found if r.line == 0} == {i: x for i, (x, _) in enumerate(files)}
    assert [(r.line, r.licence) for r in found if r.doc_id == -1] == [(4, "Apache-2.0")]


def test_licences_inside_other_text(spark, nothing):
    def comment(text, mark):
        return "\n".join(f"{mark} {line}".rstrip() for p in text.split("\n\n") for line in [*textwrap.wrap(p, 60), ""])

    gnu = licences.GNU_HEADER.format(subject="program", name="General Public License", version="3")
    texts = [("MIT", 4, f"import x\n# Copyright (c) 2020 Somebody\n#\n{comment(licences.FULL_TEXTS['MIT'], '#')}\nx.run()"),
             ("BSD-3-Clause", 2, f"/*\n{comment(licences.FULL_TEXTS['BSD-3-Clause'], ' *')} */\nint x;"),
             ("GPL-3.0-or-later", 3, f"// A tool.\n\n{comment(gnu, '//')}\n// This program is distributed in the hope"),
             ("MPL-2.0", 1, f"{comment(licences.MOZILLA_HEADER, '//')}\nlet x = 1"),
             ("MIT", 5, f"# Manual\nUse it.\n\n## Licence\n{licences.FULL_TEXTS['MIT']}\n## More\nThat is all.")]
    rows = [(i, text, "t", 0, "w") for i, (*_, text) in enumerate(texts)]
    changed = texts[0][2].replace("free of charge", "for a charge")
    rows += [(10, changed, None, None, None), (None, texts[3][2], "t", 0, "w"), rows[1]]
    found = licences.find_licences(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [(i, licence, line) for i, (licence, line, _) in enumerate(texts)] + [(None, "MPL-2.0", 1), (1, "BSD-3-Clause", 2)]
    assert sorted(((r.doc_id, r.licence, r.line) for r in found), key=str) == sorted(want, key=str)
    assert licences.find_licences(nothing).count() == 0


def test_every_shard_has_a_task_of_its_own(spark):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"),
                                    F.repeat(F.col("id").cast("string"), 300).alias("html"))
    manifest = archives.write_archives(pages, queries.new_run_dir(spark, "archives-test"), shard_bytes=9000)
    shards = manifest.groupBy(F.input_file_name()).agg(F.collect_set("shard")).collect()
    assert len(shards) == manifest.select("shard").distinct().count() > 25
    assert all(len(row[1]) == 1 for row in shards)


def test_archives_round_trip(spark, nothing):
    shared = "<p>é</p>" * 300
    pages = [(1, "http://a", shared), (2, None, shared), (9, "http://b\n", shared), (3, "u", "small"), (4, "v", "small"),
             (5, "w", None), (None, "n", shared), (9, "http://b\n", shared), (1 << 40, "far", "x\r\n\r\n\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifests = []
    for parts in (2, 5):
        folder = queries.new_run_dir(spark, "archives-test")
        manifests.append(counted(archives.write_archives(frame.repartition(parts), folder, 3000, 300)))
        found = collections.Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload)
                                    for r in archives.read_archives(spark, folder).collect())
        want = collections.Counter()
        for page_id, _, html in pages:
            body, revisit = (html or "").encode(), html == shared and page_id in (1, 2)
            want[page_id, "revisit" if revisit else "response", 9 if revisit else None, len(body),
                 hashlib.sha1(body).hexdigest(), None if revisit else html or ""] += 1
        assert found == want
    assert manifests[0] == manifests[1] and len(manifests[0]) > 2
    folder = queries.new_run_dir(spark, "archives-test")
    archives.write_archives(frame.limit(0), folder)
    assert archives.read_archives(spark, folder).count() == 0


def test_shards_are_even_wherever_page_ids_lie(spark):
    numbers = [*range(200), 1 << 40, *[None] * 100]
    pages = spark.createDataFrame([(n, f"u{i}", f"{i:04d}" * 250) for i, n in enumerate(numbers)],
                                  "page_id long, url string, html string")
    manifest = archives.write_archives(pages, queries.new_run_dir(spark, "archives-test"), 20_000).collect()
    records = collections.Counter()
    for row in manifest:
        records[row.shard] += row.records
    assert sum(records.values()) == 301 and max(records.values()) <= 25


def test_rule_counts(rows):
    counts = rules.text_counts(pa.array([r[1] for r in rows] + ["a b\nc\na b\n\n\na b", "$5 & <x>\r\n$5 & <x>"]))
    for i, text in enumerate([r[1] or "" for r in rows] + ["a b\nc\na b\n\n\na b", "$5 & <x>\r\n$5 & <x>"]):
        words, seen, repeated = SPACED_WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if SPACED_WORD.search(line):
                repeated += line in seen
                seen.add(line)
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if triples[tuple(words[j:j + 3])] > 1 for k in range(3)}
        assert [int(counts[c][i]) for c in rules.COUNTS] == [
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered)]


@pytest.fixture(scope="module")
def rated(spark):
    """Good, poor (symbols everywhere) and abusive texts; the last third has no labels."""
    texts, labels = [], []
    for i in range(450):
        words, kind = made_up(i, 120), i % 3
        if kind == 1:
            words = [w + "$$$" for w in words]
        if kind == 2:
            words[i % 100] = "vilest"
        texts.append((i, " ".join(words)))
        labels.append((i, int(kind != 1), int(kind == 2)))
    return (spark.createDataFrame(texts, "doc_id long, text string"),
            spark.createDataFrame(labels[:300] + [(None, 1, 0), (1000, None, 1)], "doc_id long, quality int, toxic int"))


def test_grades_hold_for_unrated_documents(rated, documents, nothing):
    texts, labels = rated
    found = quality.grade_documents(texts, quality.graded(labels)).where("doc_id >= 300").collect()
    assert sum(r.kept == (r.doc_id % 3 == 0) for r in found) > 0.95 * len(found)
    assert all(0 <= r.expected_grade <= 2 for r in found)
    kept = quality.good_documents(documents, quality.graded(labels), rated=texts)
    assert kept.columns == documents.columns
    assert quality.grade_documents(nothing, quality.graded(labels)).count() == 0
    assert quality.grade_documents(documents, quality.graded(labels.limit(0))).where("not kept").count() == 0


def test_isolation_forest_holds_for_unrated_documents(rated, documents, nothing):
    texts, labels = rated
    found = rules.judge(texts, labels.withColumn("toxic", F.lit(0))).where("doc_id >= 300").collect()
    assert sum(r.kept for r in found if r.doc_id % 3 != 1) > 0.9 * sum(r.doc_id % 3 != 1 for r in found)
    assert not any(r.kept and r.base_failed for r in found)
    assert rules.judge(nothing, labels).count() == 0
    assert rules.judge(documents, labels.limit(0)).where("kept = base_failed").count() == 0


def test_isolated_rows_have_short_paths():
    usual = np.random.default_rng(1).normal(size=(2000, 3))
    forest = rules.IsolationForest.fit(usual[:1000]).calibrated(usual[1000:], usual[:0])
    assert (forest.path_lengths(np.full((5, 3), 9.0)) < forest.least).all()
    assert (forest.path_lengths(usual[1000:]) >= forest.least).mean() > 0.99


@pytest.mark.parametrize("good", range(4))
def test_few_good_ratings_are_enough_for_the_rules(spark, good):
    texts = [(i, " ".join(made_up(i, 40 + 5 * i))) for i in range(6)] + [(6, "again and again " * 30), (7, None)]
    labels = [(i, int(i >= 6 - good), 0) for i in range(2, 6)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = rules.judge(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {r.doc_id for r in found if r.base_failed} == {0, 1, 6, 7}
    assert {r.doc_id for r in found if r.kept} >= {i for i, rating, _ in labels if rating}
    assert not any(r.kept and r.base_failed for r in found)


def test_contradicting_ratings_give_the_same_result_every_time(rated):
    texts, labels = rated
    twice = labels.unionAll(labels.withColumn("quality", F.lit(1))).unionAll(labels.withColumn("quality", F.lit(None)))
    want = rules.judge(texts, labels)
    for parts in (1, 7):
        assert sorted(rules.judge(texts, twice.repartition(parts)).collect(), key=str) == sorted(want.collect(), key=str)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.piece_vocabulary()


def all_paths(vocabulary, unit, start=0):
    if start == len(unit):
        yield 0.0, ()
    else:
        for end, score, own in vocabulary.edges_from(unit, start):
            for rest, more in all_paths(vocabulary, unit, end):
                yield score + rest, own + more


def test_best_segmentations(spark, vocabulary):
    texts = ["on and", "the  heron", "é€x ab", "a\n\nb"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pieces.encode(frame, vocabulary, best=4).collect():
        every = sorted(all_paths(vocabulary, " " + texts[row.doc_id]), reverse=True)[:4]
        assert [row.score, *(o.score for o in row.others)] == pytest.approx([x[0] for x in every])
        for other in row.others:
            ids = list(row.pieces)
            for edit in reversed(other.edits):
                ids[edit.at:edit.at + edit["drop"]] = edit.pieces
            assert b"".join(vocabulary.text[i] for i in ids).decode() == " " + texts[row.doc_id]


def test_pieces_round_trip(documents, nothing, vocabulary, rows):
    encoded = pieces.encode(documents, vocabulary)
    assert counted(pieces.decode(encoded, vocabulary)) == collections.Counter((r[0], r[1] or "") for r in rows)
    assert pieces.encode(nothing, vocabulary).count() == 0


def test_pipeline_keeps_clean_documents(spark, sf001):
    pipeline = pytest.importorskip("corpus_pipeline")
    found = {r.doc_id for r in pipeline.run(spark, sf001).select("doc_id").collect()}
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()
    assert not found & {r.doc_id for r in labels if r.toxic}
    good = {r.doc_id for r in labels if r.quality and not r.toxic}
    assert len(found & good) > 0.85 * len(good)


def test_pipeline_drops_copies_of_many_lines(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    texts = ["\n".join(" ".join(made_up(50 * i + j, 12)) for j in range(2 + i)) for i in range(20)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts * 3)],
                                 "doc_id long, text string, n_chars long")
    for stage in (pipeline.new_lines, pipeline.one_of_each_group):
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == dict(enumerate(texts))
