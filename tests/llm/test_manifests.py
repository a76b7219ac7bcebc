"""Merkle manifests against a plain computation of all nodes.

All rows are made up for these tests.
"""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tenantflat.llm import manifests
from tenantflat.session import new_run_dir


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The top of a tree, and the digests before and after each leaf's way to it."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for run in (nodes[i:i + 2] for i in range(0, len(nodes), 2)):
            for place, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(n for n, _ in run[:place]), "".join(n for n, _ in run[place + 1:])))
            above.append((digest("".join(n for n, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], paths


def expected(rows):
    groups = defaultdict(list)
    for group, key, leaf in rows:
        groups[group].append((key is not None, key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    found = {name: tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = tree([found[name][0] for name in names])
    return sorted((str(name), str(key), leaf, found[name][0], root, own + way)
                  for name, way in zip(names, above)
                  for (_, key, leaf), own in zip(sorted(groups[name]), found[name][1]))


@pytest.mark.parametrize("sizes", [{"de": 1}, {"de": 2, None: 3, "": 1}, {"en": 2500, "fr": 1025, None: 1024, "é": 1, "z": 7}])
def test_every_row_has_its_proof(spark, sizes):
    rows = [(group, key * 7 % 5000, digest(f"{group}/{key}")) for group, n in sizes.items() for key in range(n)]
    rows += [rows[0], (rows[0][0], rows[0][1], digest("other"))]  # a repeated row and a repeated key
    folder = new_run_dir(spark, "manifest")
    manifests.write_manifest(spark.createDataFrame(rows, "lang string, id long, leaf string").repartition(5),
                             "lang", "id", folder)
    proofs = manifests.proofs(spark, folder).withColumn("folded", manifests.folded(F.col("leaf"), F.col("path")))
    found = proofs.withColumn("path_digest", manifests.path_digest(F.col("path"))).collect()
    assert sorted((str(r.lang), str(r.id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path])
                  for r in found) == expected(rows)
    assert all(r.folded == r.root for r in found)
    assert all(r.path_digest == digest("".join(a + b for a, b in r.path)) for r in found)


def test_altered_row_gives_another_root(spark):
    rows = spark.range(40).select("id", F.lit("de").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    folder = new_run_dir(spark, "manifest")
    manifests.write_manifest(rows, "lang", "id", folder)
    wrong = manifests.proofs(spark, folder).where(
        manifests.folded(F.sha2(F.lit("forged"), 256), F.col("path")) == F.col("root"))
    assert wrong.count() == 0


def test_no_rows(spark):
    folder = new_run_dir(spark, "manifest")
    manifests.write_manifest(spark.createDataFrame([], "lang string, id long, leaf string"), "lang", "id", folder)
    assert manifests.proofs(spark, folder).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [("a", "é", 12), (None, "é", 12), ("-", "é", 12), ("aé", "", 12), ("", None, None)]
    found = spark.createDataFrame(rows, "a string, b string, n int").select(
        manifests.row_digest(F.col("a"), F.col("n"), F.col("b"))).collect()
    plain = [digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (a, n, b))) for a, b, n in rows]
    assert [r[0] for r in found] == plain
    assert len(set(plain)) == len(rows)
