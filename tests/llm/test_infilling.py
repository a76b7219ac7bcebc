"""Documents with their middle moved to the end, against plain slicing, and restored again.

All texts are made up for these tests.
"""

from hashlib import sha256

import pytest

from tenantflat.llm import infilling, queries

SCHEMA = "doc_id long, text string, n string, form string, output string"


def expected(doc_id, text, seed=1):
    text = text or ""
    draw = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.fixture(scope="module")
def rows():
    texts = ["short", "é", "🙂x🙂", "", None, "has <S> inside", "<P", ">", "<S<P<M", "<<<>>>SPM", "a\nb\r\n\x00c",
             "wörter " * 90_000, "ends with <M", "> starts"]
    out = [(i, texts[i % len(texts)], "n", "spm", "o") for i in range(400)]
    return out + [out[0], (None, "no id", None, None, None)]


def test_forms_equal_plain_slicing(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA).repartition(2)
    restored = infilling.restore(infilling.fill_in_middle(documents)).collect()
    order = lambda r: (str(r[0]), r[1], r[5])
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in restored),
                  key=order) == sorted((expected(i, t) for i, t, *_ in rows), key=order)
    assert sorted((str(r.doc_id), r.text) for r in restored) == sorted((str(i), t or "") for i, t, *_ in rows)


def test_no_documents(spark):
    nothing = infilling.fill_in_middle(spark.createDataFrame([], SCHEMA))
    assert infilling.restore(nothing).count() == 0


def test_given_documents_are_restored(spark, sf01):
    found = {r.doc_id: r for r in queries.infilled_documents(spark, sf01).collect()}
    for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect():
        plain = expected(r.doc_id, r.text)
        assert tuple(found[r.doc_id])[:5] == plain[:5]
        assert found[r.doc_id].output_sha256 == sha256(plain[5].encode()).hexdigest()
        assert found[r.doc_id].restored_sha256 == sha256((r.text or "").encode()).hexdigest()
