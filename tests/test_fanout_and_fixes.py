"""Splitting of hot keys, and values that loads and reports must carry unchanged.

Rows are made up for these tests.
"""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tenantflat.functions.json import json_document
from tenantflat.operators.contracts import distinct_violations
from tenantflat.operators.fanout import grid_join, multiply_links
from tenantflat.plans import reports
from tenantflat.sources.tables import INTERVENTIONS, FrameSource


@pytest.mark.parametrize("m, n", [(1, 3000), (3000, 1), (0, 3000), (3000, 0), (60, 60), (1, 1)])
def test_hot_document_gives_every_pair_once(spark, m, n):
    parents = spark.createDataFrame([("t", 1, "x"), ("t", 2, "y")], "schema_name string, id long, title string")
    first = spark.range(m).select(F.lit("t").alias("schema_name"), F.lit(1).cast("long").alias("id"),
                                  F.col("id").alias("user"), F.lit(None).cast("string").alias("name"))
    second = spark.range(n).select(F.lit("t").alias("schema_name"), F.lit(1).cast("long").alias("id"),
                                   F.col("id").alias("staff"))
    out = multiply_links(parents, ["schema_name", "id"], first, second, rows_per_task=100)
    found = collections.Counter((r.id, r.title, r.user, r.staff) for r in out.collect())
    want = collections.Counter((1, "x", a, b) for a in (range(m) if m else [None]) for b in (range(n) if n else [None]))
    assert found == want + collections.Counter([(2, "y", None, None)])


def test_rows_of_a_hot_key_spread_over_all_buckets(spark):
    left = spark.createDataFrame([(1,)], "k long")
    right = spark.range(5000).select(F.lit(1).cast("long").alias("k"), F.col("id").alias("member"))
    splits = spark.createDataFrame([(1, 1, 10)], "k long, _a long, _b long")
    assert grid_join(left, right, ["k"], splits).count() == 5000
    sizes = right.groupBy(F.pmod(F.xxhash64("k", "member"), F.lit(10))).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) < 1000


def test_json_keeps_long_numbers_and_repeated_keys(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = ['{"n": %s}' % ("7" * 50), '{"a":1,"a":2}', " null ", "{bad", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: r.d for r in rows.select("i", json_document(F.col("t")).alias("d")).collect()}
    assert json.loads(found[0])["n"] == int("7" * 50)
    assert (json.loads(found[1]), found[2], found[3], found[4]) == ({"a": 2}, "null", None, "null")


def test_violations_have_one_row_for_each_key(spark):
    rows = [("t", "s", 1, "phone", "too_long", n) for n in (70, 90, 80)]
    found = distinct_violations(spark.createDataFrame(
        rows, "target_table string, schema_name string, entity_id long, column_name string, rule string, value_length int"))
    assert [r.value_length for r in found.collect()] == [90]


def test_months_are_utc_in_any_session(spark):
    created = dt.datetime(2024, 3, 1, 1, tzinfo=dt.timezone.utc)
    source = FrameSource({INTERVENTIONS: spark.createDataFrame([("t", created)], "schema_name string, created timestamp")})
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert reports.tenant_monthly_growth(spark, source).first().month == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
