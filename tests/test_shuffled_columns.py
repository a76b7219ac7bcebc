"""What the loads shuffle, by their plans."""

from pyspark.sql import functions as F

from tenantflat.operators import fanout
from tenantflat.plans.loads import intervention_documents, with_signatories
from tenantflat.sources.tables import ParquetSource


def test_signatories_are_looked_up_apart(spark, sf001):
    source = ParquetSource(spark, sf001)
    signed = with_signatories(intervention_documents(source, ["northvale"]), source, ["northvale"])
    lines = signed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    union = next((i for i, line in enumerate(lines) if "Union" in line), len(lines))
    lookups = [i for i, line in enumerate(lines) if "LeftOuter" in line and "signatory_id" in line]
    assert len(lookups) == 2 and min(lookups) > union


def test_signatories_are_shuffled_before_they_are_gathered(spark, sf001):
    source = ParquetSource(spark, sf001)
    signed = with_signatories(intervention_documents(source, ["northvale"]), source, ["northvale"])
    lines = signed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    gathered = next(i for i, line in enumerate(lines) if "Aggregate" in line and "collect_list" in line)
    assert "RepartitionByExpression" in lines[gathered + 1]


def test_links_are_counted_by_document_only_if_one_may_be_hot(spark, monkeypatch):
    counted = []
    splits = fanout._splits
    monkeypatch.setattr(fanout, "_splits", lambda *args: counted.append(args) or splits(*args))
    documents = spark.range(500).select("id", F.lit("x").alias("title"))
    links = spark.range(1000).select((F.col("id") % 500).alias("id"), F.col("id").alias("member"))
    staff = links.withColumnRenamed("member", "staff")
    assert fanout.multiply_links(documents, ["id"], links, staff, rows_per_task=1000).count() == 2000
    assert not counted
    hot = links.unionByName(spark.range(600).select(F.lit(7).cast("long").alias("id"), F.col("id").alias("member")))
    assert fanout.multiply_links(documents, ["id"], hot, staff, rows_per_task=1000).count() == 2000 + 1200
    assert counted
