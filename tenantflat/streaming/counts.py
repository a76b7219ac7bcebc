"""Running counts over link and document streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tenantflat.functions.temporal import utc_day
from tenantflat.session import new_run_dir
from tenantflat.sources.tables import AGENCY_LINKS, INTERVENTIONS, PARTNER_LINKS, as_source
from tenantflat.streaming.runner import batch_writer, read_batches, run_available
from tenantflat.streaming.sources import stream_table

LINK_COUNT_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("intervention_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("member", T.LongType()),
    T.StructField("links", T.LongType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("documents", T.LongType()),
])


def focal_link_stream_counts(spark: SparkSession, source_root: str,
                             run_root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running link counts and distinct members per document from both link streams.

    Each micro-batch is pre-aggregated to (document, kind, member) counts and
    stored idempotently; the result merges the stored counts, so restarting
    from the checkpoint never counts a link twice.
    """
    run = run_root or new_run_dir(spark, "focal-link-counts")
    agency = stream_table(spark, source_root, AGENCY_LINKS, max_files_per_trigger).select(
        "schema_name", "intervention_id", F.lit("agency").alias("kind"),
        F.col("user_id").alias("member"))
    partner = stream_table(spark, source_root, PARTNER_LINKS, max_files_per_trigger).select(
        "schema_name", "intervention_id", F.lit("partner").alias("kind"),
        F.col("partnerstaffmember_id").alias("member"))
    store = batch_writer(run)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store(batch.groupBy("schema_name", "intervention_id", "kind", "member")
              .agg(F.count(F.lit(1)).alias("links")), batch_id)

    run_available(agency.unionByName(partner), run, handle)
    per_member = (read_batches(spark, run, LINK_COUNT_SCHEMA)
                  .groupBy("schema_name", "intervention_id", "kind", "member")
                  .agg(F.sum("links").alias("links")))
    return (per_member.groupBy("schema_name", "intervention_id")
            .agg(F.sum(F.when(F.col("kind") == "agency", F.col("links")).otherwise(0))
                 .cast("bigint").alias("agency_links"),
                 F.sum(F.when(F.col("kind") == "partner", F.col("links")).otherwise(0))
                 .cast("bigint").alias("partner_links"),
                 F.count(F.lit(1)).alias("distinct_members")))


def tenant_daily_created_stream(spark: SparkSession, source_root: str,
                                run_root: str | None = None, lateness: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Documents per tenant and UTC day of creation, from the document stream.

    A watermark on ``created`` bounds the windowed state by ``lateness``.  By
    default, that is the span of ``created`` in the rows present at the start,
    so a row is counted however late it arrives.  Documents without ``created`` have no day.
    Updated window counts are stored per micro-batch; counts only grow, so
    the final count of a day is its largest stored value.
    """
    run = run_root or new_run_dir(spark, "daily-created")
    if lateness is None:
        ends = as_source(spark, source_root).table(INTERVENTIONS).agg(
            F.unix_seconds(F.min("created")).alias("first"), F.unix_seconds(F.max("created")).alias("last")).first()
        lateness = f"{(ends.last - ends.first) // 86400 + 2 if ends.first is not None else 1} days"
    docs = stream_table(spark, source_root, INTERVENTIONS, max_files_per_trigger).where(
        F.col("created").isNotNull())
    counts = (docs.withWatermark("created", lateness)
              .groupBy("schema_name", F.window("created", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("documents")))
    store = batch_writer(run)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store(batch.select("schema_name", utc_day(F.col("w.start")).alias("day"),
                           "documents"), batch_id)

    run_available(counts, run, handle, output_mode="update")
    return (read_batches(spark, run, DAILY_SCHEMA)
            .groupBy("schema_name", "day").agg(F.max("documents").alias("documents")))
