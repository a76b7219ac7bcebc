"""Notices that are sent once: overdue signatures, and documents that users are to follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tenantflat.session import apply_job_conf, new_run_dir
from tenantflat.sources.tables import AGENCY_LINKS, INTERVENTIONS, USERS, as_source
from tenantflat.streaming.runner import batch_writer, read_batches, run_available
from tenantflat.streaming.sources import stream_table

SIGNATURE_EVENTS = "signature_events"
WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"

ALERT_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("intervention_id", T.LongType()),
    T.StructField("submission_date", T.DateType()),
    T.StructField("alert_date", T.DateType()),
])

NOTICE_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("intervention_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("status", T.StringType()),
])


def overdue_signature_alerts(spark: SparkSession, events_root: str, days: int = 90,
                             run_root: str | None = None) -> DataFrame:
    """Documents that the agency hadn't signed ``days`` days after their submission; all alerts so far.

    ``signature_events`` below ``events_root`` holds ``schema_name``, ``intervention_id``, ``event`` (``submitted`` or
    ``signed``) and ``day``, and gets new files in the order of days.  Each call handles the files that
    have arrived since the last one with the same ``run_root``, and raises the alerts that are due by the
    latest day seen.  A signature counts from its day on, even if it precedes the submission.

    Submissions wait in the state of a stream join until they are signed or overdue.  Signatures stay there, as their
    submission may come at any later time.
    """
    apply_job_conf(spark)
    run = run_root or new_run_dir(spark, "overdue-signatures")
    # A second's delay lets a day go on in the next batch: rows at the watermark itself would be dropped.
    events = stream_table(spark, events_root, SIGNATURE_EVENTS).withColumn("at", F.col("day").cast("timestamp"))
    submitted = events.where("event = 'submitted'").withWatermark("at", "1 second").select(
        "schema_name", "intervention_id", F.col("day").alias("submission_date"), F.col("at").alias("submitted_at"))
    signed = events.where("event = 'signed'").withWatermark("at", "1 second").select(
        F.col("schema_name").alias("signed_schema"), F.col("intervention_id").alias("signed_id"),
        F.col("at").alias("signed_at"))
    in_time = ((F.col("schema_name") == F.col("signed_schema")) & (F.col("intervention_id") == F.col("signed_id"))
               & (F.col("signed_at") <= F.col("submitted_at") + F.expr(f"interval {int(days)} days")))
    alerts = submitted.join(signed, in_time, "left_outer").where("signed_id is null").select(
        "schema_name", "intervention_id", "submission_date",
        F.date_add("submission_date", days + 1).alias("alert_date"))

    # Both kinds of events come from one stream, so the later of their days is the day it has reached.
    before = spark.conf.get(WATERMARK_POLICY)
    spark.conf.set(WATERMARK_POLICY, "max")
    try:
        run_available(alerts, run, batch_writer(run))
    finally:
        spark.conf.set(WATERMARK_POLICY, before)
    return read_batches(spark, run, ALERT_SCHEMA).select(*ALERT_SCHEMA.names)


def focal_point_notice_stream(spark: SparkSession, source_root: str, run_root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """One notice for each agency user and document that they are to follow; all notices so far.

    Documents and links are two streams.  Each side waits in the state of the join for the other, however long that takes, so
    the state grows with both tables.  A repeated link gives no second notice.  Each call with the same
    ``run_root`` goes on where the last one ended.
    """
    apply_job_conf(spark)
    run = run_root or new_run_dir(spark, "focal-point-notices")
    documents = stream_table(spark, source_root, INTERVENTIONS, max_files_per_trigger).select(
        "schema_name", F.col("id").alias("intervention_id"), "number", "title", "status")
    links = (stream_table(spark, source_root, AGENCY_LINKS, max_files_per_trigger)
             .select("schema_name", "intervention_id", "user_id").dropDuplicates())
    users = as_source(spark, source_root).table(USERS).select(F.col("id").alias("user_id"), "email")
    notices = links.join(documents, ["schema_name", "intervention_id"]).join(users, "user_id", "left")
    run_available(notices.select(*NOTICE_SCHEMA.names), run, batch_writer(run))
    return read_batches(spark, run, NOTICE_SCHEMA).select(*NOTICE_SCHEMA.names)
