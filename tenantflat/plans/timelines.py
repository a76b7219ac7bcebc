"""Reports on what was in force, or ran at the same time, on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tenantflat.sources.tables import AGENCY_LINKS, AGREEMENTS, INTERVENTIONS, USERS, as_source


def agreement_in_force_at_submission(spark: SparkSession, source_root: str) -> DataFrame:
    """Which agreement each document's partner had in force when the document was submitted.

    Of several, the one that started last counts, then the larger id.  Agreements are laid out over the
    months in which any document was submitted, so a day meets only agreements of its partner and
    month.  Documents of one partner and day are looked up once.
    """
    source = as_source(spark, source_root)
    agreements = source.table(AGREEMENTS).select("schema_name", "id", "partner_id", "start", "end")
    partners = agreements.select("schema_name", F.col("id").alias("agreement_id"), "partner_id")
    documents = (source.table(INTERVENTIONS).join(partners, ["schema_name", "agreement_id"], "left")
                 .select("schema_name", F.col("id").alias("intervention_id"), "submission_date", "partner_id"))
    key = ["schema_name", "partner_id", "submission_date"]
    days = documents.select(*key).dropna().distinct()

    first, last = source.table(INTERVENTIONS).agg(F.min("submission_date"), F.max("submission_date")).first()
    begin, until = F.greatest("start", F.lit(first).cast("date")), F.least("end", F.lit(last).cast("date"))
    months = (agreements.where((F.col("start") <= F.col("end")) & (begin <= until))
              .withColumn("month", F.explode(F.sequence(F.trunc(begin, "month"), until, F.expr("interval 1 month")))))
    found = (days.withColumn("month", F.trunc("submission_date", "month"))
             .join(months, ["schema_name", "partner_id", "month"])
             .where("submission_date between start and end")
             .groupBy(*key).agg(F.max(F.struct("start", "id"))["id"].alias("in_force_agreement_id")))
    return documents.join(found, key, "left").select(
        "schema_name", "intervention_id", "submission_date", "partner_id", "in_force_agreement_id")


def focal_point_peak_load(spark: SparkSession, source_root: str) -> DataFrame:
    """The most documents that each agency user followed at once, since when, and on how many days.

    A document adds one to its followers' load on its first day and takes it away after its last.  These
    changes are summed by user and day before they are put in order, so a user who follows
    very many documents still has one row for a day at most.
    """
    source = as_source(spark, source_root)
    documents = source.table(INTERVENTIONS).where("start <= end").select(
        "schema_name", F.col("id").alias("intervention_id"), "start", "end")
    links = (source.table(AGENCY_LINKS).select("schema_name", "intervention_id", "user_id").distinct()
             .join(source.table(USERS).select(F.col("id").alias("user_id")), "user_id", "left_semi"))
    changes = F.inline(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
                               F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("change"))))
    days = (links.join(documents, ["schema_name", "intervention_id"]).select("user_id", changes)
            .groupBy("user_id", "day").agg(F.sum("change").alias("change")))
    user = Window.partitionBy("user_id").orderBy("day")
    loads = days.select("user_id", "day", F.sum("change").over(user).alias("load"),
                        F.datediff(F.lead("day").over(user), "day").alias("days"))
    return (loads.groupBy("user_id", "load").agg(F.min("day").alias("day"), F.sum("days").alias("days"))
            .groupBy("user_id").agg(F.max(F.struct("load", "day", "days")).alias("peak"))
            .select("user_id", F.col("peak.load").alias("peak_documents"), F.col("peak.day").alias("first_peak_day"),
                    F.col("peak.days").alias("peak_days")))
