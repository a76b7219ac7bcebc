"""Data-quality findings: dangling references, duplicates, overlaps.

Counting queries pre-aggregate the referencing side per (tenant, key) before
joining the referenced keys, so a key used by a third of all rows is one row
per map task by the time it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tenantflat.sources.tables import (AGENCY_LINKS, AGREEMENTS, INTERVENTIONS, PARTNER_LINKS,
                                       PARTNERS, STAFF, USERS, as_source)

# (referencing table, column, referenced table, tenant-scoped)
FOREIGN_KEYS = (
    (AGREEMENTS, "partner_id", PARTNERS, True),
    (AGREEMENTS, "partner_manager_id", STAFF, True),
    (AGREEMENTS, "signed_by_id", USERS, False),
    (INTERVENTIONS, "agreement_id", AGREEMENTS, True),
    (INTERVENTIONS, "partner_authorized_officer_signatory_id", STAFF, True),
    (INTERVENTIONS, "agency_signatory_id", USERS, False),
    (STAFF, "partner_id", PARTNERS, True),
    (AGENCY_LINKS, "user_id", USERS, False),
    (AGENCY_LINKS, "intervention_id", INTERVENTIONS, True),
    (PARTNER_LINKS, "partnerstaffmember_id", STAFF, True),
    (PARTNER_LINKS, "intervention_id", INTERVENTIONS, True),
)


def email_key(col: Column) -> Column:
    """Mailbox key: edge white space removed, lower case; empty becomes null."""
    key = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(key != F.lit(""), key)


def _nfkc(values):
    import unicodedata
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


nfkc = F.pandas_udf(_nfkc, T.StringType())


def name_key(col: Column) -> Column:
    """NFKC, lower case, white-space runs collapsed to one space, edges trimmed."""
    folded = F.lower(nfkc(col))
    return F.regexp_replace(F.regexp_replace(folded, r"\s+", " "), r"^ | $", "")


def dangling_reference_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Per tenant and foreign key: null, dangling and matched reference counts."""
    source = as_source(spark, source_root)
    frames = []
    for table, column, target, scoped in FOREIGN_KEYS:
        refs = (source.table(table)
                .groupBy("schema_name", F.col(column).alias("key"))
                .agg(F.count(F.lit(1)).alias("n")))
        if scoped:
            keys = (source.table(target).select("schema_name", F.col("id").alias("key"))
                    .distinct().withColumn("hit", F.lit(True)))
            joined = refs.join(keys, ["schema_name", "key"], "left")
        else:
            keys = (source.table(target).select(F.col("id").alias("key")).distinct()
                    .withColumn("hit", F.lit(True)))
            joined = refs.join(keys, "key", "left")
        frames.append(joined.groupBy("schema_name").agg(
            F.lit(f"{table}.{column}").alias("fk_column"),
            F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).cast("bigint")
            .alias("null_count"),
            F.sum(F.when(F.col("key").isNotNull() & F.col("hit").isNull(), F.col("n"))
                  .otherwise(0)).cast("bigint").alias("dangling_count"),
            F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)).cast("bigint")
            .alias("matched_count")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def duplicate_focal_point_links(spark: SparkSession, source_root: str) -> DataFrame:
    """Focal-point links stored more than once, with their number of copies."""
    source = as_source(spark, source_root)
    frames = []
    for label, table, member in (("agency", AGENCY_LINKS, "user_id"),
                                 ("partner", PARTNER_LINKS, "partnerstaffmember_id")):
        frames.append(source.table(table)
                      .groupBy("schema_name", "intervention_id", F.col(member).alias("member_id"))
                      .agg(F.count(F.lit(1)).alias("copies"))
                      .where(F.col("copies") > 1)
                      .select(F.lit(label).alias("link_table"), "schema_name",
                              "intervention_id", "member_id", "copies"))
    return frames[0].unionByName(frames[1])


def user_email_conflicts(spark: SparkSession, source_root: str) -> DataFrame:
    """Mailboxes shared by several user accounts, ignoring case and edge spaces."""
    users = as_source(spark, source_root).table(USERS)
    return (users.select(email_key(F.col("email")).alias("email_key"), "id")
            .where(F.col("email_key").isNotNull())
            .groupBy("email_key")
            .agg(F.countDistinct("id").alias("accounts"), F.min("id").alias("min_id"),
                 F.max("id").alias("max_id"))
            .where(F.col("accounts") >= 2))


def staff_email_duplicates(spark: SparkSession, source_root: str) -> DataFrame:
    """Staff emails shared by several staff records of one tenant."""
    staff = as_source(spark, source_root).table(STAFF)
    return (staff.select("schema_name", email_key(F.col("email")).alias("email_key"), "id",
                         "partner_id")
            .where(F.col("email_key").isNotNull())
            .groupBy("schema_name", "email_key")
            .agg(F.countDistinct("id").alias("staff"),
                 F.countDistinct("partner_id").alias("partners"))
            .where(F.col("staff") >= 2))


def agreement_number_collisions(spark: SparkSession, source_root: str) -> DataFrame:
    """Agreement numbers used by more than one agreement of a tenant."""
    agreements = as_source(spark, source_root).table(AGREEMENTS)
    return (agreements.where(F.col("agreement_number").isNotNull())
            .groupBy("schema_name", "agreement_number")
            .agg(F.array_sort(F.collect_set("id")).alias("ids"))
            .where(F.size("ids") >= 2)
            .select("schema_name", "agreement_number",
                    F.size("ids").cast("bigint").alias("agreements"), "ids"))


def partner_name_duplicates(spark: SparkSession, source_root: str) -> DataFrame:
    """Partners of one tenant whose names agree after normalization."""
    partners = as_source(spark, source_root).table(PARTNERS)
    return (partners.where(F.col("name").isNotNull())
            .select("schema_name", name_key(F.col("name")).alias("name_key"), "id")
            .groupBy("schema_name", "name_key")
            .agg(F.count(F.lit(1)).alias("partners"), F.array_sort(F.collect_list("id"))
                 .alias("ids"))
            .where(F.col("partners") >= 2))


MONTH_BUCKET = "_bucket"


def _month_index(col: Column) -> Column:
    return F.year(col) * 12 + F.month(col) - 1


def overlapping_partner_agreements(spark: SparkSession, source_root: str) -> DataFrame:
    """Pairs of agreements of one partner and type whose periods share a day.

    A range join by calendar-month buckets: each pair is found once, in the
    bucket holding the later start, by joining that start's bucket to every
    bucket the earlier agreement covers.  Only agreements sharing a month
    are ever compared, never all pairs of a partner.
    """
    agreements = (as_source(spark, source_root).table(AGREEMENTS)
                  .where(F.col("partner_id").isNotNull() & F.col("start").isNotNull()
                         & F.col("end").isNotNull() & (F.col("start") <= F.col("end")))
                  .select("schema_name", "partner_id", "agreement_type", "id", "start", "end"))
    group = ["schema_name", "partner_id", "agreement_type"]
    covering = agreements.select(
        *group, F.col("id").alias("a_id"), F.col("start").alias("a_start"),
        F.col("end").alias("a_end"),
        F.explode(F.sequence(_month_index(F.col("start")), _month_index(F.col("end"))))
        .alias(MONTH_BUCKET))
    starting = agreements.select(
        *group, F.col("id").alias("b_id"), F.col("start").alias("b_start"),
        F.col("end").alias("b_end"), _month_index(F.col("start")).alias(MONTH_BUCKET))
    # The size estimate of an exploded relation ignores the explosion, so it
    # is never broadcast on that estimate: both sides are shuffled on the key.
    pairs = covering.hint("shuffle_merge").join(starting, group + [MONTH_BUCKET]).where(
        ((F.col("a_start") < F.col("b_start"))
         | ((F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id"))))
        & (F.col("b_start") <= F.col("a_end")))
    return pairs.select(
        *group, F.least("a_id", "b_id").alias("first_id"),
        F.greatest("a_id", "b_id").alias("second_id"),
        (F.datediff(F.least("a_end", "b_end"), F.col("b_start")) + 1).cast("int")
        .alias("overlap_days"))
