"""Operational reports over the source tables.

Every report aggregates before it joins wherever the grain allows: counts
are pre-aggregated per key (partial aggregation on the map side collapses a
hot key to one row per task before the shuffle) and only the small
aggregates are joined to dimensions.  Rankings avoid global sorts: a rank
over all users is computed from the histogram of the ranked value, whose
size is bounded by the number of distinct values, not by the number of
users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tenantflat.functions.temporal import utc_day
from tenantflat.sources.catalog import restrict_to_tenants, tenant_list
from tenantflat.sources.tables import (AGENCY_LINKS, AGREEMENTS, CATALOG, INTERVENTIONS,
                                       PARTNER_LINKS, PARTNERS, STAFF, TENANT_TABLES, USERS,
                                       as_source)

RUNNING_STATUSES = ("signed", "active", "suspended")


def _count(name: str = "n"):
    return F.count(F.lit(1)).alias(name)


def _flag_sum(cond, name: str):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(name)


def rank_by_histogram(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Add ``1 + number of rows with a larger value`` (ties share a rank).

    Rows are grouped by value first; the histogram has at most
    ``sqrt(2 * sum(value))`` entries for positive integer values, so ranking it
    in one task is bounded.
    """
    hist = df.groupBy(value).agg(_count("_rows"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1)
                        .cast("bigint").alias(rank_col))
    return df.join(ranks, value)


def intervention_status_by_tenant(spark: SparkSession, source_root: str) -> DataFrame:
    """Programme documents per tenant, document type and status (nulls grouped)."""
    docs = as_source(spark, source_root).table(INTERVENTIONS)
    return (docs.groupBy("schema_name", "document_type", "status")
            .agg(_count("documents")))


def partner_cash_totals(spark: SparkSession, source_root: str) -> DataFrame:
    """Exact decimal totals of cash transfers per tenant and partner type."""
    partners = as_source(spark, source_root).table(PARTNERS)
    return (partners.groupBy("schema_name", "partner_type")
            .agg(_count("partners"),
                 F.sum("total_ct_cp").cast("decimal(22,2)").alias("total_cp"),
                 F.sum("total_ct_cy").cast("decimal(22,2)").alias("total_cy")))


def top_partners_by_cash(spark: SparkSession, source_root: str, top: int = 10) -> DataFrame:
    """The ``top`` partners per tenant by current-year cash (ties: smaller id).

    The filter on ``row_number`` lets Spark insert a partial per-partition
    top-k before the shuffle, so a large tenant sends only ``top`` rows per
    task across the network.
    """
    partners = as_source(spark, source_root).table(PARTNERS).where(
        F.col("total_ct_cy").isNotNull())
    order = Window.partitionBy("schema_name").orderBy(F.col("total_ct_cy").desc(),
                                                      F.col("id").asc())
    return (partners
            .select("schema_name", F.col("id").alias("partner_id"), "name", "total_ct_cy",
                    F.row_number().over(order).alias("cash_rank"))
            .where(F.col("cash_rank") <= top))


def partner_latest_agreement(spark: SparkSession, source_root: str) -> DataFrame:
    """Each partner's agreement with the latest start (ties: larger id)."""
    source = as_source(spark, source_root)
    agreements = source.table(AGREEMENTS).where(
        F.col("start").isNotNull() & F.col("partner_id").isNotNull())
    latest = (agreements.groupBy("schema_name", "partner_id")
              .agg(F.max(F.struct("start", "id", "agreement_number", "end", "status"))
                   .alias("a")))
    partners = source.table(PARTNERS).select("schema_name", F.col("id").alias("partner_id"))
    return (latest.join(partners, ["schema_name", "partner_id"], "left_semi")
            .select("schema_name", "partner_id", F.col("a.id").alias("agreement_id"),
                    F.col("a.agreement_number").alias("agreement_number"),
                    F.col("a.start").alias("start"), F.col("a.end").alias("end"),
                    F.col("a.status").alias("status")))


def active_interventions_as_of(spark: SparkSession, source_root: str,
                               day: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Documents running on ``day`` per tenant, with and without partner signatory."""
    d = F.lit(day)
    docs = as_source(spark, source_root).table(INTERVENTIONS).where(
        (F.col("start") <= d) & (F.col("end") >= d)
        & F.col("status").isin(*RUNNING_STATUSES))
    return (docs.groupBy("schema_name")
            .agg(_count("running"),
                 F.count("partner_authorized_officer_signatory_id").alias("with_signatory"),
                 _flag_sum(F.col("contingency_pd"), "contingency")))


def expiring_interventions(spark: SparkSession, source_root: str,
                           day: dt.date = dt.date(2026, 6, 30), days: int = 90) -> DataFrame:
    """Active documents ending within ``days`` after ``day``, with partner name."""
    source = as_source(spark, source_root)
    d = F.lit(day)
    docs = source.table(INTERVENTIONS).where(
        (F.col("status") == "active") & (F.col("end") >= d)
        & (F.col("end") <= F.date_add(d, days)))
    agreements = source.table(AGREEMENTS).select(
        "schema_name", F.col("id").alias("agreement_id"), F.col("partner_id"))
    partners = source.table(PARTNERS).select(
        "schema_name", F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
    out = (docs.select("schema_name", F.col("id").alias("intervention_id"), "number", "end",
                       "agreement_id")
           .join(agreements, ["schema_name", "agreement_id"], "left")
           .join(partners, ["schema_name", "partner_id"], "left"))
    return out.select("schema_name", "intervention_id", "number", "end",
                      F.datediff(F.col("end"), d).cast("int").alias("days_left"),
                      "partner_name")


def intervention_outside_agreement(spark: SparkSession, source_root: str) -> DataFrame:
    """Documents whose period starts before or ends after their agreement's."""
    source = as_source(spark, source_root)
    docs = source.table(INTERVENTIONS).where(
        F.col("start").isNotNull() & F.col("end").isNotNull()).select(
        "schema_name", F.col("id").alias("intervention_id"), "agreement_id",
        F.col("start").alias("d_start"), F.col("end").alias("d_end"))
    agreements = source.table(AGREEMENTS).where(
        F.col("start").isNotNull() & F.col("end").isNotNull()).select(
        "schema_name", F.col("id").alias("agreement_id"),
        F.col("start").alias("a_start"), F.col("end").alias("a_end"))
    pairs = docs.join(agreements, ["schema_name", "agreement_id"])
    return (pairs.where((F.col("d_start") < F.col("a_start")) | (F.col("d_end") > F.col("a_end")))
            .select("schema_name", "intervention_id", "agreement_id",
                    F.greatest(F.lit(0), F.datediff("a_start", "d_start")).cast("int")
                    .alias("days_before"),
                    F.greatest(F.lit(0), F.datediff("d_end", "a_end")).cast("int")
                    .alias("days_after")))


def timeline_anomalies(spark: SparkSession, source_root: str) -> DataFrame:
    """Agreements and documents whose own dates contradict each other."""
    source = as_source(spark, source_root)
    rules = {
        "end_before_start": F.col("end") < F.col("start"),
        "modified_before_created": F.col("modified") < F.col("created"),
        "signed_before_submission": F.col("signed_by_agency_date") < F.col("submission_date"),
        "review_before_submission": F.col("review_date_prc") < F.col("submission_date_prc"),
    }
    frames = []
    for label, table, names in (
            ("agreement", AGREEMENTS, ("end_before_start", "modified_before_created")),
            ("intervention", INTERVENTIONS, tuple(rules))):
        hits = F.filter(F.array(*[F.when(rules[n], F.lit(n)) for n in names]),
                        lambda x: x.isNotNull())
        frames.append(source.table(table).select(
            F.lit(label).alias("source_table"), "schema_name", "id",
            F.explode(hits).alias("rule")))
    return frames[0].unionByName(frames[1])


def tenant_monthly_growth(spark: SparkSession, source_root: str) -> DataFrame:
    """Documents created per tenant and UTC month, with running totals."""
    docs = as_source(spark, source_root).table(INTERVENTIONS).where(F.col("created").isNotNull())
    monthly = (docs.groupBy("schema_name",
                            F.trunc(utc_day(F.col("created")), "month").alias("month"))
               .agg(_count("created_count")))
    running = Window.partitionBy("schema_name").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_count",
                              F.sum("created_count").over(running).cast("bigint"))


def country_programme_rollup(spark: SparkSession, source_root: str) -> DataFrame:
    """Agreements and documents per tenant and country programme (null grouped)."""
    source = as_source(spark, source_root)
    agreements = source.table(AGREEMENTS).select(
        "schema_name", "country_programme_id", F.lit(1).alias("a"), F.lit(0).alias("i"),
        F.lit(0).alias("c"))
    docs = source.table(INTERVENTIONS).select(
        "schema_name", "country_programme_id", F.lit(0).alias("a"), F.lit(1).alias("i"),
        F.when(F.col("contingency_pd"), 1).otherwise(0).alias("c"))
    return (agreements.unionByName(docs)
            .groupBy("schema_name", "country_programme_id")
            .agg(F.sum("a").cast("bigint").alias("agreements"),
                 F.sum("i").cast("bigint").alias("interventions"),
                 F.sum("c").cast("bigint").alias("contingency")))


def tenant_row_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows per tenant schema and tenant table, for tables the catalog lists."""
    source = as_source(spark, source_root)
    counts = None
    for table in TENANT_TABLES:
        part = (source.table(table).groupBy("schema_name").agg(_count("row_count"))
                .withColumn("table_name", F.lit(table)))
        counts = part if counts is None else counts.unionByName(part)
    listed = (source.table(CATALOG)
              .where(F.col("table_name").isin(*TENANT_TABLES))
              .select(F.col("table_schema").alias("schema_name"), "table_name").distinct())
    return (listed.join(counts, ["schema_name", "table_name"], "left")
            .select("schema_name", "table_name",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")))


def partner_portfolio(spark: SparkSession, source_root: str) -> DataFrame:
    """Each partner's agreements and programme documents within its tenant."""
    source = as_source(spark, source_root)
    agreements = source.table(AGREEMENTS).where(F.col("partner_id").isNotNull()).select(
        "schema_name", "partner_id", F.col("id").alias("agreement_id"), "start", "end")
    doc_counts = (source.table(INTERVENTIONS).where(F.col("agreement_id").isNotNull())
                  .groupBy("schema_name", "agreement_id").agg(_count("docs")))
    per_partner = (agreements.join(doc_counts, ["schema_name", "agreement_id"], "left")
                   .groupBy("schema_name", "partner_id")
                   .agg(_count("agreement_count"),
                        F.sum(F.coalesce("docs", F.lit(0))).cast("bigint")
                        .alias("intervention_count"),
                        F.min("start").alias("first_start"), F.max("end").alias("last_end")))
    partners = source.table(PARTNERS).select("schema_name", F.col("id").alias("partner_id"),
                                             "name")
    return (partners.join(per_partner, ["schema_name", "partner_id"], "left")
            .select("schema_name", "partner_id", "name",
                    F.coalesce("agreement_count", F.lit(0)).cast("bigint")
                    .alias("agreement_count"),
                    F.coalesce("intervention_count", F.lit(0)).cast("bigint")
                    .alias("intervention_count"),
                    "first_start", "last_end"))


def agency_user_roles(spark: SparkSession, source_root: str) -> DataFrame:
    """Per shared user: agreements signed, documents signed, focal-point links, tenants."""
    source = as_source(spark, source_root)

    def per_user_tenant(table, column, label):
        return (source.table(table).where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("user_id"), "schema_name")
                .agg(_count(label)))
    parts = [per_user_tenant(AGREEMENTS, "signed_by_id", "agreements_signed"),
             per_user_tenant(INTERVENTIONS, "agency_signatory_id", "documents_signed"),
             per_user_tenant(AGENCY_LINKS, "user_id", "focal_point_links")]
    labels = ("agreements_signed", "documents_signed", "focal_point_links")
    stacked = None
    for part, label in zip(parts, labels):
        frame = part.select("user_id", "schema_name",
                            *[(F.col(label) if lb == label else F.lit(0)).alias(lb)
                              for lb in labels])
        stacked = frame if stacked is None else stacked.unionByName(frame)
    per_user = (stacked.groupBy("user_id")
                .agg(*[F.sum(lb).cast("bigint").alias(lb) for lb in labels],
                     F.countDistinct("schema_name").alias("tenant_count")))
    users = source.table(USERS).select(F.col("id").alias("user_id"), "email")
    return (users.join(per_user, "user_id", "left")
            .select("user_id", "email",
                    *[F.coalesce(lb, F.lit(0)).cast("bigint").alias(lb) for lb in labels],
                    F.coalesce("tenant_count", F.lit(0)).cast("bigint").alias("tenant_count")))


def staff_roles(spark: SparkSession, source_root: str) -> DataFrame:
    """Per partner staff member: agreements managed, documents signed and followed."""
    source = as_source(spark, source_root)
    managed = (source.table(AGREEMENTS).where(F.col("partner_manager_id").isNotNull())
               .groupBy("schema_name", F.col("partner_manager_id").alias("staff_id"))
               .agg(_count("managed_agreements")))
    signed = (source.table(INTERVENTIONS)
              .where(F.col("partner_authorized_officer_signatory_id").isNotNull())
              .groupBy("schema_name",
                       F.col("partner_authorized_officer_signatory_id").alias("staff_id"))
              .agg(_count("signed_documents")))
    followed = (source.table(PARTNER_LINKS)
                .select("schema_name", F.col("partnerstaffmember_id").alias("staff_id"),
                        "intervention_id").distinct()
                .groupBy("schema_name", "staff_id").agg(_count("focal_point_documents")))
    staff = source.table(STAFF).select("schema_name", F.col("id").alias("staff_id"))
    out = staff
    for part in (managed, signed, followed):
        out = out.join(part, ["schema_name", "staff_id"], "left")
    return out.select("schema_name", "staff_id",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("managed_agreements", "signed_documents",
                                  "focal_point_documents")])


def focal_point_workload(spark: SparkSession, source_root: str) -> DataFrame:
    """Agency users ranked by distinct active documents they follow."""
    source = as_source(spark, source_root)
    active = (source.table(INTERVENTIONS).where(F.col("status") == "active")
              .select("schema_name", F.col("id").alias("intervention_id")))
    links = (source.table(AGENCY_LINKS)
             .select("schema_name", "intervention_id", "user_id").distinct()
             .join(active, ["schema_name", "intervention_id"], "left_semi"))
    users = source.table(USERS).select(F.col("id").alias("user_id"))
    per_user = (links.join(users, "user_id", "left_semi")
                .groupBy("user_id")
                .agg(_count("documents"), F.countDistinct("schema_name").alias("tenants")))
    return rank_by_histogram(per_user, "documents", "workload_rank").select(
        "user_id", "documents", "tenants", "workload_rank")


def intervention_agreement_partner(spark: SparkSession, source_root: str) -> DataFrame:
    """Each document with its agreement and that agreement's partner, in the tenant."""
    source = as_source(spark, source_root)
    tenants = tenant_list(source.table(CATALOG), INTERVENTIONS)
    docs = restrict_to_tenants(source.table(INTERVENTIONS), tenants).select(
        "schema_name", F.col("id").alias("intervention_id"), "agreement_id")
    agreements = source.table(AGREEMENTS).select(
        "schema_name", F.col("id").alias("agreement_id"), "agreement_number",
        F.col("status").alias("agreement_status"), "partner_id")
    partners = source.table(PARTNERS).select(
        "schema_name", F.col("id").alias("partner_id"), F.col("name").alias("partner_name"),
        "vendor_number")
    return (docs.join(agreements, ["schema_name", "agreement_id"], "left")
            .join(partners, ["schema_name", "partner_id"], "left")
            .select("schema_name", "intervention_id", "agreement_id", "agreement_number",
                    "agreement_status", "partner_id", "partner_name", "vendor_number"))


def blocked_partner_exposure(spark: SparkSession, source_root: str) -> DataFrame:
    """Partners with active documents in one tenant although another tenant blocked the organization.

    An organization is known by its vendor number, compared exactly; blank numbers match nothing.
    The partner itself must not be blocked, and a block in its own tenant doesn't count.
    """
    source = as_source(spark, source_root)
    partners = source.table(PARTNERS).where(F.trim("vendor_number") != "")
    # A number has at most one entry for each tenant.
    blocked = partners.where("blocked").groupBy("vendor_number").agg(F.collect_set("schema_name").alias("_tenants"))
    others = F.size(F.array_remove("_tenants", F.col("schema_name")))
    exposed = (partners.where("not coalesce(blocked, false)").join(blocked, "vendor_number")
               .withColumn("blocked_tenants", others.cast("bigint")).where("blocked_tenants > 0"))
    active = (source.table(INTERVENTIONS).where("status = 'active'")
              .groupBy("schema_name", F.col("agreement_id").alias("_agreement")).agg(_count())
              .join(source.table(AGREEMENTS).select("schema_name", F.col("id").alias("_agreement"), "partner_id"),
                    ["schema_name", "_agreement"])
              .groupBy("schema_name", "partner_id").agg(F.sum("n").alias("active_documents")))
    return (exposed.withColumnRenamed("id", "partner_id").join(active, ["schema_name", "partner_id"])
            .select("schema_name", "partner_id", "name", "vendor_number", "blocked_tenants", "active_documents",
                    "total_ct_cy"))
