"""Focal-point analytics: link lists, fan-out sizes, co-occurrence, estimates.

Link tables are many-to-many and skewed: a few documents collect links from
all over the data and a few agency users follow a large share of documents.
Per-key counts therefore use partial aggregation, products of two link sets
go through the salted join of :mod:`tenantflat.operators.fanout`, and the
estimates use mergeable sketches (HyperLogLog, quantile summaries) so no
group is ever materialized in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantflat.operators.fanout import DEFAULT_ROWS_PER_TASK, pair_join
from tenantflat.sources.catalog import restrict_to_tenants, tenant_list
from tenantflat.sources.tables import (AGENCY_LINKS, CATALOG, INTERVENTIONS, PARTNER_LINKS,
                                       STAFF, USERS, as_source)

KEYS = ["schema_name", "intervention_id"]


def _documents(source) -> DataFrame:
    tenants = tenant_list(source.table(CATALOG), INTERVENTIONS)
    return restrict_to_tenants(source.table(INTERVENTIONS), tenants).select(
        "schema_name", F.col("id").alias("intervention_id"))


def intervention_focal_point_lists(spark: SparkSession, source_root: str) -> DataFrame:
    """One row per document with its focal points' emails as lists (repeats kept)."""
    source = as_source(spark, source_root)
    docs = _documents(source)
    users = source.table(USERS).select(F.col("id").alias("user_id"), F.col("email"))
    staff = source.table(STAFF).select("schema_name",
                                       F.col("id").alias("partnerstaffmember_id"),
                                       F.col("email"))
    agency = (source.table(AGENCY_LINKS).select(*KEYS, "user_id")
              .join(users, "user_id", "left")
              .groupBy(*KEYS)
              .agg(F.collect_list(F.struct(F.col("email").alias("e"))).alias("a")))
    partner = (source.table(PARTNER_LINKS).select(*KEYS, "partnerstaffmember_id")
               .join(staff, ["schema_name", "partnerstaffmember_id"], "left")
               .groupBy(*KEYS)
               .agg(F.collect_list(F.struct(F.col("email").alias("e"))).alias("p")))
    out = docs.join(agency, KEYS, "left").join(partner, KEYS, "left")
    empty = F.array().cast("array<struct<e:string>>")
    a = F.transform(F.coalesce("a", empty), lambda x: x["e"])
    p = F.transform(F.coalesce("p", empty), lambda x: x["e"])
    return out.select(*KEYS, a.alias("agency_focal_point_emails"),
                      p.alias("partner_focal_point_emails"),
                      F.size(a).cast("int").alias("agency_count"),
                      F.size(p).cast("int").alias("partner_count"))


def intervention_fanout_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Per document: agency links m, partner links n and max(1,m) * max(1,n)."""
    source = as_source(spark, source_root)
    docs = _documents(source)
    m = source.table(AGENCY_LINKS).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("m"))
    n = source.table(PARTNER_LINKS).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    out = docs.join(m, KEYS, "left").join(n, KEYS, "left")
    mm = F.coalesce("m", F.lit(0)).cast("bigint")
    nn = F.coalesce("n", F.lit(0)).cast("bigint")
    return out.select(*KEYS, mm.alias("m"), nn.alias("n"),
                      (F.greatest(mm, F.lit(1)) * F.greatest(nn, F.lit(1))).alias("output_rows"))


def focal_point_pair_counts(spark: SparkSession, source_root: str,
                            rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Documents each (agency user, partner staff member) pair follows together."""
    source = as_source(spark, source_root)
    agency = source.table(AGENCY_LINKS).select(*KEYS, "user_id").distinct()
    partner = (source.table(PARTNER_LINKS)
               .select(*KEYS, F.col("partnerstaffmember_id").alias("staff_id")).distinct())
    pairs = pair_join(agency, partner, KEYS, rows_per_task=rows_per_task)
    return (pairs.groupBy("schema_name", "user_id", "staff_id")
            .agg(F.count(F.lit(1)).alias("documents")))


# 2**14 registers: counts up to some hundreds are exact, larger ones within one percent.
SKETCH_SIZE = 14


def approx_distinct_focal_points(spark: SparkSession, source_root: str,
                                 sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per tenant: estimated distinct agency users and staff acting as focal points.

    HyperLogLog sketches give the estimates in one pass without shuffling the
    distinct values.
    """
    source = as_source(spark, source_root)
    results = [source.table(table).groupBy("schema_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(member, sketch_size)).alias(label))
        for label, table, member in (("agency_users", AGENCY_LINKS, "user_id"),
                                     ("partner_staff", PARTNER_LINKS, "partnerstaffmember_id"))]
    out = results[0].join(results[1], "schema_name", "full")
    return out.select("schema_name",
                      F.coalesce("agency_users", F.lit(0)).cast("bigint").alias("agency_users"),
                      F.coalesce("partner_staff", F.lit(0)).cast("bigint").alias("partner_staff"))


def approx_signature_lag_quantiles(spark: SparkSession, source_root: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of submission-to-signature days per tenant and type.

    ``percentile_approx`` merges per-partition quantile summaries; with
    ``accuracy`` A the rank error is at most ``documents / A``.
    """
    docs = as_source(spark, source_root).table(INTERVENTIONS).where(
        F.col("submission_date").isNotNull() & F.col("signed_by_agency_date").isNotNull())
    lag = F.datediff("signed_by_agency_date", "submission_date")
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return (docs.groupBy("schema_name", "document_type")
            .agg(F.count(F.lit(1)).alias("documents"), q.alias("q"))
            .select("schema_name", "document_type", "documents",
                    F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def heavy_hitter_focal_points(spark: SparkSession, source_root: str,
                              share: float = 0.01) -> DataFrame:
    """Agency users holding at least ``share`` of all agency focal-point links.

    Counts per user are exact (partial aggregation keeps hot users cheap);
    the threshold comes from one global count.
    """
    links = as_source(spark, source_root).table(AGENCY_LINKS)
    total = links.agg(F.count(F.lit(1)).alias("n")).collect()[0].n
    return (links.groupBy("user_id").agg(F.count(F.lit(1)).alias("links"))
            .where(F.col("links") >= F.lit(share * total)))


def sampled_intervention_audit(spark: SparkSession, source_root: str,
                               fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A per-document Bernoulli sample of about ``fraction``, at least one per tenant.

    The draw is a hash of (seed, tenant, id), so it is independent per document,
    reproducible, and identical when a lost task is recomputed.  A tenant
    without any drawn document contributes its smallest id.
    """
    docs = as_source(spark, source_root).table(INTERVENTIONS).select(
        "schema_name", F.col("id").alias("intervention_id"), "number", "title", "status")
    u = (F.pmod(F.xxhash64(F.lit(seed), "schema_name", "intervention_id"), F.lit(1 << 30))
         / F.lit(float(1 << 30)))
    drawn = docs.where(u < F.lit(fraction))
    fallback = (docs.groupBy("schema_name")
                .agg(F.min(F.struct("intervention_id", "number", "title", "status")).alias("r"))
                .join(drawn.select("schema_name").distinct(), "schema_name", "left_anti")
                .select("schema_name", "r.intervention_id", "r.number", "r.title", "r.status"))
    return drawn.unionByName(fallback)
