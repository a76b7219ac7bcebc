"""Entity resolution and collaboration groups as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantflat.operators.graph import components_with_singletons, star_edges
from tenantflat.plans.quality import email_key
from tenantflat.sources.tables import AGENCY_LINKS, PARTNERS, as_source


def cross_tenant_partner_clusters(spark: SparkSession, source_root: str) -> DataFrame:
    """Partner records of all tenants grouped into organizations.

    Two records are linked when they share a non-null vendor number or the
    same email after trimming and lower-casing; clusters are the connected
    components of those links.  A cluster is named after its smallest
    (schema_name, id), written ``schema_name/id``.
    """
    partners = as_source(spark, source_root).table(PARTNERS)
    node = F.struct(F.col("schema_name").alias("s"), F.col("id").alias("i"))
    rows = partners.select(node.alias("node"), "vendor_number", "email")
    by_vendor = rows.where(F.col("vendor_number").isNotNull()).select(
        "node", F.concat(F.lit("v:"), F.col("vendor_number")).alias("link_key"))
    by_email = (rows.select("node", email_key(F.col("email")).alias("k"))
                .where(F.col("k").isNotNull())
                .select("node", F.concat(F.lit("e:"), F.col("k")).alias("link_key")))
    edges = star_edges(by_vendor.unionByName(by_email), ["link_key"], "node")
    comp = components_with_singletons(rows, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node.s").alias("schema_name"), F.col("node.i").alias("partner_id"),
                    F.concat(F.col("component.s"), F.lit("/"), F.col("component.i").cast("string"))
                    .alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))


def focal_point_collaboration_components(spark: SparkSession, source_root: str) -> DataFrame:
    """Agency users connected through documents they follow together."""
    links = as_source(spark, source_root).table(AGENCY_LINKS).select(
        "schema_name", "intervention_id", F.col("user_id").alias("node"))
    edges = star_edges(links, ["schema_name", "intervention_id"], "node")
    comp = components_with_singletons(links, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"))
