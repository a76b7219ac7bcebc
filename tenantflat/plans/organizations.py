"""Partner organizations over all tenants: one register, and numbers for records that lack one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tenantflat.operators.fanout import pair_join
from tenantflat.plans.clusters import cross_tenant_partner_clusters
from tenantflat.session import ensure_checkpoint_dir, new_run_dir
from tenantflat.sources.tables import AGREEMENTS, INTERVENTIONS, PARTNERS, as_source


def organization_register(spark: SparkSession, source_root: str, mapping_path: str | None = None) -> DataFrame:
    """One record per partner organization, with what all tenants together have with it.

    Partner records belong together when they share a vendor number or an email, directly or through
    others.  The organization takes its id and name from the first of them by tenant and id.  The table that
    maps each partner record to its organization is written to ``mapping_path``, for other
    reports to join.
    """
    source = as_source(spark, source_root)
    path = mapping_path or new_run_dir(spark, "partner-organizations")
    (cross_tenant_partner_clusters(spark, source_root)
     .select("schema_name", "partner_id", F.col("cluster_id").alias("organization_id")).write.parquet(path))
    mapping = spark.read.parquet(path)

    # Documents are counted by agreement and agreements by partner before they are joined, so no join has a hot key.
    active = (source.table(INTERVENTIONS).where("status = 'active'").groupBy("schema_name", "agreement_id")
              .agg(F.count(F.lit(1)).alias("active_documents")))
    agreements = (source.table(AGREEMENTS).select("schema_name", F.col("id").alias("agreement_id"), "partner_id")
                  .join(active, ["schema_name", "agreement_id"], "left").groupBy("schema_name", "partner_id")
                  .agg(F.count(F.lit(1)).alias("agreements"), F.sum("active_documents").alias("active_documents")))
    partners = source.table(PARTNERS).select("schema_name", F.col("id").alias("partner_id"), "name", "blocked", "total_ct_cy")
    key = ["schema_name", "partner_id"]
    is_first = F.concat_ws("/", "schema_name", "partner_id") == F.col("organization_id")
    return (partners.join(mapping, key).join(agreements, key, "left")
            .groupBy("organization_id", "schema_name")
            .agg(F.max(F.when(is_first, F.col("name"))).alias("name"), F.count(F.lit(1)).alias("records"),
                 F.max(F.coalesce("blocked", F.lit(False)).cast("int")).alias("blocked"),
                 F.sum("agreements").alias("agreements"), F.sum("active_documents").alias("active_documents"),
                 F.sum("total_ct_cy").alias("total_ct_cy"))
            .groupBy("organization_id")
            .agg(F.max("name").alias("name"), F.sum("records").alias("partner_records"),
                 F.count(F.lit(1)).alias("tenants"), F.sum("blocked").alias("blocked_tenants"),
                 F.coalesce(F.sum("agreements"), F.lit(0)).cast("bigint").alias("agreements"),
                 F.coalesce(F.sum("active_documents"), F.lit(0)).cast("bigint").alias("active_documents"),
                 F.sum("total_ct_cy").cast("decimal(22,2)").alias("total_ct_cy")))


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without accents, in lower case and with single spaces; null if nothing is left."""
    def plain(name):
        letters = (c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c)[0] != "M")
        return " ".join("".join(letters).lower().split()) or None
    return names.map(plain, na_action="ignore")


def _pieces() -> Column:
    """``other`` cut into one piece more than it may have edits, as (number, piece)."""
    return F.expr("""transform(sequence(0, length(other) div 9),
        i -> struct(i as number, substring(other, i * (length(other) div (length(other) div 9 + 1)) + 1,
                                           length(other) div (length(other) div 9 + 1)) as piece))""")


def _places() -> Column:
    """Every (number, piece, shift) that a name within reach of ``key`` may have, if it has that piece unedited.

    Such a name is up to a ninth longer or a tenth shorter, which gives few widths of pieces.  As there are fewer
    edits than pieces, some unedited piece has no more edits before it than pieces, and moves no further.
    """
    return F.expr("""flatten(flatten(transform(
        array_distinct(transform(sequence(length(key) - length(key) div 10, length(key) + length(key) div 9),
                                 n -> n div (n div 9 + 1))),
        width -> transform(sequence(0, greatest(length(key) - width, 0)),
            at -> transform(filter(sequence(greatest(at - length(key) div 9, 0) div width, (at + length(key) div 9) div width),
                                   i -> abs(at - i * width) <= least(i, length(key) div 9)),
                            i -> struct(i as number, substring(key, at + 1, width) as piece, at - i * width as shift))))))""")


def _similar_names(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """Pairs of a ``key`` and an ``other`` of which at most one letter in ten differs, with their similarity."""
    # Places are many times larger than the names, which Spark's estimate ignores, so nothing is broadcast.
    # Common words are in very many names; pair_join deals their pairs out over tasks.
    pairs = pair_join(wanted.select("key", F.inline(_places())),
                      offered.select("other", F.inline(_pieces())).hint("shuffle_merge"), ["number", "piece"])
    # The piece's shift leaves the rest of the edits for what comes after it.
    rest = F.expr("abs(length(key) - length(other) - shift) <= length(other) div 9 - number")
    longer = F.greatest(F.length("key"), F.length("other"))
    near = F.abs(F.length("key") - F.length("other")) * 10 <= longer
    return (pairs.where(rest & near)
            .select("key", "other", longer.alias("longer"),
                    F.expr("levenshtein(key, other, greatest(length(key), length(other)) div 10)").alias("edits"))
            .where("edits >= 0")
            .select("key", "other", (1 - F.col("edits") / F.col("longer")).alias("similarity")))


def vendor_number_suggestions(spark: SparkSession, source_root: str) -> DataFrame:
    """Vendor numbers for partner records without one, from the partners with the most similar names.

    Names are compared without accents, case and extra spaces, and match when at most one letter in ten differs.
    A name that may have k edits is cut into k + 1 pieces, one of which is then unedited in any match.
    So only names that share a piece, at about the same place, are compared.  Each distinct name
    is compared once, however many partners bear it, and not at all if a partner with a number has the same.
    """
    ensure_checkpoint_dir(spark)
    # Several parts of the plan read the names; written once, they are worked out in Python once.
    partners = (as_source(spark, source_root).table(PARTNERS)
                .select("schema_name", F.col("id").alias("partner_id"), "name", "vendor_number",
                        plain_name("name").alias("key")).where("key is not null").checkpoint())
    has_number = F.coalesce(F.col("vendor_number").rlike(r"(?U)\S"), F.lit(False))
    missing = partners.where(~has_number)
    known = partners.where(has_number).groupBy("key").agg(F.collect_set("vendor_number").alias("numbers"))

    # Names are short but take long to compare, so they are dealt to all tasks, whatever their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = missing.select("key").repartition(tasks, "key").distinct()
    same = names.join(known, "key").select("key", F.lit(1.0).alias("similarity"), "numbers")
    offered = partners.where(has_number).select(F.col("key").alias("other")).repartition(tasks, "other").distinct()
    closest = (_similar_names(names.join(known, "key", "left_anti").checkpoint(), offered)
               .groupBy("key", "similarity").agg(F.collect_set("other").alias("others"))
               .groupBy("key").agg(F.max(F.struct("similarity", "others")).alias("best"))
               .select("key", "best.similarity", F.explode("best.others").alias("other")))
    similar = (closest.join(known.withColumnRenamed("key", "other"), "other")
               .groupBy("key", "similarity").agg(F.flatten(F.collect_list("numbers")).alias("numbers")))
    return missing.join(same.unionByName(similar), "key").select(
        "schema_name", "partner_id", "name", "similarity", F.array_sort(F.array_distinct("numbers")).alias("vendor_numbers"))
