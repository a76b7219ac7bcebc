"""Column-level views of the source tables as the warehouse stores them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantflat.functions.json import json_document, json_text
from tenantflat.functions.temporal import temporal_roundtrip_columns
from tenantflat.operators.bind import bind_by_position
from tenantflat.session import apply_job_conf
from tenantflat.sources.catalog import tenant_table_union
from tenantflat.sources.tables import (AGREEMENTS, INTERVENTIONS, PARTNERS, STAFF,
                                       as_source)

# Warehouse names of the programme-document columns, in stored source order
# after the tenant column.
INTERVENTION_POSITIONAL_NAMES = (
    "intervention_id", "created", "modified", "document_type", "number", "title", "status",
    "start", "end", "submission_date", "submission_date_prc", "review_date_prc",
    "prc_review_document", "signed_by_agency_date", "signed_by_partner_date",
    "population_focus", "agreement_id", "partner_authorized_officer_signatory_id",
    "agency_signatory_id", "signed_pd_document", "country_programme_id", "contingency_pd",
    "metadata",
)


def hact_values_text(spark: SparkSession, source_root: str) -> DataFrame:
    """Each partner's assurance document as warehouse text; null becomes 'null'."""
    partners = as_source(spark, source_root).table(PARTNERS)
    return partners.select("schema_name", F.col("id").alias("partner_organization_id"),
                           json_text(F.col("hact_values")).alias("hact_values"))


def metadata_document(spark: SparkSession, source_root: str) -> DataFrame:
    """Each document's metadata as JSON text; unparseable text fails."""
    apply_job_conf(spark)
    docs = as_source(spark, source_root).table(INTERVENTIONS)
    normalized = json_document(F.col("metadata"))
    checked = F.when(normalized.isNull(),
                     F.raise_error(F.concat(F.lit("metadata is not JSON for tenant "),
                                            F.col("schema_name"), F.lit(" id "),
                                            F.col("id").cast("string"))))
    return docs.select("schema_name", F.col("id").alias("intervention_id"),
                       F.coalesce(normalized, checked).alias("metadata"))


def temporal_roundtrip(spark: SparkSession, source_root: str) -> DataFrame:
    """Agreement dates and instants carried through their warehouse text form."""
    agreements = as_source(spark, source_root).table(AGREEMENTS).select(
        "schema_name", F.col("id").alias("agreement_id"), "created", "modified", "start", "end",
        "signed_by_agency_date", "signed_by_partner_date")
    return temporal_roundtrip_columns(agreements)


def intervention_bind_by_position(spark: SparkSession, source_root: str) -> DataFrame:
    """Programme documents named by column position, tenant first."""
    docs = as_source(spark, source_root).table(INTERVENTIONS)
    return bind_by_position(docs, ("schema_name",) + INTERVENTION_POSITIONAL_NAMES)


def tenant_table_union_query(spark: SparkSession, source_root: str,
                             table: str = STAFF) -> DataFrame:
    """All discovered tenants' rows of one tenant table, tagged and unchanged."""
    return tenant_table_union(as_source(spark, source_root), table)

