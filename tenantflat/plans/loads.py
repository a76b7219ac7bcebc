"""The three warehouse loads: partner organizations, agreements, programme documents.

Each load is one plan for all tenants: discover the tenants that hold the
driving table, restrict every tenant table to them (a scan filter), enrich
with left lookups, conform to the contract and replace the tenants'
partitions of the warehouse table.  Lookups that only attach attributes run
before the focal-point fan-out, so they work on one row per document rather
than on the multiplied rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantflat.functions.json import json_document, json_text
from tenantflat.operators.contracts import (AGREEMENT, INTERVENTION, PARTNER_ORGANIZATION,
                                            Contract)
from tenantflat.operators.fanout import DEFAULT_ROWS_PER_TASK, multiply_links
from tenantflat.operators.lookups import lookup
from tenantflat.plans.requirements import REQUIRED_SHARED_TABLES, REQUIRED_TENANT_TABLES
from tenantflat.session import apply_job_conf, new_run_dir
from tenantflat.sinks.warehouse import Warehouse
from tenantflat.sources.catalog import CatalogSnapshot, restrict_to_tenants
from tenantflat.sources.tables import (AGENCY_LINKS, AGREEMENTS, CATALOG, INTERVENTIONS,
                                       PARTNER_LINKS, PARTNERS, STAFF, USERS, as_source)

USER_ATTRS = ("first_name", "last_name", "email")
STAFF_ATTRS = ("title", "first_name", "last_name", "email", "phone")

PARTNER_OWN_COLUMNS = (
    "partner_type", "name", "short_name", "description", "shared_with", "shared_partner",
    "street_address", "city", "postal_code", "country", "address", "email", "phone_number",
    "vendor_number", "alternate_id", "alternate_name", "rating", "type_of_assessment",
    "last_assessment_date", "core_values_assessment_date", "core_values_assessment",
    "cso_type", "vision_synced", "blocked", "hidden", "deleted_flag", "total_ct_cp",
    "total_ct_cy",
)

AGREEMENT_OWN_COLUMNS = (
    "created", "modified", "partner_id", "country_programme_id", "agreement_type",
    "agreement_number", "attached_agreement", "start", "end", "signed_by_id",
    "signed_by_agency_date", "signed_by_partner_date", "partner_manager_id", "status",
)

INTERVENTION_OWN_COLUMNS = (
    "created", "modified", "document_type", "number", "title", "status", "start", "end",
    "submission_date", "submission_date_prc", "review_date_prc", "prc_review_document",
    "signed_by_agency_date", "signed_by_partner_date", "population_focus", "agreement_id",
    "partner_authorized_officer_signatory_id", "agency_signatory_id", "signed_pd_document",
    "country_programme_id", "contingency_pd", "metadata",
)


def _c(name: str):
    return F.col(f"`{name}`")


def partner_rows(source, tenants: list[str]) -> DataFrame:
    """Partner organizations of the tenants, in warehouse shape (not yet conformed)."""
    partners = restrict_to_tenants(source.table(PARTNERS), tenants)
    return partners.select(
        "schema_name", F.col("id").alias("partner_organization_id"),
        *[_c(c) for c in PARTNER_OWN_COLUMNS],
        json_text(F.col("hact_values")).alias("hact_values"))


def agreement_documents(source, tenants: list[str]) -> DataFrame:
    """Agreements with their own columns only."""
    return restrict_to_tenants(source.table(AGREEMENTS), tenants).select(
        "schema_name", F.col("id").alias("agreement_id"),
        *[_c(c) for c in AGREEMENT_OWN_COLUMNS])


def agreement_rows(source, tenants: list[str]) -> DataFrame:
    """Agreements with partner, agency signer and partner manager attributes."""
    agreements = agreement_documents(source, tenants)
    partners = restrict_to_tenants(source.table(PARTNERS), tenants)
    staff = restrict_to_tenants(source.table(STAFF), tenants)
    users = source.table(USERS)
    out = lookup(agreements, partners, "partner_id", "partner_", ("partner_type", "name"))
    out = lookup(out, users, "signed_by_id", "signed_by_", USER_ATTRS, tenant_scoped=False)
    out = lookup(out, staff, "partner_manager_id", "partner_manager_", STAFF_ATTRS)
    return out


def intervention_documents(source, tenants: list[str], strict_json: bool = False) -> DataFrame:
    """One row per programme document with its own columns.

    Unparseable metadata is kept as it is for the contract check to report,
    or, with ``strict_json``, fails the job here, once per document.
    """
    normalized = json_document(F.col("metadata"))
    if strict_json:
        metadata = F.coalesce(normalized, F.raise_error(F.concat(
            F.lit("intervention contract violated for tenant "), F.col("schema_name"),
            F.lit(" id "), F.col("id").cast("string"), F.lit(": metadata:bad_json"))))
    else:
        metadata = F.coalesce(normalized, F.col("metadata"))
    return restrict_to_tenants(source.table(INTERVENTIONS), tenants).select(
        "schema_name", F.col("id").alias("intervention_id"),
        *[_c(c) for c in INTERVENTION_OWN_COLUMNS if c != "metadata"],
        metadata.cast("string").alias("metadata"))


def with_signatories(docs: DataFrame, source, tenants: list[str]) -> DataFrame:
    """Programme documents with the attributes of both signatories.

    People are looked up for ids alone, so that whole documents are shuffled once, by the key
    on which their focal points join too, and not for each lookup.  People are shuffled as plain
    rows before they are gathered, as lists of one or two take more space.
    """
    keys, ids = ["schema_name", "intervention_id"], ["agency_signatory_id", "partner_authorized_officer_signatory_id"]
    staff = restrict_to_tenants(source.table(STAFF), tenants)
    agency, partner = (docs.select(*keys, name).where(F.col(name).isNotNull()).distinct() for name in ids)
    agency = lookup(agency, source.table(USERS), ids[0], "agency_signatory_", USER_ATTRS, tenant_scoped=False)
    partner = lookup(partner, staff, ids[1], "partner_signatory_", STAFF_ATTRS)
    signed = agency.unionByName(partner, allowMissingColumns=True)
    people = (signed.repartition(*keys).groupBy(*keys)
              .agg(F.collect_list(F.struct(*[c for c in signed.columns if c not in keys])).alias("_people")))
    out = docs.join(people, keys, "left")
    for role, name in zip(("_agency", "_partner"), ids):
        out = out.withColumn(role, F.explode_outer(F.filter("_people", lambda p: p[name] == F.col(name))))
    return out.select(*docs.columns, *[F.col(f"_agency.agency_signatory_{c}") for c in USER_ATTRS],
                      *[F.col(f"_partner.partner_signatory_{c}") for c in STAFF_ATTRS])


def focal_point_links(source, tenants: list[str]) -> tuple[DataFrame, DataFrame]:
    """Agency and partner focal-point links with the member's id and attributes.

    The id tells links to missing members apart, which have no attributes.
    """
    users = source.table(USERS)
    staff = restrict_to_tenants(source.table(STAFF), tenants)
    agency = restrict_to_tenants(source.table(AGENCY_LINKS), tenants).select(
        "schema_name", "intervention_id", "user_id")
    agency = lookup(agency, users, "user_id", "agency_focal_point_", USER_ATTRS,
                    tenant_scoped=False)
    partner = restrict_to_tenants(source.table(PARTNER_LINKS), tenants).select(
        "schema_name", "intervention_id", "partnerstaffmember_id")
    partner = lookup(partner, staff, "partnerstaffmember_id", "partner_focal_point_",
                     STAFF_ATTRS)
    return agency, partner


def intervention_rows(source, tenants: list[str],
                      rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Documents times their agency and partner focal points (max(1,m) x max(1,n))."""
    docs = with_signatories(intervention_documents(source, tenants, strict_json=True), source, tenants)
    agency, partner = focal_point_links(source, tenants)
    stored = [restrict_to_tenants(source.table(name), tenants) for name in (AGENCY_LINKS, PARTNER_LINKS)]
    return multiply_links(docs, ["schema_name", "intervention_id"], agency, partner,
                          rows_per_task=rows_per_task, counted=tuple(stored)).drop(
                              "user_id", "partnerstaffmember_id")


@dataclass(frozen=True)
class Load:
    contract: Contract
    driving_table: str
    build: object
    prechecked_json: frozenset[str] = frozenset()


LOADS = {
    "partner_organization": Load(PARTNER_ORGANIZATION, PARTNERS, partner_rows),
    "agreement": Load(AGREEMENT, AGREEMENTS, agreement_rows),
    # Metadata is validated once per document before the fan-out.
    "intervention": Load(INTERVENTION, INTERVENTIONS, intervention_rows,
                         frozenset({"metadata"})),
}


def missing_tables(catalog: CatalogSnapshot, driving_table: str,
                   tenants: list[str]) -> list[tuple[str, str]]:
    """(schema, table) pairs the load of ``tenants`` would need but the catalog lacks."""
    gaps = [(t, need) for t in tenants for need in REQUIRED_TENANT_TABLES[driving_table]
            if not catalog.holds(t, need)]
    gaps += [(t, need) for need in REQUIRED_SHARED_TABLES[driving_table]
             if not catalog.anywhere(need) for t in tenants]
    return gaps


@dataclass
class LoadResult:
    table: str
    tenants: list[str]
    tenants_with_rows: list[str]


def run_load(spark: SparkSession, source, warehouse: Warehouse, name: str,
             tenants: list[str] | None = None, **options) -> LoadResult:
    """Discover tenants, check lookups, build rows and refresh the warehouse table.

    ``tenants`` narrows the refresh to the given discovered tenants (a name
    that does not hold the driving table is ignored).  Missing lookup tables
    and contract violations raise before anything is committed.
    """
    load = LOADS[name]
    source = as_source(spark, source)
    catalog = CatalogSnapshot(source.table(CATALOG))
    discovered = catalog.tenants(load.driving_table)
    if tenants is not None:
        discovered = [t for t in discovered if t in set(tenants)]
    gaps = missing_tables(catalog, load.driving_table, discovered)
    if gaps:
        raise ValueError(f"{name}: missing lookup tables {gaps}")
    entities = source.table(load.driving_table).select(
        "schema_name", F.col("id").alias(load.contract.entity_id))
    rows = load.build(source, discovered, **options)
    with_rows = warehouse.refresh_tenants(rows, load.contract, discovered, entities=entities,
                                          prechecked_json=load.prechecked_json)
    return LoadResult(name, discovered, with_rows)


def _warehouse(spark: SparkSession, warehouse_root: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))


def partner_organization_load(spark: SparkSession, source_root: str,
                              warehouse_root: str | None = None) -> DataFrame:
    """Consolidate every tenant's partner organizations into the warehouse.

    Returns the warehouse table after the refresh.
    """
    apply_job_conf(spark)
    warehouse = _warehouse(spark, warehouse_root)
    run_load(spark, source_root, warehouse, "partner_organization")
    return warehouse.read(PARTNER_ORGANIZATION)


def agreement_load(spark: SparkSession, source_root: str,
                   warehouse_root: str | None = None) -> DataFrame:
    """Flatten every tenant's agreements with partner, signer and manager."""
    apply_job_conf(spark)
    warehouse = _warehouse(spark, warehouse_root)
    run_load(spark, source_root, warehouse, "agreement")
    return warehouse.read(AGREEMENT)


def intervention_load(spark: SparkSession, source_root: str,
                      warehouse_root: str | None = None) -> DataFrame:
    """Flatten every tenant's programme documents with all focal-point combinations."""
    apply_job_conf(spark)
    warehouse = _warehouse(spark, warehouse_root)
    run_load(spark, source_root, warehouse, "intervention")
    return warehouse.read(INTERVENTION)


def nightly_warehouse_refresh(spark: SparkSession, source_root: str,
                              warehouse_root: str | None = None) -> DataFrame:
    """Run the three loads and report rows written per table and tenant.

    Each load validates before it writes; a failing load leaves its own table
    as it was and the others still run.  The report has one row per load and
    discovered tenant (zero for a tenant without rows); the error of a
    failed load is raised after the others have finished.
    """
    apply_job_conf(spark)
    warehouse = _warehouse(spark, warehouse_root)
    source = as_source(spark, source_root)
    reports, errors = [], []
    for name, load in LOADS.items():
        try:
            result = run_load(spark, source, warehouse, name)
        except Exception as exc:  # one failed load must not stop the others
            errors.append((name, exc))
            continue
        tenants = spark.createDataFrame([(t,) for t in result.tenants], "schema_name string")
        counts = warehouse.tenant_counts(load.contract)
        reports.append(tenants.join(counts, "schema_name", "left").select(
            F.lit(name).alias("target_table"), "schema_name",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")))
    if errors:
        name, exc = errors[0]
        raise RuntimeError(f"load {name} failed; other loads completed") from exc
    out = reports[0]
    for frame in reports[1:]:
        out = out.unionByName(frame)
    return out
