"""Checks that run before a load writes: tenants, lookup tables, contract.

These read the same inputs as the loads and report what would make a load
fail, so problems are found before any warehouse partition is replaced.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantflat.operators.contracts import (AGREEMENT, INTERVENTION, PARTNER_ORGANIZATION, Contract,
                                            broken_rules, distinct_violations, violation_rows)
from tenantflat.operators.lookups import role_projection
from tenantflat.plans.loads import (STAFF_ATTRS, USER_ATTRS, agreement_documents,
                                    intervention_documents, partner_rows)
from tenantflat.plans.requirements import missing_lookup_tables_frame
from tenantflat.sources.catalog import discover_tenants, tenant_list
from tenantflat.sources.tables import (AGENCY_LINKS, AGREEMENTS, CATALOG, INTERVENTIONS, PARTNER_LINKS,
                                       PARTNERS, STAFF, USERS, as_source)


def missing_lookup_tables(spark: SparkSession, source_root: str) -> DataFrame:
    """Tenants that hold a driving table but lack a table its load joins."""
    return missing_lookup_tables_frame(as_source(spark, source_root).table(CATALOG))


def discover_tenants_query(spark: SparkSession, source_root: str,
                           driving_table: str = INTERVENTIONS) -> DataFrame:
    """Schemas holding ``driving_table``, names exactly as stored."""
    return discover_tenants(as_source(spark, source_root).table(CATALOG), driving_table)


def _own(rows: DataFrame, contract: Contract) -> DataFrame:
    """Violations in the columns that ``rows`` have themselves."""
    fields = [f for f in contract.fields if f.name in rows.columns]
    return violation_rows(rows, contract, broken_rules(fields))


def _looked_up(rows: DataFrame, members: DataFrame, fk: str, prefix: str, attributes: Sequence[str],
               contract: Contract, tenant_scoped: bool = True) -> DataFrame:
    """Violations that a lookup of ``members`` would bring into ``rows``.

    Members are checked once each, and only the few that break a rule are joined.
    """
    fields = [f for f in contract.fields if f.name in {prefix + a for a in attributes}]
    broken = (role_projection(members, fk, prefix, attributes, tenant_scoped)
              .withColumn("_broken", broken_rules(fields)).where(F.size("_broken") > 0))
    keys = ["schema_name", fk] if tenant_scoped else [fk]
    found = rows.select("schema_name", contract.entity_id, fk).join(broken.select(*keys, "_broken"), keys)
    return violation_rows(found, contract, F.col("_broken"))


def contract_violation_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Every source value that would break a warehouse contract and fail a load."""
    source = as_source(spark, source_root)
    catalog = source.table(CATALOG)
    users, partners, staff = (source.table(name) for name in (USERS, PARTNERS, STAFF))
    found = [_own(partner_rows(source, tenant_list(catalog, PARTNERS)), PARTNER_ORGANIZATION)]

    agreements = agreement_documents(source, tenant_list(catalog, AGREEMENTS))
    found += [
        _own(agreements, AGREEMENT),
        _looked_up(agreements, partners, "partner_id", "partner_", ("partner_type", "name"), AGREEMENT),
        _looked_up(agreements, users, "signed_by_id", "signed_by_", USER_ATTRS, AGREEMENT, False),
        _looked_up(agreements, staff, "partner_manager_id", "partner_manager_", STAFF_ATTRS, AGREEMENT)]

    tenants = tenant_list(catalog, INTERVENTIONS)
    docs = intervention_documents(source, tenants)
    found += [
        _own(docs, INTERVENTION),
        _looked_up(docs, users, "agency_signatory_id", "agency_signatory_", USER_ATTRS, INTERVENTION, False),
        _looked_up(docs, staff, "partner_authorized_officer_signatory_id", "partner_signatory_",
                   STAFF_ATTRS, INTERVENTION)]
    # A link counts only if its document exists.
    linked = [
        _looked_up(source.table(AGENCY_LINKS), users, "user_id", "agency_focal_point_", USER_ATTRS,
                   INTERVENTION, False),
        _looked_up(source.table(PARTNER_LINKS), staff, "partnerstaffmember_id", "partner_focal_point_",
                   STAFF_ATTRS, INTERVENTION)]
    existing = docs.select("schema_name", F.col("intervention_id").alias("entity_id"))
    found.append(linked[0].unionByName(linked[1]).join(existing, ["schema_name", "entity_id"], "left_semi")
                 .select(*found[0].columns))
    return distinct_violations(functools.reduce(DataFrame.unionByName, found))
