"""Warehouse refresh semantics on small frames built by the tests.

All names and values below are made up for the tests.
"""

import datetime as dt
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F, types as T

from tenantflat.operators.contracts import ( PARTNER_ORGANIZATION, conform,
                                            violations)
from tenantflat.plans import loads, preflight
from tenantflat.sources.catalog import tenant_list
from tenantflat.sources.tables import FrameSource, ParquetSource

USERS = [(1, "u1", "Ann", "Lee", "ann@x.org", True, dt.datetime(2020, 1, 1), None)]
USERS_SCHEMA = ("id bigint, username string, first_name string, last_name string, email string, "
                "is_active boolean, date_joined timestamp, last_login timestamp")
PARTNER_SCHEMA = ", ".join(
    ["schema_name string", "id bigint"]
    + [f"`{f.name}` {f.dtype}" for f in PARTNER_ORGANIZATION.fields[2:]])
STAFF_SCHEMA = ("schema_name string, id bigint, partner_id bigint, title string, first_name string, "
                "last_name string, email string, phone string, active boolean")
AGREEMENT_SCHEMA = ("schema_name string, id bigint, created timestamp, modified timestamp, start date, "
                    "`end` date, agreement_type string, agreement_number string, "
                    "attached_agreement string, signed_by_agency_date date, "
                    "signed_by_partner_date date, partner_id bigint, partner_manager_id bigint, "
                    "signed_by_id bigint, status string, country_programme_id bigint")


def partner(schema, pid, name, city="Town", hact=None, blocked=False):
    values = {f.name: None for f in PARTNER_ORGANIZATION.fields}
    values.update(schema_name=schema, partner_organization_id=pid, name=name, city=city,
                  hact_values=hact, blocked=blocked, hidden=blocked, deleted_flag=blocked)
    return tuple(values[f.name] for f in PARTNER_ORGANIZATION.fields)


def agreement(schema, aid, partner_id, number="A-1"):
    return (schema, aid, dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1), dt.date(2021, 1, 1),
            dt.date(2022, 1, 1), "PCA", number, None, None, None, partner_id, None, 1, "active", 7)


def source(spark, partners, agreements=(), catalog=None):
    catalog = catalog or [(s, t) for s in ("a", "b", "o'hara")
                          for t in ("partner_orgs", "partner_staff", "partner_agreements")]
    catalog = catalog + [("public", "app_users")]
    return FrameSource({
        "schema_catalog": spark.createDataFrame(catalog, "table_schema string, table_name string"),
        "app_users": spark.createDataFrame(USERS, USERS_SCHEMA),
        "partner_orgs": spark.createDataFrame(partners, PARTNER_SCHEMA),
        "partner_staff": spark.createDataFrame([], STAFF_SCHEMA),
        "partner_agreements": spark.createDataFrame(list(agreements), AGREEMENT_SCHEMA),
    })


def counts(wh, contract):
    return {r.schema_name: r.row_count for r in wh.tenant_counts(contract).collect()}


def test_violation_report_rules(spark):
    rows = [partner("a", None, "P"), partner("a", 2, "P", city="y" * 40),
            partner("a", 3, "P", hact="{bad")]
    nullable = T.StructType([T.StructField(f.name, f.dataType, True)
                             for f in PARTNER_ORGANIZATION.schema.fields])
    df = spark.createDataFrame(rows, nullable)
    got = {(r.entity_id, r.column_name, r.rule, r.value_length)
           for r in violations(df, PARTNER_ORGANIZATION).collect()}
    assert got == {(None, "partner_organization_id", "null_key", None),
                   (2, "city", "too_long", 40), (3, "hact_values", "bad_json", None)}


def test_decimal_overflow_is_reported(spark):
    df = spark.createDataFrame([("a", 1, 10_000_000_000.0)],
                               "schema_name string, partner_organization_id bigint, total_ct_cp double")
    for f in PARTNER_ORGANIZATION.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dtype))
    rules = {r.rule for r in violations(df, PARTNER_ORGANIZATION).collect()}
    assert rules == {"decimal_overflow"}


def test_conform_orders_and_casts(spark):
    rows = spark.createDataFrame([partner("a", 1, "P1")], PARTNER_ORGANIZATION.schema)
    out = conform(rows.select(*reversed(rows.columns)), PARTNER_ORGANIZATION)
    assert out.columns == PARTNER_ORGANIZATION.names


def test_violation_report_finds_what_the_loads_would_write(spark, sf001):
    base = ParquetSource(spark, sf001)
    # Made-up values that are too long, for some users, staff, partners and agreements.
    long = {"app_users": "first_name", "partner_staff": "phone", "partner_orgs": "name",
            "partner_agreements": "agreement_number"}
    frames = {n: base.table(n) for n in ("schema_catalog", "interventions", "intervention_agency_focal_points",
                                         "intervention_partner_focal_points", *long)}
    for name, column in long.items():
        frames[name] = frames[name].withColumn(column, F.when(
            F.pmod("id", F.lit(3)) == 0, F.repeat(F.lit("x"), F.lit(300) + F.pmod("id", F.lit(5)))).otherwise(F.col(column)))
    src = FrameSource(frames)
    want = set()
    for load in loads.LOADS.values():
        tenants = tenant_list(src.table("schema_catalog"), load.driving_table)
        want |= {tuple(r) for r in violations(load.build(src, tenants), load.contract).collect()}
    got = [tuple(r) for r in preflight.contract_violation_report(spark, src).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {r[0] for r in want} == {"partner_organization", "agreement", "intervention"}
