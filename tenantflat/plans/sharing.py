"""Copies of warehouse tables for people outside, without personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tenantflat.operators.contracts import INTERVENTION, conform
from tenantflat.plans.loads import INTERVENTION_OWN_COLUMNS, STAFF_ATTRS, USER_ATTRS, intervention_rows
from tenantflat.session import apply_job_conf, new_run_dir
from tenantflat.sources.catalog import tenant_list
from tenantflat.sources.tables import (AGENCY_LINKS, CATALOG, INTERVENTIONS, PARTNER_LINKS, STAFF, USERS, FrameSource,
                                       as_source)

ROLES = ("agency_signatory", "partner_signatory", "agency_focal_point", "partner_focal_point")
SIGNATORY_IDS = ("agency_signatory_id", "partner_authorized_officer_signatory_id")


def keyed_code(secret: str, person: Column) -> Column:
    """HMAC-SHA256 of a text as hex digits: nobody can compute or try out codes without the secret."""
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("the secret has more than 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, F.encode(person, "UTF-8")), 256))
    return F.sha2(F.concat(outer, first), 256)


def _only_key(people: DataFrame, attributes: tuple[str, ...], key: Column) -> DataFrame:
    """``people`` with a key that tells them apart as email, and no other attribute."""
    return people.withColumns({**{name: F.lit(None).cast("string") for name in attributes}, "email": key})


def coded_interventions(source, secret: str) -> DataFrame:
    """The flat intervention table with a code for each person.

    Codes are long and don't compress, so they are worked out after all joins: those shuffle short keys.
    """
    frames = {name: source.table(name) for name in (INTERVENTIONS, AGENCY_LINKS, PARTNER_LINKS)}
    frames[USERS] = _only_key(source.table(USERS), USER_ATTRS, F.concat_ws(":", F.lit("user"), "id"))
    frames[STAFF] = _only_key(source.table(STAFF), STAFF_ATTRS, F.concat_ws(":", F.lit("staff"), "id", "schema_name"))
    rows = conform(intervention_rows(FrameSource(frames), tenant_list(source.table(CATALOG), INTERVENTIONS)),
                   INTERVENTION, prechecked_json=frozenset({"metadata"}))
    own = [name for name in INTERVENTION_OWN_COLUMNS if name not in SIGNATORY_IDS]
    return rows.select("schema_name", "intervention_id", *own,
                       *[keyed_code(secret, F.col(f"{role}_email")).alias(role) for role in ROLES])


def shareable_warehouse_copy(spark: SparkSession, source_root: str, secret: str | None = None,
                             copy_path: str | None = None) -> DataFrame:
    """The flat intervention table with a code in place of each person's names, title, email and phone.

    A person has one code in every row and role, so people can still be counted and followed.  Agency users are the same
    in all tenants, partner staff only within theirs.  The same ``secret`` (up to 64 bytes) gives the same codes
    in every copy.  Without one, a random secret is used and forgotten, so the codes fit no other copy.

    The rows are built like the warehouse's own, from people who have nothing but their id, which then gives way to the
    code, so names and addresses never get near the copy.  It is written to ``copy_path``.  The secret isn't in it, but Spark
    writes plans, and so the key, into its event log: keep that log as safe as the secret.
    """
    apply_job_conf(spark)
    secret = secret or secrets.token_hex(32)
    source = as_source(spark, source_root)
    path = copy_path or new_run_dir(spark, "shareable-interventions")
    coded_interventions(source, secret).write.parquet(path)
    return spark.read.parquet(path)
