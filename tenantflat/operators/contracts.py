"""Typed warehouse contracts and their enforcement.

A contract fixes a warehouse table's columns, in table order, with type,
text width, key and JSON rules.  Spark does not enforce any of these on
Parquet data, so ``conform`` checks them explicitly:

* text longer than its width whose excess is only spaces is cut to the width
  (the behaviour of a ``VARCHAR(n)`` column in a relational warehouse);
* other over-width text, a null key, unparseable JSON or a decimal that does
  not fit fails the whole job;
* values are cast with ANSI semantics to the target type.

The check is fused into the projection that feeds the write, as a guard on
the partition column, so it costs no extra pass over the data and a failing
row aborts the job before its commit: with dynamic partition overwrite no
tenant's old rows are replaced.  ``violations`` lists the same failures as
rows for reporting.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tenantflat.functions.json import is_bad_json


@dataclass(frozen=True)
class Field:
    name: str
    dtype: str
    width: int | None = None
    key: bool = False
    json: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return T._parse_datatype_string(self.dtype)


@dataclass(frozen=True)
class Contract:
    name: str
    entity_id: str
    fields: tuple[Field, ...]
    partition: str = "schema_name"
    keys: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, not f.key)
                             for f in self.fields])

    def ddl_columns(self) -> str:
        return ", ".join(f"`{f.name}` {f.dtype.upper()}" for f in self.fields)

    def data_fields(self) -> list[Field]:
        """Columns other than the partition column, in table order."""
        return [f for f in self.fields if f.name != self.partition]


def _text(name, width, **kw):
    return Field(name, "string", width, **kw)


def _user_fields(prefix: str) -> list[Field]:
    return [_text(f"{prefix}first_name", 30), _text(f"{prefix}last_name", 30),
            _text(f"{prefix}email", 254)]


def _staff_fields(prefix: str) -> list[Field]:
    return [_text(f"{prefix}title", 64), _text(f"{prefix}first_name", 64),
            _text(f"{prefix}last_name", 64), _text(f"{prefix}email", 128),
            _text(f"{prefix}phone", 64)]


PARTNER_ORGANIZATION = Contract(
    name="partner_organization",
    entity_id="partner_organization_id",
    keys=("schema_name", "partner_organization_id"),
    fields=(
        _text("schema_name", 50, key=True),
        Field("partner_organization_id", "bigint", key=True),
        _text("partner_type", 50), _text("name", 255), _text("short_name", 50),
        _text("description", 255), _text("shared_with", 255), _text("shared_partner", 50),
        _text("street_address", 500), _text("city", 32), _text("postal_code", 32),
        _text("country", 32), _text("address", 255), _text("email", 255),
        _text("phone_number", 32), _text("vendor_number", 30),
        Field("alternate_id", "bigint"), _text("alternate_name", 255), _text("rating", 50),
        _text("type_of_assessment", 50), Field("last_assessment_date", "date"),
        Field("core_values_assessment_date", "date"), _text("core_values_assessment", 1024),
        _text("cso_type", 50), Field("vision_synced", "boolean"), Field("blocked", "boolean"),
        Field("hidden", "boolean"), Field("deleted_flag", "boolean"),
        Field("total_ct_cp", "decimal(12,2)"), Field("total_ct_cy", "decimal(12,2)"),
        _text("hact_values", 500, json=True),
    ),
)

AGREEMENT = Contract(
    name="agreement",
    entity_id="agreement_id",
    keys=("schema_name", "agreement_id"),
    fields=(
        _text("schema_name", 50, key=True),
        Field("agreement_id", "bigint", key=True),
        Field("created", "timestamp"), Field("modified", "timestamp"),
        Field("partner_id", "bigint"), _text("partner_partner_type", 50),
        _text("partner_name", 255), Field("country_programme_id", "bigint"),
        _text("agreement_type", 10), _text("agreement_number", 45),
        _text("attached_agreement", 255), Field("start", "date"), Field("end", "date"),
        Field("signed_by_id", "bigint"), Field("signed_by_agency_date", "date"),
        *_user_fields("signed_by_"),
        Field("signed_by_partner_date", "date"), Field("partner_manager_id", "bigint"),
        *_staff_fields("partner_manager_"),
        _text("status", 32),
    ),
)

INTERVENTION = Contract(
    name="intervention",
    entity_id="intervention_id",
    keys=(),
    fields=(
        _text("schema_name", 50, key=True),
        Field("intervention_id", "bigint", key=True),
        Field("created", "timestamp"), Field("modified", "timestamp"),
        _text("document_type", 255), _text("number", 64), _text("title", 256),
        _text("status", 32), Field("start", "date"), Field("end", "date"),
        Field("submission_date", "date"), Field("submission_date_prc", "date"),
        Field("review_date_prc", "date"), _text("prc_review_document", 1024),
        Field("signed_by_agency_date", "date"), Field("signed_by_partner_date", "date"),
        _text("population_focus", 130), Field("agreement_id", "bigint"),
        Field("partner_authorized_officer_signatory_id", "bigint"),
        Field("agency_signatory_id", "bigint"), _text("signed_pd_document", 1024),
        Field("country_programme_id", "bigint"), Field("contingency_pd", "boolean"),
        Field("metadata", "string", json=True),
        *_user_fields("agency_signatory_"),
        *_staff_fields("partner_signatory_"),
        *_user_fields("agency_focal_point_"),
        *_staff_fields("partner_focal_point_"),
    ),
)

CONTRACTS = {c.name: c for c in (PARTNER_ORGANIZATION, AGREEMENT, INTERVENTION)}


def fit_width(col: Column, width: int) -> Column:
    """Cut text to ``width`` when everything beyond it is spaces."""
    excess = F.substring(col, width + 1, 2_147_483_647)
    return (F.when((F.length(col) > width) & (F.rtrim(excess) == F.lit("")),
                   F.substring(col, 1, width))
            .otherwise(col))


def _rule_checks(f: Field, value: Column) -> list[tuple[str, Column, Column]]:
    """(rule, failed, offending length) for one column, before casting."""
    checks = []
    if f.key:
        checks.append(("null_key", value.isNull(), F.lit(None).cast("int")))
    if f.width is not None:
        fitted = fit_width(value, f.width)
        checks.append(("too_long", F.length(fitted) > f.width, F.length(fitted).cast("int")))
    if f.json:
        checks.append(("bad_json", is_bad_json(value), F.lit(None).cast("int")))
    if f.dtype.startswith("decimal"):
        checks.append(("decimal_overflow",
                       value.isNotNull() & value.try_cast(f.dtype).isNull(),
                       F.lit(None).cast("int")))
    return checks


def _fitted(f: Field) -> Column:
    value = F.col(f"`{f.name}`")
    if f.width is not None:
        value = fit_width(value, f.width)
    return value


def conform(df: DataFrame, contract: Contract, guard: bool = True,
            prechecked_json: frozenset[str] = frozenset()) -> DataFrame:
    """Columns of ``contract`` in table order, cut, cast and guarded.

    ``df`` must carry every contract column by name (extra columns are
    dropped).  With ``guard`` the partition column raises an error naming the
    failed rules for any row that breaks the contract, so the job fails
    before anything is committed.  JSON columns named in ``prechecked_json``
    were validated upstream (once per entity, before a fan-out) and are not
    parsed again here.
    """
    missing = [n for n in contract.names if n not in df.columns]
    if missing:
        raise ValueError(f"{contract.name}: input lacks columns {missing}")
    failures = []
    for f in contract.fields:
        for rule, failed, _ in _rule_checks(f, F.col(f"`{f.name}`")):
            if rule == "bad_json" and f.name in prechecked_json:
                continue
            failures.append(F.when(failed, F.lit(f"{f.name}:{rule}")))
    out_cols = []
    for f in contract.fields:
        value = _fitted(f).cast(f.spark_type)
        if guard and f.name == contract.partition and failures:
            failed = F.concat_ws(",", *failures)
            value = F.when(failed != F.lit(""),
                           F.raise_error(F.concat(
                               F.lit(f"{contract.name} contract violated for tenant "),
                               F.coalesce(F.col(f"`{f.name}`"), F.lit("<null>")),
                               F.lit(" id "),
                               F.coalesce(F.col(f"`{contract.entity_id}`").cast("string"),
                                          F.lit("<null>")),
                               F.lit(": "), failed))
                           ).otherwise(value).cast(f.spark_type)
        out_cols.append(value.alias(f.name))
    return df.select(*out_cols)


def broken_rules(fields: Iterable[Field]) -> Column:
    """The rules that a row breaks: an array of (column_name, rule, value_length)."""
    checks = [F.when(failed, F.struct(F.lit(f.name).alias("column_name"), F.lit(rule).alias("rule"),
                                      length.alias("value_length")))
              for f in fields for rule, failed, length in _rule_checks(f, F.col(f"`{f.name}`"))]
    return F.filter(F.array(*checks), lambda c: c.isNotNull())


def violations(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per (tenant, entity id, column, rule) that breaks the contract.

    ``df`` holds the rows a load would write, before conforming.  Rows that
    repeat (fan-out copies) report once.
    """
    return distinct_violations(violation_rows(df, contract, broken_rules(contract.fields)))


def violation_rows(df: DataFrame, contract: Contract, broken: Column) -> DataFrame:
    """A row for each entry of ``broken`` in the rows of ``df``."""
    return (df
            .select(F.lit(contract.name).alias("target_table"),
                    F.col("schema_name"),
                    F.col(f"`{contract.entity_id}`").cast("bigint").alias("entity_id"),
                    F.explode(broken).alias("v"))
            .select("target_table", "schema_name", "entity_id",
                    "v.column_name", "v.rule", "v.value_length"))


def distinct_violations(found: DataFrame) -> DataFrame:
    """One row per table, tenant, entity, column and rule, with the greatest length."""
    return (found.groupBy("target_table", "schema_name", "entity_id", "column_name", "rule")
            .agg(F.max("value_length").alias("value_length")))
