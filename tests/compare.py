"""Compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, functions as F, types as T

SOURCE_TABLES = (
    "schema_catalog", "app_users", "partner_orgs", "partner_staff", "partner_agreements",
    "interventions", "intervention_agency_focal_points", "intervention_partner_focal_points",
)


def duckdb_rows(sql: str, sf_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, json_col=False, unordered=False):
    if value is None:
        return None
    if json_col and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return ("bad", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01"))) if value == value else "nan"
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, (list, tuple)):
        items = [_norm(v) for v in value]
        if unordered:
            items = sorted(items, key=lambda x: (x is None, str(x)))
        return tuple(items)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        cols.append(c.alias(field.name))
    out = df.select(*cols)
    return out.columns, [tuple(r) for r in out.collect()]


def assert_same_rows(df: DataFrame, sql: str, sf_dir: str, json_cols=(), unordered_cols=()):
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, sf_dir)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"

    def norm(rows, cols):
        return Counter(tuple(_norm(v, c in json_cols, c in unordered_cols)
                             for v, c in zip(r, cols)) for r in rows)
    s, d = norm(srows, scols), norm(drows, dcols)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(s.values())} duckdb {sum(d.values())}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
