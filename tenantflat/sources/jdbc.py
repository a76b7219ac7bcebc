"""Reading the operational database over JDBC, one schema per tenant.

In the operational database every tenant is a schema holding the same
tables.  ``JdbcSource.table(name)`` returns one DataFrame for all tenants:
each tenant's table is read with a parallel, range-partitioned JDBC scan on
its numeric id and tagged with the tenant's name, and the per-tenant scans
are unioned by column name.  The catalog is read from
``information_schema.tables``, so tenant discovery works as for files.

Identifiers are quoted and tenant names never reach SQL unquoted.  Tables
without an id column (the link tables) are read with a single partition per
tenant unless a partition column is configured.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantflat.sources.tables import CATALOG, USERS

DEFAULT_PARTITION_COLUMNS = {
    "partner_orgs": "id", "partner_staff": "id", "partner_agreements": "id",
    "interventions": "id", "app_users": "id",
    "intervention_agency_focal_points": "intervention_id",
    "intervention_partner_focal_points": "intervention_id",
}


def quote_sql_ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def quote_sql_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


@dataclass
class JdbcSource:
    """Tables of a relational source reached through a JDBC URL."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    shared_schema: str = "public"
    rows_per_partition: int = 500_000
    fetch_size: int = 10_000
    partition_columns: dict[str, str] = field(
        default_factory=lambda: dict(DEFAULT_PARTITION_COLUMNS))
    tenants: list[str] | None = None

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url)
        reader = reader.option("fetchsize", self.fetch_size)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def _query(self, sql: str) -> DataFrame:
        return self._reader().option("query", sql).load()

    def catalog(self) -> DataFrame:
        return self._query(
            "SELECT table_schema, table_name FROM information_schema.tables "
            "WHERE table_type = 'BASE TABLE'")

    def _bounds(self, relation: str, column: str) -> tuple[int, int, int] | None:
        row = self._query(
            f"SELECT min({quote_sql_ident(column)}) AS lo, max({quote_sql_ident(column)}) AS hi, "
            f"count(*) AS n FROM {relation}").collect()[0]
        if row.lo is None:
            return None
        return int(row.lo), int(row.hi), int(row.n)

    def _scan(self, relation: str, table: str) -> DataFrame:
        column = self.partition_columns.get(table)
        bounds = self._bounds(relation, column) if column else None
        if bounds is None:
            return self._reader().option("dbtable", relation).load()
        lo, hi, n = bounds
        parts = max(1, -(-n // self.rows_per_partition))
        return (self._reader().option("dbtable", relation)
                .option("partitionColumn", column).option("lowerBound", lo)
                .option("upperBound", hi + 1).option("numPartitions", parts).load())

    def _tenants_for(self, table: str) -> list[str]:
        if self.tenants is not None:
            return self.tenants
        rows = (self.catalog().where(F.col("table_name") == table)
                .select("table_schema").distinct().collect())
        return sorted(r[0] for r in rows)

    def table(self, name: str) -> DataFrame:
        if name == CATALOG:
            return self.catalog()
        if name == USERS:
            relation = f"{quote_sql_ident(self.shared_schema)}.{quote_sql_ident(name)}"
            return self._scan(relation, name)
        frames = []
        for tenant in self._tenants_for(name):
            relation = f"{quote_sql_ident(tenant)}.{quote_sql_ident(name)}"
            scan = self._scan(relation, name)
            frames.append(scan.select(F.lit(tenant).alias("schema_name"), *scan.columns))
        if not frames:
            raise ValueError(f"no schema holds {name}")
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out
