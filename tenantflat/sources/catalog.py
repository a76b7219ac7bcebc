"""Tenant discovery and the tenant-tagged union of tenant tables.

A tenant of a job is a schema that holds the job's driving table.  The list
comes from the source catalog (never from the data, where a tenant whose
table is empty would be invisible).  The catalog has one row per table of the
source database, so its size is bounded by the database's schema count, not
by the data volume; the tenant list is small enough to bring to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tenantflat.sources.tables import CATALOG


def discover_tenants(catalog: DataFrame, driving_table: str) -> DataFrame:
    """Distinct schemas that list ``driving_table`` (exact, case-sensitive)."""
    return (catalog
            .where(F.col("table_name") == F.lit(driving_table))
            .select(F.col("table_schema").alias("schema_name"))
            .where(F.col("schema_name").isNotNull())
            .distinct())


def tenant_list(catalog: DataFrame, driving_table: str) -> list[str]:
    """Discovered tenant names, brought to the driver."""
    return sorted(r.schema_name for r in discover_tenants(catalog, driving_table).collect())


class CatalogSnapshot:
    """The source catalog read once, for planning decisions on the driver.

    The catalog lists the tables of the source database, so its size is
    bounded by the database's table count; tenant lists and missing-table
    checks are then answered without running a Spark job each.
    """

    def __init__(self, catalog: DataFrame):
        rows = catalog.select("table_schema", "table_name").distinct().collect()
        self.pairs = {(r.table_schema, r.table_name) for r in rows
                      if r.table_schema is not None and r.table_name is not None}

    def tenants(self, driving_table: str) -> list[str]:
        return sorted({s for s, t in self.pairs if t == driving_table})

    def holds(self, schema: str, table: str) -> bool:
        return (schema, table) in self.pairs

    def anywhere(self, table: str) -> bool:
        return any(t == table for _, t in self.pairs)


def restrict_to_tenants(df: DataFrame, tenants: list[str] | DataFrame,
                        column: str = "schema_name") -> DataFrame:
    """Keep rows whose tenant is listed.

    A list becomes an ``IN`` filter that Parquet evaluates in the scan (and that
    prunes partitions of a partitioned source); a DataFrame of tenants becomes a
    broadcast left-semi join, which is safe because the catalog bounds it.
    """
    if isinstance(tenants, DataFrame):
        return df.join(F.broadcast(tenants.select(F.col("schema_name").alias(column))),
                       column, "left_semi")
    return df.where(F.col(column).isin(tenants)) if tenants else df.where(F.lit(False))


def tenant_table_union(source, driving_table: str) -> DataFrame:
    """Rows of one tenant table whose schema is a discovered tenant, unchanged."""
    tenants = tenant_list(source.table(CATALOG), driving_table)
    return restrict_to_tenants(source.table(driving_table), tenants)
