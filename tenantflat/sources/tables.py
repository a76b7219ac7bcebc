"""Readers for the operational source tables.

A source exposes ``table(name)``.  Tenant tables hold every tenant at once,
tagged by ``schema_name``; ``app_users`` is shared by all tenants and
``schema_catalog`` lists which tables each schema of the source holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

CATALOG = "schema_catalog"
USERS = "app_users"
PARTNERS = "partner_orgs"
SNAPSHOTS = "partner_snapshots"
STAFF = "partner_staff"
AGREEMENTS = "partner_agreements"
INTERVENTIONS = "interventions"
AGENCY_LINKS = "intervention_agency_focal_points"
PARTNER_LINKS = "intervention_partner_focal_points"

TENANT_TABLES = (PARTNERS, STAFF, AGREEMENTS, INTERVENTIONS, AGENCY_LINKS, PARTNER_LINKS)
ALL_TABLES = (CATALOG, USERS) + TENANT_TABLES



@dataclass
class ParquetSource:
    """Source tables stored as ``<root>/<table>.parquet``.

    Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


@dataclass
class FrameSource:
    """Source tables given as ready DataFrames (tests, derived inputs)."""

    frames: dict[str, DataFrame]

    def table(self, name: str) -> DataFrame:
        return self.frames[name]

    def replace(self, **frames: DataFrame) -> "FrameSource":
        return FrameSource({**self.frames, **frames})


@dataclass
class NarrowedSource:
    """A source with only ``entities`` in its driving table, and of the links only theirs.

    Building the rows of a few changed documents then looks up and counts their own links,
    not those of all documents.
    """

    source: ParquetSource | FrameSource
    driving_table: str
    entities: DataFrame

    def table(self, name: str) -> DataFrame:
        if name == self.driving_table:
            return self.entities
        rows = self.source.table(name)
        if name in (AGENCY_LINKS, PARTNER_LINKS) and self.driving_table == INTERVENTIONS:
            own = self.entities.select("schema_name", F.col("id").alias("intervention_id"))
            return rows.join(own, ["schema_name", "intervention_id"], "left_semi")
        return rows


def as_source(spark: SparkSession, source) -> ParquetSource | FrameSource:
    """Accept a folder path or an object with ``table(name)``."""
    if isinstance(source, str):
        return ParquetSource(spark, source)
    return source
