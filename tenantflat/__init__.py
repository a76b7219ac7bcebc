"""Spark-native denormalization of multi-tenant operational data.

Each tenant (a country office) keeps the same tables in its own schema of the
operational database.  This package reads all tenants at once, tags every row
with its tenant, enriches the rows through tenant-scoped, shared and
many-to-many left joins, conforms them to a typed warehouse contract and
replaces each tenant's slice of three wide warehouse tables.  Everything is
expressed with the DataFrame API, so one plan covers every tenant and Spark
decides how to partition, shuffle and broadcast.
"""

__all__ = ["session"]
