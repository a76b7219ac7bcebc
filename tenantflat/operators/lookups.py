"""Left lookups of a fact table against tenant-scoped or shared dimensions.

A lookup is a many-to-one left join: every fact row is kept once, a null or
dangling key yields null attributes and keeps its own value.  The dimension
is narrowed to its key and the wanted attributes, renamed ``<prefix><column>``
before the join, so the same table can be joined in several roles without
ambiguous columns.

Tenant-scoped lookups add ``schema_name`` to the join key, so ids of other
tenants never match.  Shared lookups (users) join on the id alone.  The join
strategy is left to Spark: a dimension whose measured size is under the
broadcast threshold is broadcast by adaptive execution, otherwise both sides
are hash-partitioned on the key and a hot key on the fact side is split by
adaptive skew handling (the fact side of a left join is splittable).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def role_projection(dim: DataFrame, fk: str, prefix: str, columns: Sequence[str],
                    tenant_scoped: bool, dim_key: str = "id") -> DataFrame:
    """The dimension as ``[schema_name,] fk, prefix+column...``."""
    cols = [F.col(dim_key).alias(fk)]
    cols += [F.col(c).alias(f"{prefix}{c}") for c in columns]
    if tenant_scoped:
        cols = [F.col("schema_name")] + cols
    return dim.select(*cols)


def lookup(fact: DataFrame, dim: DataFrame, fk: str, prefix: str, columns: Sequence[str],
           tenant_scoped: bool = True, dim_key: str = "id") -> DataFrame:
    """Left-join ``dim`` on ``fact.fk = dim.dim_key`` (within the tenant if scoped).

    Null keys match nothing (plain equality, not null-safe), so such rows keep
    null attributes.
    """
    side = role_projection(dim, fk, prefix, columns, tenant_scoped, dim_key)
    keys = ["schema_name", fk] if tenant_scoped else [fk]
    return fact.join(side, keys, "left")
