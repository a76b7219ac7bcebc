"""Reconciliation and lookup changes, against full loads and plain counts.

Changed names and damaged rows are made up for these tests.
"""

import tempfile
from collections import Counter

from pyspark.sql import functions as F
from tenantflat.plans.loads import LOADS, intervention_rows
from tenantflat.sources.tables import  NarrowedSource, ParquetSource


def multiset(frame):
    return Counter(map(tuple, frame.select(*(F.col(f"`{c}`").cast("string") for c in frame.columns)).collect()))


def test_only_links_of_changed_documents_are_looked_up(spark, sf001):
    source = ParquetSource(spark, sf001)
    changed = source.table("interventions").where("id < 3")
    narrowed = intervention_rows(NarrowedSource(source, "interventions", changed), ["northvale"])
    plan = narrowed._jdf.queryExecution().optimizedPlan().toString()
    for bridge in ("user_id", "partnerstaffmember_id"):
        lookup = min(i for i, line in enumerate(plan.splitlines()) if "LeftOuter" in line and f"({bridge}#" in line)
        assert "LeftSemi" in "\n".join(plan.splitlines()[lookup + 1:lookup + 6])
    whole = intervention_rows(source, ["northvale"]).where("intervention_id < 3")
    assert multiset(narrowed) == multiset(whole.select(*narrowed.columns))
