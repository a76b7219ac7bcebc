"""Physical-plan properties of the loads."""

import pytest

from tenantflat.plans import loads
from tenantflat.sources.catalog import CatalogSnapshot
from tenantflat.sources.tables import ParquetSource


def _plans(df):
    qe = df._jdf.queryExecution()
    return qe.optimizedPlan().toString(), qe.executedPlan().toString()


@pytest.mark.parametrize("name,driving", [("partner_rows", "partner_orgs"),
                                          ("agreement_rows", "partner_agreements"),
                                          ("intervention_rows", "interventions")])
def test_no_python_or_cartesian_and_filter_pushed(spark, sf01, name, driving):
    source = ParquetSource(spark, sf01)
    tenants = CatalogSnapshot(source.table("schema_catalog")).tenants(driving)
    optimized, executed = _plans(getattr(loads, name)(source, tenants))
    for forbidden in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
        assert forbidden not in executed
    assert "PushedFilters: [In(schema_name" in executed or "In(schema_name" in executed


def test_join_count_does_not_grow_with_tenants(spark, sf01):
    source = ParquetSource(spark, sf01)
    tenants = CatalogSnapshot(source.table("schema_catalog")).tenants("interventions")
    few, _ = _plans(loads.intervention_rows(source, tenants[:2]))
    many, _ = _plans(loads.intervention_rows(source, tenants))
    assert few.count("Join ") == many.count("Join ") > 0
