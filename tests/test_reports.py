"""Report queries against their reference SQL at sf0.01."""

import pytest

from tenantflat.plans import reports, timelines
from tenantflat.plans.sql import reference_sql
from compare import assert_same_rows

REPORTS = [
    "intervention_status_by_tenant", "partner_cash_totals", "top_partners_by_cash",
    "partner_latest_agreement", "active_interventions_as_of", "expiring_interventions",
    "intervention_outside_agreement", "timeline_anomalies", "tenant_monthly_growth",
    "country_programme_rollup", "tenant_row_counts", "partner_portfolio",
    "agency_user_roles", "staff_roles", "focal_point_workload",
    "intervention_agreement_partner", "blocked_partner_exposure",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference(spark, sf01, name):
    df = getattr(reports, name)(spark, sf01)
    assert_same_rows(df, reference_sql(name), sf01)


@pytest.mark.parametrize("name", ["agreement_in_force_at_submission", "focal_point_peak_load"])
def test_timeline_matches_reference(spark, sf01, name):
    assert_same_rows(getattr(timelines, name)(spark, sf01), reference_sql(name), sf01)
