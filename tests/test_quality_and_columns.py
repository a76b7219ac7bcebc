"""Quality, focal-point and column queries against reference SQL or exact counts."""

import unicodedata
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tenantflat.plans import columns, focal_points, preflight, quality
from tenantflat.plans.sql import reference_sql
from compare import assert_same_rows, duckdb_rows

CASES = [
    (quality.dangling_reference_report, "dangling_reference_report", (), ()),
    (quality.duplicate_focal_point_links, "duplicate_focal_point_links", (), ()),
    (quality.user_email_conflicts, "user_email_conflicts", (), ()),
    (quality.staff_email_duplicates, "staff_email_duplicates", (), ()),
    (quality.agreement_number_collisions, "agreement_number_collisions", (), ()),
    (quality.overlapping_partner_agreements, "overlapping_partner_agreements", (), ()),
    (focal_points.intervention_fanout_counts, "intervention_fanout_counts", (), ()),
    (focal_points.focal_point_pair_counts, "focal_point_pair_counts", (), ()),
    (focal_points.intervention_focal_point_lists, "intervention_focal_point_lists", (),
     ("agency_focal_point_emails", "partner_focal_point_emails")),
    (columns.hact_values_text, "hact_values_text", ("hact_values",), ()),
    (columns.metadata_document, "metadata_document", ("metadata",), ()),
    (columns.temporal_roundtrip, "temporal_roundtrip", (), ()),
    (columns.intervention_bind_by_position, "intervention_bind_by_position", (), ()),
    (columns.tenant_table_union_query, "tenant_table_union", (), ()),
    (preflight.discover_tenants_query, "discover_tenants", (), ()),
    (preflight.missing_lookup_tables, "missing_lookup_tables", (), ()),
]


@pytest.mark.parametrize("fn,name,json_cols,unordered", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference(spark, fn, name, json_cols, unordered, sf):
    from sparkfixtures import data_dir
    d = data_dir(sf)
    assert_same_rows(fn(spark, d), reference_sql(name), d, json_cols=json_cols,
                     unordered_cols=unordered)


def test_pair_counts_with_forced_salting(spark, sf01):
    # A tiny per-task budget makes every document hot, so the salted path runs.
    df = focal_points.focal_point_pair_counts(spark, sf01, rows_per_task=3)
    assert_same_rows(df, reference_sql("focal_point_pair_counts"), sf01)


def test_partner_name_duplicates_brute_force(spark, sf01):
    got = {(r.schema_name, r.name_key): (r.partners, list(r.ids))
           for r in quality.partner_name_duplicates(spark, sf01).collect()}
    _, rows = duckdb_rows("SELECT schema_name, id, name FROM partner_orgs", sf01)
    groups = defaultdict(list)
    for schema, pid, name in rows:
        if name is None:
            continue
        key = " ".join(unicodedata.normalize("NFKC", name).lower().split())
        groups[(schema, key)].append(pid)
    want = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    assert got == want


def _exact_distinct(sf_dir, table, column):
    _, rows = duckdb_rows(
        f"SELECT schema_name, count(DISTINCT {column}) FROM {table} GROUP BY 1", sf_dir)
    return dict(rows)


def test_approx_distinct_within_tolerance(spark, sf01):
    got = {r.schema_name: r for r in focal_points.approx_distinct_focal_points(spark, sf01).collect()}
    for column, table, field in (("user_id", "intervention_agency_focal_points", "agency_users"),
                                 ("partnerstaffmember_id", "intervention_partner_focal_points",
                                  "partner_staff")):
        for schema, exact in _exact_distinct(sf01, table, column).items():
            est = getattr(got[schema], field)
            if exact < 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.05 * exact


def test_signature_lag_quantiles_rank_error(spark, sf01):
    got = focal_points.approx_signature_lag_quantiles(spark, sf01).collect()
    _, rows = duckdb_rows(
        "SELECT schema_name, document_type, signed_by_agency_date - submission_date FROM interventions "
        "WHERE signed_by_agency_date IS NOT NULL AND submission_date IS NOT NULL", sf01)
    lags = defaultdict(list)
    for s, t, lag in rows:
        lags[(s, t)].append(lag)
    assert {(r.schema_name, r.document_type) for r in got} == set(lags)
    for r in got:
        values = sorted(lags[(r.schema_name, r.document_type)])
        n = len(values)
        assert r.documents == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_exact_threshold(spark, sf01):
    got = {r.user_id: r.links for r in focal_points.heavy_hitter_focal_points(spark, sf01).collect()}
    _, rows = duckdb_rows("SELECT user_id, count(*) FROM intervention_agency_focal_points GROUP BY 1", sf01)
    total = sum(n for _, n in rows)
    for user, n in rows:
        if n >= 0.01 * total:
            assert got[user] == n
        elif n < 0.009 * total:
            assert user not in got


def test_sample_is_stable_and_covers_every_tenant(spark, sf01):
    a = focal_points.sampled_intervention_audit(spark, sf01)
    b = focal_points.sampled_intervention_audit(spark, sf01)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    keys = [(r[0], r[1]) for r in rows_a]
    assert len(keys) == len(set(keys))
    _, tenants = duckdb_rows("SELECT DISTINCT schema_name FROM interventions", sf01)
    assert {t for (t,) in tenants} == {k[0] for k in keys}


def test_bind_by_position_rejects_wrong_width(spark):
    from tenantflat.operators.bind import bind_by_position
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    with pytest.raises(ValueError):
        bind_by_position(df, ["x", "y"])
