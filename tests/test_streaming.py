"""Streaming jobs: final results, restarts and late or re-sent rows."""

import os
from collections import Counter
import tempfile

from tenantflat.plans.sql import reference_sql as load_sql
from tenantflat.streaming import changes, counts
from tenantflat.streaming.sql import reference_sql
from compare import assert_same_rows

TABLES = ("schema_catalog", "app_users", "partner_orgs", "partner_staff", "partner_agreements",
          "intervention_agency_focal_points", "intervention_partner_focal_points")


def test_focal_link_counts(spark, sf01):
    df = counts.focal_link_stream_counts(spark, sf01)
    assert_same_rows(df, reference_sql("focal_link_stream_counts"), sf01)


def test_daily_created_counts(spark, sf01):
    df = counts.tenant_daily_created_stream(spark, sf01)
    assert_same_rows(df, reference_sql("tenant_daily_created_stream"), sf01)


def test_agreement_stream_equals_load(spark, sf01):
    df = changes.agreement_change_stream(spark, sf01)
    assert_same_rows(df, load_sql("agreement_load"), sf01)


def _staged_source(sf_dir, driving):
    """A source folder whose driving table is a folder of arriving files."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    for name in TABLES + ("interventions",):
        if name != driving:
            os.symlink(os.path.join(sf_dir, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root
