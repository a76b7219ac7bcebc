"""Models judged on held-out rows; the rating history against a plain walk over all days."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tenantflat.plans import learning
from compare import duckdb_rows


def test_signing_delay_beats_tenant_median(spark, sf01):
    ev = learning.evaluate_signing_delay(spark, sf01)
    assert ev.holdout_rows > 100
    assert ev.model_mae < ev.baseline_mae


def test_signing_delay_predicts_every_unsigned_document(spark, sf01):
    got = learning.signing_delay_model(spark, sf01)
    _, rows = duckdb_rows("SELECT count(*) FROM interventions WHERE submission_date IS NOT NULL "
                          "AND signed_by_agency_date IS NULL", sf01)
    assert got.count() == rows[0][0]
    assert got.where(F.col("predicted_days") < 0).count() == 0
    assert got.select("schema_name", "intervention_id").distinct().count() == rows[0][0]


def test_ratings_of_held_out_partners_are_predicted(spark, sf01):
    latest = {}
    for r in spark.read.parquet(f"{sf01}/partner_snapshots.parquet").collect():
        key = r.schema_name, r.partner_id
        if key not in latest or r.snapshot_date > latest[key].snapshot_date:
            latest[key] = r
    found = {(r.schema_name, r.partner_id): r for r in learning.partner_rating_classifier(spark, sf01).collect()}
    assert set(found) == {k for k, r in latest.items() if r.partner_id % 5 == 0 or r.rating is None}
    assert all(r.rating == latest[k].rating and r.lacks_rating == (r.rating is None) and r.predicted_rating
               for k, r in found.items())
    judged = [r for r in found.values() if r.partner_id % 5 == 0 and r.rating]
    commonest = Counter(r.rating for r in judged).most_common(1)[0][1]
    assert sum(r.rating == r.predicted_rating for r in judged) > commonest + 0.25 * len(judged)
