"""Alerts and notices that streams send once, whatever the arrival and wherever they stop."""

import datetime as dt

from tenantflat.streaming.notices import focal_point_notice_stream, overdue_signature_alerts

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_alerts_are_raised_once_when_due(spark, tmp_path):
    def arrive(*events):
        rows = [("a", document, event, day(n)) for document, event, n in events]
        (spark.createDataFrame(rows, "schema_name string, intervention_id long, event string, day date")
         .write.mode("append").parquet(str(tmp_path / "signature_events.parquet")))
        found = overdue_signature_alerts(spark, str(tmp_path), days=10, run_root=str(tmp_path / "run")).collect()
        assert all((r.alert_date - r.submission_date).days == 11 for r in found)
        return sorted((r.intervention_id, (r.submission_date - DAY).days) for r in found)

    assert arrive((6, "signed", 0), (1, "submitted", 1), (2, "submitted", 1), (3, "submitted", 2)) == []
    # The same day goes on; document 2 is signed on the last day that is in time.
    assert arrive((4, "submitted", 2), (2, "signed", 11)) == []
    assert arrive((1, "signed", 12), (6, "submitted", 12)) == [(1, 1)]
    assert arrive((3, "signed", 13), (5, "submitted", 13)) == [(1, 1), (3, 2), (4, 2)]
    # Nothing new: no alert is lost or repeated.  Then only a signature moves the stream on.
    assert arrive() == [(1, 1), (3, 2), (4, 2)]
    assert arrive((7, "submitted", 14), (8, "signed", 24)) == [(1, 1), (3, 2), (4, 2), (5, 13)]


def test_notices_in_any_order_of_arrival(spark, sf001, tmp_path):
    def table(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    documents, links, users = (table(name) for name in ("interventions", "intervention_agency_focal_points", "app_users"))
    emails = {r.id: r.email for r in users.collect()}
    stored = {(r.schema_name, r.id): (r.number, r.title, r.status) for r in documents.collect()}
    want = sorted(str((*key, r.user_id, emails.get(r.user_id), *stored[key])) for r in links.distinct().collect()
                  if (key := (r.schema_name, r.intervention_id)) in stored)

    users.write.parquet(str(tmp_path / "app_users.parquet"))
    halves = [(documents.where("id % 2 = 0"), links.where("intervention_id % 3 = 0")),
              (documents.where("id % 2 = 1"), links.where("intervention_id % 3 > 0")),
              (documents.limit(0), links)]
    counts = []
    for some_documents, some_links in halves:
        some_documents.write.mode("append").parquet(str(tmp_path / "interventions.parquet"))
        some_links.write.mode("append").parquet(str(tmp_path / "intervention_agency_focal_points.parquet"))
        found = focal_point_notice_stream(spark, str(tmp_path), run_root=str(tmp_path / "run")).collect()
        counts.append(len(found))
    assert 0 < counts[0] < counts[1] == counts[2]
    assert sorted(str(tuple(r)) for r in found) == want
