"""Centrality of agency users against the exact solution of the walk's equations."""

import numpy as np
import pytest

from tenantflat.plans.network import focal_point_centrality
from tenantflat.session import checkpoint_partitioned, ensure_checkpoint_dir
from tenantflat.sources.tables import AGENCY_LINKS, FrameSource


def exact_scores(links):
    users = sorted({u for _, u in links})
    documents = sorted({d for d, _ in links})
    member = np.zeros((len(documents), len(users)))
    for d, u in links:
        member[documents.index(d), users.index(u)] = 1
    walk = (member / member.sum(0)).T @ (member / member.sum(1, keepdims=True))
    scores = np.linalg.solve(np.eye(len(users)) - 0.85 * walk.T, np.full(len(users), 0.15 / len(users)))
    return dict(zip(users, scores))


def check(df, links):
    found, want = {r.user_id: r.score for r in df.collect()}, exact_scores(links)
    assert found.keys() == want.keys()
    assert all(found[u] == pytest.approx(want[u], rel=1e-3) for u in want)
    assert sum(found.values()) == pytest.approx(1)
    assert min(found.values()) >= 0.15 / len(want) * (1 - 1e-9)


def test_scores_of_all_users(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/{AGENCY_LINKS}.parquet").collect()
    check(focal_point_centrality(spark, sf001), {((r.schema_name, r.intervention_id), r.user_id) for r in rows})


def test_hub_chain_and_lone_user(spark):
    rows = [("a", 1, u) for u in range(40)] + [("a", d, 0) for d in range(2, 30)]
    rows += [("b", 1, 100), ("b", 1, 101), ("b", 2, 101), ("b", 2, 102), ("b", 2, 102), ("c", 1, 200)]
    links = spark.createDataFrame(rows, "schema_name string, intervention_id long, user_id long")
    check(focal_point_centrality(spark, FrameSource({AGENCY_LINKS: links})), {((s, d), u) for s, d, u in rows})
    assert focal_point_centrality(spark, FrameSource({AGENCY_LINKS: links.limit(0)})).collect() == []


def test_partitioned_checkpoints_are_not_shuffled_again(spark):
    ensure_checkpoint_dir(spark)
    kept = checkpoint_partitioned(spark.range(100), "id")
    plan = kept.groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
