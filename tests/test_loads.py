"""The three warehouse loads against their reference SQL."""

import pytest

from tenantflat.plans import loads


def test_lookups_do_not_shuffle_whole_documents(spark, sf01):
    from tenantflat.sources.tables import ParquetSource
    key, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(key, "-1")
    try:
        rows = loads.intervention_rows(ParquetSource(spark, sf01), ["northvale"])
        plan = rows._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set(key, before)
    shuffles = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(" in line and "population_focus" in
                next((below for below in plan[i + 1:] if "Project [" in below), "")]
    assert len(shuffles) == 1
