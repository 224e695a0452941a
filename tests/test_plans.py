import pytest

from staypick.plans import rules

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, small):
    plan = _plan(rules.tier_a_distance_match(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "searches.parquet" in line]
    assert scans
    for line in scans:
        assert "ReadSchema: struct<" in line
        schema = line.split("ReadSchema: struct<")[1]
        assert "srch_ci" not in schema and "site_name" not in schema
