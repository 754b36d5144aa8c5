"""Physical plans: pushdown and pruning reach the scan; no Python UDFs or cartesian products."""

from __future__ import annotations

import pytest

from ledgerlake.operators import marts
from ledgerlake.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "cast_transactions", "fx_enrich_asof", "fact_customer_as_of", "derive_fees", "derive_risk_flag",
    "streaming_hourly_kpi", "unified_transactions", "landing_csv_parse", "stream_lateness_profile", "scd2_change_detect",
])
def test_no_python_udfs_or_cartesian_products(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name}: {forbidden}"


def test_column_pruning_and_pushdown_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.late_arrival_report(spark, sf0001))
    assert "ReadSchema: struct<transaction_date:string,load_date:date>" in plan
    dedup = _plan(jobs.dedup_latest_transactions(spark, sf0001))
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(customer_id)]" in dedup


def test_reference_sides_are_broadcast_and_aggregates_are_two_phase(spark, sf0001):
    enrich = _plan(jobs.fx_enrich(spark, sf0001))
    assert "BroadcastHashJoin" in enrich
    kpi = _plan(marts.daily_kpi(jobs._written_fact(spark, sf0001)))
    assert "partial_count" in kpi


def test_expired_kyc_activity_sums_days_before_the_version_join(spark, sf0001):
    plan = _plan(jobs.kyc_expired_activity(spark, sf0001))
    join = min(plan.index(kind) for kind in ("SortMergeJoin", "BroadcastHashJoin") if kind in plan)
    assert "partial_count" in plan[join:]
