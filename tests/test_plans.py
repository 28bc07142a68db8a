"""Physical plan checks: no cartesian products, no row-at-a-time Python in the
history loads, filters pushed into scans, and only needed columns read."""

import pytest

from lakeloader.plans import accounts, members, stops


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


LOADS = [
    members.silver_cdc_members,
    members.silver_delta_members,
    members.silver_cdc_refresh_members,
    members.gold_delta_members,
    accounts.silver_full_accounts,
]


@pytest.mark.parametrize("job", LOADS, ids=[j.__name__ for j in LOADS])
def test_history_loads_stay_in_the_jvm(spark, sf, job):
    plan = executed(job(spark, sf))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInArrow"):
        assert bad not in plan, bad


def test_batch_split_is_pushed_into_the_scan(spark, sf):
    plan = executed(members.silver_delta_members(spark, sf))
    scans = [line for line in plan.splitlines() if "member_changes.parquet" in line]
    assert scans and all("GreaterThanOrEqual(landed_at" in s.split("PushedFilters:")[1] for s in scans)


def test_lookup_reads_only_needed_columns(spark, sf):
    plan = executed(stops.stop_lookup(spark, sf))
    scans = [line for line in plan.splitlines() if "arrivals.parquet" in line]
    assert scans and all("vehicle_id" not in s and "observed_at" not in s for s in scans)
