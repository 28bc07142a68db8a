"""Member history jobs against their reference SQL, plus history properties."""

import pytest

from lakeloader.plans import member_reference_sql as ref
from lakeloader.plans import members

from .compare import assert_same

CASES = [
    (members.silver_cdc_members, ref.SILVER_CDC_MEMBERS_SQL),
    (members.change_counts, ref.CHANGE_COUNTS_SQL),
    (members.current_members, ref.CURRENT_MEMBERS_SQL),
    (members.member_as_of, ref.MEMBER_AS_OF_SQL),
    (members.live_members_by_plan, ref.LIVE_MEMBERS_BY_PLAN_SQL),
    (members.daily_live_members, ref.DAILY_LIVE_MEMBERS_SQL),
    (members.history_checks_members, ref.HISTORY_CHECKS_MEMBERS_SQL),
    (members.silver_truncate_members, ref.SILVER_TRUNCATE_MEMBERS_SQL),
    (members.late_rows_members, ref.LATE_ROWS_MEMBERS_SQL),
    (members.gold_delta_members, ref.GOLD_DELTA_MEMBERS_SQL),
    (members.gold_truncate_members, ref.GOLD_TRUNCATE_MEMBERS_SQL),
    (members.gold_insert_members, ref.GOLD_INSERT_MEMBERS_SQL),
    (members.silver_stage_members, ref.SILVER_STAGE_MEMBERS_SQL),
    (members.gold_stage_members, ref.GOLD_STAGE_MEMBERS_SQL),
    (members.bronze_load_members, ref.BRONZE_LOAD_MEMBERS_SQL),
    (members.member_plan_history, ref.MEMBER_PLAN_HISTORY_SQL),
    (members.classified_members_view, ref.CLASSIFIED_MEMBERS_VIEW_SQL),
    (members.decrypted_members_view, ref.DECRYPTED_MEMBERS_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


BRUTE = [
    (members.rebuild_silver_members, "rebuild"),
    (members.silver_delta_members, "delta"),
    (members.silver_cdc_refresh_members, "refresh"),
    (members.silver_insert_members, "insert"),
]


@pytest.mark.parametrize("job,name", BRUTE, ids=[b[1] for b in BRUTE])
def test_matches_brute_force(spark, sf, job, name):
    from . import member_brute_force as bf

    expected = sorted(getattr(bf, name)(bf.read(sf)))
    got = sorted(tuple(r) for r in job(spark, sf).collect())
    assert len(got) == len(expected)
    assert got == expected
