"""Versions in force at many times at once, against a nested loop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeloader.plans import members
from tests import member_brute_force as plain
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_meets_the_version_in_force(spark, scale):
    folder = data_dir(scale)
    versions = {}
    for v in members.cdc_history(members.read_changes(spark, folder)).collect():
        versions.setdefault(v.member_id, []).append(v)
    changes = {r["change_seq"]: r for r in plain.read(folder)}
    expected = set()
    for r in {r.change_seq: r for r in spark.read.parquet(f"{folder}/member_backfill.parquet").collect()}.values():
        at = plain.effective(r.changed_at)
        found = [v for v in versions.get(r.member_id, []) if at and v.effective_dttm <= at <= v.expiry_dttm]
        assert len(found) <= 1
        version = (None,) * 7
        if found:
            v, stored = found[0], changes[found[0].change_seq]
            state = [tuple("" if row[c] is None else str(row[c]) for c in plain.PAYLOAD) for row in (r, stored)]
            same = state[0] == state[1] and ((r.op or "")[:1].upper() == "D") == (v.record_type == "D")
            version = (v.change_seq, v.effective_dttm, v.record_type, v.plan_code, v.balance, v.status, same)
        expected.add((r.change_seq, r.member_id, at, *version))
    got = [tuple(r) for r in members.backfill_against_history(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert {e[-1] for e in expected} == {None, True, False}


def test_a_version_is_carried_over_empty_weeks(spark):
    hist = spark.sql("""select 1L k, timestamp_ntz'2024-01-01' effective_dttm, timestamp_ntz'2024-06-01' expiry_dttm, 5L change_seq""")
    spec = members.HistorySpec(key=("k",))
    probes = spark.sql("select k, cast(t as timestamp_ntz) effective_dttm from values (1L, '2023-12-31'), (1L, '2024-05-31'), (1L, '2024-06-02'), (2L, '2024-02-01'), (null, null) p(k, t)")
    out = members.versions_in_force(hist, probes, spec, ["change_seq"])
    assert {str(r.effective_dttm)[:10]: r.version and r.version.change_seq for r in out.filter(F.col("k").isNotNull()).collect()} == {
        "2023-12-31": None, "2024-05-31": 5, "2024-06-02": None, "2024-02-01": None}
    assert out.count() == 5
