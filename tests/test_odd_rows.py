"""The member loads on the odd-rows tables (NULLs, repeated rows, repeated keys)."""

import os

import pytest

from lakeloader.plans import members

from . import member_brute_force as bf


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job,name", [(members.rebuild_silver_members, "rebuild"),
                                      (members.silver_cdc_refresh_members, "refresh")])
def test_loads_match_brute_force(spark, odd, job, name):
    expected = sorted(getattr(bf, name)(bf.read(odd)))
    assert sorted(tuple(r) for r in job(spark, odd).collect()) == expected


def test_history_is_well_formed(spark, odd):
    checks = {r.check_name: r.failing_members for r in members.history_checks_members(spark, odd).collect()}
    assert checks["one_current"] == checks["overlap"] == checks["gap"] == 0
    members.assert_history(members.history_checks_members(spark, odd))


def test_account_jobs_match_brute_force(spark, odd):
    import pyarrow.parquet as pq

    from lakeloader.plans import accounts

    from . import test_accounts as ta

    t = pq.read_table(f"{odd}/account_lines.parquet").to_pylist()
    lines = [(r["file_name"], r["landed_at"].replace(tzinfo=None), r["line_no"], r["line"]) for r in t]
    expected_bad = sorted(
        (f, landed, no, line, len(ta.fields(line))) for f, landed, no, line in lines if no > 1 and len(ta.fields(line)) != 7
    )
    assert sorted(tuple(r) for r in accounts.quarantined_account_lines(spark, odd).collect()) == expected_bad
    snaps = ta.snapshots(ta.bronze(lines))
    times = sorted(snaps)
    from collections import defaultdict

    versions = defaultdict(list)
    for i in {i for s in snaps.values() for i in s}:
        prev = None
        for when in times:
            r = snaps[when].get(i)
            if r is None:
                if prev is not None and not prev[1]:
                    prev = (when, True, prev[2])
                    versions[i].append(prev)
            elif prev is None or prev[1] or ta.state(prev[2]) != ta.state(r):
                prev = (when, False, r)
                versions[i].append(prev)
    assert sorted(tuple(r) for r in accounts.silver_full_accounts(spark, odd).collect()) == ta.close(versions)
