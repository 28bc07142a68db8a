"""The gold history of two runs against a plain-Python load of the same rows."""

from datetime import datetime, timedelta, timezone
from itertools import groupby

import pyarrow.parquet as pq

from lakeloader.plans import members

from .conftest import data_dir

FIRST, SECOND = datetime(2024, 4, 1), datetime(2024, 7, 5)


def changes(source_dir):
    for table in ("member_changes", "member_backfill"):
        for r in pq.read_table(f"{source_dir}/{table}.parquet").to_pylist():
            try:
                at = datetime.strptime(r["changed_at"] or "", "%Y-%m-%d %H:%M:%S.%f")
            except ValueError:
                continue
            if r["member_id"] is not None and len(r["changed_at"]) == 23:
                kind = "D" if (r["op"] or "I")[:1].upper() == "D" else ""
                payload = [str(r[c]) if r[c] is not None else "" for c in ("full_name", "email", "plan_code", "balance", "status")]
                late = r["landed_at"] >= FIRST.replace(tzinfo=timezone.utc)
                yield r["member_id"], at, r["change_seq"], late, (kind, *payload)


def expected(source_dir):
    out = {}
    for _, rows in groupby(sorted(changes(source_dir)), key=lambda r: r[0]):
        rows, kept = list(rows), []
        for run in (False, True):
            timeline = sorted(kept + [r for r in rows if r[3] == run])
            kept = [r for i, r in enumerate(timeline) if r in kept or not i or timeline[i - 1][4] != r[4]]
        grown = any(r[3] for r in kept)
        for i, (_, at, seq, late, state) in enumerate(kept):
            last = i + 1 == len(kept)
            out[seq] = (
                at, datetime(9999, 12, 31) if last else kept[i + 1][1] - timedelta(milliseconds=1),
                state[0] or ("U" if i else "I"), last, SECOND if late else FIRST,
                SECOND if grown and not late else None, 202407 if late else 202404,
            )
    return out


def test_second_run_stitches_into_stored_versions(spark):
    d = data_dir("sf0.001")
    rows = members.gold_delta_members_incremental(spark, d).collect()
    got = {
        r.change_seq: (r.effective_dttm, r.expiry_dttm, r.record_type, r.is_current, r.record_insert_dttm, r.record_update_dttm, r.year_month)
        for r in rows
    }
    assert len(got) == len(rows)
    assert got == expected(d)
