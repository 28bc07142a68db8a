"""Account jobs against a brute-force reading of the landed lines in plain Python."""

from __future__ import annotations

import csv
import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from lakeloader.plans import accounts

END = datetime(9999, 12, 31)


def fields(line: str) -> list[str]:
    return [v.rstrip(" ") for v in next(csv.reader([line], escapechar="\\", doublequote=False))]


def file_time(name: str):
    m = re.search(r"_(\d{14})", name)
    return datetime.strptime(m.group(1), "%Y%m%d%H%M%S") if m else None


def to_int(v):
    try:
        return int(v.strip()) if v and re.fullmatch(r"\s*[+-]?\d+\s*", v) else None
    except ValueError:
        return None


def to_dec(v):
    if not v:
        return None
    try:
        return Decimal(v.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def to_date(v):
    if not v or not re.fullmatch(r"\d{2}/\d{2}/\d{4}", v):
        return None
    try:
        return datetime.strptime(v, "%d/%m/%Y").date()
    except ValueError:
        return None


@pytest.fixture(scope="module")
def lines(sf):
    t = pq.read_table(f"{sf}/account_lines.parquet").to_pylist()
    return [(r["file_name"], r["landed_at"].replace(tzinfo=None), r["line_no"], r["line"]) for r in t]


def bronze(lines):
    latest = {}
    for f, landed, _, _ in lines:
        latest[f] = max(latest.get(f, landed), landed)
    out = []
    for f, landed, no, line in lines:
        if landed != latest[f] or no == 1:
            continue
        v = fields(line)
        if len(v) != 7:
            continue
        out.append(dict(id=to_int(v[0]), name=v[1] or None, born=to_date(v[2]), balance=to_dec(v[3]),
                        changed=v[4] or None, file=f, ts=file_time(f), landed=landed))
    return out


def test_quarantine(spark, sf, lines):
    expected = sorted(
        (f, landed, no, line, len(fields(line))) for f, landed, no, line in lines if no > 1 and len(fields(line)) != 7
    )
    got = sorted(tuple(r) for r in accounts.quarantined_account_lines(spark, sf).collect())
    assert got == expected


def test_ingest_summary(spark, sf, lines):
    per = defaultdict(lambda: [0, 0, 0])
    latest = {}
    for f, landed, no, line in lines:
        latest[f] = max(latest.get(f, landed), landed)
        p = per[(f, landed)]
        p[0] += 1
        if no != 1:
            p[1] += 1
            p[2] += len(fields(line)) != 7
    expected = sorted(
        (f, l, a, b, c, (b - c) if latest[f] == l else 0, file_time(f)) for (f, l), (a, b, c) in per.items()
    )
    got = sorted(tuple(r) for r in accounts.ingest_file_summary(spark, sf).collect())
    assert got == expected


def snapshots(rows):
    """{time: {id: row}} with the smallest (changed, balance) per id."""
    snaps = defaultdict(dict)
    for r in rows:
        if r["id"] is None or r["ts"] is None:
            continue
        r = dict(r, balance=r["balance"] if r["balance"] is not None else Decimal("0.00"))
        key = ((r["changed"] is not None, r["changed"] or ""), r["balance"])
        cur = snaps[r["ts"]].get(r["id"])
        if cur is None or key < ((cur["changed"] is not None, cur["changed"] or ""), cur["balance"]):
            snaps[r["ts"]][r["id"]] = r
    return snaps


def state(r):
    return (r["name"] or "", str(r["born"] or ""), str(r["balance"]), r["changed"] or "")


def close(versions):
    """versions: {id: [(t, deleted, row)]} -> output tuples with intervals and labels."""
    out = []
    for i, vs in versions.items():
        vs.sort(key=lambda v: v[0])
        for n, (t, dele, r) in enumerate(vs):
            nxt = vs[n + 1][0] - timedelta(milliseconds=1) if n + 1 < len(vs) else END
            rt = "D" if dele else ("I" if n == 0 else "U")
            out.append((i, t, nxt, rt, n + 1 == len(vs), r["balance"], r["changed"], r["file"], 202407))
    return sorted(out)


def test_snapshot_history(spark, sf, lines):
    snaps = snapshots(bronze(lines))
    times = sorted(snaps)
    versions = defaultdict(list)
    for i in {i for s in snaps.values() for i in s}:
        prev = None
        for t in times:
            r = snaps[t].get(i)
            if r is None:
                if prev is not None and not prev[1]:
                    prev = (t, True, prev[2])
                    versions[i].append(prev)
            elif prev is None or prev[1] or state(prev[2]) != state(r):
                prev = (t, False, r)
                versions[i].append(prev)
    got = sorted(tuple(r) for r in accounts.silver_full_accounts(spark, sf).collect())
    assert got == close(versions)


def test_snapshot_summary(spark, sf, lines):
    snaps = snapshots(bronze(lines))
    times = sorted(snaps)
    seen, expected = set(), []
    for k, t in enumerate(times):
        cur, before = snaps[t], (snaps[times[k - 1]] if k else {})
        ids = set(cur)
        expected.append((
            t, len(ids), len(ids - seen), len({i for i in ids - set(before) if i in seen}),
            len({i for i in ids & set(before) if state(cur[i]) != state(before[i])}),
            len({i for i in ids & set(before) if state(cur[i]) == state(before[i])}), len(set(before) - ids),
        ))
        seen |= ids
    got = sorted(tuple(r) for r in accounts.snapshot_change_summary(spark, sf).collect())
    assert got == sorted(expected)


def test_late_snapshot_fold(spark, sf, lines):
    rows = bronze(lines)
    snaps = snapshots(rows)
    first_landed = {}
    for f, landed, _, _ in lines:
        first_landed[f] = min(first_landed.get(f, landed), landed)
    file_of = {r["ts"]: r["file"] for r in rows if r["ts"] is not None and r["id"] is not None}
    order = sorted(snaps, key=lambda t: (first_landed[file_of[t]], file_of[t]))
    versions = defaultdict(list)
    ids = {i for s in snaps.values() for i in s}
    for t in order:
        for i in ids:
            vs = versions[i]
            holding = max((v for v in vs if v[0] <= t), default=None, key=lambda v: v[0])
            r = snaps[t].get(i)
            if r is not None:
                prop = (t, False, r)
            elif holding is not None and not holding[1]:
                prop = (t, True, holding[2])
            else:
                continue
            if holding is not None and holding[1] == prop[1] and state(holding[2]) == state(prop[2]):
                continue
            versions[i] = [v for v in vs if v[0] != t] + [prop]
    got = sorted(tuple(r) for r in accounts.silver_late_snapshot_accounts(spark, sf).collect())
    assert got == close(versions)


def test_parse_rules_on_odd_lines(spark):
    # Made-up landing lines covering quoted commas, escaped quotes, trailing
    # blanks, empty and invalid values, and extra or missing fields.
    data = [
        ("account_001_20240115093000.csv", datetime(2024, 1, 15, 10), 1, "id,name,born,balance,changed,note,operation"),
        ("account_001_20240115093000.csv", datetime(2024, 1, 15, 10), 2, '1,"Lee, Bo",01/02/1985,,2023-07-15 00:00:00,y,update   '),
        ("account_001_20240115093000.csv", datetime(2024, 1, 15, 10), 3, '2,"Marlo \\"Raz\\" Razun",31/02/1990,1.005,x,,I'),
        ("account_001_20240115093000.csv", datetime(2024, 1, 15, 10), 4, "3,Cy,01/03/1970,1.00,2024-01-15 00:00:00,z,I,extra"),
        ("account_001_20240115093000.csv", datetime(2024, 1, 15, 10), 5, "4,Dee"),
    ]
    df = spark.createDataFrame(data, "file_name string, landed_at timestamp, line_no int, line string")
    good, bad = accounts.parsed_lines(df)
    got = {r.id: r for r in good.collect()}
    assert set(got) == {1, 2}
    assert got[1].name == "Lee, Bo" and got[1].born == date(1985, 2, 1) and got[1].balance is None
    assert got[1].operation == "update"
    assert got[2].name == 'Marlo "Raz" Razun' and got[2].born is None and got[2].balance == Decimal("1.01")
    assert sorted((r.line_no, r.fields) for r in bad.collect()) == [(4, 8), (5, 2)]


def test_landing_report(spark, sf):
    from lakeloader.plans.accounts_sql import SNAPSHOT_LANDING_REPORT_SQL

    from .compare import assert_same

    report = accounts.snapshot_landing_report(spark, sf)
    assert_same(report, sf, SNAPSHOT_LANDING_REPORT_SQL)
    late = [r.file_name for r in report.filter("landed_late").collect()]
    assert late == ["account_000_20240329093000.csv"]


def shard(name):
    return name.split("_")[1]


def fold_with_extracts(rows, keys):
    """{id: versions} of snapshots and extracts taken in time order."""
    snaps, listed = snapshots(rows), defaultdict(set)
    for name, i in keys:
        listed[name].add(to_int(i.strip(" ")))
    versions = defaultdict(list)
    for i in {i for s in snaps.values() for i in s}:
        live, row = False, None
        for t in sorted({*snaps, *map(file_time, listed)} - {None}):
            was, before = live, row
            if t in snaps:
                r = snaps[t].get(i)
                if r is not None and not (live and state(r) == state(row)):
                    row = r
                live = r is not None
            for name in listed:
                if file_time(name) == t and live and shard(row["file"]) == shard(name) and i not in listed[name]:
                    live = False
            if live != was or live and state(row) != state(before):
                versions[i].append((t, not live, row if live else before))
            if not live and was:
                row = before
    return close(versions)


def read_keys(folder, tables=("account_keys", "account_spot_keys")):
    return [(r["file_name"], r["id"]) for t in tables for r in pq.read_table(f"{folder}/{t}.parquet").to_pylist()]


def test_extracts_delete_between_snapshots(spark, sf, lines):
    got = sorted(tuple(r) for r in accounts.hard_deletes_in_snapshot_history(spark, sf).collect())
    assert got == fold_with_extracts(bronze(lines), read_keys(sf))


@pytest.fixture(scope="module")
def two_shards(spark, tmp_path_factory):
    """Made-up snapshots and extracts of two shards, some taken at the same time."""
    folder, rnd = tmp_path_factory.mktemp("shards"), random.Random(4)
    day = datetime(2024, 1, 1)
    lines, keys, spot = [], [], []
    for n in range(14):
        for part, ids in (("1", range(12)), ("2", range(12, 24))):
            at, landed = day + timedelta(days=n), day + timedelta(days=n, hours=2)
            held = [i for i in ids if rnd.random() < 0.8]
            if n % 2 == 0:
                name = f"account_{part}_{at:%Y%m%d%H%M%S}.csv"
                texts = ["id,name,born,balance,changed,note,operation"] + [f"{i},n,,{rnd.randint(1, 2)}.00,,," for i in held]
                lines += [(name, landed, k + 1, text) for k, text in enumerate(texts)]
            if n % 4 != 2 and rnd.random() < 0.7:
                name = f"account_{part}_{at:%Y%m%d%H%M%S}_pk.csv"
                (keys if n % 3 else spot).extend((name, landed, text) for text in [*(f" {i} " for i in ids if rnd.random() < 0.8), "end"])
    spark.createDataFrame(lines, "file_name string, landed_at timestamp, line_no int, line string").write.parquet(f"{folder}/account_lines.parquet")
    for table, rows in (("account_keys", keys), ("account_spot_keys", spot)):
        spark.createDataFrame(rows, "file_name string, landed_at timestamp, id string").write.parquet(f"{folder}/{table}.parquet")
    return str(folder), bronze(lines)


def test_extracts_act_on_their_own_shard(spark, two_shards):
    folder, rows = two_shards
    got = sorted(tuple(r) for r in accounts.hard_deletes_in_snapshot_history(spark, folder).collect())
    assert got == fold_with_extracts(rows, read_keys(folder)) and any(r[3] == "D" for r in got)

    listed = defaultdict(set)
    for name, i in read_keys(folder, ["account_keys"]):
        listed[name].add(to_int(i.strip(" ")))
    expected = set()
    for name, ids in listed.items():
        own = [r for r in rows if shard(r["file"]) == shard(name) and r["ts"] <= file_time(name)]
        last = max((r["ts"] for r in own), default=None)
        expected |= {(r["id"], name) for r in own if r["ts"] == last and r["id"] not in ids}
    deletes = accounts.bronze_hard_deletes_accounts(spark, folder).collect()
    assert sorted((r.id, r.source_file_name) for r in deletes) == sorted(expected) and expected


def test_history_without_extracts_is_that_of_the_snapshots(spark, sf):
    rows = accounts.snapshot_rows(accounts.bronze_rows(accounts.read_lines(spark, sf)))
    none = spark.createDataFrame([], "file_name string, landed_at timestamp, id string")
    plain, general = (
        sorted(tuple(r) for r in history.select(*accounts.HISTORY_COLUMNS).collect())
        for history in (accounts.snapshot_history(rows), accounts.history_with_extracts(rows, none)))
    assert plain == general
