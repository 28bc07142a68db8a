"""History kernel: hand-traced cases, a brute-force replay, and skew-safe windows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeloader.operators.history import (
    BY_ARRIVAL,
    FIRST_IS_INSERT,
    LAST_IS_INSERT,
    HistorySpec,
    apply_batch,
    collapse_repeats,
    latest_per_state,
    load_all,
    neighbours,
    replay_batches,
)

SPEC = HistorySpec(key=("k",), tiebreak=("seq",), state=("row_hash", "is_delete"))
SCHEMA = "k int, effective_dttm timestamp_ntz, seq int, row_hash string, is_delete boolean"
DAY0 = datetime(2024, 1, 1)


def rows(spec: str, key: int = 1, seq0: int = 0):
    """'A@1 -B@2' -> rows: payload A on day 1, delete carrying B on day 2."""
    out = []
    for i, tok in enumerate(spec.split()):
        dele = tok.startswith("-")
        payload, day = tok.lstrip("-").split("@")
        out.append((key, DAY0 + timedelta(days=int(day)), seq0 + i, payload, dele))
    return out


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def shown(df):
    got = df.orderBy("k", "effective_dttm", "seq").collect()
    return " ".join(
        f"{'-' if r.is_delete else ''}{r.row_hash}@{(r.effective_dttm - DAY0).days}:{r.record_type}" for r in got
    )


def stored_history(spark, spec_text, policy):
    return load_all(frame(spark, rows(spec_text, seq0=100)), SPEC, policy)


CASES = [
    # (stored, batch, policy, expected); "" stored means an empty table.
    ("", "A@1", BY_ARRIVAL, "A@1:I"),
    ("", "A@1 B@2", BY_ARRIVAL, "A@1:I B@2:I"),
    ("A@1", "A@2", BY_ARRIVAL, "A@1:I"),
    ("A@1", "B@2", BY_ARRIVAL, "A@1:U B@2:I"),
    ("A@1 C@3", "B@2", BY_ARRIVAL, "A@1:U B@2:I C@3:U"),
    ("A@1", "B@2 A@3", BY_ARRIVAL, "A@1:U B@2:I A@3:I"),
    ("A@1 B@3", "B@2", BY_ARRIVAL, "A@1:U B@2:I B@3:U"),
    ("A@1 B@3", "A@2", BY_ARRIVAL, "A@1:I B@3:I"),
    ("", "A@1 B@2", LAST_IS_INSERT, "A@1:U B@2:I"),
    ("A@1", "-A@2", LAST_IS_INSERT, "A@1:U -A@2:D"),
    ("A@1 -A@2", "A@3", LAST_IS_INSERT, "A@1:U -A@2:D A@3:I"),
    ("A@1 -A@2", "-A@3", LAST_IS_INSERT, "A@1:U -A@2:D"),
]


@pytest.mark.parametrize("stored,batch,policy,expected", CASES)
def test_traced_cases(spark, stored, batch, policy, expected):
    staged = frame(spark, rows(batch))
    if stored:
        out = apply_batch(stored_history(spark, stored, policy), staged, SPEC, policy)
    else:
        out = load_all(staged, SPEC, policy)
    assert shown(out) == expected


def test_replaying_a_batch_changes_nothing(spark):
    stored = stored_history(spark, "A@1 B@2", BY_ARRIVAL)
    again = apply_batch(stored, frame(spark, rows("A@1 B@2", seq0=100)), SPEC, BY_ARRIVAL)
    assert shown(again) == "A@1:I B@2:I"


def test_gold_collapses_consecutive_repeats(spark):
    out = load_all(collapse_repeats(frame(spark, rows("A@1 A@2 B@3 B@4 A@5")), SPEC), SPEC, FIRST_IS_INSERT)
    assert shown(out) == "A@1:I B@3:U A@5:U"


def test_intervals_are_closed_and_contiguous(spark):
    out = load_all(frame(spark, rows("A@1 B@2 -B@5")), SPEC, LAST_IS_INSERT).orderBy("effective_dttm").collect()
    assert out[0].expiry_dttm == DAY0 + timedelta(days=2) - timedelta(milliseconds=1)
    assert out[-1].expiry_dttm == datetime(9999, 12, 31) and out[-1].is_current
    assert [r.is_current for r in out] == [False, False, True]


def brute_force_replay(batches):
    """Load batches one by one into an empty table, exactly as stated: stage
    each batch alone (latest row per key and state), order stored and staged
    rows by time then sequence with stored first, drop each staged row whose
    state equals the row before it."""
    stored = []
    for batch in batches:
        best = {}
        for r in batch:
            k = (r[0], r[3], r[4])
            if k not in best or (r[1], r[2]) > (best[k][1], best[k][2]):
                best[k] = r
        staged = list(best.values())
        merged = sorted([(r, 0) for r in stored] + [(r, 1) for r in staged], key=lambda x: (x[0][0], x[0][1], x[0][2], x[1]))
        keep, prev = [], None
        for r, is_staged in merged:
            if prev is not None and prev[0] != r[0]:
                prev = None
            if is_staged and prev is not None and (prev[3], prev[4]) == (r[3], r[4]):
                prev = r
                continue
            keep.append(r)
            prev = r
        stored = keep
    return sorted(stored)


def test_replay_matches_loading_batch_after_batch(spark):
    rnd = random.Random(7)
    batches = []
    seq = 0
    for b in range(12):
        batch = []
        for _ in range(rnd.randint(3, 14)):
            key = 1 if rnd.random() < 0.5 else rnd.randint(2, 5)
            day = rnd.randint(0, 30) if rnd.random() < 0.3 else b * 3 + rnd.randint(0, 3)
            seq += 1
            batch.append((key, DAY0 + timedelta(days=day), seq, rnd.choice("AB"), rnd.random() < 0.15))
        if rnd.random() < 0.3 and batches:
            batch.append(rnd.choice(batches[-1]))
        batches.append(batch)
    expected = brute_force_replay(batches)
    data = [(*r, i) for i, batch in enumerate(batches) for r in batch]
    df = spark.createDataFrame(data, SCHEMA + ", batch int")
    staged = latest_per_state(df, ["k", "batch"], ["row_hash", "is_delete"], ["effective_dttm", "seq"])
    kept = replay_batches(staged, SPEC, "batch", partitions=3)
    got = sorted(tuple(r) for r in kept.select("k", "effective_dttm", "seq", "row_hash", "is_delete").collect())
    assert got == expected


def test_split_windows_equal_plain_windows(spark):
    rnd = random.Random(3)
    data = []
    for i in range(600):
        key = 1 if i < 400 else rnd.randint(2, 30)
        data.append((key, DAY0 + timedelta(hours=rnd.randint(0, 24 * 200)), i, rnd.choice("ABC"), False))
    df = frame(spark, data)
    order = ["effective_dttm", "seq"]
    split = neighbours(df, ["k"], order, ["seq"], split=SPEC.split_col())
    plain = neighbours(df, ["k"], order, ["seq"], split=None)
    assert _links(split) == _links(plain)


def _links(d):
    return sorted(tuple(r) for r in d.select("seq", F.col("_prev.seq"), F.col("_next.seq")).collect())


# Snapshot loads: rows are (id, snapshot day, payload, file landed on day).
SNAP_SCHEMA = "id long, source_timestamp timestamp, row_hash string, balance decimal(12,2), changed string, source_file_name string"


def snapshot_frames(spark, snaps, landed=None):
    data, lines = [], []
    for day, present in snaps.items():
        f = f"account_{day:02d}.csv"
        for i, payload in present.items():
            data.append((i, DAY0 + timedelta(days=day), payload, None, payload, f))
        lines.append((f, DAY0 + timedelta(days=(landed or {}).get(day, day), hours=1)))
    rows = spark.createDataFrame(data, SNAP_SCHEMA)
    return rows, spark.createDataFrame(lines, "file_name string, landed_at timestamp")


def snapshot_shown(df, key=1):
    got = df.filter(F.col("id") == key).orderBy("effective_dttm").collect()
    return " ".join(
        f"{'-' if r.record_type == 'D' else ''}{r.changed}@{(r.effective_dttm - DAY0).days}:{r.record_type}" for r in got
    )


SNAPSHOT_CASES = [
    ({1: {1: "A", 2: "A"}, 2: {1: "A"}}, None, {1: "A@1:I", 2: "A@1:I -A@2:D"}),
    ({1: {1: "A"}, 2: {1: "B"}}, None, {1: "A@1:I B@2:U"}),
    ({1: {1: "A"}, 2: {}, 3: {1: "A"}}, None, {1: "A@1:I"}),
    ({1: {1: "A"}, 2: {9: "Z"}, 3: {1: "A"}}, None, {1: "A@1:I -A@2:D A@3:U"}),
    ({1: {1: "A"}, 2: {1: "B"}, 3: {1: "C"}}, {2: 4}, {1: "A@1:I B@2:U C@3:U"}),
    ({1: {1: "A"}, 2: {1: "B"}}, {1: 3}, {1: "A@1:I B@2:U"}),
    ({1: {1: "A"}, 2: {1: "A"}}, {1: 3}, {1: "A@1:I A@2:U"}),
]


@pytest.mark.parametrize("snaps,landed,expected", SNAPSHOT_CASES)
def test_snapshot_cases(spark, snaps, landed, expected):
    from lakeloader.plans.accounts import late_snapshot_history, snapshot_history

    rows, lines = snapshot_frames(spark, snaps, landed)
    out = late_snapshot_history(rows, lines) if landed else snapshot_history(rows)
    for key, text in expected.items():
        assert snapshot_shown(out, key) == text


def test_refresh_deletes_members_it_omits(spark):
    from lakeloader.plans.members import apply_refresh

    spec = HistorySpec(key=("k",), tiebreak=("seq",), state=("row_hash", "is_delete"))
    stored = load_all(frame(spark, rows("A@1", key=1) + rows("A@1", key=2, seq0=10)), spec, LAST_IS_INSERT)
    refresh = frame(spark, rows("B@2", key=1, seq0=20))
    out = apply_refresh(stored, refresh, spec)
    assert shown(out.filter("k = 1")) == "A@1:I B@2:U"
    assert shown(out.filter("k = 2")) == "A@1:I -A@2:D"


@pytest.mark.parametrize(
    "stored,batch,expected",
    [
        ("A@1", "B@2 A@3", "A@1:U B@2:I"),
        ("A@1 B@2", "A@1 B@2", "A@1:I A@1:U B@2:U"),
    ],
)
def test_current_version_rule(spark, stored, batch, expected):
    out = apply_batch(stored_history(spark, stored, BY_ARRIVAL), frame(spark, rows(batch)), SPEC, BY_ARRIVAL, rule="current")
    got = shown(out)
    assert sorted(got.split()) == sorted(expected.split())


def test_extract_deletes_count_as_deletes(spark):
    from lakeloader.plans.accounts import history_with_extracts

    rows, _ = snapshot_frames(spark, {1: {1: "A", 2: "B"}, 3: {1: "A", 2: "B"}})
    file = f"account_{DAY0 + timedelta(days=2):%Y%m%d%H%M%S}_pk.csv"
    keys = spark.createDataFrame([(file, DAY0, "2")], "file_name string, landed_at timestamp, id string")
    out = history_with_extracts(rows, keys)
    assert snapshot_shown(out, 1) == "A@1:I -A@2:D A@3:U"
    assert snapshot_shown(out, 2) == "B@1:I"
