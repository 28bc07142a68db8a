"""Plain-Python statement of the member history loads, for brute-force checks."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

END = datetime(9999, 12, 31)
MELBOURNE = ZoneInfo("Australia/Melbourne")
PAYLOAD = ("full_name", "email", "birth_date", "plan_code", "balance", "status")
SPLIT = datetime(2024, 4, 1, tzinfo=timezone.utc)


def read(source_dir: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/member_changes.parquet").to_pylist()


def effective(text):
    if not text or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}", text):
        return None
    try:
        t = datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return t.astimezone(MELBOURNE).replace(tzinfo=None)


def staged_rows(rows: list[dict], deletes: bool = True) -> list[dict]:
    out = []
    for r in rows:
        eff = effective(r["changed_at"])
        if r["member_id"] is None or eff is None:
            continue
        payload = tuple("" if r[c] is None else str(r[c]) for c in PAYLOAD)
        dele = deletes and (r["op"] or "")[:1].upper() == "D"
        out.append(dict(r, eff=eff, payload=payload, dele=dele))
    return out


def dedupe(rows: list[dict]) -> list[dict]:
    best = {}
    for r in rows:
        k = (r["member_id"], r["payload"], r["dele"])
        if k not in best or (r["eff"], r["change_seq"]) > (best[k]["eff"], best[k]["change_seq"]):
            best[k] = r
    return list(best.values())


def apply(stored: list[dict], staged: list[dict]) -> tuple[list[dict], set]:
    """Timeline rule; returns the new versions and the members that gained one."""
    merged = sorted([(r, 0) for r in stored] + [(r, 1) for r in staged],
                    key=lambda x: (x[0]["member_id"], x[0]["eff"], x[0]["change_seq"], x[1]))
    keep, prev, changed = [], None, set()
    for r, is_staged in merged:
        if prev is not None and prev["member_id"] != r["member_id"]:
            prev = None
        if is_staged and prev is not None and (prev["payload"], prev["dele"]) == (r["payload"], r["dele"]):
            prev = r
            continue
        if is_staged:
            changed.add(r["member_id"])
        keep.append(r)
        prev = r
    return keep, changed


def close(versions: list[dict], label) -> list[tuple]:
    by = defaultdict(list)
    for v in versions:
        by[v["member_id"]].append(v)
    out = []
    for m, vs in by.items():
        vs.sort(key=lambda v: (v["eff"], v["change_seq"]))
        for n, v in enumerate(vs):
            last = n + 1 == len(vs)
            exp = END if last else vs[n + 1]["eff"] - timedelta(milliseconds=1)
            out.append((v["change_seq"], m, v["eff"], exp, label(v, n, last), last, v["plan_code"], v["balance"],
                        v["status"], v["file_name"], 202407))
    return sorted(out, key=lambda t: (t[1], t[2], t[0]))


def last_is_insert(v, n, last):
    return "D" if v["dele"] else ("I" if last else "U")


def rebuild(rows: list[dict]) -> list[tuple]:
    deliveries = sorted({(r["landed_at"], r["file_name"]) for r in rows})
    by = defaultdict(list)
    for r in staged_rows(rows):
        by[(r["landed_at"], r["file_name"])].append(r)
    stored: list[dict] = []
    for d in deliveries:
        stored, _ = apply(stored, dedupe(by[d]))
    return close(stored, last_is_insert)


def delta(rows: list[dict]) -> list[tuple]:
    first = dedupe(staged_rows([r for r in rows if r["landed_at"] < SPLIT], deletes=False))
    second = dedupe(staged_rows([r for r in rows if r["landed_at"] >= SPLIT], deletes=False))
    for r in first:
        r["_batch"] = 1
    for r in second:
        r["_batch"] = 2
    stored, _ = apply([], first)
    stored, changed = apply(stored, second)
    return close(stored, lambda v, n, last: "I" if v["_batch"] == 2 or v["member_id"] not in changed else "U")


def refresh(rows: list[dict]) -> list[tuple]:
    ordinary = dedupe(staged_rows([r for r in rows if r["op"] != "R"]))
    snap = dedupe(staged_rows([r for r in rows if r["op"] == "R"]))
    stored, _ = apply([], ordinary)
    if not snap:
        return close(stored, last_is_insert)
    t = max(r["eff"] for r in snap)
    by = defaultdict(list)
    for v in stored:
        by[v["member_id"]].append(v)
    for vs in by.values():
        vs.sort(key=lambda v: (v["eff"], v["change_seq"]))
    in_snap = {r["member_id"]: r for r in snap}
    changed, new = set(), []
    for m, vs in by.items():
        holding = None
        for n, v in enumerate(vs):
            exp = vs[n + 1]["eff"] - timedelta(milliseconds=1) if n + 1 < len(vs) else END
            if v["eff"] <= t <= exp:
                holding = v
        r = in_snap.get(m)
        if r is None and holding is not None and not holding["dele"]:
            new.append(dict(holding, eff=t, dele=True))
            changed.add(m)
    for m, r in in_snap.items():
        vs = by.get(m, [])
        holding = None
        for n, v in enumerate(vs):
            exp = vs[n + 1]["eff"] - timedelta(milliseconds=1) if n + 1 < len(vs) else END
            if v["eff"] <= t <= exp:
                holding = v
        if holding is not None and not holding["dele"] and holding["payload"] == r["payload"]:
            continue
        new.append(dict(r, eff=t, dele=False))
        changed.add(m)
    versions = stored + new

    def label(v, n, last):
        if v["dele"]:
            return "D"
        if v["member_id"] in changed:
            return "I" if n == 0 else "U"
        return "I" if last else "U"

    return close(versions, label)


def insert(rows: list[dict]) -> list[tuple]:
    first = dedupe(staged_rows([r for r in rows if r["landed_at"] < SPLIT]))
    second = dedupe(staged_rows(rows))
    have = {(r["member_id"], r["payload"]) for r in first}
    out = first + [r for r in second if (r["member_id"], r["payload"]) not in have]
    return sorted(
        (r["change_seq"], r["member_id"], r["eff"], END, (r["op"] or "")[:1].upper() if r["op"] is not None else None,
         True, r["plan_code"], r["balance"], r["status"], r["file_name"], 202407) for r in out
    )
