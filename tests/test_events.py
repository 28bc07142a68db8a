"""Event-feed operators against a literal statement of their semantics."""

import json
from datetime import datetime, timezone

import pyarrow.parquet as pq

from lakeloader.operators.events import dedupe_events, events_since, ship_events
from lakeloader.plans import cluster_events
from lakeloader.streaming.events import stream_events

from .conftest import data_dir


def usable_events(source_dir):
    pages = {tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in pq.read_table(f"{source_dir}/event_pages.parquet").to_pylist()}
    out = []
    for p in map(dict, pages):
        if p["status_code"] != 200:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("events"), list):
            continue
        for e in body["events"]:
            out.append((p["polled_at"], p["poll_id"], e["cluster_id"], e["timestamp"], e["type"]))
    return out


def test_watermark_semantics_per_poll(spark):
    d = data_dir("sf0.1")
    events = usable_events(d)
    polls = sorted({(e[0], e[1]) for e in events})
    emitted, high = {}, None
    for polled_at, poll in polls:
        wm = None if high is None else high - 600_000
        batch = [e for e in events if e[1] == poll]
        for _, _, c, ts, t in batch:
            if wm is not None and ts < wm:
                continue
            emitted.setdefault((c, ts, t), poll)
        mx = max(e[3] for e in batch)
        high = mx if high is None else max(high, mx)
    got = {(r.cluster_id, r.event_ts, r.type): r.first_poll_id for r in cluster_events.cluster_event_watermarked(spark, d).collect()}
    want = {(c, datetime.fromtimestamp(ts / 1000, tz=timezone.utc).replace(tzinfo=None), t): p for (c, ts, t), p in emitted.items()}
    assert got == want


def test_since_dedupe_and_ship(spark):
    # Made-up events: one repeats across polls, one is 11 minutes behind the watermark.
    rows = [
        (1, 0, "c1", 1_700_000_000_000, "RUNNING", None),
        (2, 0, "c1", 1_700_000_000_000, "RUNNING", None),
        (2, 0, "c1", 1_700_000_300_000, "RESIZING", '{"target_num_workers":3}'),
        (2, 0, "c1", 1_699_999_340_000, "CREATING", None),
    ]
    ev = spark.createDataFrame(rows, "poll_id long, page_no int, cluster_id string, timestamp long, type string, details_json string")
    window = events_since(ev, watermark_ms=1_700_000_000_000, end_ms=1_700_000_400_000)
    assert sorted(r.type for r in window.collect()) == ["RESIZING", "RUNNING", "RUNNING"]
    seen = ev.filter("poll_id = 1")
    new = dedupe_events(window.filter("poll_id = 2"), seen).collect()
    assert [r.type for r in new] == ["RESIZING"]
    shipped = ship_events(window.filter("type = 'RESIZING'")).first()
    doc = json.loads(shipped.event_json)
    assert doc == {"cluster_id": "c1", "timestamp": "2023-11-14T22:18:20Z", "type": "RESIZING",
                   "details": {"target_num_workers": 3}}
    assert shipped.event_time_text == "2023-11-14T22:18:20Z"


def _page(poll, end_ms, events):
    return (poll, "c1", 0, datetime(2024, 1, 1), 0, end_ms, 200, json.dumps({"events": events}))


def test_runs_ship_each_event_once(spark, tmp_path):
    from lakeloader.operators.events import ship_new_events

    schema = ("poll_id long, cluster_id string, page_no int, polled_at timestamp, start_time_ms long, "
              "end_time_ms long, status_code int, body string")
    # Made-up polls: the second repeats an event and carries one from 11 minutes
    # before the first poll's end, which the lateness allowance no longer reads.
    first = [_page(1, 1_000_000_000, [{"cluster_id": "c1", "timestamp": 999_700_000, "type": "RUNNING"}])]
    second = [_page(2, 1_001_000_000, [
        {"cluster_id": "c1", "timestamp": 999_700_000, "type": "RUNNING"},
        {"cluster_id": "c1", "timestamp": 1_000_500_000, "type": "RESIZING"},
        {"cluster_id": "c1", "timestamp": 1_000_000_000 - 660_000, "type": "CREATING"},
    ])]
    state = str(tmp_path / "state")
    a = ship_new_events(spark.createDataFrame(first, schema), state, "1")
    b = ship_new_events(spark.createDataFrame(second, schema), state, "2")
    assert [r.type for r in a.collect()] == ["RUNNING"]
    assert [r.type for r in b.collect()] == ["RESIZING"]


def test_a_run_cannot_ship_twice(spark, tmp_path):
    from lakeloader.operators.events import ship_new_events

    schema = ("poll_id long, cluster_id string, page_no int, polled_at timestamp, start_time_ms long, "
              "end_time_ms long, status_code int, body string")
    # A made-up poll.
    pages = spark.createDataFrame([_page(1, 1_000_000_000, [{"cluster_id": "c1", "timestamp": 1, "type": "RUNNING"}])], schema)
    state = str(tmp_path / "state")
    ship_new_events(pages, state, "1")
    try:
        ship_new_events(pages, state, "1")
    except Exception:
        return
    raise AssertionError("a run id that already shipped must not ship again")


def test_each_run_ships_what_no_earlier_run_did(spark):
    d = data_dir("sf0.01")
    starts = {}
    for p in pq.read_table(f"{d}/event_pages.parquet").to_pylist():
        starts[p["poll_id"]] = min(p["start_time_ms"], starts.get(p["poll_id"], p["start_time_ms"]))
    want = {}
    for _, poll, cluster, ts, kind in sorted(usable_events(d), key=lambda e: e[:2]):
        want.setdefault((cluster, ts, kind), (poll, ts <= starts[poll] + 600_000))
    rows = cluster_events.event_feed_by_run(spark, d).selectExpr("*", "unix_millis(event_ts) as ms").collect()
    assert len(rows) == len(want)
    assert {(r.cluster_id, r.ms, r.type): (r.poll_id, r.caught_by_reread) for r in rows} == want


def test_stream_treats_the_polls_of_a_micro_batch_one_by_one(spark, tmp_path):
    """Made-up polls: two in the first micro-batch, one in the second. Times are minutes."""
    def page(poll, *minutes):
        events = ",".join(f'{{"cluster_id":"c","timestamp":{m * 60000},"type":"T"}}' for m in minutes)
        return poll, poll, 0, 200, f'{{"events":[{events}]}}'

    schema = "poll_id long, polled_at long, page_no int, status_code int, body string"
    batches = [[page(1, 100, 95), page(2, 100, 89, 91)], [page(3, 91, 95, 92, 120, 100)]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/pages")
        pages = spark.readStream.schema(schema).parquet(f"{tmp_path}/pages")
        stream_events(pages, f"{tmp_path}/events", checkpoint=f"{tmp_path}/checkpoint").awaitTermination()
    found = spark.read.parquet(f"{tmp_path}/events").selectExpr("unix_millis(event_ts) div 60000 as minute", "first_poll_id").collect()
    assert sorted(map(tuple, found)) == [(91, 2), (92, 3), (95, 1), (100, 1), (120, 3)]
