"""Sources: paged JSON APIs, archives and lookup files."""

import io
import json
import zipfile

from lakeloader.operators.lookups import read_lookup
from lakeloader.sources.api import read_json_api
from lakeloader.sources.archives import expand_archives, latest_archives


def fake_fetch(request, token):
    # A made-up two-page API: page 0 points to page 1; one endpoint fails.
    if request["request_id"] == "bad":
        return 429, '{"error_code":"REQUEST_LIMIT_EXCEEDED"}'
    if token is None:
        return 200, json.dumps({"events": [{"timestamp": 1}], "next_page": "p1"})
    return 200, json.dumps({"events": [{"timestamp": 2}]})


def test_api_pages_follow_next_page(spark):
    req = spark.createDataFrame([("a",), ("bad",)], "request_id string")
    pages = read_json_api(req, fake_fetch, keep_errors=True)
    got = sorted((r.request_id, r.page_no, r.status_code) for r in pages.collect())
    assert got == [("a", 0, 200), ("a", 1, 200), ("bad", 0, 429)]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_latest_archive_per_prefix_and_unpack(spark):
    from datetime import datetime

    listing = spark.createDataFrame(
        [
            ("g/a/20240101T101500 Static GTFS.zip", datetime(2024, 1, 1), 1, _zip({"stops.txt": "a\nb\n"})),
            ("g/a/20240105T101500 Static GTFS.zip", datetime(2024, 1, 5), 1, _zip({"stops.txt": "a\n", "x.txt": "q"})),
            ("g/a/README.txt", datetime(2024, 1, 5), 1, b"not a zip"),
            ("g/b/20240107T000000 Static GTFS.zip", datetime(2024, 1, 7), 1, b"PK\x03\x04truncated"),
        ],
        "path string, modification_time timestamp, length long, content binary",
    )
    out = expand_archives(latest_archives(listing)).collect()
    good = sorted((r.folder, r.member_name, r.member_bytes, r.lines) for r in out if r.error is None)
    assert good == [("g/a/20240105 Static GTFS", "stops.txt", 2, 1), ("g/a/20240105 Static GTFS", "x.txt", 1, 0)]
    assert [r.archive_path for r in out if r.error is not None] == ["g/b/20240107T000000 Static GTFS.zip"]


def test_lookup_file_requires_its_keys(spark, tmp_path):
    p = tmp_path / "stops.csv"
    p.write_text("stop_id,stop_name\n0000001,Main St\n")
    df = read_lookup(spark, str(p), ["stop_id"])
    assert df.first().stop_id == "0000001"
    try:
        read_lookup(spark, str(p), ["trip_id"])
    except ValueError:
        return
    raise AssertionError("a missing key column must fail")


def test_merged_lookup_round_trips_through_csv(spark, sf, tmp_path):
    from lakeloader.plans import stops

    merged = stops.merged_stops(spark, sf)
    target = str(tmp_path / "merged_stops")
    stops.export_lookup(merged, target)
    back = read_lookup(spark, target, ["stop_id"]).select(*merged.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, merged.collect()))
    try:
        stops.export_lookup(merged, target)
    except Exception:
        return
    raise AssertionError("an existing lookup folder must not be replaced unless asked")
