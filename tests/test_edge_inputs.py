"""Inputs at the edges of what sources, streams and reports must take. All made up for these tests."""

import io
import json
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeloader.contract import FileSpec
from lakeloader.functions.protect import KeyRing
from lakeloader.operators.conform import split_refresh
from lakeloader.operators.events import ship_events
from lakeloader.operators.history import LAST_IS_INSERT, load_all
from lakeloader.operators.lookups import duplicate_keys
from lakeloader.plans import members
from lakeloader.plans.storage import row_group_health_of, space_used_of
from lakeloader.sources.api import read_json_api
from lakeloader.sources.archives import expand_archives
from lakeloader.sources.delimited import field_count
from lakeloader.sources.footers import row_groups
from tests.conftest import data_dir


def test_an_api_request_may_have_very_many_pages(spark):
    def fetch(request, token):
        page = int(token or 0)
        return 200, json.dumps({"next_page": str(page + 1)} if page < 10_020 else {})

    pages = read_json_api(spark.createDataFrame([("a",)], "request_id string"), fetch)
    assert pages.select("page_no").distinct().count() == 10_021


def test_a_repeated_page_token_fails_instead_of_paging_for_ever(spark):
    pages = read_json_api(spark.createDataFrame([("a",)], "request_id string"), lambda r, t: (200, '{"next_page":"x"}'))
    with pytest.raises(Exception, match="was given before"):
        pages.collect()


def test_fields_are_counted_in_long_values_and_around_stray_quotes(spark):
    lines = ['1,"' + 'x, \\" ' * 200_000 + '",3', '2,a"b,c,d,y"z,I', '"a,b",,"c"', 'a', '"open,b']
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = df.select("i", field_count("line", FileSpec()).cast("int").alias("n")).orderBy("i").collect()
    assert [r.n for r in got] == [3, 6, 3, 1, 2]


def test_one_damaged_member_gives_one_error_and_no_members(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("good.txt", "fine\n")
        zf.writestr("bad.txt", "text " * 500)
    data = bytearray(buf.getvalue())
    at = data.index(b"bad.txt") + len("bad.txt")
    data[at : at + 12] = b"\xff" * 12
    df = spark.createDataFrame([("p", "a.zip", "f", bytes(data))], "prefix string, archive_path string, folder string, content binary")
    (row,) = expand_archives(df).collect()
    assert row.error and row.member_name is None


def test_event_details_may_be_plain_text(spark):
    df = spark.createDataFrame([("c", 1, "T", "plain text"), ("c", 2, "T", '{"a":1}')], "cluster_id string, timestamp long, type string, details_json string")
    got = [json.loads(r.event_json)["details"] for r in ship_events(df).orderBy("timestamp").collect()]
    assert got == ["plain text", {"a": 1}]


def test_keys_of_several_parts_stay_apart(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("d", "e"), ("d", "e")], "x string, y string")
    assert [(r.key_text, r.rows) for r in duplicate_keys(df, ["x", "y"], [], "t").collect()] == [("d|e", 2)]


def test_files_without_rows_count_as_space(spark, tmp_path):
    folder = tmp_path / "t.parquet"
    folder.mkdir()
    table = pa.table({"a": [1, 2]})
    pq.write_table(table, folder / "full.parquet")
    with pq.ParquetWriter(folder / "empty.parquet", table.schema):
        pass
    size = sum(f.stat().st_size for f in folder.iterdir())
    groups = row_groups(spark, {"t": str(folder)})
    assert {r.table_name: r.total_bytes for r in space_used_of(groups).collect()} == {"t": size, "TOTAL": size}
    assert row_group_health_of(groups).first().row_groups == 1


def test_a_missing_key_is_an_error():
    with pytest.raises(KeyError, match="no key 'retail'"):
        KeyRing({"default": bytes(32)}).key("retail")


def test_every_refreshed_version_names_its_run(spark):
    ordinary, refresh = split_refresh(members.read_changes(spark, data_dir("sf0.001")))
    base = load_all(members.stage_members(ordinary), members.SPEC, LAST_IS_INSERT, members.STAMP)
    out = members.apply_refresh(base, members.stage_members(refresh), stamp=members.LATER)
    runs = {r[0] for r in out.select("process_instance_id").distinct().collect()}
    assert runs == {members.STAMP.run_id, members.LATER.run_id}
    assert out.where("update_process_instance_id is null or record_insert_dttm is null").isEmpty()
