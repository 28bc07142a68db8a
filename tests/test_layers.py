"""Landing files to bronze and staged silver rows, driven by a table contract."""

from datetime import date, datetime, timezone

from lakeloader.functions.protect import KeyRing, decrypt
from lakeloader.plans.accounts import ACCOUNT, extract_keys, hard_deletes
from lakeloader.plans.layers import bronze_from_files, silver_stage
from lakeloader.contract import RunContext

RUN = RunContext("test-run", datetime(2024, 1, 16, tzinfo=timezone.utc), "account")
# Made-up key for the tests only.
KEYS = KeyRing({"default": bytes(range(32))})


def landing(tmp_path):
    # A made-up landing file: a quoted comma, an empty balance, an operation
    # word, and a line with an extra field.
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "account_20240115093000.csv").write_text(
        "id,name,born,balance,changed,note,operation\n"
        "1,Ann,31/01/1990,10.50,2024-01-15 00:00:00,x,I\n"
        '2,"Lee, Bo",01/02/1985,,2023-07-15 00:00:00,y,update\n'
        "3,Cy,01/03/1970,1.00,2024-01-15 00:00:00,z,I,extra\n"
    )
    return str(folder)


def test_bronze_and_silver_from_a_landing_file(spark, tmp_path):
    bronze, bad = bronze_from_files(spark, landing(tmp_path), ACCOUNT, RUN, KEYS)
    rows = {r.id: r for r in bronze.collect()}
    assert set(rows) == {1, 2}
    assert [r.file_name for r in bad.collect()] == ["account_20240115093000.csv"]
    assert rows[1].source_timestamp == datetime(2024, 1, 15, 9, 30) and rows[1].year_month == 202401
    plain = bronze.select("id", decrypt("name", KEYS.key(), "DET").alias("n"), decrypt("born", KEYS.key(), "NDET").alias("b"))
    assert {r.id: (r.n, r.b) for r in plain.collect()} == {1: ("Ann", "1990-01-31"), 2: ("Lee, Bo", "1985-02-01")}

    staged = {r.id: r for r in silver_stage(bronze, ACCOUNT, RUN, KEYS).collect()}
    assert staged[1].changed_aet == datetime(2024, 1, 15, 11, 0)
    assert staged[2].changed_aet == datetime(2023, 7, 15, 10, 0)
    assert str(staged[2].balance) == "0.00" and staged[2].record_type == "U"
    assert "note" not in silver_stage(bronze, ACCOUNT, RUN, KEYS).columns


def test_key_extract_tombstones(spark, tmp_path):
    bronze, _ = bronze_from_files(spark, landing(tmp_path), ACCOUNT, RUN, KEYS)
    bronze = bronze.withColumnRenamed("file_name", "_f")
    keys = spark.createDataFrame(
        [("account_20240116093000_pk.csv", datetime(2024, 1, 16, 10), "1")], "file_name string, landed_at timestamp, id string"
    )
    out = hard_deletes(bronze, keys).collect()
    assert [(r.id, r.operation, r.changed, r.year_month) for r in out] == [(2, "D", "2024-01-16 10:00:00", 202401)]
    assert extract_keys(keys).count() == 1
    assert date(2024, 1, 16) == out[0].source_timestamp.date()


def test_json_landing_quarantines_unreadable_records(spark, tmp_path):
    from lakeloader.contract import ColumnSpec, FileSpec, TableContract

    contract = TableContract(
        name="member",
        columns=(ColumnSpec("member_id", "bigint", key=True), ColumnSpec("full_name", pii="DET"),
                 ColumnSpec("balance", "decimal(12,2)")),
        file=FileSpec(extension="json"),
    )
    folder = tmp_path / "json"
    folder.mkdir()
    # Made-up records; the second line is cut off.
    (folder / "member_cdc_000_20240101060000.json").write_text(
        '{"member_id": 1, "full_name": "Ann", "balance": "10.50"}\n{"member_id": 2, "full_na\n'
    )
    bronze, bad = bronze_from_files(spark, str(folder), contract, RUN, KEYS)
    rows = bronze.collect()
    assert [(r.member_id, str(r.balance)) for r in rows] == [(1, "10.50")]
    assert rows[0].source_timestamp == datetime(2024, 1, 1, 6, 0)
    assert bad.count() == 1


def test_key_extract_from_a_landing_file(spark, tmp_path):
    from lakeloader.plans.layers import read_key_extract

    folder = tmp_path / "keys"
    folder.mkdir()
    # A made-up key extract with a repeated id and an invalid one.
    (folder / "account_20240116093000_pk.csv").write_text("id\n1\n1\nx\n")
    got = read_key_extract(spark, str(folder), ACCOUNT)
    from collections import Counter

    name = "account_20240116093000_pk.csv"
    assert Counter((r.file_name, r.id) for r in got.collect()) == Counter({(name, 1): 2, (name, None): 1})
