"""Storage reports against Parquet metadata read directly, and the table inventory."""

import math
import os

import pyarrow.parquet as pq

from lakeloader.plans import storage


def test_row_groups_and_space(spark, sf):
    health = {r.table_name: r for r in storage.row_group_health(spark, sf).collect()}
    space = {r.table_name: r for r in storage.space_used(spark, sf).collect()}
    for name in ("member_changes", "account_lines", "arrivals", "event_pages"):
        path = f"{sf}/{name}.parquet"
        meta = pq.ParquetFile(path).metadata
        rows = [meta.row_group(i).num_rows for i in range(meta.num_row_groups)]
        h = health[name]
        assert h.partition is None
        assert (h.row_groups, h.min_rows, h.max_rows, h.total_rows) == (len(rows), min(rows), max(rows), sum(rows))
        assert h.undersized == sum(r < storage.FULL_ROW_GROUP for r in rows)
        assert h.ideal_row_groups == math.ceil(sum(rows) / storage.FULL_ROW_GROUP)
        data = sum(meta.row_group(i).column(j).total_compressed_size
                   for i in range(meta.num_row_groups) for j in range(meta.num_columns))
        s = space[name]
        assert (s.rows, s.data_bytes, s.total_bytes) == (sum(rows), data, os.path.getsize(path))
        assert s.overhead_bytes == s.total_bytes - s.data_bytes
    assert space["TOTAL"].rows == sum(r.rows for n, r in space.items() if n != "TOTAL")
    assert len(space) == 12


def test_inventory_of_published_layers(spark, sf):
    inv = {r.table_name: r for r in storage.table_inventory(spark, sf).collect()}
    assert set(inv) == {"bronze_accounts", "silver_members", "gold_members"}
    for r in inv.values():
        assert (r.format, r.is_external, r.partition_column, r.partition_column_type, r.partitions) == (
            "parquet", True, "year_month", "int", 1)
    from lakeloader.plans import members

    assert inv["silver_members"].row_count == members.silver_cdc_members(spark, sf).count()


def test_copy_tables_copies_every_base_table_but_the_excluded(spark, sf):
    from lakeloader.plans import transfer

    rows = transfer.copy_tables(spark, sf).collect()
    assert sorted(r.table_name for r in rows) == sorted(n for n in transfer.SOURCE_TABLES if n != "feed_archives")
    assert all(r.source_rows == r.copied_rows > 0 for r in rows)


def test_load_volume_accounts_for_every_delivered_record(spark, sf):
    from lakeloader.plans import transfer

    out = transfer.load_volume(spark, sf).collect()
    lines = spark.read.parquet(f"{sf}/account_lines.parquet").count()
    changes = spark.read.parquet(f"{sf}/member_changes.parquet").count()
    assert sum(r.rows for r in out) == lines + changes
    assert all(r.files >= 1 and r.gigabytes > 0 for r in out)


def test_statistics_cover_every_column(spark, sf):
    rows = storage.table_statistics(spark, sf).collect()
    assert rows and all(r.has_statistics and r.computed_at is not None for r in rows)
    by_name = {r.column_name: r for r in rows}
    assert by_name["change_seq"].null_count == 0
