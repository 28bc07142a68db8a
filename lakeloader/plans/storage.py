"""Storage reports over lake tables: row-group health, space used, table
inventory and column statistics."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.sources.footers import row_groups
from lakeloader.sources.sinks import overwrite_table, register_table
from lakeloader.sources.workspace import run_folder

FULL_ROW_GROUP = 1_048_576


def row_group_health_of(groups: DataFrame, target: int = FULL_ROW_GROUP) -> DataFrame:
    """Per table and partition: row groups and their sizes against a full row group."""
    return groups.where("row_group is not null").groupBy("table_name", "partition").agg(
        F.count("*").alias("row_groups"),
        F.min("rows").alias("min_rows"),
        F.max("rows").alias("max_rows"),
        F.avg("rows").alias("avg_rows"),
        F.count_if(F.col("rows") < target).alias("undersized"),
        F.sum("rows").alias("total_rows"),
        F.ceil(F.sum("rows") / F.lit(target)).cast("bigint").alias("ideal_row_groups"),
    )


def _tables(source_dir: str, names: list[str]) -> dict[str, str]:
    return {n: f"{source_dir}/{n}.parquet" for n in names}


def row_group_health(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["member_changes", "account_lines", "arrivals", "event_pages"]
    return row_group_health_of(row_groups(spark, _tables(source_dir, names)))


def space_used_of(groups: DataFrame) -> DataFrame:
    """Rows, data bytes (compressed column chunks), overhead and total bytes per
    table, plus a TOTAL row."""
    files = groups.select("table_name", "path", "file_bytes").distinct().groupBy("table_name").agg(
        F.sum("file_bytes").alias("total_bytes")
    )
    data = groups.groupBy("table_name").agg(F.sum("rows").alias("rows"), F.sum("compressed_bytes").alias("data_bytes"))
    per = data.join(files, "table_name").withColumn("overhead_bytes", F.col("total_bytes") - F.col("data_bytes"))
    cols = ["rows", "data_bytes", "overhead_bytes", "total_bytes"]
    total = per.agg(*[F.sum(c).alias(c) for c in cols]).withColumn("table_name", F.lit("TOTAL"))
    out = per.select("table_name", *cols).unionByName(total.select("table_name", *cols))
    return out.select("table_name", *[F.col(c).cast("bigint").alias(c) for c in cols])


def space_used(spark: SparkSession, source_dir: str) -> DataFrame:
    names = [
        "member_changes", "account_lines", "account_keys", "arrivals", "stop_times", "stops", "event_pages",
        "query_stats", "db_objects", "db_columns", "feed_archives",
    ]
    return space_used_of(row_groups(spark, _tables(source_dir, names)))


INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("is_external", T.BooleanType()),
        T.StructField("partition_column", T.StringType()),
        T.StructField("partition_column_type", T.StringType()),
        T.StructField("partitions", T.LongType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def table_inventory_of(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Format, external flag, partition column and type, partition and row counts
    of catalog tables (one catalog lookup and two aggregates per table)."""
    rows = []
    for name in tables:
        meta = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        parts = [c for c in spark.catalog.listColumns(name) if c.isPartition]
        pcol = parts[0].name if parts else None
        ptype = parts[0].dataType if parts else None
        stats = spark.table(name).agg(
            F.count("*").alias("n"), (F.count_distinct(F.col(pcol)) if pcol else F.lit(0)).alias("p")
        ).first()
        rows.append(Row(
            table_name=name.split(".")[-1], format=(meta.get("Provider") or "").lower(),
            is_external=(meta.get("Type") or "").upper() == "EXTERNAL", partition_column=pcol,
            partition_column_type=ptype, partitions=int(stats["p"]), row_count=int(stats["n"]),
        ))
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def publish_layer_tables(spark: SparkSession, source_dir: str) -> tuple[str, list[str]]:
    """Write bronze accounts, silver members and gold members as partitioned
    Parquet tables in a fresh folder and register them in a fresh database."""
    from lakeloader.plans import accounts, members

    folder = run_folder(spark, "layers")
    db = "lakeloader_" + folder.rsplit("/", 1)[-1][:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{folder}/catalog'")
    layers = {
        "bronze_accounts": accounts.bronze_load_accounts(spark, source_dir),
        "silver_members": members.silver_cdc_members(spark, source_dir),
        "gold_members": members.gold_delta_members(spark, source_dir),
    }
    names = []
    for name, df in layers.items():
        path = f"{folder}/{name}"
        overwrite_table(df, path)
        register_table(spark, f"{db}.{name}", path, spark.read.parquet(path))
        names.append(f"{db}.{name}")
    return db, names


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    _, names = publish_layer_tables(spark, source_dir)
    return table_inventory_of(spark, names)


STATS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("has_statistics", T.BooleanType()),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("min_value", T.StringType()),
        T.StructField("max_value", T.StringType()),
        T.StructField("computed_at", T.TimestampType()),
    ]
)


def compute_statistics(spark: SparkSession, table: str) -> None:
    """Column statistics for the cost-based optimizer, stamped with their time."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('lakeloader.statistics_at' = '{int(time.time() * 1000)}')")


def statistics_report(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Per column: whether statistics exist, their values, and since when."""
    from datetime import datetime, timezone

    rows = []
    for table in tables:
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        at = props.get("lakeloader.statistics_at")
        when = datetime.fromtimestamp(int(at) / 1000, tz=timezone.utc) if at else None
        for col in spark.catalog.listColumns(table):
            if col.isPartition:
                continue
            info = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE EXTENDED {table} `{col.name}`").collect()}

            def num(k):
                v = info.get(k)
                return int(v) if v not in (None, "NULL") else None

            has = info.get("distinct_count") not in (None, "NULL")
            rows.append(Row(
                table_name=table.split(".")[-1], column_name=col.name, data_type=col.dataType, has_statistics=has,
                distinct_count=num("distinct_count"), null_count=num("num_nulls"),
                min_value=None if info.get("min") in (None, "NULL") else info.get("min"),
                max_value=None if info.get("max") in (None, "NULL") else info.get("max"),
                computed_at=when if has else None,
            ))
    return spark.createDataFrame(rows, STATS_SCHEMA)


def table_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver members, compute column statistics, and report them."""
    from lakeloader.plans import members

    folder = run_folder(spark, "statistics")
    db = "lakeloader_" + folder.rsplit("/", 1)[-1][:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{folder}/catalog'")
    path = f"{folder}/silver_members"
    overwrite_table(members.silver_cdc_members(spark, source_dir), path)
    name = f"{db}.silver_members"
    register_table(spark, name, path, spark.read.parquet(path))
    compute_statistics(spark, name)
    return statistics_report(spark, [name])
