"""Bulk copies between a source schema and the lake, and load-volume reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.sources.workspace import run_folder

COPY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("copied_rows", T.LongType()),
        T.StructField("target_path", T.StringType()),
    ]
)


def base_tables(spark: SparkSession, database: str) -> list[str]:
    """Base tables (not views) of a catalog database."""
    return sorted(t.name for t in spark.catalog.listTables(database) if t.tableType in ("MANAGED", "EXTERNAL"))


def copy_tables_of(
    spark: SparkSession, database: str, target_root: str, exclude: Sequence[str] = (), parallel: int = 4
) -> DataFrame:
    """Copy every base table of ``database`` except ``exclude`` to
    ``target_root/<table>``, replacing what the target held. Up to ``parallel``
    tables copy at once, each as its own parallel Spark job."""
    from concurrent.futures import ThreadPoolExecutor

    def copy(name: str) -> Row:
        src = spark.table(f"{database}.{name}")
        path = f"{target_root.rstrip('/')}/{name}"
        src.write.mode("overwrite").parquet(path)
        return Row(table_name=name, source_rows=src.count(), copied_rows=spark.read.parquet(path).count(),
                   target_path=path)

    names = [n for n in base_tables(spark, database) if n not in exclude]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(copy, names))
    return spark.createDataFrame(rows, COPY_SCHEMA)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                    partitions: int = 8) -> DataFrame:
    """Read one table over JDBC, split into ``partitions`` range reads when a
    numeric partition column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column and bounds:
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(bounds[0]),
                                upperBound=str(bounds[1]), numPartitions=str(partitions))
    return reader.load()


def register_source(
    spark: SparkSession, database: str, source_dir: str, names: Sequence[str], location: str | None = None
) -> None:
    """Expose Parquet extracts of a source system as base tables of a catalog database."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for n in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{n} USING parquet LOCATION '{source_dir}/{n}.parquet'")


SOURCE_TABLES = (
    "member_changes", "account_lines", "account_keys", "ref_codes", "stops", "stop_times", "arrivals",
    "feed_archives", "event_pages", "query_stats", "db_objects", "db_columns",
)


def copy_tables(spark: SparkSession, source_dir: str, exclude: Sequence[str] = ("feed_archives",)) -> DataFrame:
    """Copy the source system's base tables, except archives, into a fresh lake folder."""
    run = run_folder(spark, "copy_tables")
    db = "source_" + run.rsplit("/", 1)[-1][:12]
    register_source(spark, db, source_dir, SOURCE_TABLES, f"{run}/catalog")
    return copy_tables_of(spark, db, f"{run}/lake", exclude)


def load_volume_of(requests: DataFrame) -> DataFrame:
    """Per load request: distinct input files, rows and gigabytes processed.
    ``requests`` holds one row per input record: request_id, input_name, bytes."""
    return requests.groupBy("request_id").agg(
        F.count_distinct("input_name").alias("files"),
        F.count("*").alias("rows"),
        (F.sum("bytes") / F.lit(1e9)).alias("gigabytes"),
    )


def _utc_day(c: str):
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col(c)), "yyyy-MM-dd")


def load_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load requests are the daily landing runs of the account and member
    systems; bytes are the delivered line text (accounts) or record JSON (members)."""
    lines = spark.read.parquet(f"{source_dir}/account_lines.parquet")
    changes = spark.read.parquet(f"{source_dir}/member_changes.parquet")
    a = lines.select(F.concat(F.lit("account-"), _utc_day("landed_at")).alias("request_id"), F.col("file_name").alias("input_name"),
                     (F.octet_length("line") + 1).alias("bytes"))
    rec = F.to_json(F.struct(*[F.col(c) for c in changes.columns if c not in ("file_name", "landed_at")]))
    m = changes.select(F.concat(F.lit("member-"), _utc_day("landed_at")).alias("request_id"), F.col("file_name").alias("input_name"),
                       F.octet_length(rec).alias("bytes"))
    return load_volume_of(a.unionByName(m))
