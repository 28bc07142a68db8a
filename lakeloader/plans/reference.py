"""Reference data: source applications, reference types and their codes.

A reference-data feed lists codes per (source application, reference type).
Applications and types go to two dimension tables that only ever gain rows;
codes go to a gold table as type-2 history keyed by application, type and
code key, with digest links to both dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.functions.hashing import key_hash, row_hash
from lakeloader.functions.timeparse import utc_wall, wall_literal
from lakeloader.operators.history import FIRST_IS_INSERT, HistorySpec, close_intervals, collapse_repeats

DIMENSION_START = datetime(1900, 1, 1)
CODE_KEY = ("src_app_nm", "rfrnc_type_cd", "rfrnc_type_nm", "rfrnc_cd_key")
CODE_SPEC = HistorySpec(key=CODE_KEY, tiebreak=("_payload_text",), state=("row_hash",), split=None)
DIMENSION_COLUMNS = [
    "dimension", "src_app_nm", "type_nm", "type_cd", "short_dsc", "long_dsc", "source_app_name",
    "effective_dttm", "record_type", "is_current",
]


def read_ref_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/ref_codes.parquet")


def collapse_descriptions(df: DataFrame, keys: list[str], short: str, long: str) -> DataFrame:
    """One row per key with the smallest short and long description; a NULL
    long description counts as empty text."""
    return df.groupBy(*keys).agg(
        F.min(short).alias("short_dsc"), F.min(F.coalesce(F.col(long), F.lit(""))).alias("long_dsc")
    )


def insert_if_absent(target: DataFrame | None, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add rows whose natural key the target lacks; existing rows never change."""
    if target is None:
        return rows
    return target.unionByName(rows.join(target.select(*keys), keys, "left_anti"))


def _audit(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "effective_dttm": wall_literal(DIMENSION_START),
            "record_type": F.lit("I"),
            "is_current": F.lit(True),
        }
    )


def application_rows(feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One row per application of ``feed``, and per value of the columns ``per``."""
    apps = collapse_descriptions(feed, ["src_app_nm", *per], "src_app_shrt_dsc", "src_app_long_dsc")
    return _audit(
        apps.select(
            F.lit("Src_App").alias("dimension"),
            "src_app_nm",
            F.lit(None).cast("string").alias("type_nm"),
            F.lit(None).cast("string").alias("type_cd"),
            "short_dsc",
            "long_dsc",
            F.col("src_app_nm").alias("source_app_name"),
            key_hash(["src_app_nm"]).alias("pk_hash"),
            *per,
        )
    )


def type_rows(feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One row per type of ``feed``, and per value of the columns ``per``."""
    types = collapse_descriptions(feed, ["rfrnc_type_nm", "rfrnc_type_cd", *per], "rfrnc_type_shrt_dsc", "rfrnc_type_long_dsc")
    return _audit(
        types.select(
            F.lit("Rfrnc_Type").alias("dimension"),
            F.lit(None).cast("string").alias("src_app_nm"),
            F.col("rfrnc_type_nm").alias("type_nm"),
            F.col("rfrnc_type_cd").alias("type_cd"),
            "short_dsc",
            "long_dsc",
            F.lit("Common").alias("source_app_name"),
            key_hash(["rfrnc_type_nm", "rfrnc_type_cd"]).alias("pk_hash"),
            *per,
        )
    )


def reference_dimensions_of(feed: DataFrame, apps: DataFrame | None = None, types: DataFrame | None = None) -> DataFrame:
    """Both dimensions after adding unseen applications and types of ``feed``."""
    a = insert_if_absent(apps, application_rows(feed), ["pk_hash"])
    t = insert_if_absent(types, type_rows(feed), ["pk_hash"])
    return a.unionByName(t)


def reference_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reference_dimensions_of(read_ref_codes(spark, source_dir)).select(*DIMENSION_COLUMNS)


def pad_parameters(df: DataFrame, width: int, prefix: str = "rfrnc_cd_vl_prmtr_") -> DataFrame:
    """Fit parameter columns ``<prefix>1..width`` to the target width; absent ones are NULL."""
    have = [c for c in df.columns if c.startswith(prefix)]
    add = {f"{prefix}{i}": F.lit(None).cast("string") for i in range(1, width + 1) if f"{prefix}{i}" not in have}
    drop = [c for c in have if int(c[len(prefix):]) > width]
    return df.withColumns(add).drop(*drop) if add or drop else df


def code_history(feed: DataFrame, width: int = 3) -> DataFrame:
    """Reference codes as type-2 history loaded at once: repeats of the
    previous payload collapse, first version I, later U."""
    d = pad_parameters(feed, width)
    params = [f"rfrnc_cd_vl_prmtr_{i}" for i in range(1, width + 1)]
    payload = ["stndrd_rfrnc_cd_vl", *params]
    d = d.withColumns(
        {
            "effective_dttm": utc_wall("effective_dttm"),
            "stndrd_rfrnc_cd_vl": F.coalesce(F.col("stndrd_rfrnc_cd_vl"), F.lit("")),
            "row_hash": row_hash(payload),
            "is_delete": F.lit(False),
            "_payload_text": F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in payload]),
            "pk_hash": key_hash(list(CODE_KEY)),
            "app_key": key_hash(["src_app_nm"]),
            "type_key": key_hash(["rfrnc_type_nm", "rfrnc_type_cd"]),
        }
    )
    kept = collapse_repeats(d, CODE_SPEC)
    return close_intervals(kept, CODE_SPEC, FIRST_IS_INSERT).drop("_payload_text")


def reference_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    hist = code_history(read_ref_codes(spark, source_dir))
    return hist.select(
        *CODE_KEY, "effective_dttm", "expiry_dttm", "record_type", "is_current",
        "rfrnc_cd_vl_prmtr_1", "rfrnc_cd_vl_prmtr_2", "rfrnc_cd_vl_prmtr_3", "stndrd_rfrnc_cd_vl", "app_key", "type_key",
    )


def first_described(feed: DataFrame, rows_of: Callable[[DataFrame, Sequence[str]], DataFrame]) -> DataFrame:
    """Dimension rows after loading ``feed`` month by month (UTC, by effective
    time) into a dimension that only ever gains rows: each name keeps the
    description of the first month that has it. All months are read at once."""
    month = F.date_format(utc_wall("effective_dttm"), "yyyyMM").cast("int")
    rows = rows_of(feed.withColumn("_month", month), ["_month"])
    row = F.struct(*[F.col(c) for c in rows.columns if c not in ("pk_hash", "_month")])
    return rows.groupBy("pk_hash").agg(F.min_by(row, "_month").alias("_row")).select("pk_hash", "_row.*")


def reference_code_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current code with the descriptions of its application and type."""
    feed = read_ref_codes(spark, source_dir)
    codes = code_history(feed).filter("is_current")
    apps = first_described(feed, application_rows).select(
        F.col("pk_hash").alias("app_key"), F.col("short_dsc").alias("app_short_dsc"), F.col("long_dsc").alias("app_long_dsc"))
    types = first_described(feed, type_rows).select(
        F.col("pk_hash").alias("type_key"), F.col("short_dsc").alias("type_short_dsc"), F.col("long_dsc").alias("type_long_dsc"))
    return codes.join(apps, "app_key").join(types, "type_key").select(
        *CODE_KEY, "effective_dttm", "rfrnc_cd_vl_prmtr_1", "app_short_dsc", "app_long_dsc", "type_short_dsc", "type_long_dsc")
