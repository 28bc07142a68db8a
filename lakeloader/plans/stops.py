"""Transit lookups: enrich observed arrivals from stop and timetable files.

Stops come as a main and a backup file; the main row wins whole and the
backup only supplies missing stops. Timetable rows are keyed by trip and stop
sequence. Keys match as exact text, so '5' does not match '05'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.operators.lookups import duplicate_keys, lookup, lookup_misses, one_per_key, sample_keys, with_backup
from lakeloader.sources.archives import expand_archives, latest_archives

STOP_VALUES = ("stop_name", "stop_lat", "stop_lon")
TIMETABLE_VALUES = ("arrival_time", "departure_time", "stop_id")


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def require_columns(df: DataFrame, cols: list[str], what: str) -> DataFrame:
    """Fail when a lookup file lacks a key column."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks key column(s) {missing}")
    return df


def merged_stop_lookup(stops: DataFrame) -> DataFrame:
    """One row per stop_id: the main feed's row (smallest values when the id
    repeats in the file) or, for ids only in the backup, the backup's row."""
    require_columns(stops, ["stop_id"], "stop lookup")
    per_file = one_per_key(stops, ["stop_id"], STOP_VALUES, within=["feed"])
    main = per_file.filter(F.col("feed") == "main")
    backup = per_file.filter(F.col("feed") == "backup")
    return with_backup(main, backup, ["stop_id"])


def merged_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    return merged_stop_lookup(_read(spark, source_dir, "stops")).select("stop_id", *STOP_VALUES, "feed")


def export_lookup(df: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write a lookup as CSV with a header; an existing folder is only
    replaced when asked to."""
    df.write.mode("overwrite" if replace else "errorifexists").option("header", True).csv(path)


def stop_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals with the attributes of their stop, or NOT FOUND."""
    arrivals = _read(spark, source_dir, "arrivals")
    table = merged_stop_lookup(_read(spark, source_dir, "stops"))
    out = lookup(arrivals, table, ["stop_id"], {c: c for c in STOP_VALUES})
    return out.select("arrival_id", "stop_id", *STOP_VALUES, "matched")


def timetable_lookup(stop_times: DataFrame) -> DataFrame:
    """One timetable row per (trip_id, stop_sequence): the smallest
    (arrival_time, departure_time, stop_id) when a key repeats."""
    require_columns(stop_times, ["trip_id", "stop_sequence"], "timetable")
    return one_per_key(stop_times, ["trip_id", "stop_sequence"], TIMETABLE_VALUES)


def stop_time_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    arrivals = _read(spark, source_dir, "arrivals")
    table = timetable_lookup(_read(spark, source_dir, "stop_times"))
    out = lookup(
        arrivals,
        table,
        ["trip_id", "stop_sequence"],
        {"arrival_time": "scheduled_arrival", "departure_time": "scheduled_departure", "stop_id": "scheduled_stop_id"},
    )
    return out.select(
        "arrival_id", "trip_id", "stop_sequence", "scheduled_arrival", "scheduled_departure", "scheduled_stop_id",
        "matched",
    )


def seconds_late(observed: F.Column, scheduled: F.Column) -> F.Column:
    """Seconds from the scheduled time of day (HH:MM:SS, may pass 24:00) to the
    observed one (UTC), at most half a day either way; NULL if unreadable."""
    parts = F.split(F.when(scheduled.rlike("^[0-9]{2}:[0-5][0-9]:[0-5][0-9]$"), scheduled), ":")
    planned = parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + parts[2].cast("int")
    return F.pmod(F.unix_seconds(observed) - planned + 43_200, F.lit(86_400)) - 43_200


def stop_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late vehicles arrive at each scheduled stop. Arrivals without a
    timetable row share the stop NOT FOUND."""
    arrivals = one_per_key(
        _read(spark, source_dir, "arrivals").select("arrival_id", "trip_id", "stop_sequence", "observed_at"),
        ["arrival_id"], ["trip_id", "stop_sequence", "observed_at"],
    )
    table = timetable_lookup(_read(spark, source_dir, "stop_times"))
    timed = lookup(arrivals, table, ["trip_id", "stop_sequence"], {"arrival_time": "scheduled_arrival", "stop_id": "scheduled_stop_id"})
    delay = timed.withColumn("delay", seconds_late(F.col("observed_at"), F.col("scheduled_arrival")))
    per_stop = delay.groupBy("scheduled_stop_id").agg(
        F.count("*").alias("arrivals"), F.avg("delay").alias("mean_delay"),
        F.percentile("delay", F.lit(0.5)).alias("median_delay"), F.max("delay").alias("max_delay"),
    )
    names = merged_stop_lookup(_read(spark, source_dir, "stops")).withColumnRenamed("stop_id", "scheduled_stop_id")
    named = lookup(per_stop, names, ["scheduled_stop_id"], {"stop_name": "stop_name"})
    return named.select("scheduled_stop_id", "stop_name", "arrivals", "mean_delay", "median_delay", "max_delay")


def lookup_misses_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per stop_id that no stop file (main or backup) knows."""
    return lookup_misses(_read(spark, source_dir, "arrivals"), _read(spark, source_dir, "stops"), "stop_id")


def valid_stop_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five valid stop ids, shown next to the miss report."""
    return sample_keys(_read(spark, source_dir, "stops"), "stop_id")


def duplicate_lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys repeated within a lookup file, for both lookups."""
    stops = _read(spark, source_dir, "stops")
    times = _read(spark, source_dir, "stop_times")
    a = duplicate_keys(stops, ["stop_id"], [F.col("file_name")], "stops")
    b = duplicate_keys(
        times, ["trip_id", "stop_sequence"], [F.lit(None).cast("string").alias("file_name")], "stop_times"
    )
    cols = ["lookup", "file_name", "key_text", "rows", "distinct_rows"]
    return a.select(*cols).unionByName(b.select(*cols))


def restore_lookup_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of the latest feed archive of each folder, with where they restore to."""
    listing = _read(spark, source_dir, "feed_archives")
    members = expand_archives(latest_archives(listing)).filter(F.col("error").isNull())
    return members.select(
        "prefix", "archive_path", "folder", "member_name",
        F.concat_ws("/", "folder", "member_name").alias("target_path"), "member_bytes", "lines",
    )


def unreadable_feed_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chosen archives that could not be unpacked, with the error."""
    listing = _read(spark, source_dir, "feed_archives")
    return expand_archives(latest_archives(listing)).filter(F.col("error").isNotNull()).select(
        "prefix", "archive_path", "error"
    )
