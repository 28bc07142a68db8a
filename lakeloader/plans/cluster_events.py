"""Cluster-event feed: pages returned by an event API poller, turned into a
deduplicated, shipped event log and a per-poll report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.operators.events import (
    EVENT_ID,
    LATENESS_MS,
    dedupe_events,
    emit_within_watermark,
    page_events,
    parse_pages,
    ship_events,
    skipped_pages,
)


def read_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages of the poller; a page row delivered twice counts once."""
    return spark.read.parquet(f"{source_dir}/event_pages.parquet").dropDuplicates()


def cluster_event_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event once over all polls, with its first poll and its JSON form."""
    events = page_events(parse_pages(read_pages(spark, source_dir)))
    shipped = ship_events(dedupe_events(events))
    return shipped.select(
        "cluster_id", "event_ts", "type", "event_time_text", "details_json",
        F.col("poll_id").alias("first_poll_id"), "event_json",
    )


def event_feed_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which poll ships which events, when every poll is one run and ships what
    no earlier run did. ``caught_by_reread`` marks events of an earlier window
    that only the re-read of its last ten minutes found."""
    pages = parse_pages(read_pages(spark, source_dir))
    shipped = ship_events(dedupe_events(page_events(pages), order=("polled_at", "poll_id", "page_no")))
    windows = pages.groupBy("poll_id").agg(F.min("start_time_ms").alias("window_start_ms"))
    return shipped.join(windows, "poll_id").select(
        "poll_id", "cluster_id", "event_ts", "type", "event_time_text",
        (F.col("timestamp") <= F.col("window_start_ms") + LATENESS_MS).alias("caught_by_reread"),
    )


def skipped_event_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return skipped_pages(parse_pages(read_pages(spark, source_dir)))


def cluster_event_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events as a stream with one micro-batch per poll would emit them: late
    events behind a 10-minute event-time watermark dropped, each id once."""
    pages = parse_pages(read_pages(spark, source_dir))
    polls = pages.select("poll_id", "polled_at").distinct()
    out = ship_events(emit_within_watermark(page_events(pages), polls))
    return out.select(
        "cluster_id", "event_ts", "type", "event_time_text", F.col("poll_id").alias("first_poll_id")
    )


def event_poll_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per poll: pages, failed pages, events received, events an earlier poll
    already delivered, the window start and the new watermark."""
    pages = parse_pages(read_pages(spark, source_dir))
    per_poll = pages.groupBy("poll_id").agg(
        F.count_distinct("cluster_id", "page_no").alias("pages"),
        F.count_distinct(F.when(~F.col("usable"), F.struct("cluster_id", "page_no"))).alias("failed_pages"),
        F.min("start_time_ms").alias("window_start_ms"),
        F.max("end_time_ms").alias("new_watermark_ms"),
    )
    events = page_events(pages)
    first = events.groupBy(*EVENT_ID).agg(F.min(F.struct("polled_at", "poll_id")).alias("_first"))
    first = first.select("_first", *[F.col(c).alias(f"_{c}") for c in EVENT_ID])
    ev = events.join(first, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_ID])
    repeated = F.struct("polled_at", "poll_id") > F.col("_first")
    counts = ev.groupBy("poll_id").agg(F.count("*").alias("events"), F.count_if(repeated).alias("repeated_events"))
    out = per_poll.join(counts, "poll_id", "left")
    return out.select(
        "poll_id", "pages", "failed_pages",
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("repeated_events", F.lit(0)).alias("repeated_events"),
        "window_start_ms", "new_watermark_ms",
    )
