"""Polled event feeds: page parsing, late-event allowance, exactly-once
emission across polls and shipping as JSON.

A poller asks an API for events in a time window, page by page. Each poll
re-reads from a lateness allowance before the stored watermark, so events
repeat across polls; an event's identity is (entity, timestamp, type) taken
from the event itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloader.functions.timeparse import utc_wall

PAGE_SCHEMA = (
    "struct<events: array<struct<cluster_id: string, timestamp: bigint, type: string, details: string>>,"
    " total_count: bigint, next_page: string>"
)
EVENT_ID = ("cluster_id", "timestamp", "type")
LATENESS_MS = 10 * 60 * 1000


def parse_pages(pages: DataFrame, body: str = "body", status: str = "status_code") -> DataFrame:
    """Add ``page`` (the parsed body) and ``usable``: status 200 and a JSON
    object with an events array."""
    parsed = pages.withColumn("page", F.from_json(F.col(body), PAGE_SCHEMA))
    return parsed.withColumn(
        "usable", F.coalesce((F.col(status) == 200) & F.col("page.events").isNotNull(), F.lit(False))
    )


def skipped_pages(parsed: DataFrame) -> DataFrame:
    """Pages that cannot be used: an error status or a body that does not parse."""
    return parsed.filter(~F.col("usable")).select("poll_id", "cluster_id", "page_no", "status_code")


def page_events(parsed: DataFrame, keep: Sequence[str] = ("poll_id", "polled_at", "page_no")) -> DataFrame:
    """One row per event occurrence in usable pages (entity, epoch-ms time,
    type, details JSON) with the page's ``keep`` columns."""
    ev = parsed.filter("usable").select(*keep, F.explode("page.events").alias("e"))
    return ev.select(
        *keep,
        F.col("e.cluster_id").alias("cluster_id"),
        F.col("e.timestamp").alias("timestamp"),
        F.col("e.type").alias("type"),
        F.col("e.details").alias("details_json"),
    )


def event_time_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` in UTC on a 24-hour clock, seconds truncated."""
    return F.date_format(utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def events_since(events: DataFrame, watermark_ms: int, end_ms: int | None = None, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Events a poll should read: from the lateness allowance before the stored
    watermark up to the window's end."""
    cond = F.col("timestamp") >= F.lit(watermark_ms - lateness_ms)
    if end_ms is not None:
        cond = cond & (F.col("timestamp") <= F.lit(end_ms))
    return events.filter(cond)


def dedupe_events(events: DataFrame, seen: DataFrame | None = None, order: Sequence[str] = ("poll_id", "page_no")) -> DataFrame:
    """Each event id once: the first occurrence in ``order``, less ids already
    emitted (``seen``) by earlier runs. An aggregate, so repeats are merged
    map-side before the shuffle."""
    first = F.min_by(F.struct(*[F.col(c) for c in events.columns]), F.struct(*[F.col(c) for c in order]))
    once = events.groupBy(*EVENT_ID).agg(first.alias("_e")).select("_e.*")
    if seen is not None:
        known = seen.select(*[F.col(c).alias(f"_seen_{c}") for c in EVENT_ID])
        once = once.join(known, [F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in EVENT_ID], "left_anti")
    return once


def ship_events(events: DataFrame) -> DataFrame:
    """The event as one JSON document, its epoch-ms time replaced by UTC text.
    Details that are no JSON stay as text."""
    ts = F.timestamp_millis(F.col("timestamp"))
    doc = F.struct(
        F.col("cluster_id"),
        event_time_text(ts).alias("timestamp"),
        F.col("type"),
        F.coalesce(F.try_parse_json("details_json"), F.col("details_json").cast("variant")).alias("details"),
    )
    return events.withColumns({"event_ts": ts, "event_time_text": event_time_text(ts), "event_json": F.to_json(doc)})


def poll_watermarks(events: DataFrame, polls: DataFrame, lateness_ms: int = LATENESS_MS, greatest_ms: int | None = None) -> DataFrame:
    """Per poll, the event-time watermark in force before it: the greatest
    event time of all earlier polls (by polled_at, poll_id) less the allowance.
    ``greatest_ms`` is that of polls before all these.

    The window runs over the per-poll maxima, one row per poll."""
    per_poll = polls.join(
        events.groupBy("poll_id").agg(F.max("timestamp").alias("_mx")), "poll_id", "left"
    )
    w = Window.orderBy("polled_at", "poll_id").rowsBetween(Window.unboundedPreceding, -1)
    greatest = F.greatest(F.max("_mx").over(w), F.lit(greatest_ms).cast("bigint"))
    return per_poll.withColumn("watermark_ms", greatest - F.lit(lateness_ms)).drop("_mx")


def emit_within_watermark(
    events: DataFrame, polls: DataFrame, lateness_ms: int = LATENESS_MS, seen: DataFrame | None = None, greatest_ms: int | None = None
) -> DataFrame:
    """Every poll on its own, in order: events older than the watermark are
    dropped, the first remaining occurrence of an id is emitted, later ones are
    dropped. ``seen`` and ``greatest_ms`` are the ids emitted by the polls before
    these and their greatest event time."""
    wm = poll_watermarks(events, polls, lateness_ms, greatest_ms)
    ev = events.join(wm.select("poll_id", "watermark_ms", F.col("polled_at").alias("_pa")), "poll_id")
    on_time = ev.filter(F.col("watermark_ms").isNull() | (F.col("timestamp") >= F.col("watermark_ms")))
    return dedupe_events(on_time, seen, order=("_pa", "poll_id", "page_no"))


def ship_new_events(pages: DataFrame, state_dir: str, run_id: str, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """One run of the poller's shipping, with state kept between runs.

    Reads from the lateness allowance before the stored watermark, drops ids
    already shipped (only ids inside the allowance are read back, so the state
    read stays bounded), writes this run's shipped events under
    ``state_dir/shipped/run=<run_id>``, then records their ids and the new
    watermark (the greatest window end of the pages). Returns the shipped events."""
    from lakeloader.streaming.tables import exists

    spark = pages.sparkSession
    parsed = parse_pages(pages)
    events = page_events(parsed)
    wm = spark.read.parquet(f"{state_dir}/watermark").select(F.max("watermark_ms")).first()[0] if exists(
        spark, f"{state_dir}/watermark") else None
    seen = None
    if wm is not None:
        events = events_since(events, wm, lateness_ms=lateness_ms)
        if exists(spark, f"{state_dir}/seen"):
            seen = spark.read.parquet(f"{state_dir}/seen").filter(F.col("timestamp") >= F.lit(wm - lateness_ms))
    out = f"{state_dir}/shipped/run={run_id}"
    ship_events(dedupe_events(events, seen)).write.mode("errorifexists").parquet(out)
    shipped = spark.read.parquet(out)
    shipped.select(*EVENT_ID).write.mode("append").parquet(f"{state_dir}/seen")
    new_wm = parsed.select(F.max("end_time_ms").alias("watermark_ms"))
    new_wm.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{state_dir}/watermark")
    return shipped
