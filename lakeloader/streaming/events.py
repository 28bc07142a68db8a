"""Streaming event dedupe: deliver each event once, within an event-time watermark.

The watermark before a poll is the greatest event time of earlier polls less
the allowed lateness; events older than it are dropped, and an event id already
emitted is dropped. A micro-batch takes many polls and treats each on its own, so
its cost is shared by all of them.

The ids that can still recur are kept in the checkpoint, one folder per
micro-batch; those behind the watermark are left out, so state stays bounded. A
micro-batch that is repeated after a stop starts from the same state and writes
the same folder of the sink again: every event is delivered exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeloader.operators.events import LATENESS_MS, emit_within_watermark, page_events, parse_pages, ship_events


def stream_events(pages: DataFrame, sink: str, *, checkpoint: str, lateness_ms: int = LATENESS_MS) -> StreamingQuery:
    """Start delivering deduplicated events as Parquet (JSON text in
    ``event_json``) until the available input is consumed. All pages of a poll
    arrive in one micro-batch, and polls in order."""
    # A new checkpoint numbers its batches from 0 again; they must not replace older ones.
    delivered = f"{sink}/stream={uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex}"

    def ship(batch: DataFrame, batch_id: int) -> None:
        spark, parsed = batch.sparkSession, parse_pages(batch)
        seen = spark.read.parquet(f"{checkpoint}/seen/batch={batch_id - 1}") if batch_id else None
        # The latest event is always emitted, and kept.
        greatest = seen.agg(F.max("timestamp")).head()[0] if batch_id else None
        polls = parsed.select("poll_id", "polled_at").distinct()
        events = ship_events(emit_within_watermark(page_events(parsed), polls, lateness_ms, seen, greatest))
        out = events.select("cluster_id", "event_ts", "type", "event_time_text", F.col("poll_id").alias("first_poll_id"), "event_json")
        out.write.mode("overwrite").parquet(f"{delivered}/batch={batch_id}")

        emitted = spark.read.schema(out.schema).parquet(f"{delivered}/batch={batch_id}")
        ids = emitted.select("cluster_id", F.unix_millis("event_ts").alias("timestamp"), "type")
        ids = ids if seen is None else ids.union(seen)
        latest = ids.agg(F.max("timestamp")).head()[0]
        if latest is not None:
            ids = ids.filter(F.col("timestamp") >= latest - lateness_ms)
        ids.write.mode("overwrite").parquet(f"{checkpoint}/seen/batch={batch_id}")

    return pages.writeStream.foreachBatch(ship).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
