"""Reference SQL (DuckDB dialect) for the event-feed reports."""

_EVENTS = """
pages AS (SELECT DISTINCT * FROM event_pages),
parsed AS (
  SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN coalesce(json_type(body, '$.events') = 'ARRAY', false)
    ELSE false END AS usable
  FROM pages
),
ev AS (
  SELECT p.poll_id, p.polled_at, p.page_no, e.value ->> 'cluster_id' AS cluster_id,
    CAST(e.value ->> 'timestamp' AS BIGINT) AS ts, e.value ->> 'type' AS type
  FROM parsed p, json_each(p.body, '$.events') e
  WHERE p.usable
)"""

EVENT_POLL_SUMMARY_SQL = (
    "WITH "
    + _EVENTS
    + """,
per_poll AS (
  SELECT poll_id, count(DISTINCT (cluster_id, page_no)) AS pages,
    count(DISTINCT CASE WHEN NOT usable THEN (cluster_id, page_no) END) AS failed_pages,
    min(start_time_ms) AS window_start_ms, max(end_time_ms) AS new_watermark_ms
  FROM parsed GROUP BY poll_id
), first AS (
  SELECT cluster_id, ts, type, min((polled_at, poll_id)) AS f FROM ev GROUP BY ALL
), counts AS (
  SELECT e.poll_id, count(*) AS events, count(*) FILTER (WHERE (e.polled_at, e.poll_id) > f.f) AS repeated_events
  FROM ev e JOIN first f USING (cluster_id, ts, type) GROUP BY e.poll_id
)
SELECT p.poll_id, p.pages, p.failed_pages, coalesce(c.events, 0) AS events,
  coalesce(c.repeated_events, 0) AS repeated_events, p.window_start_ms, p.new_watermark_ms
FROM per_poll p LEFT JOIN counts c USING (poll_id)"""
)

CLUSTER_EVENT_IDS_SQL = (
    "WITH "
    + _EVENTS
    + """
SELECT cluster_id, make_timestamp(ts * 1000) AS event_ts, type,
  strftime(make_timestamp(ts * 1000), '%Y-%m-%dT%H:%M:%SZ') AS event_time_text, min(poll_id) AS first_poll_id
FROM ev GROUP BY cluster_id, ts, type"""
)

SKIPPED_EVENT_PAGES_SQL = (
    "WITH "
    + _EVENTS
    + "\nSELECT poll_id, cluster_id, page_no, status_code FROM parsed WHERE NOT usable"
)
