"""Reference SQL (DuckDB dialect) for the transit lookup jobs."""

# One row per stop id: the main feed's smallest row, else the backup's.
_MERGED = """
WITH per_file AS (
  SELECT feed, stop_id, stop_name, stop_lat, stop_lon FROM stops
  QUALIFY row_number() OVER (PARTITION BY feed, stop_id ORDER BY stop_name, stop_lat, stop_lon) = 1
), merged AS (
  SELECT * FROM per_file WHERE feed = 'main'
  UNION ALL
  SELECT * FROM per_file b WHERE feed = 'backup'
    AND NOT EXISTS (SELECT 1 FROM per_file m WHERE m.feed = 'main' AND m.stop_id = b.stop_id)
)"""

MERGED_STOPS_SQL = _MERGED + "\nSELECT stop_id, stop_name, stop_lat, stop_lon, feed FROM merged"

STOP_LOOKUP_SQL = (
    _MERGED
    + """
SELECT a.arrival_id, a.stop_id,
  CASE WHEN m.stop_id IS NULL THEN 'NOT FOUND' ELSE m.stop_name END AS stop_name,
  CASE WHEN m.stop_id IS NULL THEN 'NOT FOUND' ELSE m.stop_lat END AS stop_lat,
  CASE WHEN m.stop_id IS NULL THEN 'NOT FOUND' ELSE m.stop_lon END AS stop_lon,
  m.stop_id IS NOT NULL AS matched
FROM arrivals a LEFT JOIN merged m ON a.stop_id = m.stop_id"""
)

STOP_TIME_LOOKUP_SQL = """
WITH t AS (
  SELECT * FROM stop_times
  QUALIFY row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY arrival_time, departure_time, stop_id) = 1
)
SELECT a.arrival_id, a.trip_id, a.stop_sequence,
  CASE WHEN t.trip_id IS NULL THEN 'NOT FOUND' ELSE t.arrival_time END AS scheduled_arrival,
  CASE WHEN t.trip_id IS NULL THEN 'NOT FOUND' ELSE t.departure_time END AS scheduled_departure,
  CASE WHEN t.trip_id IS NULL THEN 'NOT FOUND' ELSE t.stop_id END AS scheduled_stop_id,
  t.trip_id IS NOT NULL AS matched
FROM arrivals a LEFT JOIN t ON a.trip_id = t.trip_id AND a.stop_sequence = t.stop_sequence"""

LOOKUP_MISSES_STOPS_SQL = """
SELECT stop_id, count(*) AS misses FROM arrivals a
WHERE a.stop_id IS NULL OR a.stop_id NOT IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL)
GROUP BY stop_id"""

DUPLICATE_LOOKUP_KEYS_SQL = """
SELECT 'stops' AS lookup, file_name, stop_id AS key_text, count(*) AS rows,
  count(DISTINCT (feed, file_name, stop_id, stop_name, stop_lat, stop_lon)) AS distinct_rows
FROM stops GROUP BY file_name, stop_id HAVING count(*) > 1
UNION ALL
SELECT 'stop_times', NULL, concat_ws('|', trip_id, stop_sequence), count(*),
  count(DISTINCT (trip_id, stop_sequence, arrival_time, departure_time, stop_id))
FROM stop_times GROUP BY trip_id, stop_sequence HAVING count(*) > 1"""


STOP_PUNCTUALITY_SQL = (
    _MERGED
    + """, t AS (
  SELECT * FROM stop_times
  QUALIFY row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY arrival_time, departure_time, stop_id) = 1
), timed AS (
  SELECT CASE WHEN t.trip_id IS NULL THEN 'NOT FOUND' ELSE t.stop_id END AS scheduled_stop_id,
    CASE WHEN regexp_full_match(t.arrival_time, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN
      CAST(floor(epoch(a.observed_at)) AS BIGINT) % 86400 - CAST(t.arrival_time[1:2] AS INT) * 3600
      - CAST(t.arrival_time[4:5] AS INT) * 60 - CAST(t.arrival_time[7:8] AS INT) END AS raw
  FROM (SELECT DISTINCT arrival_id, trip_id, stop_sequence, observed_at FROM arrivals) a
  LEFT JOIN t ON a.trip_id = t.trip_id AND a.stop_sequence = t.stop_sequence
), late AS (
  SELECT scheduled_stop_id, ((raw + 43200) % 86400 + 86400) % 86400 - 43200 AS delay FROM timed
)
SELECT l.scheduled_stop_id, CASE WHEN any_value(m.stop_id) IS NULL THEN 'NOT FOUND' ELSE any_value(m.stop_name) END AS stop_name,
  count(*) AS arrivals, avg(delay) AS mean_delay, median(delay) AS median_delay, max(delay) AS max_delay
FROM late l LEFT JOIN merged m ON l.scheduled_stop_id = m.stop_id GROUP BY l.scheduled_stop_id"""
)
