"""Reference SQL (DuckDB dialect) for the account landing report."""

SNAPSHOT_LANDING_REPORT_SQL = """
WITH f AS (
  SELECT file_name, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    count(DISTINCT landed_at) AS deliveries,
    try_strptime(nullif(regexp_extract(file_name, '_([0-9]{14})', 1), ''), '%Y%m%d%H%M%S') AS ts
  FROM account_lines GROUP BY file_name
)
SELECT f.file_name, f.ts AS source_timestamp, f.first_landed_at, f.last_landed_at, f.deliveries,
  round((epoch_us(f.first_landed_at) - epoch_us(f.ts)) / 3600000000.0, 2) AS landing_lag_hours,
  coalesce(f.ts IS NOT NULL AND EXISTS (
    SELECT 1 FROM f g WHERE g.ts > f.ts AND g.first_landed_at < f.first_landed_at), false) AS landed_late
FROM f"""
