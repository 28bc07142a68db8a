"""Reference SQL (DuckDB dialect) for the member jobs, used as independent checks.

Each constant is a complete query over the source tables registered as views
under their own names. They restate what a job returns in plain set-based
SQL, without the skew-safe windows or the replay scan of the Spark jobs.
"""

# Usable rows staged for history: Melbourne wall time, delete flag, payload
# text with NULL read as empty, and the latest row per member, payload and flag.
_STAGED = """
staged_all AS (
  SELECT *,
    (try_strptime(changed_at, '%Y-%m-%d %H:%M:%S.%g') AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Melbourne' AS eff,
    coalesce(upper(substr(op, 1, 1)) = 'D', false) AS is_delete,
    concat_ws('|', coalesce(full_name, ''), coalesce(email, ''), coalesce(birth_date, ''),
              coalesce(plan_code, ''), coalesce(CAST(balance AS VARCHAR), ''), coalesce(status, '')) AS payload
  FROM member_changes
  WHERE member_id IS NOT NULL AND try_strptime(changed_at, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
),
staged AS (
  SELECT * FROM staged_all
  QUALIFY row_number() OVER (PARTITION BY member_id, payload, is_delete ORDER BY eff DESC, change_seq DESC) = 1
)"""

_HISTORY = (
    "WITH "
    + _STAGED
    + """,
history AS (
  SELECT change_seq, member_id, eff AS effective_dttm,
    coalesce(lead(eff) OVER w - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31 00:00:00') AS expiry_dttm,
    CASE WHEN is_delete THEN 'D' WHEN lead(eff) OVER w IS NULL THEN 'I' ELSE 'U' END AS record_type,
    lead(eff) OVER w IS NULL AS is_current,
    plan_code, balance, status, file_name AS source_file_name, 202407 AS year_month
  FROM staged
  WINDOW w AS (PARTITION BY member_id ORDER BY eff, change_seq)
)
"""
)

SILVER_CDC_MEMBERS_SQL = _HISTORY + "SELECT * FROM history"

CHANGE_COUNTS_SQL = (
    _HISTORY
    + """SELECT count(*) AS total_rows, count(*) FILTER (WHERE record_type = 'I') AS inserted,
  count(*) FILTER (WHERE record_type = 'U') AS updated, count(*) FILTER (WHERE record_type = 'D') AS deleted
FROM history"""
)

CURRENT_MEMBERS_SQL = (
    _HISTORY
    + """SELECT member_id, change_seq, effective_dttm, plan_code, balance, status
FROM history WHERE is_current AND record_type <> 'D'"""
)

MEMBER_AS_OF_SQL = (
    _HISTORY
    + """SELECT member_id, change_seq, effective_dttm, plan_code, balance, status
FROM history
WHERE effective_dttm <= TIMESTAMP '2024-04-15 00:00:00' AND expiry_dttm >= TIMESTAMP '2024-04-15 00:00:00'
  AND record_type <> 'D'"""
)

LIVE_MEMBERS_BY_PLAN_SQL = (
    _HISTORY
    + """SELECT plan_code,
  count(*) FILTER (WHERE is_current AND record_type <> 'D') AS live_members,
  CAST(coalesce(sum(balance) FILTER (WHERE is_current AND record_type <> 'D'), 0) AS DECIMAL(22,2)) AS live_balance,
  count(*) AS versions, count(*) FILTER (WHERE record_type = 'D') AS deletions
FROM history GROUP BY plan_code"""
)

DAILY_LIVE_MEMBERS_SQL = (
    _HISTORY
    + """, days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)
)
SELECT day, count(h.member_id) AS live_members
FROM days LEFT JOIN history h
  ON h.record_type <> 'D'
 AND h.effective_dttm <= CAST(day AS TIMESTAMP) + INTERVAL '23:59:59.999'
 AND h.expiry_dttm >= CAST(day AS TIMESTAMP) + INTERVAL '23:59:59.999'
GROUP BY day"""
)

HISTORY_CHECKS_MEMBERS_SQL = (
    _HISTORY
    + """, prev AS (
  SELECT *, lag(expiry_dttm) OVER (PARTITION BY member_id ORDER BY effective_dttm, change_seq) AS prev_expiry
  FROM history
), flags AS (
  SELECT member_id,
    count(*) FILTER (WHERE is_current) <> 1 AS one_current,
    coalesce(bool_or(effective_dttm <= prev_expiry), false) AS overlap,
    coalesce(bool_or(effective_dttm > prev_expiry + INTERVAL 1 MILLISECOND), false) AS gap,
    bool_or(expiry_dttm < effective_dttm) AS empty_interval
  FROM prev GROUP BY member_id
)
SELECT 'one_current' AS check_name, count(*) FILTER (WHERE one_current) AS failing_members FROM flags
UNION ALL SELECT 'overlap', count(*) FILTER (WHERE overlap) FROM flags
UNION ALL SELECT 'gap', count(*) FILTER (WHERE gap) FROM flags
UNION ALL SELECT 'empty_interval', count(*) FILTER (WHERE empty_interval) FROM flags"""
)

SILVER_TRUNCATE_MEMBERS_SQL = """
WITH batch AS (
  SELECT * FROM member_changes WHERE landed_at = (SELECT max(landed_at) FROM member_changes)
), s AS (
  SELECT *,
    (try_strptime(changed_at, '%Y-%m-%d %H:%M:%S.%g') AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Melbourne' AS eff,
    coalesce(upper(substr(op, 1, 1)) = 'D', false) AS is_delete,
    concat_ws('|', coalesce(full_name, ''), coalesce(email, ''), coalesce(birth_date, ''),
              coalesce(plan_code, ''), coalesce(CAST(balance AS VARCHAR), ''), coalesce(status, '')) AS payload
  FROM batch
  WHERE member_id IS NOT NULL AND try_strptime(changed_at, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY member_id, payload, is_delete ORDER BY eff DESC, change_seq DESC) = 1
)
SELECT change_seq, member_id, eff AS effective_dttm, TIMESTAMP '9999-12-31 00:00:00' AS expiry_dttm,
  upper(substr(op, 1, 1)) AS record_type, true AS is_current, plan_code, balance, status,
  file_name AS source_file_name, 202407 AS year_month
FROM s"""

# Rows of each delivery older than what earlier deliveries held for the member.
LATE_ROWS_MEMBERS_SQL = """
WITH u AS (
  SELECT member_id, file_name, landed_at, try_strptime(changed_at, '%Y-%m-%d %H:%M:%S.%g') AS t_at
  FROM member_changes
  WHERE member_id IS NOT NULL AND try_strptime(changed_at, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
), d AS (
  SELECT u.*, (
    SELECT max(e.t_at) FROM u e
    WHERE e.member_id = u.member_id
      AND (e.landed_at < u.landed_at OR (e.landed_at = u.landed_at AND e.file_name < u.file_name))
  ) AS prior_max FROM u
)
SELECT file_name, landed_at, count(*) AS rows,
  count(*) FILTER (WHERE t_at < prior_max) AS late_rows,
  count(DISTINCT member_id) FILTER (WHERE t_at < prior_max) AS late_members,
  max(CAST(floor(epoch_ms(prior_max - t_at) / 1000) AS BIGINT)) FILTER (WHERE t_at < prior_max) AS max_lag_seconds
FROM d GROUP BY file_name, landed_at"""

_GOLD_INPUT = """
mrg AS (
  SELECT change_seq, member_id, full_name, email, plan_code, balance, status,
    try_strptime(changed_at, '%Y-%m-%d %H:%M:%S.%g') AS effective_dttm,
    coalesce(upper(substr(op, 1, 1)), 'I') AS record_type, landed_at,
    unhex(sha256(replace(replace(coalesce(plan_code, ''), '\\', '\\\\'), '|', '\\|'))) AS plan_key,
    concat_ws('|', coalesce(full_name, ''), coalesce(email, ''), coalesce(plan_code, ''),
              coalesce(CAST(balance AS VARCHAR), ''), coalesce(status, '')) AS payload
  FROM member_changes
  WHERE member_id IS NOT NULL AND try_strptime(changed_at, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
)"""

GOLD_DELTA_MEMBERS_SQL = (
    "WITH "
    + _GOLD_INPUT
    + """,
kept AS (
  SELECT * FROM mrg
  WINDOW w AS (PARTITION BY member_id ORDER BY effective_dttm, change_seq)
  QUALIFY lag(payload) OVER w IS NULL
       OR NOT (lag(payload) OVER w = payload AND lag(record_type = 'D') OVER w = (record_type = 'D'))
)
SELECT change_seq, member_id, effective_dttm,
  coalesce(lead(effective_dttm) OVER w - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31 00:00:00') AS expiry_dttm,
  CASE WHEN record_type = 'D' THEN 'D' WHEN lag(effective_dttm) OVER w IS NULL THEN 'I' ELSE 'U' END AS record_type,
  lead(effective_dttm) OVER w IS NULL AS is_current,
  plan_code, coalesce(balance, 0.00) AS balance, status, 202407 AS year_month, plan_key
FROM kept
WINDOW w AS (PARTITION BY member_id ORDER BY effective_dttm, change_seq)"""
)

GOLD_TRUNCATE_MEMBERS_SQL = (
    "WITH "
    + _GOLD_INPUT
    + """
SELECT change_seq, member_id, effective_dttm, TIMESTAMP '9999-12-31 00:00:00' AS expiry_dttm, record_type,
  true AS is_current, plan_code, coalesce(balance, 0.00) AS balance, status, 202407 AS year_month, plan_key
FROM mrg"""
)

GOLD_INSERT_MEMBERS_SQL = (
    "WITH "
    + _GOLD_INPUT
    + """,
first AS (
  SELECT * FROM mrg WHERE landed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
), both_batches AS (
  SELECT * FROM first
  UNION ALL
  SELECT * FROM mrg m WHERE NOT EXISTS (
    SELECT 1 FROM first f WHERE f.member_id = m.member_id AND f.payload = m.payload)
)
SELECT change_seq, member_id, effective_dttm, TIMESTAMP '9999-12-31 00:00:00' AS expiry_dttm, 'I' AS record_type,
  true AS is_current, plan_code, coalesce(balance, 0.00) AS balance, status, 202407 AS year_month, plan_key
FROM both_batches"""
)


def _esc(col: str) -> str:
    """Digest text of one value: NULL as empty, backslash and bar escaped."""
    return f"replace(replace(coalesce(CAST({col} AS VARCHAR), ''), '\\\\', '\\\\\\\\'), '|', '\\\\|')"


def _digest(cols: list[str]) -> str:
    return "unhex(sha256(" + " || '|' || ".join(_esc(c) for c in cols) + "))"


SILVER_STAGE_MEMBERS_SQL = (
    "WITH "
    + _STAGED
    + f"""
SELECT change_seq, member_id, changed_at, eff AS changed_at_aet, eff AS effective_dttm,
  TIMESTAMP '9999-12-31 00:00:00' AS expiry_dttm, upper(substr(op, 1, 1)) AS record_type, true AS is_current,
  plan_code, balance, status, file_name AS source_file_name, 202407 AS year_month,
  {_digest(["member_id"])} AS pk_hash,
  {_digest(["full_name", "email", "birth_date", "plan_code", "balance", "status"])} AS row_hash
FROM staged"""
)

GOLD_STAGE_MEMBERS_SQL = (
    "WITH "
    + _GOLD_INPUT
    + f"""
SELECT change_seq, member_id, effective_dttm, TIMESTAMP '9999-12-31 00:00:00' AS expiry_dttm, record_type,
  true AS is_current, plan_code, coalesce(balance, 0.00) AS balance, status, 202407 AS year_month, plan_key,
  {_digest(["full_name", "email", "plan_code", "balance", "status"])} AS row_hash
FROM mrg"""
)

BRONZE_LOAD_MEMBERS_SQL = """
WITH latest AS (
  SELECT * FROM member_changes
  QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)
)
SELECT change_seq, member_id, op, changed_at, plan_code, balance, status, notes, file_name AS source_file_name,
  try_strptime(nullif(regexp_extract(file_name, '_([0-9]{14})', 1), ''), '%Y%m%d%H%M%S') AS source_timestamp,
  CAST(try_strptime(nullif(regexp_extract(file_name, '_([0-9]{14})', 1), ''), '%Y%m%d%H%M%S') AS DATE) AS source_date,
  202407 AS year_month
FROM latest"""

_GOLD_KEPT = (
    "WITH "
    + _GOLD_INPUT
    + """,
kept AS (
  SELECT * FROM mrg
  WINDOW w AS (PARTITION BY member_id ORDER BY effective_dttm, change_seq)
  QUALIFY lag(payload) OVER w IS NULL
       OR NOT (lag(payload) OVER w = payload AND lag(record_type = 'D') OVER w = (record_type = 'D'))
)"""
)

MEMBER_PLAN_HISTORY_SQL = (
    _GOLD_KEPT
    + """, plans AS (
  SELECT rfrnc_cd_key, min(rfrnc_cd_vl_prmtr_1) AS plan_desc FROM ref_codes WHERE rfrnc_type_nm = 'PLAN'
  GROUP BY rfrnc_cd_key
)
SELECT k.change_seq, k.member_id, k.effective_dttm, k.plan_code, p.plan_desc, p.rfrnc_cd_key IS NOT NULL AS matched
FROM kept k LEFT JOIN plans p ON p.rfrnc_cd_key = k.plan_code"""
)

CLASSIFIED_MEMBERS_VIEW_SQL = (
    _GOLD_KEPT + "\nSELECT change_seq, member_id, full_name AS full_name_pii, email AS email_pii FROM kept"
)

DECRYPTED_MEMBERS_VIEW_SQL = (
    "WITH "
    + _STAGED
    + """
SELECT change_seq, member_id, full_name AS full_name_decrypt, email AS email_decrypt,
  CASE WHEN regexp_full_match(birth_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(birth_date, '%d/%m/%Y') AS DATE) END AS birth_date_decrypt
FROM staged"""
)

UNUSABLE_MEMBER_CHANGES_SQL = """
SELECT change_seq, member_id, op, changed_at, file_name, landed_at,
  CASE WHEN member_id IS NULL THEN 'member_id is NULL' ELSE 'changed_at does not parse' END AS reason
FROM member_changes
WHERE member_id IS NULL OR try_strptime(changed_at, '%Y-%m-%d %H:%M:%S.%g') IS NULL"""

MEMBER_CHANGES_UNUSABLE_BY_FILE_SQL = """
WITH judged AS (
  SELECT file_name, landed_at, member_id IS NULL AS no_id,
    try_strptime(changed_at, '%Y-%m-%d %H:%M:%S.%g') IS NULL AS bad_time
  FROM member_changes
)
SELECT file_name, landed_at, count(*) AS total_rows, count(*) FILTER (WHERE no_id) AS no_member_id,
  count(*) FILTER (WHERE bad_time) AS bad_changed_at, count(*) FILTER (WHERE no_id OR bad_time) AS unusable_rows,
  count(*) FILTER (WHERE no_id OR bad_time) / count(*) AS unusable_share
FROM judged GROUP BY file_name, landed_at"""

WEEKLY_MEMBERSHIP_MOVEMENT_SQL = (
    _HISTORY
    + """, weeks AS (
  SELECT CAST(d AS DATE) AS week_start, d - INTERVAL 1 MILLISECOND AS opens, d + INTERVAL 7 DAY - INTERVAL 1 MILLISECOND AS closes
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-25', INTERVAL 7 DAY) t(d)
), opening AS (
  SELECT week_start, member_id, plan_code FROM weeks JOIN history ON record_type <> 'D' AND opens BETWEEN effective_dttm AND expiry_dttm
), closing AS (
  SELECT week_start, member_id, plan_code FROM weeks JOIN history ON record_type <> 'D' AND closes BETWEEN effective_dttm AND expiry_dttm
), moved AS (
  SELECT coalesce(o.week_start, c.week_start) AS week_start, count(o.member_id) AS opening_members,
    count(*) FILTER (WHERE o.member_id IS NULL) AS joined_members, count(*) FILTER (WHERE c.member_id IS NULL) AS left_members,
    count(*) FILTER (WHERE o.member_id = c.member_id AND o.plan_code IS DISTINCT FROM c.plan_code) AS plan_switches,
    count(c.member_id) AS closing_members
  FROM opening o FULL JOIN closing c ON o.week_start = c.week_start AND o.member_id = c.member_id GROUP BY 1
)
SELECT w.week_start, w.week_start + 6 AS week_end, week(w.week_start) AS week_of_year, year(w.week_start + 89) AS fiscal_year,
  quarter(w.week_start) AS fiscal_quarter, coalesce(opening_members, 0) AS opening_members,
  coalesce(joined_members, 0) AS joined_members, coalesce(left_members, 0) AS left_members,
  coalesce(plan_switches, 0) AS plan_switches, coalesce(closing_members, 0) AS closing_members
FROM weeks w LEFT JOIN moved USING (week_start)"""
)
