"""Reference SQL (DuckDB dialect) for the reference-data jobs."""

REFERENCE_DIMENSIONS_SQL = """
SELECT 'Src_App' AS dimension, src_app_nm, CAST(NULL AS VARCHAR) AS type_nm, CAST(NULL AS VARCHAR) AS type_cd,
  min(src_app_shrt_dsc) AS short_dsc, min(coalesce(src_app_long_dsc, '')) AS long_dsc, src_app_nm AS source_app_name,
  TIMESTAMP '1900-01-01 00:00:00' AS effective_dttm, 'I' AS record_type, true AS is_current
FROM ref_codes GROUP BY src_app_nm
UNION ALL
SELECT 'Rfrnc_Type', NULL, rfrnc_type_nm, rfrnc_type_cd,
  min(rfrnc_type_shrt_dsc), min(coalesce(rfrnc_type_long_dsc, '')), 'Common',
  TIMESTAMP '1900-01-01 00:00:00', 'I', true
FROM ref_codes GROUP BY rfrnc_type_nm, rfrnc_type_cd"""

REFERENCE_CODES_SQL = """
WITH r AS (
  SELECT src_app_nm, rfrnc_type_cd, rfrnc_type_nm, rfrnc_cd_key,
    timezone('UTC', effective_dttm) AS effective_dttm,
    rfrnc_cd_vl_prmtr_1, rfrnc_cd_vl_prmtr_2, rfrnc_cd_vl_prmtr_3,
    coalesce(stndrd_rfrnc_cd_vl, '') AS stndrd_rfrnc_cd_vl,
    concat_ws('|', coalesce(stndrd_rfrnc_cd_vl, ''), coalesce(rfrnc_cd_vl_prmtr_1, ''),
              coalesce(rfrnc_cd_vl_prmtr_2, ''), coalesce(rfrnc_cd_vl_prmtr_3, '')) AS payload,
    unhex(sha256(replace(replace(coalesce(src_app_nm, ''), '\\', '\\\\'), '|', '\\|'))) AS app_key,
    unhex(sha256(replace(replace(coalesce(rfrnc_type_nm, ''), '\\', '\\\\'), '|', '\\|') || '|' ||
                 replace(replace(coalesce(rfrnc_type_cd, ''), '\\', '\\\\'), '|', '\\|'))) AS type_key
  FROM ref_codes
), kept AS (
  SELECT * FROM r
  WINDOW w AS (PARTITION BY src_app_nm, rfrnc_type_cd, rfrnc_type_nm, rfrnc_cd_key ORDER BY effective_dttm, payload)
  QUALIFY lag(payload) OVER w IS NULL OR lag(payload) OVER w <> payload
)
SELECT src_app_nm, rfrnc_type_cd, rfrnc_type_nm, rfrnc_cd_key, effective_dttm,
  coalesce(lead(effective_dttm) OVER w - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31 00:00:00') AS expiry_dttm,
  CASE WHEN lag(effective_dttm) OVER w IS NULL THEN 'I' ELSE 'U' END AS record_type,
  lead(effective_dttm) OVER w IS NULL AS is_current,
  rfrnc_cd_vl_prmtr_1, rfrnc_cd_vl_prmtr_2, rfrnc_cd_vl_prmtr_3, stndrd_rfrnc_cd_vl, app_key, type_key
FROM kept
WINDOW w AS (PARTITION BY src_app_nm, rfrnc_type_cd, rfrnc_type_nm, rfrnc_cd_key ORDER BY effective_dttm, payload)"""


REFERENCE_CODE_CATALOGUE_SQL = f"""
WITH feed AS (SELECT *, date_trunc('month', timezone('UTC', effective_dttm)) AS month FROM ref_codes),
codes AS ({REFERENCE_CODES_SQL}),
apps AS (
  SELECT src_app_nm, min(src_app_shrt_dsc) AS short_dsc, min(coalesce(src_app_long_dsc, '')) AS long_dsc
  FROM feed GROUP BY src_app_nm, month
  QUALIFY month = min(month) OVER (PARTITION BY src_app_nm)
), types AS (
  SELECT rfrnc_type_nm, rfrnc_type_cd, min(rfrnc_type_shrt_dsc) AS short_dsc, min(coalesce(rfrnc_type_long_dsc, '')) AS long_dsc
  FROM feed GROUP BY rfrnc_type_nm, rfrnc_type_cd, month
  QUALIFY month = min(month) OVER (PARTITION BY rfrnc_type_nm, rfrnc_type_cd)
)
SELECT c.src_app_nm, c.rfrnc_type_cd, c.rfrnc_type_nm, c.rfrnc_cd_key, c.effective_dttm, c.rfrnc_cd_vl_prmtr_1,
  a.short_dsc AS app_short_dsc, a.long_dsc AS app_long_dsc, t.short_dsc AS type_short_dsc, t.long_dsc AS type_long_dsc
FROM codes c
JOIN apps a ON a.src_app_nm = c.src_app_nm
JOIN types t ON t.rfrnc_type_nm = c.rfrnc_type_nm AND t.rfrnc_type_cd = c.rfrnc_type_cd
WHERE c.is_current"""
