"""Reference SQL (DuckDB dialect) for the catalog, query-statistics and access reports."""

DATA_DICTIONARY_SQL = """
WITH objs AS (
  SELECT * FROM db_objects
  WHERE upper(type_desc) NOT IN ('INTERNAL_TABLE', 'SYSTEM_TABLE') AND lower(schema_name) NOT IN ('cdc', 'sys')
    AND NOT (lower(object_name) LIKE 'msp%' OR lower(object_name) LIKE 'sys%' OR lower(object_name) LIKE 'sync\\_%' ESCAPE '\\')
)
SELECT o.database_name, o.type_desc AS object_type, o.schema_name, o.object_name, c.column_id, c.column_name,
  CASE
    WHEN lower(c.type_name) IN ('binary', 'char', 'text', 'varbinary', 'varchar') AND c.max_length > -1
      THEN c.type_name || '(' || c.max_length || ')'
    WHEN lower(c.type_name) IN ('nchar', 'ntext', 'nvarchar') THEN c.type_name || '(' || CAST(trunc(c.max_length / 2) AS INTEGER) || ')'
    WHEN lower(c.type_name) IN ('datetime2', 'datetimeoffset', 'time') THEN c.type_name || '(' || c.scale || ')'
    WHEN lower(c.type_name) IN ('decimal', 'numeric') THEN c.type_name || '(' || c.precision || ', ' || c.scale || ')'
    WHEN c.max_length = -1 AND lower(c.type_name) NOT IN ('geography', 'geometry', 'xml') THEN c.type_name || '(MAX)'
    ELSE c.type_name
  END AS data_type,
  c.max_length, c.precision, c.scale, c.is_nullable, c.is_identity, c.is_primary_key,
  CASE WHEN rc.column_name IS NULL THEN '' ELSE '[' || ro.schema_name || '].[' || ro.object_name || '].[' || rc.column_name || ']' END
    AS foreign_key_source,
  coalesce(c.default_definition, '') AS default_definition,
  coalesce(c.check_definition, '') AS check_definition,
  (SELECT count(*) FROM db_columns d WHERE d.ref_object_id = c.object_id AND d.ref_column_id = c.column_id) AS dependent_keys
FROM db_columns c JOIN objs o ON o.object_id = c.object_id
LEFT JOIN db_objects ro ON ro.object_id = c.ref_object_id
LEFT JOIN db_columns rc ON rc.object_id = c.ref_object_id AND rc.column_id = c.ref_column_id"""

OBJECT_COUNTS_SQL = """
SELECT database_name, schema_name, type_desc, count(*) AS object_count, database_name || '_' || schema_name AS row_key
FROM db_objects GROUP BY database_name, schema_name, type_desc
UNION ALL
SELECT database_name, schema_name, 'STAT', sum(coalesce(len(stats_names), 0)), database_name || '_' || schema_name
FROM db_objects GROUP BY database_name, schema_name HAVING sum(coalesce(len(stats_names), 0)) > 0"""

SHARED_COLUMNS_SQL = """
WITH c AS (
  SELECT o.database_name, o.schema_name, o.object_name AS table_name, c.column_name
  FROM db_columns c JOIN db_objects o USING (object_id)
  WHERE o.type_desc = 'USER_TABLE' AND o.schema_name NOT IN ('dbo', 'dta', 'hst', 'stg', 'xpt', 'ins')
    AND c.column_name NOT IN ('MetaRunStepLogId', 'MetaRowId', 'MetaLoadDt')
), other AS (SELECT DISTINCT database_name, schema_name, table_name AS other_table, column_name FROM c)
SELECT c.database_name, c.schema_name, c.table_name, c.column_name, o.other_table
FROM c JOIN other o ON o.database_name = c.database_name AND o.schema_name = c.schema_name
  AND o.column_name = c.column_name AND o.other_table <> c.table_name
UNION ALL
SELECT c.database_name, c.schema_name, c.table_name, c.column_name, NULL
FROM c WHERE NOT EXISTS (
  SELECT 1 FROM other o WHERE o.database_name = c.database_name AND o.schema_name = c.schema_name
    AND o.column_name = c.column_name AND o.other_table <> c.table_name)"""

CODE_VOLUME_SQL = """
SELECT database_name, type_desc, count(*) AS objects,
  sum(length(definition) - length(replace(definition, chr(10), ''))) AS lines_of_code
FROM db_objects WHERE definition IS NOT NULL AND NOT is_system
GROUP BY database_name, type_desc"""

TOP_QUERIES_BY_AVG_CPU_SQL = """
WITH s AS (
  SELECT query_hash, total_worker_time, execution_count,
    CASE WHEN sql_text IS NULL THEN NULL ELSE substr(sql_text, statement_start_offset // 2 + 1,
      ((CASE WHEN statement_end_offset = -1 THEN length(sql_text) * 2 ELSE statement_end_offset END)
        - statement_start_offset) // 2 + 1) END AS stmt
  FROM query_stats
), g AS (
  SELECT query_hash, CASE WHEN sum(execution_count) = 0 THEN NULL
    ELSE CAST(sum(total_worker_time) // sum(execution_count) AS BIGINT) END AS avg_cpu_time, min(stmt) AS statement_text
  FROM s GROUP BY query_hash
)
SELECT * FROM g ORDER BY avg_cpu_time DESC NULLS LAST, query_hash LIMIT 10"""

TOP_QUERIES_BY_TOTAL_SQL = """
SELECT plan_handle, statement_start_offset, total_worker_time, database_name, sql_text FROM query_stats
ORDER BY total_worker_time DESC, plan_handle, statement_start_offset LIMIT 50"""

ROLE_MEMBERS_SQL = """
SELECT n.n_name AS role_name, coalesce(s.s_name, 'No members') AS member_name
FROM nation n LEFT JOIN supplier s ON s.s_nationkey = n.n_nationkey"""

EFFECTIVE_PERMISSIONS_SQL = """
WITH grants AS (
  SELECT 'u' || s_suppkey AS grantee, 'DATABASE' AS class_desc, CAST(NULL AS VARCHAR) AS object_name,
    'CONNECT' AS permission_name, 'GRANT' AS state_desc FROM supplier
  UNION ALL
  SELECT 'r' || n_nationkey, 'OBJECT_OR_COLUMN', r_name, 'SELECT', 'GRANT'
  FROM nation JOIN region ON r_regionkey = n_regionkey
), principals AS (
  SELECT 'u' || s_suppkey AS id, s_name AS name, 'SQL_USER' AS type FROM supplier
  UNION ALL SELECT 'r' || n_nationkey, n_name, 'DATABASE_ROLE' FROM nation
)
SELECT p.name AS principal_name, p.type AS principal_type, g.class_desc, g.object_name, g.permission_name,
  g.state_desc, CAST(NULL AS VARCHAR) AS via_role
FROM grants g JOIN principals p ON p.id = g.grantee
UNION ALL
SELECT s.s_name, 'SQL_USER', g.class_desc, g.object_name, g.permission_name, g.state_desc, n.n_name
FROM supplier s JOIN nation n ON n.n_nationkey = s.s_nationkey
LEFT JOIN grants g ON g.grantee = 'r' || n.n_nationkey"""

ROW_FILTER_ORDERS_SQL = """
SELECT o.o_orderkey, o.o_custkey, o.o_totalprice, c.c_mktsegment AS owner
FROM orders o LEFT JOIN customer c ON c.c_custkey = o.o_custkey
WHERE c.c_mktsegment = 'AUTOMOBILE' OR 'AUTOMOBILE' = 'Manager'"""
