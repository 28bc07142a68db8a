"""Reports over database catalog and query-statistics exports.

The inputs are ordinary tables exported from database catalogs (objects,
columns with keys and constraints, cached query statistics), possibly from a
whole estate of databases, so every report is a Spark job over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def rendered_type(type_name: str = "type_name", max_length: str = "max_length", precision: str = "precision",
                  scale: str = "scale") -> Column:
    """A column's type as written in DDL, e.g. ``nvarchar(50)``, ``decimal(12, 2)``, ``varchar(MAX)``."""
    t, n = F.lower(F.col(type_name)), F.col(type_name)
    ml = F.col(max_length)

    def paren(x: Column) -> Column:
        return F.concat(n, F.lit("("), x.cast("string"), F.lit(")"))

    return (
        F.when(t.isin("binary", "char", "text", "varbinary", "varchar") & (ml > -1), paren(ml))
        .when(t.isin("nchar", "ntext", "nvarchar"), paren((ml / 2).cast("int")))
        .when(t.isin("datetime2", "datetimeoffset", "time"), paren(F.col(scale)))
        .when(
            t.isin("decimal", "numeric"),
            F.concat(n, F.lit("("), F.col(precision).cast("string"), F.lit(", "), F.col(scale).cast("string"), F.lit(")")),
        )
        .when((ml == -1) & ~t.isin("geography", "geometry", "xml"), F.concat(n, F.lit("(MAX)")))
        .otherwise(n)
    )


def user_objects(objects: DataFrame) -> DataFrame:
    """Objects a data dictionary documents: no internal or system tables, no
    cdc or sys schema, no replication or system object names (any case)."""
    name = F.lower("object_name")
    return objects.filter(
        ~F.upper("type_desc").isin("INTERNAL_TABLE", "SYSTEM_TABLE")
        & ~F.lower("schema_name").isin("cdc", "sys")
        & ~(name.startswith("msp") | name.startswith("sys") | name.startswith("sync_"))
    )


def data_dictionary_of(objects: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per column of user tables and views."""
    objs = user_objects(objects).select("object_id", "database_name", F.col("type_desc").alias("object_type"),
                                        "schema_name", "object_name")
    cols = columns.join(objs, "object_id")
    ref_obj = objects.select(F.col("object_id").alias("ref_object_id"), F.col("schema_name").alias("_rs"),
                             F.col("object_name").alias("_ro"))
    ref_col = columns.select(F.col("object_id").alias("ref_object_id"), F.col("column_id").alias("ref_column_id"),
                             F.col("column_name").alias("_rc"))
    cols = cols.join(ref_obj, "ref_object_id", "left").join(ref_col, ["ref_object_id", "ref_column_id"], "left")
    deps = columns.filter(F.col("ref_object_id").isNotNull()).groupBy(
        F.col("ref_object_id").alias("object_id"), F.col("ref_column_id").alias("column_id")
    ).agg(F.count("*").alias("dependent_keys"))
    cols = cols.join(deps, ["object_id", "column_id"], "left")
    fk = F.when(
        F.col("_rc").isNotNull(),
        F.concat(F.lit("["), F.col("_rs"), F.lit("].["), F.col("_ro"), F.lit("].["), F.col("_rc"), F.lit("]")),
    ).otherwise(F.lit(""))
    return cols.select(
        "database_name", "object_type", "schema_name", "object_name", "column_id", "column_name",
        rendered_type().alias("data_type"), "max_length", "precision", "scale", "is_nullable", "is_identity",
        "is_primary_key", fk.alias("foreign_key_source"),
        F.coalesce("default_definition", F.lit("")).alias("default_definition"),
        F.coalesce("check_definition", F.lit("")).alias("check_definition"),
        F.coalesce("dependent_keys", F.lit(0)).cast("bigint").alias("dependent_keys"),
    )


def data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_dictionary_of(_read(spark, source_dir, "db_objects"), _read(spark, source_dir, "db_columns"))


def object_counts_of(objects: DataFrame) -> DataFrame:
    """Objects per database, schema and type, plus a STAT row per schema with
    the number of statistics its objects carry."""
    per_type = objects.groupBy("database_name", "schema_name", "type_desc").agg(F.count("*").alias("object_count"))
    stats = objects.groupBy("database_name", "schema_name").agg(
        F.sum(F.coalesce(F.size("stats_names"), F.lit(0)).cast("bigint")).alias("object_count")
    ).filter(F.col("object_count") > 0).withColumn("type_desc", F.lit("STAT"))
    both = per_type.unionByName(stats.select(*per_type.columns))
    return both.select(
        "database_name", "schema_name", "type_desc", F.col("object_count").cast("bigint").alias("object_count"),
        F.concat_ws("_", "database_name", "schema_name").alias("row_key"),
    )


def object_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return object_counts_of(_read(spark, source_dir, "db_objects"))


EXCLUDED_SCHEMAS = ("dbo", "dta", "hst", "stg", "xpt", "ins")
EXCLUDED_COLUMNS = ("MetaRunStepLogId", "MetaRowId", "MetaLoadDt")


def shared_columns_of(objects: DataFrame, columns: DataFrame) -> DataFrame:
    """For each base-table column, the other tables of its schema with a column
    of the same name (NULL when none)."""
    tables = objects.filter((F.col("type_desc") == "USER_TABLE") & ~F.col("schema_name").isin(*EXCLUDED_SCHEMAS))
    cols = columns.filter(~F.col("column_name").isin(*EXCLUDED_COLUMNS)).join(
        tables.select("object_id", "database_name", "schema_name", F.col("object_name").alias("table_name")), "object_id"
    ).select("database_name", "schema_name", "table_name", "column_name")
    other = cols.select("database_name", "schema_name", F.col("table_name").alias("other_table"), "column_name").distinct()
    pairs = cols.join(other, ["database_name", "schema_name", "column_name"], "left").filter(
        F.col("other_table") != F.col("table_name")
    )
    alone = cols.join(pairs.select("database_name", "schema_name", "table_name", "column_name").distinct(),
                      ["database_name", "schema_name", "table_name", "column_name"], "left_anti")
    out = pairs.unionByName(alone.withColumn("other_table", F.lit(None).cast("string")))
    return out.select("database_name", "schema_name", "table_name", "column_name", "other_table")


def shared_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_columns_of(_read(spark, source_dir, "db_objects"), _read(spark, source_dir, "db_columns"))


def line_feeds(text: Column) -> Column:
    """Number of line-feed characters in a text."""
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def code_volume_of(objects: DataFrame) -> DataFrame:
    """Modules and their lines of code per database and object type."""
    mods = objects.filter(F.col("definition").isNotNull() & ~F.col("is_system"))
    return mods.groupBy("database_name", "type_desc").agg(
        F.count("*").alias("objects"), F.sum(line_feeds(F.col("definition"))).cast("bigint").alias("lines_of_code")
    )


def code_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return code_volume_of(_read(spark, source_dir, "db_objects"))


def statement_text(text: str = "sql_text", start: str = "statement_start_offset", end: str = "statement_end_offset") -> Column:
    """The statement cut from a batch by byte offsets (two bytes per character;
    an end of -1 means the end of the batch). NULL when the batch text is NULL."""
    stop = f"CASE WHEN {end} = -1 THEN length({text}) * 2 ELSE {end} END"
    return F.expr(f"substring({text}, {start} div 2 + 1, ({stop} - {start}) div 2 + 1)")


def top_queries_by_avg_cpu_of(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` query hashes with the greatest CPU time per execution."""
    per = stats.withColumn("_stmt", statement_text()).groupBy("query_hash").agg(
        F.sum("total_worker_time").alias("_cpu"), F.sum("execution_count").alias("_n"), F.min("_stmt").alias("statement_text")
    )
    avg = F.when(F.col("_n") != 0, F.expr("_cpu div _n")).cast("bigint")
    per = per.select("query_hash", avg.alias("avg_cpu_time"), "statement_text")
    return per.orderBy(F.col("avg_cpu_time").desc_nulls_last(), F.col("query_hash").asc()).limit(k)


def top_queries_by_avg_cpu(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_queries_by_avg_cpu_of(_read(spark, source_dir, "query_stats"))


def top_queries_by_total_of(stats: DataFrame, metric: str = "total_worker_time", k: int = 50) -> DataFrame:
    """The ``k`` costliest cached statements by a total, with their batch text."""
    top = stats.orderBy(F.col(metric).desc(), "plan_handle", "statement_start_offset").limit(k)
    return top.select("plan_handle", "statement_start_offset", metric, "database_name", "sql_text")


def top_queries_by_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_queries_by_total_of(_read(spark, source_dir, "query_stats"))
