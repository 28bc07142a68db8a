"""Delimited landing files: reading, field counting and quarantine.

Files can be read straight from storage (:func:`read_delimited`) or, when an
upstream system has already landed them as a table of raw lines (file name,
delivery time, line number, text), parsed from that table
(:func:`parse_lines`). Both use Spark's CSV parser with the contract's
delimiter, quote and escape options; a line that does not give exactly the
contract's number of fields is diverted to quarantine and the load goes on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.contract import FileSpec, TableContract

CORRUPT = "_corrupt_record"


def field_count(line: str | Column, spec: FileSpec) -> Column:
    """Number of fields a line gives: delimiters outside quoted values, plus one.

    A quote opens a value only at its start; elsewhere it is a plain character."""
    c = F.col(line) if isinstance(line, str) else line
    q, e = re.escape(spec.quote), re.escape(spec.escape)
    d = spec.delimiter
    quoted = f"(?s)(^|{re.escape(d)}){q}(?:[^{q}{e}]++|{e}.)*+{q}"
    bare = F.regexp_replace(c, quoted, "$1")
    return (F.length(bare) - F.length(F.replace(bare, F.lit(d), F.lit("")))) / F.lit(len(d)) + 1


def text_schema(contract: TableContract) -> T.StructType:
    """Every contract column as text, in file order."""
    return T.StructType([T.StructField(n, T.StringType()) for n in contract.names])


def parse_lines(
    lines: DataFrame,
    contract: TableContract,
    *,
    line_col: str = "line",
    line_no_col: str = "line_no",
) -> tuple[DataFrame, DataFrame]:
    """Split a table of raw lines into parsed rows and quarantined lines.

    Returns ``(good, bad)``: ``good`` keeps the input columns plus one text
    column per contract column; ``bad`` keeps the input columns plus
    ``fields``, the number of fields the line gave. The header line is skipped.
    """
    spec = contract.file
    data = lines.filter(F.col(line_no_col) > 1) if spec.header else lines
    data = data.withColumn("fields", field_count(line_col, spec).cast("int"))
    ok = F.col("fields") == len(contract.columns)
    schema = text_schema(contract)
    opts = {k: v for k, v in spec.reader_options().items() if k not in ("header", "multiLine")}
    parsed = data.filter(ok).withColumn("_parsed", F.from_csv(F.col(line_col), schema.simpleString(), opts))
    good = parsed.select(*[c for c in lines.columns], *[F.col(f"_parsed.{n}").alias(n) for n in contract.names])
    bad = data.filter(~ok)
    return good, bad


def cast_to_contract(df: DataFrame, contract: TableContract) -> DataFrame:
    """Type text columns by the contract: dates by pattern, timestamps kept as
    text, everything else by a tolerant cast. Invalid values become NULL."""
    out = {}
    for c in contract.columns:
        if c.name not in df.columns:
            continue
        if c.dtype == "date":
            out[c.name] = F.try_to_date(F.col(c.name), c.pattern or "yyyy-MM-dd")
        elif c.dtype in ("timestamp", "string"):
            out[c.name] = F.col(c.name)
        else:
            out[c.name] = F.col(c.name).try_cast(c.dtype)
    return df.withColumns(out)


def read_delimited(spark: SparkSession, path: str, contract: TableContract) -> tuple[DataFrame, DataFrame]:
    """Read delimited files as text by position, with the contract's options.

    Returns ``(good, bad)`` where ``bad`` holds malformed records with the file
    they came from; every row carries ``file_name`` (the base name of its file).
    """
    schema = text_schema(contract).add(T.StructField(CORRUPT, T.StringType()))
    opts = contract.file.reader_options() | {"columnNameOfCorruptRecord": CORRUPT}
    df = spark.read.options(**opts).schema(schema).csv(path)
    df = df.withColumn("file_name", F.col("_metadata.file_name")).cache()
    good = df.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = df.filter(F.col(CORRUPT).isNotNull()).select("file_name", F.col(CORRUPT).alias("line"))
    return good, bad


def read_structured(spark: SparkSession, path: str, contract: TableContract, schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Read self-describing files (JSON, Parquet, ORC) named by the contract's
    extension. JSON records that do not parse go to ``bad``."""
    fmt = contract.file.extension.lower()
    reader = spark.read.format(fmt)
    if fmt == "json":
        s = (schema or text_schema(contract)).add(T.StructField(CORRUPT, T.StringType()))
        df = reader.schema(s).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).load(path)
        df = df.withColumn("file_name", F.col("_metadata.file_name")).cache()
        return df.filter(F.col(CORRUPT).isNull()).drop(CORRUPT), df.filter(F.col(CORRUPT).isNotNull())
    df = (reader.schema(schema) if schema else reader).load(path)
    df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df, df.limit(0)
