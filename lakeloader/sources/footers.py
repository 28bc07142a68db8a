"""Parquet footers read on executors: row groups, rows and byte sizes per file.

Only the footer of each file is read, never its data pages, so scanning the
metadata of a large lake costs one small read per file, spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_GROUP_SCHEMA = (
    "path string, file_bytes long, row_group int, rows long, compressed_bytes long, uncompressed_bytes long"
)


def _footer_reader():
    """Worker-side footer reads. Everything it uses is local or from pyarrow,
    so workers need not import this package."""
    schema = pa.schema(
        [("path", pa.string()), ("file_bytes", pa.int64()), ("row_group", pa.int32()), ("rows", pa.int64()),
         ("compressed_bytes", pa.int64()), ("uncompressed_bytes", pa.int64())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for rb in batches:
            out = []
            for row in rb.to_pylist():
                path = row["path"]
                if path.startswith("file:"):
                    local = path[len("file:"):]
                    while local.startswith("//"):
                        local = local[1:]
                    meta = pq.ParquetFile(local).metadata
                else:
                    fs, inner = pafs.FileSystem.from_uri(path)
                    meta = pq.ParquetFile(fs.open_input_file(inner)).metadata
                if not meta.num_row_groups:
                    out.append({"path": path, "file_bytes": row["length"], "row_group": None, "rows": 0,
                                "compressed_bytes": 0, "uncompressed_bytes": 0})
                for i in range(meta.num_row_groups):
                    g = meta.row_group(i)
                    comp = sum(g.column(j).total_compressed_size for j in range(g.num_columns))
                    out.append({"path": path, "file_bytes": row["length"], "row_group": i, "rows": g.num_rows,
                                "compressed_bytes": comp, "uncompressed_bytes": g.total_byte_size})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return read


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files under ``path`` (a file or a folder tree) with their sizes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(path).select("path", "length")


def row_groups(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per row group of every Parquet file of each named table, with
    the table name and its Hive-style partition folder (NULL if unpartitioned).
    A file without row groups gives one row with a NULL ``row_group``."""
    frames = []
    for name, path in tables.items():
        root = path.rstrip("/")
        files = list_files(spark, root).withColumn("table_name", F.lit(name))
        rel = F.regexp_replace(F.regexp_replace("path", r"^file:/*", "/"), "^" + _regex_escape(root.replace("file:", "")), "")
        part = F.regexp_extract(rel, r"^/?((?:[^/=]+=[^/]*/)*[^/=]+=[^/]*)/[^/]+$", 1)
        frames.append(files.withColumn("partition", F.when(part != "", part)))
    files = frames[0]
    for f in frames[1:]:
        files = files.unionByName(f)
    n = max(1, spark.sparkContext.defaultParallelism)
    groups = files.select("path", "length").repartition(n, "path").mapInArrow(_footer_reader(), ROW_GROUP_SCHEMA)
    return groups.join(files.select("path", "table_name", "partition"), "path")


def _regex_escape(text: str) -> str:
    import re

    return re.escape(text)
