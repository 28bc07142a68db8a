"""Static feed archives: pick the latest archive per folder and unpack it.

Archive listings come from a ``binaryFile`` scan (path, modification time,
length, content). Unpacking runs on executors, one archive per row, so many
archives unpack in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Archive file names carry a date and a time: <folder>/<yyyyMMdd>T<HHmmss> ... GTFS.zip
FOLDER_PATTERN = r"(.*/2[0-9]{7})T[0-9]{6}(.*GTFS)"

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("prefix", T.StringType()),
        T.StructField("archive_path", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("member_bytes", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Listing of archive files under ``path`` with their content."""
    return spark.read.format("binaryFile").load(path)


def latest_archives(listing: DataFrame) -> DataFrame:
    """Per prefix (path up to its last '/'), the greatest archive path with its
    content and the dated folder it restores to."""
    zips = listing.filter(F.col("path").endswith(".zip"))
    zips = zips.withColumn("prefix", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
    best = zips.groupBy("prefix").agg(
        F.max("path").alias("archive_path"), F.max_by("content", "path").alias("content")
    )
    folder = F.concat(
        F.regexp_extract("archive_path", FOLDER_PATTERN, 1), F.regexp_extract("archive_path", FOLDER_PATTERN, 2)
    )
    return best.withColumn("folder", folder)


def prefixes_without_archive(listing: DataFrame) -> DataFrame:
    """Prefixes whose listing holds no zip archive."""
    p = listing.withColumn("prefix", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
    z = p.groupBy("prefix").agg(F.count_if(F.col("path").endswith(".zip")).alias("zips"))
    return z.filter(F.col("zips") == 0).select("prefix")


def _unpacker():
    """Worker-side unpacking. Everything it uses is local or from the standard
    library and pyarrow, so workers need not import this package."""
    import io
    import lzma
    import zipfile
    import zlib

    schema = pa.schema(
        [
            ("prefix", pa.string()), ("archive_path", pa.string()), ("folder", pa.string()),
            ("member_name", pa.string()), ("member_bytes", pa.int64()), ("lines", pa.int64()),
            ("data", pa.binary()), ("error", pa.string()),
        ]
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            for i in range(rb.num_rows):
                row, out = rb.slice(i, 1).to_pylist()[0], []
                base = {"prefix": row["prefix"], "archive_path": row["archive_path"], "folder": row["folder"]}
                try:
                    with zipfile.ZipFile(io.BytesIO(row["content"] or b"")) as zf:
                        for info in zf.infolist():
                            if info.is_dir():
                                continue
                            data = zf.read(info)
                            out.append(base | {"member_name": info.filename, "member_bytes": len(data),
                                               "lines": data.count(b"\n"), "data": data, "error": None})
                except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, RuntimeError, OSError, EOFError, ValueError) as exc:
                    # RuntimeError: encrypted members and unknown compression.
                    out = [base | {"member_name": None, "member_bytes": None, "lines": None, "data": None,
                                   "error": f"{type(exc).__name__}: {exc}"}]
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)

    return unpack


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per member of each archive (name, uncompressed size, newline
    count, bytes); an archive of which any part cannot be read gives one row with
    ``error`` and no members."""
    src = archives.select("prefix", "archive_path", "folder", "content")
    n = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return src.repartition(n, "archive_path").mapInArrow(_unpacker(), MEMBER_SCHEMA)


def write_members(members: DataFrame, root: str) -> None:
    """Write each member's bytes under ``root/<folder>/<member_name>``, one task per archive."""
    rows = members.filter(F.col("error").isNull()).select(
        F.concat_ws("/", F.lit(root.rstrip("/")), "folder", "member_name").alias("target"), "data"
    )

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        done = 0
        for rb in batches:
            for row in rb.to_pylist():
                target = row["target"]
                if target.startswith("file:"):
                    target = target[len("file:"):]
                os.makedirs(os.path.dirname(target), exist_ok=True)
                with open(target, "wb") as fh:
                    fh.write(row["data"])
                done += 1
        yield pa.RecordBatch.from_pylist([{"written": done}], schema=pa.schema([("written", pa.int64())]))

    rows.mapInArrow(put, "written long").agg(F.sum("written")).collect()
