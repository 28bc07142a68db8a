"""Helpers shared by the text operators: batch-wise text functions and size-checked joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloader.sources.workspace import run_folder

#: Rows of narrow keys that a join may send to every executor (tens of MB).
BROADCAST_ROWS = 1_000_000
#: Set while a table is written: shuffle files go once they are used, and Python
#: workers get few texts at a time, which bounds the memory on both sides.
WHILE_SAVING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def portions(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Batches in slices, so that a task holds few texts as Python strings at once.
    After the last one, the worker, which later tasks use again, gives unused memory back."""
    try:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows)
    finally:
        pa.default_memory_pool().release_unused()


def add_text_columns(
    df: DataFrame,
    make: Callable[[], Callable[[list], list[list]]],
    columns: list[tuple[str, str, pa.DataType]],
    text_col: str = "text",
    drop: Iterable[str] = (),
) -> DataFrame:
    """``df`` with columns computed from the whole texts of ``text_col``.

    ``make()`` runs once per task and returns a function from a list of texts
    (None for null) to one list of values per new column. ``columns`` names
    them with their Spark and Arrow types. A new column replaces an input
    column of its name; the columns in ``drop`` are left out of the result.
    """
    new = {c[0] for c in columns}
    kept = [f for f in df.schema.fields if f.name not in new and f.name not in set(drop)]
    names = [f.name for f in kept]
    schema = StructType(kept + StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t, _ in columns)).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in portions(batches):
            values = fn(batch.column(text_col).to_pylist())
            arrays = [batch.column(n) for n in names]
            arrays += [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, (_, _, t) in zip(values, columns)]
            yield pa.RecordBatch.from_arrays(arrays, names=names + [c[0] for c in columns])

    wanted = list(dict.fromkeys([*names, text_col]))
    return df.select(*wanted).mapInArrow(run, schema)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh table in the cluster's shared folder and read
    back: computed once, with a known size, and safe when executors are lost.
    Once it is written, the shuffle files it was made from are let go."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, job)
    before = {name: spark.conf.get(name) for name in WHILE_SAVING}
    for name, value in WHILE_SAVING.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (saved before, narrow) marked for broadcast if it has at
    most ``limit`` rows; a larger one is joined by shuffle."""
    return F.broadcast(df) if df.count() <= limit else df


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of documents that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list:
    """Up to ``per_class`` labelled documents of each label value 0 and 1, none
    of them held out, picked by a hash of their id."""
    train = labels.where(~held_out() & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("y"))
    picked = None
    for y in (0, 1):
        part = train.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.union(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where(F.col("text").isNotNull())
    return [(r["text"], r["y"]) for r in rows.select("text", "y").collect()]
