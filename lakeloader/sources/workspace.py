"""Shared working folder for tables a job writes while it runs.

Jobs that cut lineage, keep stream checkpoints or write intermediate tables
put them under the cluster's checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach. Each run takes a new subfolder, so nothing a
job writes is ever overwritten or removed by another run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Lets shuffle files go as soon as the write that made them has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/lakeloader/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """``df.checkpoint()`` into the cluster's checkpoint folder, taking the
    folder from ``spark.checkpoint.dir`` when the context has none yet."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Writes inside let go of their shuffle files when they end, not when the
    driver happens to collect garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def remove_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    """Remove folders that the calling job made itself and no longer reads."""
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def set_aside(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` written to a folder of its own and read back; the folder is removed at the end."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, job)
    try:
        with shuffles_released(spark):
            df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_folders(spark, [path])
