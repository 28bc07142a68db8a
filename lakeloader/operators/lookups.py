"""Lookup operators: enrich rows from a keyed lookup table.

Keys match as exact text. A lookup may be backed by a second file that only
supplies keys the main file lacks. Keys repeated within one lookup file make
the lookup ambiguous; they are reported, and one row per key is chosen by a
stated order so the result stays deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_FOUND = "NOT FOUND"


def one_per_key(df: DataFrame, keys: Sequence[str], pick: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """One row per key (within ``within`` groups): the smallest by ``pick``."""
    cols = df.columns
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in pick]))
    return df.groupBy(*within, *keys).agg(best.alias("_r")).select("_r.*")


def with_backup(main: DataFrame, backup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Main rows win whole; the backup only supplies keys the main lacks."""
    return main.unionByName(backup.join(main.select(*keys), list(keys), "left_anti"))


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    values: dict[str, str],
    *,
    not_found: str = NOT_FOUND,
    matched: str = "matched",
) -> DataFrame:
    """Left-join ``table`` on exact keys; ``values`` maps lookup columns to
    output names. On a miss (NULL keys included) every value reads
    ``not_found`` and ``matched`` is false. The table must hold one row per key."""
    right = table.select(*keys, *[F.col(src).alias(dst) for src, dst in values.items()], F.lit(True).alias("_hit"))
    j = df.join(right, list(keys), "left")
    hit = F.col("_hit").isNotNull()
    out = {dst: F.when(hit, F.col(dst)).otherwise(F.lit(not_found)) for dst in values.values()}
    out[matched] = hit
    return j.withColumns(out).drop("_hit")


def duplicate_keys(df: DataFrame, key: Sequence[str], within: Sequence[Column], lookup_name: str) -> DataFrame:
    """Keys occurring more than once within a lookup file, with how many rows
    and how many distinct whole rows they have. ``key_text`` shows the parts of
    a key joined by a bar."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    parts = [F.col(c).alias(f"_key_{c}") for c in key]
    key_text = F.col(f"_key_{key[0]}") if len(key) == 1 else F.concat_ws("|", *[f"_key_{c}" for c in key])
    g = df.groupBy(*within, *parts).agg(
        F.count("*").alias("rows"), F.count_distinct(whole).alias("distinct_rows")
    )
    repeated = g.filter(F.col("rows") > 1).withColumns({"key_text": key_text, "lookup": F.lit(lookup_name)})
    return repeated.drop(*[f"_key_{c}" for c in key])


def lookup_misses(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``table``, counted per key value
    (NULL is a value of its own)."""
    known = table.select(key).filter(F.col(key).isNotNull()).distinct()
    miss = df.join(known, df[key].eqNullSafe(known[key]), "left_anti")
    return miss.groupBy(key).agg(F.count("*").alias("misses"))


def sample_keys(table: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` smallest valid keys, shown next to a miss report."""
    return table.select(key).filter(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)


def read_lookup(spark, uri: str, keys: Sequence[str]) -> DataFrame:
    """A lookup file with a header, every column as text; fails when a key
    column is missing."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(uri)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"lookup {uri} lacks key column(s) {missing}")
    return df
