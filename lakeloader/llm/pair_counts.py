"""Corpus-wide counts of number pairs in dense vectors, indexed by minimal perfect hashes.

Pairs (``left``, ``right``) are packed into one number. They are dealt into
buckets by ``left``, so a bucket holds all pairs of its left numbers. Each
bucket gets a minimal perfect hash of its distinct pairs, built in a task. Tasks
add partial counts up into dense vectors, one slot a pair, which are summed
as a tree. The pairs stand beside the counts, so that a foreign pair, for which
such a hash gives some slot as well, is recognised.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.frames import saved
from lakeloader.llm.shingle_join import ODD, mix

RIGHT_BITS = 32
#: Distinct pairs of a bucket and partial counts of a vector, about.
BUCKET_PAIRS = 500_000
VECTOR_ROWS = 2_000_000
#: Vectors of a bucket that are summed in one task.
BRANCHES = 16


def packed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << RIGHT_BITS) | right.astype(np.int64)


class PerfectHash:
    """Numbers the ``n`` keys it was built from, from 0 to n - 1.

    A key settles on the first level on which no other one falls on its bit;
    its number is how many bits are set before it."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, before = [], 0
        for bits in levels:
            self.ranks.append(np.cumsum(bits, dtype=np.int32) + np.int32(before - 1))
            before += int(bits.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * int(ODD) % 2**64)
        return (mix(keys.view(np.uint64) + seed) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            places = cls._places(keys, len(levels), 16 * (len(keys) // 8 + 1))
            times = np.bincount(places, minlength=16 * (len(keys) // 8 + 1))
            levels.append(times == 1)
            keys = keys[times[places] > 1]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or that of another key for a foreign one."""
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            places = self._places(keys[left], level, len(bits))
            found = bits[places]
            slots[left[found]] = ranks[places[found]]
            left = left[~found]
        return slots

    def dump(self) -> list[bytes]:
        return [np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def load(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in levels])


def bucket_of(pair: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.shiftright(pair, RIGHT_BITS)), F.lit(buckets)).cast("int")


def _build(key: tuple, table: pa.Table) -> pa.Table:
    keys = table.column("pair").to_numpy()
    hashed = PerfectHash.of(keys)
    ordered = np.empty_like(keys)
    ordered[hashed(keys)] = keys
    return pa.table({
        "bucket": pa.array([key[0].as_py()], pa.int32()), "levels": pa.array([hashed.dump()], pa.list_(pa.binary())),
        "pairs": pa.array([ordered.tobytes()], pa.binary()),
    })


def _vector(key: tuple, counts: pa.Table, hashes: pa.Table) -> pa.Table:
    hashed = PerfectHash.load(hashes.column("levels")[0].as_py())
    size = len(hashes.column("pairs")[0].as_py()) // 8
    vector = np.zeros(size, np.int64)
    np.add.at(vector, hashed(counts.column("pair").to_numpy()), counts.column("n").to_numpy())
    return _vectors(key, vector)


def _sum(key: tuple, table: pa.Table) -> pa.Table:
    return _vectors(key, sum(np.frombuffer(v.as_py(), np.int64) for v in table.column("counts")))


def _vectors(key: tuple, vector: np.ndarray) -> pa.Table:
    return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "branch": pa.array([key[1].as_py()], pa.int32()), "counts": pa.array([vector.tobytes()], pa.binary())})


def count_vectors(partial: DataFrame, bucket_pairs: int = BUCKET_PAIRS, vector_rows: int = VECTOR_ROWS) -> DataFrame:
    """One row per bucket (``levels`` of its hash, ``pairs`` and ``counts`` by
    slot) from partial counts (``pair``, ``n``, ``part``: where they were made),
    saved before. No row if there is no pair."""
    rows, distinct = partial.agg(F.count("*"), F.approx_count_distinct("pair")).head()
    buckets = max(1, -(-distinct // bucket_pairs))
    branches = max(1, -(-rows // (buckets * vector_rows)))
    dealt = partial.withColumn("bucket", bucket_of("pair", buckets))
    hashes = dealt.select("bucket", "pair").distinct().groupBy("bucket").applyInArrow(_build, "bucket int, levels array<binary>, pairs binary")
    hashes = saved(hashes, "pair_hashes")
    spread = hashes.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(branches - 1))))
    dealt = dealt.withColumn("branch", F.pmod(F.xxhash64("part"), F.lit(branches)).cast("int"))
    shape = "bucket int, branch int, counts binary"
    # A branch without counts of a bucket has an empty table and gives zeros.
    vectors = dealt.groupBy("bucket", "branch").cogroup(spread.groupBy("bucket", "branch")).applyInArrow(_vector, shape)
    while branches > 1:
        branches = -(-branches // BRANCHES)
        vectors = vectors.withColumn("branch", F.floor(F.col("branch") / BRANCHES).cast("int")).groupBy("bucket", "branch").applyInArrow(_sum, shape)
    return hashes.join(vectors.drop("branch"), "bucket")


def most_frequent(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each pair has the highest count of all pairs with its left number."""
    left = pairs >> RIGHT_BITS
    order = np.lexsort((counts, left))
    last = np.append(np.diff(left[order]) != 0, True)
    top = np.repeat(counts[order][last], np.diff(np.flatnonzero(last), prepend=-1))
    best = np.empty(len(pairs), bool)
    best[order] = counts[order] == top
    return best


class Counts:
    """Looks pairs up in the collected rows of :func:`count_vectors`."""

    def __init__(self, rows: list[tuple[list[bytes], bytes, bytes]]):
        pairs = np.concatenate([np.frombuffer(p, np.int64) for _, p, _ in rows] or [np.empty(0, np.int64)])
        counts = np.concatenate([np.frombuffer(c, np.int64) for _, _, c in rows] or [np.empty(0, np.int64)])
        self.pairs, self.counts = np.append(pairs, -1), np.append(counts, 0)
        self.best = np.append(most_frequent(pairs, counts), False)
        self.hashes = [PerfectHash.load(levels) for levels, _, _ in rows]
        self.first = np.cumsum([0, *[len(p) // 8 for _, p, _ in rows]])

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, whether it is the highest of its left number) per pair; 0 for unknown ones."""
        place, left = np.full(len(keys), -1), np.arange(len(keys))
        for hashed, first in zip(self.hashes, self.first):
            if not len(left):
                break
            slots = hashed(keys[left])
            found = (slots >= 0) & (self.pairs[slots + first] == keys[left])
            place[left[found]] = slots[found] + first
            left = left[~found]
        return self.counts[place], self.best[place]
