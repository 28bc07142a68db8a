"""Similarity join on word shingles by vertical partitioning.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. The global order of all shingles, rare ones by hash and the most
frequent ones last, is cut into fragments:

1. Texts of similar length use the same cut, into more fragments than linked
   texts can differ in shingles. So linked texts agree on at least one whole
   fragment, and sharing a fragment's hash proposes them to each other.
2. Texts connected by shared fragments form a group, unless their sizes or how
   their shingles spread over the order rule a link out. Large groups, which chance
   matches tie together, are first split by the same test. What stays large is dealt into
   blocks, and each pair of blocks is one task. There the order by hash is cut into
   fragments with equally many entries; overlaps are counted in each fragment and
   summed for each pair.

Every link is found: nothing is sampled, capped or dropped. Copies (equal sets)
are one node throughout. Only links that connect the classes leave a task, not
all pairs. Shingles and sets are 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloader.llm.components import connected_components
from lakeloader.llm.frames import portions, read_table, saved, sized

U = np.uint64
ODD = U(0x9E3779B97F4A7C15)
#: Shingles that stand last in the global order, at most so many (512 KB).
FREQUENT = 65_536
#: So many sets sharing a fragment are compared pair by pair at once.
FEW = 4
#: Shingles of one block of a group. A task compares two blocks, in about 100 MB.
BLOCK_SHINGLES = 500_000
#: Entries (a shingle of one set) of one fragment in which overlaps are counted.
FRAGMENT_ENTRIES = 100_000
#: Groups of more shingles are split by the profiles of their sets before shingles are compared.
LARGE_GROUP = 100_000
#: Bytes of profiles in one block of such a group.
BLOCK_PROFILES = 4_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    for _ in range(2):
        x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, ODD), np.full(size, U(pow(int(ODD), -1, 2**64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct ``n``-word shingles of a text, A-Z as a-z;
    of fewer words, one hash of them all; without words, none."""
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(1 << max(20, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[: len(data)])])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    n = min(n, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out * ODD + words[i : len(words) - n + 1 + i])
    return np.unique(out)


def set_id(shingles: np.ndarray) -> int | None:
    """One number for equal sets; None for the empty one."""
    if not len(shingles):
        return None
    return int(mix(np.array([mix(shingles).sum() + U(len(shingles))]))[0].view(np.int64))


@dataclass
class Cuts:
    """How texts are cut into fragments, by the size of their sets.

    Sizes form classes, each a few linked sizes wide. Linked texts lie in one
    class or in neighbouring ones, so a text takes part in the cut of its own
    class and, near the lower end, in that of the class below."""

    similarity: float
    bounds: list[int] = field(default_factory=lambda: [1])
    cuts: list[tuple[int, int]] = field(default_factory=list)

    def __post_init__(self):
        t = self.similarity
        while self.bounds[-1] < 2**40:
            low = self.bounds[-1]
            high = max(low + 1, math.ceil(low * t**-3))
            most = math.floor((high - 1) * (1 - t) / t + 1e-9)  # shingles in which linked texts can differ
            pieces = most + 1
            for _ in range(3):  # some more, for those that stay empty
                empty = pieces * math.exp(-low / pieces)
                pieces = most + 1 + math.ceil(empty + 3 * math.sqrt(empty))
            self.bounds.append(high)
            self.cuts.append((most, pieces))

    def classes(self, size: int) -> Iterator[int]:
        own = int(np.searchsorted(self.bounds, size, side="right")) - 1
        yield own
        if own and self.similarity * size <= self.bounds[own] - 1 + 1e-9:
            yield own - 1

    def keys(self, shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """Hashes of the fragments of a set. Linked, unequal sets share one."""
        at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
        rare = shingles[frequent[at] != shingles] if len(frequent) else shingles
        out = []
        for c in self.classes(len(shingles)):
            most, pieces = self.cuts[c]
            if not most:
                continue  # linked sets of this size are equal
            found, _ = self._fragments(rare, c, pieces, 0)
            out.append(found)
            if len(found) > most:
                continue
            # So few rare shingles that linked texts may agree on no fragment
            # that holds any: such texts also meet by all their shingles, and
            # if these are too few as well, by the fragments left empty.
            found, filled = self._fragments(shingles, c, pieces, 1)
            out.append(found)
            if len(found) <= most:
                empty = np.setdiff1d(np.arange(pieces, dtype=np.uint64), filled)
                out.append(mix(empty * ODD + U(4 * c + 2)))
        return np.concatenate(out) if out else np.empty(0, np.uint64)

    @staticmethod
    def _fragments(shingles: np.ndarray, c: int, pieces: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
        if not len(shingles):
            return shingles, shingles
        piece = ((shingles >> U(32)) * U(pieces)) >> U(32)
        first = np.flatnonzero(np.diff(piece, prepend=U(2**63)))
        return mix(np.add.reduceat(mix(shingles), first) + mix(piece[first] * ODD + U(4 * c + kind))), piece[first]


def frequent_shingles(docs: DataFrame, n: int, most: int = FREQUENT) -> np.ndarray:
    """The shingles that most texts hold, sorted by hash.

    Tasks count all their texts, in portions, and leave out what is rare in a
    portion. The order of shingles only decides how many texts are compared,
    never the result."""

    def counted(portion: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(portion), return_counts=True)
        often = counts >= 4
        return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion, held = [np.empty(0, np.uint64)], 0
        for batch in portions(batches):
            for text in batch.column("text").to_pylist():
                portion.append(shingle_set(text, n))
                held += len(portion[-1])
                if held > 2_000_000:
                    yield counted(portion)
                    portion, held = [np.empty(0, np.uint64)], 0
        yield counted(portion)

    rows = docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = rows.where("n >= 32").orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each range of the order, up to 255. Two sets differ
    in at least as many shingles as their profiles do.

    There are 256 to 8192 ranges, about one for 4 to 8 shingles: in fuller ones
    the counts of unrelated sets would be too much alike to tell them apart."""
    bits = min(max(8, (len(shingles) - 1).bit_length() - 3), 13)
    return np.minimum(np.bincount((shingles >> U(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _in_ranges(profiles: np.ndarray, ranges: int) -> np.ndarray:
    while profiles.shape[1] > ranges:
        profiles = np.minimum(profiles[:, ::2].astype(np.uint16) + profiles[:, 1::2], 255).astype(np.uint8)
    return profiles


def may_link(a: np.ndarray, b: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets with the profiles ``a`` and ``b`` (one per row) and together
    ``size`` shingles can be linked."""
    ranges = min(a.shape[1], b.shape[1])
    a, b = _in_ranges(a, ranges), _in_ranges(b, ranges)
    apart = np.maximum(a, b) - np.minimum(a, b)
    # A full range counts as 255 or more; its difference is left out.
    apart[(a == 255) | (b == 255)] = 0
    return (100 + percent) * apart.sum(axis=1, dtype=np.int64) <= (100 - percent) * size


def _rows(profiles: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(profiles), np.uint8).reshape(len(profiles), -1)


def text_sets(docs: DataFrame, n: int, id_cols: list[str]) -> DataFrame:
    """``id_cols`` with ``set`` (equal for equal sets, null for the empty one), ``n_shingles`` and ``profile``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [shingle_set(t, n) for t in batch.column("text").to_pylist()]
            arrays = [batch.column(c) for c in id_cols]
            arrays += [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([profile(s) for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, [*id_cols, "set", "n_shingles", "profile"])

    schema = docs.select(*id_cols).schema.add("set", "long").add("n_shingles", "long").add("profile", "binary")
    return docs.select(*id_cols, "text").mapInArrow(run, schema)


def fragment_keys(docs: DataFrame, n: int, cuts: Cuts, frequent: np.ndarray) -> DataFrame:
    """(key, set): the fragments of every text, equal sets in one batch once."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            done: dict[int, np.ndarray] = {}
            for text in batch.column("text").to_pylist():
                s = shingle_set(text, n)
                if len(s) and (i := set_id(s)) not in done:
                    done[i] = cuts.keys(s, sent.value)
            if done:
                nodes = np.repeat(np.fromiter(done, np.int64, len(done)), [len(k) for k in done.values()])
                keys = np.concatenate([*done.values()]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes)], ["key", "set"])

    return docs.select("text").mapInArrow(run, "key bigint, `set` bigint")


def linked_classes(sets: list[np.ndarray], percent: int, fragment: int = FRAGMENT_ENTRIES) -> np.ndarray:
    """For each set, the first set of its class: sets are linked when
    100 * overlap >= percent * union, classes are what links connect.

    The order of all shingles is cut into fragments of about ``fragment`` entries. A
    class grows from its first set: each member is compared with the sets that have
    no class yet, by overlaps counted in one fragment after the other and summed."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values = values[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    del values
    number = np.empty(len(order), dtype=np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    first = np.flatnonzero(new)
    times = np.diff(first, append=len(order))
    cuts = np.searchsorted(first, np.arange(fragment, len(order), fragment))
    times[times == 1] = 0  # held by one set only: no overlap
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order, new
    at = np.concatenate([[0], np.cumsum(sizes)])
    label = np.full(len(sets), -1)
    listed = left = len(sets)
    for root in range(len(sets)):
        if label[root] >= 0:
            continue
        label[root] = root
        left -= 1
        members = [root]
        while members and left:
            i = members.pop()
            if 2 * left <= listed:  # forget the sets that have a class
                kept = np.concatenate([[0], np.cumsum(label[holders] < 0)])
                holders = holders[label[holders] < 0]
                first, times = kept[first], kept[first + times] - kept[first]
                listed = left
            mine = number[at[i] : at[i + 1]]
            mine = mine[times[mine] > 0]
            overlap = np.zeros(len(sets), dtype=np.int64)
            for part in np.split(mine, np.searchsorted(mine, cuts)):
                if len(part):
                    long = times[part]
                    places = np.repeat(first[part] - np.concatenate([[0], np.cumsum(long)[:-1]]), long) + np.arange(long.sum())
                    overlap += np.bincount(holders[places], minlength=len(sets))
            linked = np.flatnonzero((label < 0) & (100 * overlap >= percent * (sizes + sizes[i] - overlap)))
            label[linked] = root
            left -= len(linked)
            members += linked.tolist()
    return label


def possible_classes(sizes: np.ndarray, profiles: list[bytes], percent: int) -> np.ndarray:
    """For each set, the first set of its class: classes are what pairs connect
    that can be linked by their profiles."""
    label = np.full(len(sizes), -1)
    ranges = np.array([len(p) for p in profiles])
    # Sets without a class yet, by the number of ranges.
    left = {r: (at := np.flatnonzero(ranges == r), _rows([profiles[i] for i in at])) for r in np.unique(ranges)}
    for root in range(len(sizes)):
        if label[root] >= 0:
            continue
        label[root], members = root, [root]
        while members:
            i = members.pop()
            mine = _rows([profiles[i]])
            for r, (at, rows) in left.items():
                near = np.flatnonzero((label[at] < 0) & (100 * np.minimum(sizes[at], sizes[i]) >= percent * np.maximum(sizes[at], sizes[i])))
                for part in np.split(near, range(1000, len(near), 1000)):
                    found = at[part[may_link(rows[part], mine, sizes[at[part]] + sizes[i], percent)]]
                    label[found] = root
                    members += found.tolist()
    return label


def _compare_profiles(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        first = possible_classes(table.column("n").to_numpy(), table.column("profile").to_pylist(), percent)
        return pa.table({"a": nodes, "b": nodes[first]})

    return run


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
        first = linked_classes(sets, percent)
        return pa.table({"a": nodes, "b": nodes[first]})

    return run


def _with_shingles(docs: DataFrame, chosen: DataFrame, n: int) -> DataFrame:
    """(node, component, shingles) for the chosen rows; of repeated rows one per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in portions(batches):
            nodes = batch.column("node").to_pylist()
            new = [i for i, node in enumerate(nodes) if not (node in seen or seen.add(node))]
            batch = batch.take(pa.array(new, pa.int64()))
            found = pa.array([shingle_set(t, n).tobytes() for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("component"), found], ["node", "component", "shingles"]
            )

    wanted = chosen.select("node", "component", F.col("row.doc_id").alias("__doc_id"), F.col("row.text_id").alias("__text_id"))
    same = (F.xxhash64("text") == F.col("__text_id")) & F.col("doc_id").eqNullSafe(F.col("__doc_id"))
    rows = docs.select("doc_id", "text").join(sized(wanted), same)
    return rows.select("node", "component", "text").mapInArrow(run, "node bigint, component bigint, shingles binary")


def proposals(keys: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that connect all sets which may be linked.

    Few sets share most fragments. All their pairs are listed, and those whose
    sizes and profiles rule a link out are dropped. Where more than
    ``FEW`` sets share a fragment, each is tied to the next instead, so pairs
    never grow with the square of their number."""
    holders = Window.partitionBy("key")
    shared = keys.withColumn("n", F.count("*").over(holders)).where("n > 1")
    ordered = holders.orderBy("set")
    before = F.array(*[F.lag("set", i).over(ordered) for i in range(1, FEW)])
    pairs = shared.select(F.col("set").alias("a"), "n", before.alias("before"))
    pairs = pairs.select("a", (F.col("n") <= FEW).alias("few"), F.explode(F.when(F.col("n") <= FEW, F.col("before")).otherwise(F.slice("before", 1, 1))).alias("b"))
    pairs = pairs.where("a <> b").groupBy("a", "b").agg(F.min("few").alias("few"))
    pairs = saved(pairs, "shared_fragments")
    tested = pairs.where("few").join(_renamed(profiles, "a"), "a").join(_renamed(profiles, "b"), "b")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            size = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            a, b = batch.column("profile_a").to_pylist(), batch.column("profile_b").to_pylist()
            ranges = np.array([(len(x), len(y)) for x, y in zip(a, b)]).reshape(-1, 2)
            keep = np.zeros(len(size), dtype=bool)
            for kind in np.unique(ranges, axis=0):
                at = np.flatnonzero((ranges == kind).all(axis=1))
                keep[at] = may_link(_rows([a[i] for i in at]), _rows([b[i] for i in at]), size[at], percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    linkable = tested.select("a", "b", "n_a", "n_b", "profile_a", "profile_b").mapInArrow(possible, "a bigint, b bigint")
    return linkable.union(pairs.where("not few").select("a", "b"))


def _renamed(profiles: DataFrame, side: str) -> DataFrame:
    return profiles.select(F.col("set").alias(side), F.col("n").alias(f"n_{side}"), F.col("profile").alias(f"profile_{side}"))


def in_pairs_of_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` (``component``, ``node`` and others) of each group once for every pair
    (``i``, ``j``) of its blocks that holds them. Groups not in ``blocks`` have one block."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != own)
    others = F.when(F.col("blocks") > 1, others).otherwise(F.array(F.lit(0)))
    return (
        rows.join(blocks, "component", "left")
        .withColumn("other", F.explode(others))
        .withColumn("own", F.coalesce(own, F.lit(0)))
        .select(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), *rows.columns)
        # Dealt out by group alone, as a join may leave them, all blocks of a group would share a task.
        .repartition("component", "i", "j")
    )


def split_groups(groups: DataFrame, profiles: DataFrame, percent: int, large: int = LARGE_GROUP, block: int = BLOCK_PROFILES) -> DataFrame:
    """``groups`` (node, component), those of more than ``large`` shingles split into what pairs
    connect that can be linked by their profiles. A profile takes a small part of the room of a set."""
    known = saved(profiles.join(sized(groups), F.col("set") == F.col("node")).select("component", "node", "n", "profile"), "group_profiles")
    blocks = known.groupBy("component").agg(F.sum("n").alias("n"), F.ceil(F.sum(F.length("profile")) / block).cast("int").alias("blocks"))
    blocks = saved(blocks.where(F.col("n") > large).select("component", "blocks"), "large_groups")
    if blocks.isEmpty():
        return groups
    blocks = sized(blocks)
    dealt = in_pairs_of_blocks(known.join(blocks.select("component"), "component"), blocks)
    split = connected_components(dealt.groupBy("component", "i", "j").applyInArrow(_compare_profiles(percent), "a bigint, b bigint"))
    return groups.join(blocks, "component", "left_anti").select("node", "component").union(split)


def link_sets(docs: DataFrame, sets: DataFrame, n: int, percent: int, block: int = BLOCK_SHINGLES) -> DataFrame:
    """(node, component) for every set that is linked to another one. ``sets``
    holds ``doc_id``, ``text_id`` and ``set`` of every row of ``docs``."""
    frequent = frequent_shingles(docs, n)
    keys = fragment_keys(docs, n, Cuts(percent / 100), frequent)
    profiles = saved(sets.where("`set` is not null").groupBy("set").agg(F.first("n_shingles").alias("n"), F.first("profile").alias("profile")), "profiles")
    groups = split_groups(saved(connected_components(proposals(keys, profiles, percent)), "candidates"), profiles, percent)

    chosen = sets.groupBy("set").agg(F.min(F.struct("doc_id", "text_id")).alias("row"), F.max("n_shingles").alias("n_shingles"))
    groups = saved(groups, "similar_groups")
    chosen = saved(chosen.join(sized(groups), F.col("set") == F.col("node")).drop("set"), "shingle_groups")
    blocks = chosen.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = in_pairs_of_blocks(_with_shingles(docs, chosen, n), sized(saved(blocks, "group_blocks")))
    return connected_components(dealt.groupBy("component", "i", "j").applyInArrow(_compare(percent), "a bigint, b bigint"))


def similarity_classes(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs`` its ``doc_id``, ``text_id`` (a hash of the
    text), ``n_shingles`` and ``class``: equal for texts that links connect
    (Jaccard similarity of at least ``percent`` / 100 over ``n``-word shingles).

    Rows without words or text have no class. Repeated rows share theirs."""
    sets = saved(text_sets(docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")), n, ["doc_id", "text_id"]), "text_sets")
    linked = saved(link_sets(docs, sets, n, percent), "linked_sets")
    return sets.join(sized(linked), F.col("set") == F.col("node"), "left").select(
        "doc_id", "text_id", "n_shingles", F.coalesce("component", "set").alias("class")
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the size of its set of three-word shingles and the
    smallest document that links of 90 % similarity lead to."""
    classes = saved(similarity_classes(read_table(spark, source_dir, "documents"), n=3, percent=90), "classes")
    first = classes.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    shared = saved(first.where("n > 1").drop("n"), "shared_classes")
    return classes.join(sized(shared), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with one row of each class of similar texts: the one with the
    smallest id, a null one before all others. Rows without words all stay."""
    classes = saved(similarity_classes(docs), "classes")
    kept = classes.where("class is not null").groupBy("class").agg(F.min(F.struct("doc_id", "text_id")).alias("kept"), F.count("*").alias("n"))
    shared = saved(kept.where("n > 1").select("class", "kept"), "shared_classes")
    company = classes.join(sized(shared), "class").groupBy("doc_id", "text_id").agg(
        F.max(F.struct("doc_id", "text_id") == F.col("kept")).alias("stays"), F.count("*").alias("rows"))
    known = saved(company, "similar_documents").select(
        *[F.col(c).alias(f"__{c}") for c in ("doc_id", "text_id", "stays", "rows")])
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.xxhash64("text") == F.col("__text_id"))
    marked = docs.join(sized(known), same, "left").where("__stays is null or __stays")
    repeated = marked.where("__rows > 1").dropDuplicates(["__doc_id", "__text_id"])
    return marked.where("__rows is null or __rows = 1").union(repeated).select(*docs.columns)
