"""Benchmark decontamination by a prefix-filtered set join.

An item's text is a row of overlapping windows of words (an item with fewer
words is one window). A document contains a window only if it contains every
shingle of it, so one shingle per window suffices to find it: the one that
fewest documents hold. These prefix shingles are joined with the documents'
shingles; a match proposes one place for the window, which must lie inside the
document (length and position bound) and is compared word by word.

Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z. Null and empty texts have no words and are never hit; null and empty items
match nothing. Repeated documents each get their result; repeated rows of one
item count as one item.

The index of windows is sent to the tasks in blocks of bounded size; a larger
benchmark takes more blocks, and documents pass through all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.frames import add_text_columns, portions, read_table
from lakeloader.sources.workspace import materialize

WINDOW = 13
SHINGLE = 3
BLOCK_BYTES = 8 * 1024 * 1024

#: ASCII letters in lower case, digits and all bytes of non-ASCII characters stay; the rest part words.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LETTERS).split()


def shingles(tokens: list[bytes], n: int = SHINGLE) -> Iterator[tuple[bytes, ...]]:
    return zip(*(tokens[i:] for i in range(n)))


def windows(tokens: list[bytes], size: int = WINDOW) -> list[tuple[bytes, ...]]:
    if not tokens:
        return []
    return [tuple(tokens[i : i + size]) for i in range(max(1, len(tokens) - size + 1))]


def blocks_of_items(items: Iterable[tuple[str, str]], most: int = BLOCK_BYTES) -> Iterator[list[tuple[str, str]]]:
    """Items in blocks whose texts take at most ``most`` bytes (one item at least)."""
    block, size = [], 0
    for item in items:
        n = len(item[1].encode("utf-8", "replace"))
        if block and size + n > most:
            yield block
            block, size = [], 0
        block.append(item)
        size += n
    yield block


def shingle_frequencies(docs: DataFrame, items: list[tuple[str, str]]) -> Counter:
    """In how many documents each shingle of the items occurs, over all documents."""
    sent = docs.sparkSession.sparkContext.broadcast({s for _, t in items for s in shingles(words(t))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, found = sent.value, Counter()
        for batch in portions(batches):
            for text in batch.column("text").to_pylist():
                found.update(wanted.intersection(shingles(words(text))))
        keys = [b" ".join(s) for s in found]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(list(found.values()), pa.int64())], ["shingle", "n"])

    rows = docs.select("text").mapInArrow(count, "shingle binary, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    return Counter({tuple(bytes(r["shingle"]).split(b" ")): r["n"] for r in rows.collect()})


class WindowIndex:
    """Windows of items by their rarest shingle, with its place in the window."""

    def __init__(self, items: list[tuple[str, str]], frequency: Counter):
        self.by_shingle: dict[tuple, list] = {}
        self.by_word: dict[bytes, list] = {}
        seen: dict[tuple, set] = {}
        for item, text in items:
            for w in windows(words(text)):
                seen.setdefault(w, set()).add(item)
        for w, owners in seen.items():
            if len(w) < SHINGLE:
                self.by_word.setdefault(w[0], []).append((0, w, owners))
                continue
            at, rarest = min(enumerate(shingles(list(w))), key=lambda p: (frequency[p[1]], p[1]))
            self.by_shingle.setdefault(rarest, []).append((at, w, owners))

    def find(self, tokens: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(start, end, items) of every window that occurs in ``tokens``."""
        for index, keys in ((self.by_shingle, shingles(tokens)), (self.by_word, tokens)):
            if not index:
                continue
            for i, key in enumerate(keys):
                for at, window, owners in index.get(key, ()):
                    start = i - at
                    if 0 <= start <= len(tokens) - len(window) and tuple(tokens[start : start + len(window)]) == window:
                        yield start, start + len(window), owners


#: Words covered by spans that may overlap.
COVERED = """aggregate(array_sort(flatten(array({spans}))), struct(0L as n, 0L as reached),
    (a, s) -> struct(a.n + greatest(0L, s.end - greatest(s.start, a.reached)) as n, greatest(a.reached, s.end) as reached),
    a -> a.n)"""


def _hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a column ``__hits``: word count, hit words and item ids."""
    spark, names = docs.sparkSession, docs.columns
    found = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text").distinct()
    out, n = docs, 0
    for block in blocks_of_items((str(r[0]), r[1]) for r in found.toLocalIterator()):
        index = spark.sparkContext.broadcast(WindowIndex(block, shingle_frequencies(docs, block)))
        out = _find(materialize(out) if n else out, index, n)
        n += 1
    spans, items = (", ".join(f"__{kind}{i}" for i in range(n)) for kind in ("spans", "items"))
    hits = f"""struct(__words0 as n_words, {COVERED.format(spans=spans)} as n_hit,
        array_sort(array_distinct(flatten(array({items})))) as items)"""
    return out.select(*names, F.expr(hits).alias("__hits"))


def _find(docs: DataFrame, index, n: int) -> DataFrame:
    def make():
        def judge(texts: list) -> list[list]:
            n_words, spans, items = [], [], []
            for text in texts:
                tokens = words(text)
                hits = list(index.value.find(tokens))
                n_words.append(len(tokens))
                spans.append([{"start": a, "end": b} for a, b, _ in hits])
                items.append(list(set().union(*(o for _, _, o in hits))))
            return [n_words, spans, items]

        return judge

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return add_text_columns(docs, make, [
        (f"__words{n}", "bigint", pa.int64()),
        (f"__spans{n}", "array<struct<start:bigint,end:bigint>>", pa.list_(span)),
        (f"__items{n}", "array<string>", pa.list_(pa.string())),
    ])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any window of the
    benchmark) and ``items`` (sorted ids of the items with windows in the
    document). They replace input columns of their names."""
    found = _hits(docs, benchmark)
    return found.withColumns({c: F.col(f"__hits.{c}") for c in ("n_words", "n_hit", "items")}).drop("__hits")


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """A twentieth of the words or more lies in benchmark windows."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark hits of every document and whether they make it contaminated."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, source_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated."""
    judged = _hits(docs, read_table(spark, source_dir, "benchmark"))
    return judged.where(~is_contaminated("__hits.n_hit", "__hits.n_words")).select(*docs.columns)
