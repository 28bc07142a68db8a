"""Alignment of two tokenizers over a corpus: which tokens stand for each other, and how often.

Both tokenizers cut the same bytes, a space and the text. Where a token of
each ends, a group of tokens ends, and all tokens of a group are linked with
each other. A first pass over the documents counts in how many of them each
pair of linked ids occurs (:mod:`lakeloader.llm.pair_counts`); a second pass
aligns them again and looks the counts up.

Texts that are null or empty, or that one tokenizer does not restore byte by
byte, have no tokens and no groups. Repeated rows count as documents of their own.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeloader.llm.bpe_codec import spread
from lakeloader.llm.frames import add_text_columns, portions, read_table, saved
from lakeloader.llm.pair_counts import Counts, count_vectors, most_frequent, packed
from lakeloader.llm.tokenizer_files import WIDE_GAP, byte_letters, read_tokenizer, word_encoder

#: Distinct pairs up to which every task gets the whole table (about 50 MB); a larger one is joined.
TABLE_PAIRS = 2_000_000
#: Pairs whose counts a task holds before it hands them on.
HELD_PAIRS = 1_000_000


def read_piece_model(path: str | None = None) -> bytes:
    """The piece model's file, from ``path`` or from the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@dataclass
class Aligned:
    """The alignment of a batch of texts: tokens, groups and links of each
    distinct stretch of text, and the stretches of each text."""

    n_texts: int
    text: np.ndarray  # for each occurrence of a stretch: its text,
    stretch: np.ndarray  # and the stretch
    sizes: np.ndarray  # (tokens of the first, of the second tokenizer, groups, links) x stretches
    tokens: tuple[np.ndarray, ...]  # ids of both tokenizers, how many each group has, and its stretch
    pairs: np.ndarray  # linked ids, by stretch
    links: np.ndarray  # how often they are linked in it
    first: np.ndarray  # where the pairs of a stretch begin
    n_pairs: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value of the stretches over each text."""
        return np.bincount(self.text, weights=values[self.stretch], minlength=self.n_texts).astype(np.int64)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """(pair, number of texts that hold it)."""
        pairs, number = np.unique(self.pairs, return_inverse=True)
        text = np.repeat(self.text, self.n_pairs[self.stretch])
        held = np.unique(text * max(len(pairs), 1) + number[spread(self.first, self.n_pairs, self.stretch)])
        return pairs, np.bincount(held % max(len(pairs), 1), minlength=len(pairs))

    def groups(self) -> pa.Array:
        """The groups of each text, as ``a1,a2|b1;a3|b2,b3``."""
        a, b, in_a, in_b, of = self.tokens
        # Every id is written with the mark that follows it: one in its group, or the end of a side, group or stretch.
        last_a, last_b = np.cumsum(in_a), np.cumsum(in_b)
        ids, marks = np.empty((2, len(a) + len(b)), np.int64)
        at_a = np.arange(len(a)) + np.repeat(last_b - in_b, in_a)
        at_b = np.arange(len(b)) + np.repeat(last_a, in_b)
        ids[at_a], ids[at_b], marks[:] = a, b, 0
        marks[at_a[last_a - 1]] = 1
        marks[at_b[last_b - 1]] = np.where(np.diff(of, append=-1) == 0, 2, 3)
        used, written = np.unique(4 * ids + marks, return_inverse=True)
        names = pa.array([f"{u >> 2}{MARKS[u & 3]}" for u in used.tolist()], pa.large_string())
        sizes = np.bincount(of, weights=in_a + in_b, minlength=len(self.n_pairs))
        stretches = _joined(names.take(pa.array(written)), sizes, "")
        texts = _joined(stretches.take(pa.array(self.stretch)), np.bincount(self.text, minlength=self.n_texts), ";")
        return texts.cast(pa.string())


MARKS = (",", "|", ";", "")


def _joined(parts: pa.Array, sizes: np.ndarray, mark: str) -> pa.Array:
    """Consecutive parts joined to one text for each of ``sizes``."""
    cuts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(cuts), parts), pa.scalar(mark, pa.large_string()))


class Aligner:
    def __init__(self, tokenizer_json: str, piece_model: bytes):
        byte_of = {c: b for b, c in byte_letters().items()}
        vocab = json.loads(tokenizer_json)["model"]["vocab"]
        self.encode = word_encoder(tokenizer_json)
        self.a_sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, i in vocab.items():
            self.a_sizes[i] = sum(c in byte_of for c in token)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i in range(self.pieces.get_piece_size()) for p in [self.pieces.id_to_piece(i)]
        ]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))

    @staticmethod
    def stretches(text: str | None) -> list[str]:
        """A text cut before its spaces. No token reaches over these, unless
        white space stands on both sides; such a text is one stretch."""
        if not text:
            return []
        return [text] if text.endswith(" ") or WIDE_GAP.search(" " + text) else text.split(" ")

    def align(self, texts: list[str | None]) -> Aligned:
        number: dict[str, int] = {}
        own = [[number.setdefault(s, len(number)) for s in self.stretches(t)] for t in texts]
        names = list(number)
        b_ids = self.pieces.encode(names, num_threads=1) if names else []
        broken = {i for i, (s, ids) in enumerate(zip(names, b_ids)) if b"".join([self.b_bytes[b] for b in ids]) != b" " + s.encode()}
        if broken:
            own = [[] if broken.intersection(o) else o for o in own]
            b_ids = [[] if i in broken else ids for i, ids in enumerate(b_ids)]
        a_ids = [[] if i in broken else self.encode(" " + s) for i, s in enumerate(names)]
        stretch = np.fromiter(chain.from_iterable(own), np.int64)
        text = np.repeat(np.arange(len(own)), [len(o) for o in own])

        (a, n_a), (b, n_b) = ((np.fromiter(chain.from_iterable(c), np.int64), np.fromiter(map(len, c), np.int64, len(c))) for c in (a_ids, b_ids))
        a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
        of = np.zeros(len(ends), np.int64)  # the stretch of a group
        of[a_group] = np.repeat(np.arange(len(names)), n_a)
        in_a, in_b = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
        sizes = np.stack([n_a, n_b, np.bincount(of, minlength=len(names)), np.bincount(of, weights=in_a * in_b, minlength=len(names))])

        # Distinct ids of each group with their times, then all their pairs.
        (a_of, a_id, a_n), (b_of, b_id, b_n) = (self._distinct(g, ids) for g, ids in ((a_group, a), (b_group, b)))
        b_first, b_times = np.searchsorted(b_of, np.arange(len(ends))), np.bincount(b_of, minlength=len(ends))
        partner = spread(b_first, b_times, a_of)
        mine = np.repeat(np.arange(len(a_of)), b_times[a_of])
        n_pairs = np.bincount(of[a_of[mine]], minlength=len(names))
        return Aligned(
            len(texts), text, stretch, sizes.astype(np.int64), (a, b, in_a, in_b, of),
            packed(a_id[mine], b_id[partner]), a_n[mine] * b_n[partner], np.cumsum(n_pairs) - n_pairs, n_pairs,
        )

    @staticmethod
    def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, times = np.unique(packed(group, ids), return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, times


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    return Aligner(tokenizer_json, piece_model)


def linked_pairs(docs: DataFrame, models) -> DataFrame:
    """(part, pair, n): in how many texts each pair of ids is linked, counted task by task."""

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, n = (np.concatenate(c) for c in zip(*held))
        pairs, number = np.unique(pairs, return_inverse=True)
        return pairs, np.bincount(number, weights=n, minlength=len(pairs)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        align, part, held = aligner(*models.value).align, TaskContext.get().partitionId(), []
        for batch in portions(batches):
            held = [merged([*held, align(batch.column("text").to_pylist()).documents()])]
            if len(held[0][0]) > HELD_PAIRS:
                yield _batch(part, *held.pop())
        if held:
            yield _batch(part, *held[0])

    return docs.select("text").mapInArrow(count, "part int, pair bigint, n bigint")


def _batch(part: int, pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), part, np.int32)), pa.array(pairs), pa.array(n)], ["part", "pair", "n"])


NUMBERS = [(c, "bigint", pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
GROUPS = ("groups", "string", pa.string())


def _described(found: Aligned) -> list:
    return [*map(found.total, found.sizes), found.groups()]


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """``docs`` with ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) instead of
    ``text``, the numbers of tokens, groups and links, ``count_sum`` (the counts
    of the linked pairs, added up over the links) and ``n_best`` (links to a
    partner that no other one of the first tokenizer's token outnumbers)."""
    models = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))
    table = saved(count_vectors(saved(linked_pairs(docs, models), "linked_pairs")), "pair_counts")
    known = table.agg(F.coalesce(F.sum(F.octet_length("pairs") / 8), F.lit(0))).head()[0]
    if known > table_pairs:
        return _with_joined_counts(docs, models, table)
    sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in table.select("levels", "pairs", "counts").collect()])

    def make():
        align, counts = aligner(*models.value).align, Counts(sent.value)

        def run(texts: list[str | None]) -> list:
            found = align(texts)
            n, best = counts(found.pairs)
            of = np.repeat(np.arange(len(found.n_pairs)), found.n_pairs)
            sums = [np.bincount(of, weights=found.links * v, minlength=len(found.n_pairs)) for v in (best, n)]
            return [*_described(found), *map(found.total, sums)]

        return run

    return add_text_columns(docs, make, [*NUMBERS, GROUPS, ("n_best", "bigint", pa.int64()), ("count_sum", "bigint", pa.int64())], drop=["text"])


def _with_joined_counts(docs: DataFrame, models, table: DataFrame) -> DataFrame:
    """The same by a join of every text's pairs with the counts."""

    def make():
        align = aligner(*models.value).align

        def run(texts: list[str | None]) -> list:
            found = align(texts)
            text = np.repeat(found.text, found.n_pairs[found.stretch])
            at = spread(found.first, found.n_pairs, found.stretch)
            cuts = np.searchsorted(text, np.arange(found.n_texts + 1)).astype(np.int32)
            linked = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(v[at])) for v in (found.pairs, found.links)]
            return [*_described(found), *linked]

        return run

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, c in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist()):
                p, c = np.frombuffer(p, np.int64), np.frombuffer(c, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(c), pa.array(most_frequent(p, c))], ["__pair", "__n", "__best"])

    many = pa.list_(pa.int64())
    aligned = add_text_columns(docs, make, [*NUMBERS, GROUPS, ("__pairs", "array<bigint>", many), ("__links", "array<bigint>", many)], drop=["text"])
    aligned = saved(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned_texts")
    counts = table.select("pairs", "counts").mapInArrow(unpack, "__pair bigint, __n bigint, __best boolean")
    links = aligned.select("__row", F.inline(F.arrays_zip("__pairs", "__links")).alias("__pair", "__link"))
    links = links.groupBy("__row", "__pair").agg(F.sum("__link").alias("__link")).join(counts, "__pair")
    sums = links.groupBy("__row").agg(
        F.sum(F.when(F.col("__best"), F.col("__link")).otherwise(0)).alias("n_best"), F.sum(F.col("__link") * F.col("__n")).alias("count_sum"))
    joined = aligned.drop("__pairs", "__links", "n_best", "count_sum").join(sums, "__row", "left").drop("__row")
    return joined.fillna(0, ["n_best", "count_sum"])


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens, groups and links of every document, how usual its links are, and a digest of its groups."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return align_documents(docs, read_tokenizer(), read_piece_model()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
