"""Packing of tokenized documents into training sequences of fixed length.

Texts become token ids followed by an end mark. Long documents are cut into
pieces of a whole sequence, which fill a bin each, and a remainder. The pieces are
packed first-fit decreasing, independently in groups dealt at random. The bins of
a group stand in a tournament tree of free room, which finds the first bin with
enough room in logarithmic time. The number of groups follows from the bytes of
all texts, so a group stays small however many or long the documents are.

A null or empty text is its end mark alone. Repeated rows are packed as often
as they occur.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.frames import portions, read_table
from lakeloader.llm.tokenizer_files import by_word, cut_text, read_tokenizer, special_pattern, word_encoder

LENGTH = 2048
END_ID = 1
#: Pieces of one group, on average at most: 16 MB of ids.
GROUP_PIECES = 2048


@lru_cache(maxsize=1)
def id_encoder(tokenizer_json: str):
    """A function from a text to its ids as little-endian 32-bit bytes. A
    worker process keeps it from task to task, but not the words it remembers:
    they would take memory from the stages that follow."""
    encode_part, special = word_encoder(tokenizer_json), special_pattern(tokenizer_json)
    marks = {t["content"]: struct.pack("<I", t["id"]) for t in json.loads(tokenizer_json)["added_tokens"]}

    def encode_word(word: str) -> bytes:
        ids = encode_part(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    encode_text = by_word(encode_word)

    def encode(text: str | None) -> bytes:
        parts = cut_text(text or "", special)
        return b"".join(marks[part] if mark else b"".join(encode_text(part)) for mark, part in parts)

    encode.forget = encode_text.forget
    return encode


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of every item: largest items first (ties by position), each
    into the first bin that has room for it."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # node i has children 2i and 2i + 1 and holds their larger room
    placed = [(0, 0)] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        placed[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return placed


PIECE_COLUMNS = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"


def _cut(tokenizer_json: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(tokenizer_json.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        try:
            for rows in portions(batches, 512):
                out: list[tuple] = []
                for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                    ids = encode(text) + end
                    total = len(ids) // 4
                    for at in range(0, total, length):
                        cut = ids[4 * at : 4 * (at + length)]
                        out.append((doc, at, len(cut) // 4, cut, total))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=k) for c, k in zip(zip(*out), kinds)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )
        finally:
            encode.forget()

    return run


def pack_documents(
    docs: DataFrame, tokenizer_json: str, length: int = LENGTH, end_id: int = END_ID, group: int = GROUP_PIECES
) -> DataFrame:
    """The pieces of all documents with their token ids and their place:
    ``sequence_id`` and ``offset`` in it. Sequences are gapless from 0."""
    spark = docs.sparkSession
    # A token takes at least one byte of its text.
    most = F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / length) + 1
    groups = max(1, -(-(docs.agg(F.sum(most)).first()[0] or 0) // group))
    sent = spark.sparkContext.broadcast(tokenizer_json)
    pieces = docs.select("doc_id", "text").mapInArrow(_cut(sent, length, end_id), PIECE_COLUMNS)
    # Dealt by content and place, so that rows of one id or one text spread, and
    # a task that runs again deals alike.
    dealt = pieces.withColumn(
        "pack", F.pmod(F.xxhash64("doc_id", "start", F.spark_partition_id(), F.monotonically_increasing_id()), F.lit(groups))
    )
    schema = f"{PIECE_COLUMNS}, sequence_id bigint, `offset` bigint"

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_pylist()
        placed = first_fit_decreasing(sizes, length)
        first = key[0].as_py() << 32
        table = table.drop_columns(["pack"])
        table = table.append_column("sequence_id", pa.array([first + b for b, _ in placed], pa.int64()))
        return table.append_column("offset", pa.array([o for _, o in placed], pa.int64()))

    return dealt.groupBy("pack").applyInArrow(pack, schema)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, source_dir, "documents"), read_tokenizer())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The packed pieces of ``docs`` with their token ids."""
    return pack_documents(docs, read_tokenizer())
