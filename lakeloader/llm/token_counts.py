"""Token counts of whole texts by byte-pair merging, without making ids.

A piece of text starts as one symbol per UTF-8 byte. Adjacent symbols sit in a
linked list and their merge ranks in a heap; the lowest rank, leftmost first,
is merged until no known pair is left. The count is the number of bytes minus
the number of merges. Pieces recur, so each worker remembers their counts.
Special strings inside a text are one token each. Null and empty texts have
no tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.frames import add_text_columns, read_table
from lakeloader.llm.tokenizer_files import PIECES, by_word, byte_letters, cut_text, read_tokenizer, special_pattern


def merge_ranks(tokenizer_json: str) -> dict[tuple[str, str], int]:
    merges = json.loads(tokenizer_json)["model"]["merges"]
    return {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Merges that byte-pair encoding makes in ``symbols``."""
    symbols = list(symbols)
    after = list(range(1, len(symbols))) + [-1]
    before = list(range(-1, len(symbols) - 1))
    heap = [(ranks[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heappop(heap)
        j = after[i]
        if j < 0 or symbols[i] != left or symbols[j] != right:
            continue  # one of the two has been merged meanwhile
        merges += 1
        symbols[i], symbols[j] = left + right, ""
        after[i] = k = after[j]
        after[j] = -1
        if k >= 0:
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heappush(heap, (rank, i, symbols[i], symbols[k]))
        h = before[i]
        if h >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heappush(heap, (rank, h, symbols[h], symbols[i]))
    return merges


@lru_cache(maxsize=1)
def token_counter(tokenizer_json: str):
    """A function from a text to its number of tokens. A worker process keeps
    it, with the counts it remembers, from task to task."""
    ranks, letters = merge_ranks(tokenizer_json), str.maketrans(byte_letters())
    special = special_pattern(tokenizer_json)

    def count_word(word: str) -> int:
        tokens = 0
        for piece in PIECES.findall(word):
            symbols = piece.encode("utf-8", "replace").decode("latin-1").translate(letters)
            tokens += len(symbols) - count_merges(symbols, ranks)
        return tokens

    count_text = by_word(count_word)

    def count(text: str | None) -> int:
        return sum(1 if mark else sum(count_text(part)) for mark, part in cut_text(text or "", special))

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``docs`` with ``n_tokens`` for every row."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        count = token_counter(sent.value)
        return lambda texts: [list(map(count, texts))]

    return add_text_columns(docs, make, [("n_tokens", "bigint", pa.int64())])


def document_token_counts(spark: SparkSession, source_dir: str, limit: int = 1024) -> DataFrame:
    """UTF-8 size and token count of every document, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = count_tokens(docs, read_tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
