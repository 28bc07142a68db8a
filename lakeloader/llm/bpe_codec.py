"""Byte-pair encoding of whole texts in batches of numpy merge rounds, and decoding.

The words of a batch of texts are cut into pieces by the tokenizer's own
normalizer and pre-tokenizer. The symbols of all distinct pieces stand in one
flat array. In each round, a binary search over the sorted keys of all merge
pairs ranks every two neighbours, and each piece merges its lowest-ranked pair
wherever it occurs. Pieces that have no pair left leave the array. Special
strings inside a text are one token each.

Ids are stored as little-endian unsigned 32-bit numbers, one binary value a
text. Null and empty texts have no ids; no ids decode to an empty text, null to
null. Repeated rows are encoded as often as they occur.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeloader.llm.frames import add_text_columns, read_table
from lakeloader.llm.tokenizer_files import cut_text, special_pattern

#: Characters of the texts that are encoded together; a longer text is encoded alone.
TOGETHER = 2_000_000
NO_PAIR = np.iinfo(np.int64).max


def read_word_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON text, from ``path`` or from the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def spread(starts: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Places of the items of the ``chosen`` lists, which lie at ``starts`` in a flat array."""
    n = sizes[chosen]
    ends = np.cumsum(n)
    return np.repeat(starts[chosen] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)


class Merges:
    """The merge table of a vocabulary, sorted by the keys of its pairs."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right, made = (np.array([vocab[t] for t in c], np.int64) for c in zip(*[(a, b, a + b) for a, b in pairs]))
        last = np.full(max(vocab.values()) + 1, -1)
        last[made] = np.arange(len(pairs))
        if max((last[left] - np.arange(len(pairs))).max(), (last[right] - np.arange(len(pairs))).max()) > 0:
            raise ValueError("a merge uses a token that only a later merge makes")
        self.size = len(last)
        keys = left * self.size + right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.made = keys[self.ranks], made[self.ranks]
        letters = [t for t in vocab if len(t) == 1]
        self.inner, self.final = np.zeros((2, max(map(ord, letters)) + 1), np.int64)
        for t in letters:
            self.inner[ord(t)], self.final[ord(t)] = vocab[t], vocab[t + suffix]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces one after another, number of ids of each piece)."""
        if not pieces:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        symbols = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        last = symbols[ends - 1]
        symbols = self.inner[symbols]
        symbols[ends - 1] = self.final[last]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (piece[:-1] == piece[1:])
            rank = np.append(np.where(known, self.ranks[at], NO_PAIR), NO_PAIR)
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(piece)))
            ready = lowest == NO_PAIR
            hit = np.flatnonzero((rank == lowest) & ~ready)
            # Of pairs that overlap, as in "aaa", every second one is merged.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            symbols[hit] = self.made[at[hit]]
            stays = ~ready
            stays[hit + 1] = False
            if ready.any():
                done.append((piece[ready], symbols[ready]))
            symbols, piece = symbols[stays], piece[stays]
        piece, symbols = (np.concatenate(c) for c in zip(*done))
        return symbols[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(pieces))


class Encoder:
    """Encodes batches of texts as the tokenizer of the given JSON text does."""

    def __init__(self, tokenizer_json: str):
        data = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = Merges(data["model"])
        self.special = special_pattern(tokenizer_json)
        # Tokenizers that drop white space treat the words between it one by one.
        # Their split pattern then cuts many plain words, joined by spaces, at once.
        steps = data["pre_tokenizer"].get("pretokenizers", [])
        kept = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"]]
        self.plain = regex.compile(kept[0] + "| ") if kept else None

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, special strings among them as they are."""
        out = []
        for mark, part in cut_text(text, self.special):
            out += [part] if mark else [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self._normal(part))] if part else []
        return out

    def _cut(self, words: list[str]) -> list[list[str]]:
        """The pieces of each word."""
        plain = [i for i, w in enumerate(words) if w and w.isascii() and w.isprintable()] if self.plain else []
        joined = " ".join([words[i] for i in plain])
        if self.special and self.special.search(joined):
            plain = [i for i in plain if not self.special.search(words[i])]
            joined = " ".join([words[i] for i in plain])
        out: list = [None] * len(words)
        own: list[str] = []
        turn = iter(plain)
        for piece in self.plain.findall(self._normal(joined) + " ") if plain else ():
            if piece == " ":
                out[next(turn)] = own
                own = []
            else:
                own.append(piece)
        return [self.pieces(w) if found is None else found for w, found in zip(words, out)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, number of ids of each text)."""
        texts = pa.array([t or "" for t in texts], pa.large_string())
        if self.plain:
            lists = pc.ascii_split_whitespace(texts)
            texts, counts = lists.flatten(), pc.list_value_length(lists).to_numpy()
        else:
            counts = np.ones(len(texts), np.int64)
        words = texts.dictionary_encode()
        parts = self._cut(words.dictionary.to_pylist())
        of_word = np.fromiter(map(len, parts), np.int64, len(parts))
        pieces = pa.array([p for own in parts for p in own], pa.large_string()).dictionary_encode()
        names = pieces.dictionary.to_pylist()
        marks = {i: m for i, p in enumerate(names) if self.special and self.special.fullmatch(p) and (m := self.tokenizer.token_to_id(p))}
        # A special string stands in as a piece of one letter, whose id is then its own.
        ids, sizes = self.merges.encode(["!" if i in marks else p for i, p in enumerate(names)])
        starts = np.cumsum(sizes) - sizes
        for i, mark in marks.items():
            ids[starts[i]] = mark
        word = words.indices.to_numpy()
        piece = pieces.indices.to_numpy()[spread(np.cumsum(of_word) - of_word, of_word, word)]
        text = np.repeat(np.repeat(np.arange(len(counts)), counts), of_word[word])
        totals = np.bincount(text, weights=sizes[piece], minlength=len(counts)).astype(np.int64)
        return ids[spread(starts, sizes, piece)], totals


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` instead of ``text_col``."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        encoder = text_encoder(sent.value)

        def binary(texts: list[str | None]) -> pa.Array:
            ids, totals = encoder.encode(texts)
            offsets = np.concatenate([[0], 4 * np.cumsum(totals)]).astype("<i4")
            return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])

        def run(texts: list[str | None]) -> list:
            out, start, held = [], 0, 0
            for i, text in enumerate(texts):
                held += len(text or "")
                if held > TOGETHER or i + 1 == len(texts):
                    out.append(binary(texts[start : i + 1]))
                    start, held = i + 1, 0
            return [pa.concat_arrays(out) if out else pa.array([], pa.binary())]

        return run

    return add_text_columns(docs, make, [("ids", "binary", pa.binary())], text_col, drop=[text_col])


def decode_ids(encoded: DataFrame, tokenizer_json: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text that ``ids_col`` stands for, special tokens included."""
    sent = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        tokenizer = Tokenizer.from_str(sent.value)
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        join = tokenizer.decoder.decode if tokenizer.decoder else " ".join

        def decode(ids: bytes | None) -> str | None:
            return None if ids is None else join([names[i] for i in np.frombuffer(ids, "<u4").tolist()])

        return lambda rows: [list(map(decode, rows))]

    return add_text_columns(encoded, make, [(text_col, "string", pa.string())], ids_col)


def round_trip_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    tokenizer = read_word_tokenizer()
    encoded = encode_texts(read_table(spark, source_dir, "documents").select("doc_id", "text"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
