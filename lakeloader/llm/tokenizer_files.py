"""Byte-level BPE tokenizer files: where they lie and how they cut text into pieces."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import regex
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies of this family.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON text, from ``path`` or from the folder that
    TOKENIZER_DIR names. Read once where the job starts and sent to the tasks:
    its size is that of a vocabulary, whatever the corpus."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """How vocabulary files write each byte: printable ones as themselves, the
    rest as the characters from code point 256 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def word_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Ids of a text without special strings.

    Where a vocabulary numbers its tokens in the order of their merges, as
    this family does, the ids double as ranks and tiktoken finds the same ids
    several times faster; any other vocabulary is left to its own library."""
    data = json.loads(tokenizer_json)
    vocab, merges = data["model"]["vocab"], data["model"]["merges"]
    ids = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if ids != sorted(set(ids)):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    byte_of = {c: b for b, c in byte_letters().items()}
    special = {t["content"] for t in data["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def special_pattern(tokenizer_json: str):
    """A pattern for the tokenizer's special strings, or None."""
    special = sorted((t["content"] for t in json.loads(tokenizer_json)["added_tokens"]), key=len, reverse=True)
    return regex.compile("|".join(map(regex.escape, special))) if special else None


class Remembered(dict):
    """A bounded memory of a function over recurring strings.

    When it holds ``limit`` entries it starts anew, and takes over from the
    old entries those that recur."""

    def __init__(self, fn: Callable[[str], object], limit: int = 600_000):
        self.fn, self.limit, self.older = fn, limit, {}

    def __missing__(self, key: str):
        value = self.older.get(key)
        if value is None:
            value = self.fn(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def cut_text(text: str, special) -> Iterator[tuple[bool, str]]:
    """The text between special strings (False) and those strings (True)."""
    at = 0
    for m in special.finditer(text) if special else ():
        yield False, text[at : m.start()]
        yield True, m[0]
        at = m.end()
    yield False, text[at:]


#: White space before a space: only there can a piece reach over a space.
WIDE_GAP = regex.compile(r"\s ")


def by_word(fn: Callable[[str], object]) -> Callable[[str], Iterator]:
    """Apply ``fn``, which treats a text piece by piece, to a text word by word.

    Words, cut at spaces, recur far more often than texts. No piece crosses
    from one word to the next unless white space precedes a space; such texts
    are cut into pieces by the full pattern. ``forget()`` of the result drops the
    remembered words."""
    first, later, piece = Remembered(fn), Remembered(lambda w: fn(" " + w)), Remembered(fn)

    def apply(text: str) -> Iterator:
        if WIDE_GAP.search(text):
            yield from map(piece.__getitem__, PIECES.findall(text))
            return
        words = text.split(" ")
        if words[0]:
            yield first[words[0]]
        yield from map(later.__getitem__, words[1:])

    def forget() -> None:
        for memory in (first, later, piece):
            memory.clear()
            memory.older = {}

    apply.forget = forget
    return apply
