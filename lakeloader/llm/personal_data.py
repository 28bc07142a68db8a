"""Personal data in text, by patterns and by weak supervision.

E-mail addresses, IP addresses, card and phone numbers are found by fixed
patterns and always reported. For further secrets and identity numbers there is
no labelled data. Labelers (words of a gazetteer before a string, its context,
known formats, check digits or randomness) each vote yes, no or abstain on every
candidate; expectation-maximisation over the counts of vote patterns in the whole
corpus estimates how reliable each labeler is; and a classifier trained on the
resulting probabilities decides on spans. Digests, UUIDs, paths, book and version
numbers are left alone unless something announces them as a secret.

Null and empty texts hold nothing. Repeated rows are each judged alike. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.fitting import fit_logistic
from lakeloader.llm.frames import add_text_columns, portions, read_table

#: In the order in which spans of one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "number")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Texts without any of these hold no personal data; an access key may have no digit.
MARKS = re.compile(r"[0-9@]|A[KS]IA")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, str]


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, each found from its @ so that long runs of letters
    are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            yield start, m.end(), "email"
        done = m.end() if m else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str | None) -> list[Span]:
    """Spans of the fixed patterns, by start, then kind."""
    if not text or not MARKS.search(text):
        return []
    found = list(emails(text))
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=order)


def order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}+|(?<![0-9])[0-9](?:[ -]?[0-9]){7,18}+(?![ -]?[0-9])")
#: Words that announce credentials or identity numbers, or else other long strings.
ANNOUNCED = re.compile(
    r"(?<![a-z])(?:(token|secret|password|passwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|credentials?|bearer|"
    r"card|visa|mastercard|iban|account|passport|ssn|social security|tax id|licen[cs]e)|"
    r"(commit|revision|sha-?[0-9]*|md5|crc|checksum|digest|hash|etag|uuid|guid|isbn|issn|doi|version|build|release|"
    r"order|invoice|tracking|timestamp))(?![a-z])", re.I)
ASSIGNED = re.compile(r"""[=:]\s*["']?\Z""")
#: Beside a string, these make it a part of a path, an address or a name.
JOINED_BEFORE = re.compile(r"[/.@#~%_-]\Z")
JOINED_AFTER = re.compile(r"[/@_-]|\.[A-Za-z0-9]")
#: Access keys of well-known services.
KNOWN_KEY = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36}|xox[abeprs]-[A-Za-z0-9-]+")
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
#: Hexadecimal digests of the usual lengths.
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})", re.I)
HEX = re.compile(r"[0-9a-f]+", re.I)
WORD = re.compile(r"[A-Za-z][a-z]{3,}")
CONTEXT = 24
LABELERS = 6


def isbn(digits: str) -> bool:
    return len(digits) == 13 and digits[:3] in ("978", "979") and sum(int(d) * (1, 3)[i % 2] for i, d in enumerate(digits)) % 10 == 0


def vote(yes: bool, no: bool) -> int:
    return 1 if yes else 0 if no else -1


def describe(value: str, before: str, after: str) -> tuple[bool, tuple[int, ...]]:
    """Whether a candidate is a number, and its pattern: the labelers' votes
    (1: personal, 0: not, -1: abstains), then the length and share of digits in steps."""
    digits = NOT_DIGIT.sub("", value)
    number = not value.strip("0123456789 -")
    words = ANNOUNCED.findall(before)
    said_yes, said_no = (bool(w) for w in words[-1]) if words else (False, False)
    assigned = bool(ASSIGNED.search(before))
    if number:
        card = 13 <= len(digits) <= 19
        valid = card and luhn(digits)
        looks = vote(valid, card)
        known = vote(valid and digits[0] in "3456", isbn(digits))
        plain = not valid
    else:
        readable = not HEX.fullmatch(value) and 3 * sum(map(len, WORD.findall(value))) >= len(value)
        looks = vote(not readable, readable)
        known = vote(bool(KNOWN_KEY.fullmatch(value)), bool(UUID.fullmatch(value)))
        plain = bool(UUID.fullmatch(value) or DIGEST.fullmatch(value))
    return number, (
        vote(said_yes, said_no),  # gazetteer: the last word that announces something
        vote(assigned, bool(JOINED_BEFORE.search(before) or JOINED_AFTER.match(after))),  # context
        known,  # known formats
        looks,  # check digit of a number, randomness of a string
        vote(False, plain and not said_yes and not assigned),  # a usual identifier that nothing announces
        vote(False, len(set(value)) < 4),  # a filler such as 0000 0000
        min(len(value) // 16, 3),
        4 * len(digits) // len(value),
    )


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Strings that may be secrets or identity numbers, with their patterns.
    None overlaps a span in ``taken``."""
    ends = iter([*taken, (len(text) + 1, len(text) + 1, "")])
    block = next(ends)
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while block[1] <= start:
            block = next(ends)
        if block[0] < end or not MARKS.search(m[0]):
            continue
        number, pattern = describe(m[0], text[max(0, start - CONTEXT) : start], text[end : end + 2])
        yield (start, end, "number" if number else "secret"), pattern


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """The probability that candidates with each vote pattern are personal.

    Each labeler has a rate of yes among personal candidates and one among
    others, estimated together with the unknown classes. A few imagined votes stand
    in for missing evidence, and no labeler is taken for worse than chance. Both classes
    count as equally likely beforehand: where nearly all candidates are personal,
    the few others are still told by their votes."""
    yes, no = votes == 1, votes == 0
    p = np.clip((yes.sum(axis=1) + 0.5) / (yes.sum(axis=1) + no.sum(axis=1) + 1), 0.05, 0.95)
    for _ in range(steps):
        rates = []
        for weight, hits, misses, least, most in ((counts * p, 8, 2, 0.6, 0.95), (counts * (1 - p), 2, 8, 0.05, 0.4)):
            rates.append(np.clip((weight @ yes + hits) / (weight @ yes + weight @ no + hits + misses), least, most))
        log = [yes @ np.log(r) + no @ np.log(1 - r) for r in rates]
        p = 1 / (1 + np.exp(np.clip(log[1] - log[0], -30, 30)))
    return p


def _features(patterns: np.ndarray) -> np.ndarray:
    votes, length, digits = patterns[:, :LABELERS], patterns[:, LABELERS], patterns[:, LABELERS + 1]
    return np.column_stack([votes == 1, votes == 0, (length - 1.5) / 3, (digits - 2) / 4]).astype(float)


class SpanClassifier:
    """Decides on a candidate by the labelers' votes, its length and its digits.

    It learns from the estimated probabilities and from imagined candidates with a
    single vote each, of which four in five are as it says, so that a vote which the
    corpus rarely shows still counts: 100 of each for every 1000 in the corpus."""

    def __init__(self, patterns: dict[tuple[int, ...], int]):
        self.known: dict[tuple[int, ...], bool] = {}
        self.coefficients = None
        if patterns:
            seen = np.array(sorted(patterns))
            counts = np.array([patterns[k] for k in sorted(patterns)], dtype=float)
            alone = np.eye(2 * LABELERS, 2 * LABELERS + 2)
            x = np.concatenate([_features(seen), alone])
            y = np.concatenate([estimate_reliability(seen[:, :LABELERS], counts), np.repeat([0.8, 0.2], LABELERS)])
            self.coefficients = fit_logistic(x, y, np.concatenate([1000 * counts / counts.sum(), np.full(len(alone), 100.0)]), ridge=0.1)

    def accepts(self, pattern: tuple[int, ...]) -> bool:
        if pattern not in self.known:
            x = _features(np.array([pattern]))[0]
            self.known[pattern] = self.coefficients is not None and bool(self.coefficients[0] + x @ self.coefficients[1:] > 0)
        return self.known[pattern]

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """(pattern spans, all spans) of a text."""
        base = pattern_spans(text)
        if not text or not MARKS.search(text):
            return base, base
        taken = []
        for s in sorted(base):
            if taken and s[0] < taken[-1][1]:
                taken[-1] = (taken[-1][0], max(s[1], taken[-1][1]), "")
            else:
                taken.append(s)
        added = [s for s, pattern in candidates(text, taken) if self.accepts(pattern)]
        return base, sorted(base + added, key=order)


def train(docs: DataFrame) -> SpanClassifier:
    """A classifier from every candidate of all documents. What reaches the
    driver is one count per pattern, a few thousand at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            seen: Counter = Counter()
            for text in batch.column("text").to_pylist():
                if text and MARKS.search(text):
                    seen.update(v for _, v in candidates(text, []))
            yield pa.RecordBatch.from_arrays(
                [pa.array([",".join(map(str, v)) for v in seen], pa.string()), pa.array(list(seen.values()), pa.int64())],
                ["pattern", "n"],
            )

    rows = docs.select("text").mapInArrow(count, "pattern string, n bigint").groupBy("pattern").agg(F.sum("n").alias("n"))
    return SpanClassifier({tuple(map(int, r["pattern"].split(","))): r["n"] for r in rows.collect()})


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans``, each as kind:start:end by
    start, then kind, joined by commas."""

    def make():
        def find(texts: list) -> list[list]:
            found = [classifier.spans(t) for t in texts]
            return [[listed(b) for b, _ in found], [listed(s) for _, s in found]]

        return find

    return add_text_columns(docs, make, [("pattern_spans", "string", pa.string()), ("spans", "string", pa.string())])


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping
    spans are replaced together, by the kind that starts first."""
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += text[done:start], f"[{kind.upper()}]"
        done = max(done, end)
    return "".join(out) + text[done:]


def documents_with_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of personal data, all spans and whether there are any, for every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    counts = [F.regexp_count("pattern_spans", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2("pattern_spans", 256).alias("base_sha256"), "spans", (F.col("spans") != "").alias("has_personal_data"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; ``n_chars``, if there, is counted anew."""
    classifier = train(docs)

    def make():
        return lambda texts: [[t if t is None else redact(t, classifier.spans(t)[1]) for t in texts]]

    clean = add_text_columns(docs, make, [("text", "string", pa.string())])
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)
