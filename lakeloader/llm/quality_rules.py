"""Text quality rules: a threshold table compiled into one Spark projection.

Every measure is a built-in expression over the whole text; no Python runs.
Words are runs of characters other than ASCII white space. A null text has no
words and fails the base rules; so does an empty one.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.frames import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with by be at this from or an "
    "der die und das von den mit ist des sich dem nicht ein eine auf im für als auch "
    "de la le et les des un une du que qui est dans pour par sur pas au avec il "
    "el en y los las del se por con una su para es al lo como"
).split()


class Rule(NamedTuple):
    """Keep a text whose ``numerator / denominator`` lies between the bounds."""

    numerator: str
    denominator: str
    at_least: float | None
    at_most: float | None


#: The measures are those of ``measure``; bounds hold for running prose.
RULES = (
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", None, 0.5),
    Rule("n_stop_words", "n_words", 0.05, None),
    Rule("n_capitals", "word_chars", None, 0.4),
    Rule("n_dup_lines", "n_lines", None, 0.4),
)


#: Measures of a text, in steps that build on each other.
WORDS = {
    "q_words": r"array_remove(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), '')",
    "q_lines": r"filter(split(coalesce(text, ''), '\\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')",
}
#: Each three-word window as one number: its hash above its position, so that
#: sorting puts equal windows side by side.
WINDOWS = {
    "n_words": "cast(size(q_words) as bigint)",
    "q_hashes": "transform(q_words, w -> xxhash64(w))",
}
SORTED_WINDOWS = {
    "q_sorted": """if(n_words < 4, cast(array() as array<bigint>), sort_array(transform(
        slice(q_hashes, 1, size(q_hashes) - 2),
        (h, i) -> pmod(xxhash64(h, q_hashes[i + 1], q_hashes[i + 2]), 4611686018427387904 div n_words) * n_words + i)))""",
}
#: Whether the windows of two such numbers have the same three words.
SAME_WORDS = " and ".join(f"get(q_words, cast({{0}} % n_words as int) + {k}) = get(q_words, cast({{1}} % n_words as int) + {k})" for k in range(3))
#: Positions of windows that occur again. Different windows can share a hash, so the
#: words decide; one that sorts between two equal windows sends these to the search.
REPEATED = {
    "q_repeated": f"""sort_array(transform(
        filter(q_sorted, (v, i) -> (v div n_words = coalesce(get(q_sorted, i - 1) div n_words, -1)
                                 or v div n_words = coalesce(get(q_sorted, i + 1) div n_words, -1))
            and ({SAME_WORDS.format("v", "get(q_sorted, i - 1)")} or {SAME_WORDS.format("v", "get(q_sorted, i + 1)")}
                 or exists(q_sorted, u -> u <> v and u div n_words = v div n_words and {SAME_WORDS.format("v", "u")}))),
        v -> v % n_words))""",
}
COUNTS = {
    "n_repeat_words": """aggregate(q_repeated, struct(0L as covered, 0L as end),
        (a, p) -> struct(a.covered + p + 3 - greatest(p, a.end) as covered, p + 3 as end), a -> a.covered)""",
    "word_chars": r"cast(length(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', '')) as bigint)",
    "n_symbols": r"cast(length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]+', '')) as bigint)",
    "n_capitals": r"cast(length(regexp_replace(coalesce(text, ''), '[^\\p{Lu}]+', '')) as bigint)",
    "n_lines": "cast(size(q_lines) as bigint)",
    "n_dup_lines": "cast(size(q_lines) - size(array_distinct(q_lines)) as bigint)",
    "n_stop_words": "cast(size(filter(q_words, w -> w in ({stop_words}))) as bigint)",
}


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, characters, symbols, lines and
    repetitions. Counts replace input columns of their names."""
    forms = dict.fromkeys(f for w in STOP_WORDS for f in (w, w.capitalize()))
    listed = ", ".join(f"'{w}'" for w in forms)
    for step in (WORDS, WINDOWS, SORTED_WINDOWS, REPEATED, COUNTS):
        docs = docs.withColumns({name: F.expr(sql.replace("{stop_words}", listed)) for name, sql in step.items()})
    return docs.drop("q_words", "q_lines", "q_hashes", "q_sorted", "q_repeated")


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule holds. A ratio over nothing breaks its rule."""
    checks = []
    for r in rules:
        ratio = F.col(r.numerator) / F.nullif(F.col(r.denominator), F.lit(0))
        if r.at_least is not None:
            checks.append(ratio >= r.at_least)
        if r.at_most is not None:
            checks.append(ratio <= r.at_most)
    return F.coalesce(reduce(Column.__and__, checks, F.lit(True)), F.lit(False))


def document_rule_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document; whether it fails
    the base rules (fewer than 50 words, or over half of them in repeated
    windows) and whether it is kept by all rules."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measure(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict()).alias("kept"),
    )
