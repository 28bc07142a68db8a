"""Encoding, alignment and the manifest against plain-Python statements of their results. All rows are made up for these tests."""

import hashlib
import random
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeloader.llm import bpe_codec, dataset_manifest, pair_counts, token_alignment
from lakeloader.llm.frames import saved
from lakeloader.llm.tokenizer_files import byte_letters, read_tokenizer

MARKS = ["<|endoftext|>", "<|startoftext|>", "<s>", "<0x41>", "'S", "하", "Å", "\x00", "▁", "</w>", " the", " Hello", "ing"]
LETTERS = [*"aabbccde  éßİΣς각漢字🙂\x1c\x85\xa0​\t\n\r0129½'s<>", *MARKS]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    odd = ["".join(rnd.choices(LETTERS, k=rnd.randint(0, 25))) for _ in range(1500)]
    return [None, "", " ", "a", "a", "x" * 3000, "ab " * 2000, "漢字é" * 700, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd texts with ids, one of them null, and columns named like results."""
    rows = [(None if i == 9 else i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_a string")


@pytest.mark.parametrize("read", [bpe_codec.read_word_tokenizer, read_tokenizer])
def test_ids_and_decoded_texts_are_those_of_the_library(docs, texts, read):
    library = Tokenizer.from_str(read())
    encoded = bpe_codec.encode_texts(docs, read())
    got = {r.doc_id: (bytes(r.ids), r.text) for r in bpe_codec.decode_ids(encoded, read()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[None if i == 9 else i] == (struct.pack(f"<{len(ids)}I", *ids), library.decode(ids, skip_special_tokens=False))
    assert encoded.columns == ["doc_id", "n_a", "ids"]
    assert bpe_codec.encode_texts(docs.limit(0), read()).count() == 0


def test_round_trip_digests(spark, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_str(bpe_codec.read_word_tokenizer())
    for r in bpe_codec.round_trip_digests(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest())


def test_merges_must_come_in_order():
    vocab = {t: i for i, t in enumerate(["a", "b", "ab", "abb"])}
    with pytest.raises(ValueError, match="later merge"):
        bpe_codec.Merges({"vocab": vocab, "merges": ["ab b", "a b"]})


def groups_of(text, first, second, byte_of):
    """Groups of ids that end at the same byte, by walking along both token lists."""
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    out, group, ahead = [], ([], []), 0
    while a or b:
        side, ids, held = (0, a, a_bytes) if ahead <= 0 and a else (1, b, b_bytes)
        group[side].append(ids.pop(0))
        ahead += len(held.pop(0)) * (1 - 2 * side)
        if ahead == 0:
            out.append(group)
            group = ([], [])
    return out


def test_alignment_equals_plain_python(docs, texts):
    first, second = Tokenizer.from_str(read_tokenizer()), SentencePieceProcessor(model_proto=token_alignment.read_piece_model())
    first.encode_special_tokens = True
    byte_of = {c: b for b, c in byte_letters().items()}
    aligned = [groups_of(t, first, second, byte_of) for t in texts]
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in aligned]
    count = Counter(pair for own in links for pair in set(own))
    highest = {}
    for (x, _), n in count.items():
        highest[x] = max(highest.get(x, 0), n)
    expected = {}
    for i, (groups, own) in enumerate(zip(aligned, links)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected[None if i == 9 else i] = (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own), text,
            sum(count[p] == highest[p[0]] for p in own), sum(count[p] for p in own))
    assert sum(bool(g) for g in aligned) > 500
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    for table_pairs in (token_alignment.TABLE_PAIRS, 0):
        found = token_alignment.align_documents(docs, read_tokenizer(), token_alignment.read_piece_model(), table_pairs)
        assert {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()} == expected
    assert token_alignment.align_documents(docs.limit(0), read_tokenizer(), token_alignment.read_piece_model()).count() == 0


def test_vectors_of_many_branches_add_up(spark):
    rows = [(i % 40, (i % 50 << 32) | i % 11, i % 3) for i in range(5000)]
    partial = saved(spark.createDataFrame(rows, "part int, pair long, n long"), "made_up_counts")
    found = pair_counts.count_vectors(partial, bucket_pairs=100, vector_rows=30).collect()
    assert len(found) > 1
    expected = Counter()
    for _, pair, n in rows:
        expected[pair] += n
    counts = pair_counts.Counts([(r["levels"], r["pairs"], r["counts"]) for r in found])
    keys = np.array([*expected, 99 << 32])
    n, best = counts(keys)
    assert n.tolist() == [*expected.values(), 0]
    top = {left: max(v for k, v in expected.items() if k >> 32 == left) for left in range(50)}
    assert best.tolist() == [v == top[k >> 32] for k, v in expected.items()] + [False]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**60, 20_000))
    hashed = pair_counts.PerfectHash.load(pair_counts.PerfectHash.of(keys).dump())
    assert sorted(hashed(keys)) == list(range(len(keys)))


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """(root, siblings of each node from the bottom up with their side)."""
    place, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, p in enumerate(place):
            paths[i].append((p % 2, nodes[p ^ 1] if p ^ 1 < len(nodes) else ""))
            place[i] = p // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("height", [2, 8])
def test_manifest_equals_a_plain_tree(spark, height):
    sizes = {None: 3, "de": 1, "en": 41, "fr": 16, "é": 2}
    rows = [(lang, digest(str(lang), str(i // 2)), i // 2, "clash") for lang, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, digest string, doc_id long, root_of string").repartition(7)
    trees = {lang: plain_tree([r[1] for r in rows if r[0] == lang]) for lang in sizes}
    root, tops = plain_tree([trees[lang][0] for lang in sizes])  # as listed: null first, then by bytes
    expected = Counter()
    for lang, top in zip(sizes, tops):
        for row, path in zip((r for r in rows if r[0] == lang), trees[lang][1]):
            expected[*row[:3], trees[lang][0], root, tuple(s for _, s in path + top)] += 1
    found = dataset_manifest.manifest(leaves, ["doc_id", "digest"], height).withColumn("again", dataset_manifest.folded("digest", "at", "low"))
    found = found.withColumn("again", dataset_manifest.folded("again", "tree_at", "high")).collect()
    assert Counter((r.tree, r.digest, r.doc_id, r.subroot, r.root, (*r.low, *r.high)) for r in found) == expected
    assert {r.again for r in found} == {root}
    assert dataset_manifest.manifest(leaves.limit(0), ["doc_id", "digest"], height).count() == 0


def test_no_task_holds_all_blocks_of_a_tree(spark, monkeypatch):
    plans = {}

    def note(df, job):
        plans[job] = df._jdf.queryExecution().optimizedPlan().toString()
        return saved(df, job)

    monkeypatch.setattr(dataset_manifest, "saved", note)
    nodes = spark.range(50).select(F.lit("en").alias("tree"), F.col("id").alias("at"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    assert dataset_manifest.with_proofs(nodes, 2).select("root").distinct().count() == 1
    assert "Window" not in plans["manifest_blocks"]


def test_a_changed_row_does_not_lead_to_the_root(spark, tmp_path):
    rows = [(i, t, lang, None, n) for i, (t, lang, n) in enumerate([("a", "en", 1), (None, None, None), ("", "en", 0), ("é" * 900, "de", 900)] * 30)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    for r in dataset_manifest.verified_documents(spark, str(tmp_path)).collect():
        _, text, lang, source, n = rows[r.doc_id]
        assert r.leaf == digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, source, lang, n, text)))
        changed = n is not None and spark.range(1).select(F.crc32(F.lit(str(r.doc_id)).cast("binary")) % 7 == 0).head()[0]
        assert r.verified == (r.folded_root == r.root) == (not changed)


def test_groups_are_written_as_one_arrow_column():
    aligner = token_alignment.Aligner(read_tokenizer(), token_alignment.read_piece_model())
    assert aligner.align(["", None]).groups().to_pylist() == ["", ""]
    whole, twice = aligner.align(["word", "word word"]).groups().to_pylist()
    assert whole and twice == f"{whole};{whole}"
