"""Text operators against plain-Python statements of their results. All rows are made up for these tests."""

import hashlib
import random
import re
import struct
import zipfile
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeloader.llm import (
    compression_quality,
    decontamination,
    personal_data,
    quality_rules,
    sequence_packing,
    shingle_join,
    token_counts,
    toxicity,
    url_trust,
    web_archives,
)
from lakeloader.llm.tokenizer_files import read_tokenizer
from lakeloader.llm.zip_archives import read_range, stored_members

ODD = [None, "", " ", "one", "two words", "a  b\n\n c", "<|endoftext|> x <|endoftext|>", "é漢🙂 \x1c\x85", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies of two texts, odd texts, repeated rows and a column named like a result."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD)
    for _ in range(2):
        base = rnd.choices(words, k=80)
        for _ in range(12):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(80)] = rnd.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(9, texts[9], "clash"), (None, "no id here", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def test_similarity_classes_equal_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for n, percent in ((3, 90), (5, 80), (2, 60)):
        sets = {}
        for _, text in rows:
            w = re.findall("[^\x20\x09-\x0D]+", text or "")
            sets[text] = frozenset(zip(*(w[i:] for i in range(min(n, len(w)))))) if w else frozenset()
        root = {t: t for t in sets}

        def top(t):
            while root[t] != t:
                t = root[t]
            return t

        for a, b in combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[top(a)] = top(b)
        expected = {frozenset(t for t in sets if top(t) == c) for c in map(top, sets) if sets[c]}
        got = {}
        joined = shingle_join.similarity_classes(docs, n, percent).join(docs.select("text", F.xxhash64("text").alias("text_id")), "text_id")
        for r in joined.where("class is not null").collect():
            got.setdefault(r["class"], set()).add(r.text)
        assert {frozenset(g) for g in got.values()} == expected


def test_large_groups_are_compared_in_blocks(docs):
    sets = shingle_join.text_sets(docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")), 3, ["doc_id", "text_id"])
    whole, dealt = (Counter(r.component for r in shingle_join.link_sets(docs, sets, 3, 70, block=b).collect()) for b in (10**6, 200))
    assert whole == dealt and whole


def test_overlaps_summed_over_fragments_equal_whole_ones():
    rnd = np.random.default_rng(1)
    base = rnd.integers(0, 2**63, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[i % 20 :], rnd.integers(0, 2**63, i % 7, dtype=np.uint64)])) for i in range(80)]
    root = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if 100 * len(np.intersect1d(sets[i], sets[j])) >= 95 * len(np.union1d(sets[i], sets[j])):
            root = [min(root[i], root[j]) if c in (root[i], root[j]) else c for c in root]
    assert 1 < len(set(root)) < len(sets)
    for fragment in (7, 500, 10**6):
        assert shingle_join.linked_classes(sets, 95, fragment).tolist() == root


def test_large_groups_are_split_into_sets_that_can_be_linked(spark):
    """Long texts that only chance fragments tie together; every fifth has a near copy of another size."""
    rnd = np.random.default_rng(2)
    sets = [np.unique(rnd.integers(0, 2**64, 1500 + 90 * i, dtype=np.uint64)) for i in range(40)]
    sets += [s[rnd.random(len(s)) < 0.9] for s in sets[::5]]
    rows = [(i, len(s), bytearray(shingle_join.profile(s))) for i, s in enumerate(sets)]
    profiles = spark.createDataFrame(rows, "set long, n long, profile binary")
    groups = spark.createDataFrame([(i, 0) for i in range(len(sets))], "node long, component long")
    for block in (10**6, 9000):
        split = {}
        for r in shingle_join.split_groups(groups, profiles, 80, block=block).collect():
            split.setdefault(r.component, set()).add(r.node)
        assert sorted(map(sorted, split.values())) == [[5 * i, 40 + i] for i in range(8)]
    assert shingle_join.split_groups(groups, profiles, 80, large=10**9).count() == len(sets)


def test_one_document_of_each_class_stays(spark, docs):
    kept = shingle_join.keep_one_of_each_class(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {r.text for r in rows} >= {None, "", " ", "one"} and sum(r.doc_id == 9 for r in rows) <= 1
    assert shingle_join.keep_one_of_each_class(spark, docs.limit(0), "").count() == 0


def test_tokens_are_those_of_the_tokenizer(docs):
    source = read_tokenizer()
    library = Tokenizer.from_str(source)
    expected = {t: library.encode(t or "", add_special_tokens=False).ids for t in ODD}
    count, encode = token_counts.token_counter(source), sequence_packing.id_encoder(source)
    for text, ids in expected.items():
        assert count(text) == len(ids)
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_packed_pieces_restore_every_document(docs):
    source = read_tokenizer()
    rows = sequence_packing.pack_documents(docs, source, length=64, group=8).collect()
    encode, end = sequence_packing.id_encoder(source), struct.pack("<I", 1)
    expected = Counter((r.doc_id, encode(r.text) + end) for r in docs.collect())
    by_doc = {}
    for r in rows:
        by_doc.setdefault((r.doc_id, r.start), []).append(bytes(r.ids))
    for (doc, ids), times in expected.items():
        assert all(by_doc[doc, at].count(ids[4 * at : 4 * at + 256]) >= times for at in range(0, len(ids) // 4, 64))
    assert sum(r.length for r in rows) == sum(len(i) // 4 * n for (_, i), n in expected.items())
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_a_very_long_text_is_spread_over_groups(spark):
    docs = spark.createDataFrame([(1, "word " * 4000), (2, "a"), (3, None)], "doc_id long, text string")
    packed = sequence_packing.pack_documents(docs, read_tokenizer(), length=16, group=32).selectExpr("sequence_id >> 32 as pack", "length").toPandas()
    assert packed.length.sum() >= 4000 and packed.groupby("pack").size().max() <= 64


def test_first_fit_decreasing():
    assert sequence_packing.first_fit_decreasing([4, 8, 1, 4, 2, 1], 10) == [(1, 0), (0, 0), (1, 8), (1, 4), (0, 8), (1, 9)]
    assert sequence_packing.first_fit_decreasing([], 10) == []


def test_rule_counts_equal_plain_python(docs):
    for r in quality_rules.measure(docs.union(docs.selectExpr("100", "'a b c d a b c\\na b\\nx\\na b'", "''"))).collect():
        text = r.text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(inside), len(lines) - len(set(lines)))


def test_windows_that_share_a_hash_are_not_repeats(spark):
    # In a text of 50,000 words, the windows "c5499420 x y" and "c22318225 x y" have the same shortened hash.
    words = [f"w{i}" for i in range(50_000)]
    for at, word in ((0, "c5499420"), (20_000, "c22318225"), (40_000, "c5499420")):
        words[at:at + 3] = [word, "x", "y"]
    once = words[:40_000] + ["other"] + words[40_001:]
    docs = spark.createDataFrame([(" ".join(words),), (" ".join(once),)], "text string")
    assert [r.n_repeat_words for r in quality_rules.measure(docs).collect()] == [6, 0]


def test_contamination_needs_whole_windows(spark):
    item = " ".join(f"q{i}" for i in range(20))
    texts = [item, "X " * 50 + item.upper(), " ".join(item.split()[:12]), "tiny ITEM!", None, "", "tiny"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([("b", item), ("a", item), ("c", "tiny item"), ("n", None), ("e", "")], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert got == {0: (20, 20, ["a", "b"]), 1: (70, 20, ["a", "b"]), 2: (12, 0, []), 3: (2, 2, ["c"]), 4: (0, 0, []), 5: (0, 0, []), 6: (1, 0, [])}


def test_personal_data_patterns_and_redaction(spark):
    text = "mail a.b@c.example or +1 (555) 123-4567, 10.0.0.1 and 4111 1111 1111 1111; 999.1.1.1 a@b"
    assert [text[a:b] for a, b, _ in personal_data.pattern_spans(text)] == ["a.b@c.example", "+1 (555) 123-4567", "10.0.0.1", "4111 1111 1111 1111"]
    secret = hashlib.sha1(b"made up").hexdigest()
    docs = spark.createDataFrame([(1, f'{text} token = "{secret}"', 0), (2, None, None), (3, "", 0)], "doc_id long, text string, n_chars long")
    one, two, three = personal_data.redact_personal_data(spark, docs, "").orderBy("doc_id").collect()
    assert "[EMAIL]" in one.text and "[SECRET]" in one.text and one.n_chars == len(one.text)
    assert (two.text, three.text) == (None, "")


def test_labelers_tell_secrets_from_other_long_strings(spark):
    """Made-up secrets and decoys, once mixed and once with hardly any decoys to learn from."""
    rnd = random.Random(3)

    def hexes(n):
        return "".join(rnd.choices("0123456789abcdef", k=n))

    def secrets():
        key = "AKIA" + "".join(rnd.choices("ABCDEFGHJKLMNPQRSTUVWXYZ234567", k=16))
        return [f'token = "{hexes(40)}"', f"password={hexes(18)}", f"we got {key} there", f"account {rnd.randrange(10**10, 10**11)} is"]

    def decoys():
        return [f"see commit {hexes(40)} now", f"id {hexes(8)}-{hexes(4)}-{hexes(4)}-{hexes(4)}-{hexes(12)} of", "at url/path/2024/01/15/some-article",
                "isbn 978-3-16-148410-0 of", "got release-2024-01-15-build123", f"at {rnd.randrange(10**9, 10**10)} ms"]

    for n_decoys in (40, 1):
        texts = [t for _ in range(40) for t in secrets()] + [t for _ in range(n_decoys) for t in decoys()]
        classifier = personal_data.train(spark.createDataFrame([(t,) for t in texts], "text string"))
        found = [len(classifier.spans(t)[1]) for _ in range(20) for t in secrets()]
        wrong = [t for _ in range(20) for t in decoys() if classifier.spans(t)[1]]
        recall, precision = sum(map(bool, found)) / len(found), sum(found) / (sum(found) + len(wrong))
        assert recall >= 0.97 and precision >= 0.97, (n_decoys, recall, precision, wrong[:5])


def test_archives_return_every_page(spark, tmp_path):
    rows = [(2, "u", "é" * 60), (1, "a b", "é" * 60), (3, None, "small"), (4, "u", "small"), (5, "u", None), (None, "u", "é" * 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = web_archives.read_archives(web_archives.write_archives(pages, f"file://{tmp_path}/archives")).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got) == Counter(
        [(1, "response", None, 120), (2, "revisit", 1, 120), (None, "revisit", 1, 120), (3, "response", None, 5), (4, "response", None, 5), (5, "response", None, 0)])
    assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in got if r.payload is not None)


def test_zip64_directories_are_read(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "wide.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("a", b"first member")
        z.writestr("b", b"second, a longer member")
    with open(path, "rb") as f:
        members = stored_members(f, path.stat().st_size)
        assert {k: read_range(f, *v) for k, v in members.items()} == {"a": b"first member", "b": b"second, a longer member"}


def test_the_longest_url_rule_wins_and_distrust_spreads(spark):
    link = '<a href="http://bad.net/x">'
    rows = [(1, "http://WWW.example.com/en/1", ""), (2, "http://x.example.com/en/1", ""), (3, "http://x.com/?q", ""), (4, "http://bad.net/es/", ""),
            (5, "http://friend.org/", link), (6, "http://other.org/", ""), (7, None, None), (8, "nothing", "")]
    got = url_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: (r.rule, r.verdict) for r in got.collect()} == {
        1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("com/", "allow"), 4: ("net/es/", "block"),
        5: (None, "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow")}


def test_a_few_blocked_pages_do_not_block_a_family_of_hosts(spark):
    paths = {"some.example.net": ["/es/1"] + ["/en/1"] * 3, "clean.example.net": ["/en/1"], "most.example.net": ["/es/1"] * 9 + ["/en/1"]}
    rows = [(f"http://{host}{path}", "") for host, found in paths.items() for path in found]
    got = url_trust.judge_urls(spark.createDataFrame(rows, "url string, html string")).where("rule is null")
    assert {r.host: r.verdict for r in got.collect()} == {
        "some.example.net": "allow", "clean.example.net": "allow", "most.example.net": "block"}


def test_trust_equals_plain_page_rank_and_link_farms_gain_none(spark):
    """A trusted site with a thousand links passes little on to each of them."""
    links = {"site.com": [f"farm{i}.org" for i in range(1000)], "friend.org": ["bad.net", "site.com"], "farm0.org": ["friend.org"], "farm1.org": ["bad.net"]}
    paths = {"site.com": ["/a", "/b"], "bad.net": ["/es/1", "/es/2", "/en/1"], "friend.org": ["/"], "farm0.org": ["/"], "farm1.org": ["/", "/2"]}
    rows = [(f"http://{h}{p}", "".join(f'<a href="http://{b}/">' for b in links.get(h, [])) if p == found[0] else "") for h, found in paths.items() for p in found]
    pages = url_trust.with_host_and_path(spark.createDataFrame(rows, "url string, html string"))
    pages = pages.withColumn("verdict", url_trust.rule_for(url_trust.RULES)["verdict"])
    got = {r.host: (r.trust, r.distrust) for r in url_trust.host_verdicts(pages).collect()}

    hosts = {*paths, *links["site.com"]}
    forward = [(a, b) for a, found in links.items() for b in found]

    def ranks(edges, seeds):
        out = Counter(a for a, _ in edges)
        rank = dict.fromkeys(hosts, 0.0)
        for _ in range(200):
            after = {h: float(seeds.get(h, 0)) for h in hosts}
            for h in hosts:
                after[h] += 0.85 * rank[h] * len(paths.get(h, [])) / max(1, out[h] + len(paths.get(h, [])))
            for a, b in edges:
                after[b] += 0.85 * rank[a] / (out[a] + len(paths.get(a, [])))
            rank = after
        return rank

    every = {h: len(p) for h, p in paths.items()}
    trusted, readers = ranks(forward, {"site.com": 2}), ranks(forward, every)
    backward = [(b, a) for a, b in forward]
    blocked, visitors = ranks(backward, {"bad.net": 2}), ranks(backward, every)
    for h in paths:
        assert got[h] == pytest.approx((trusted[h] / readers[h], blocked[h] / visitors[h]), abs=1e-3), h
    assert got["farm0.org"][0] < 0.01


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    edges = spark.createDataFrame([("block", f"h{i}", f"h{i + 1}", 0.85) for i in range(20)], "kind string, a string, b string, share double")
    ranks = url_trust.spread(edges, spark.createDataFrame([("block", "h0", 1.0)], "kind string, host string, rank double"))
    assert {r.host: r["rank"] for r in ranks.collect()} == pytest.approx({f"h{i}": 0.85**i for i in range(21)})


def test_classifiers_on_held_out_labels(spark):
    from tests.conftest import data_dir

    source = data_dir("sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet").withColumnRenamed("toxic", "is_toxic")
    good = compression_quality.quality_scores(spark, source).where("held_out").join(labels, "doc_id").toPandas()
    assert good.predicted[good.quality == 1].mean() > 0.97 and good.predicted[good.quality == 0].mean() < 0.4
    toxic = toxicity.toxicity_severity(spark, source).join(labels, "doc_id").where("crc32(cast(string(doc_id) as binary)) % 5 = 0").toPandas()
    assert toxic.toxic[toxic.is_toxic == 1].mean() > 0.8 and toxic.toxic[toxic.is_toxic == 0].mean() < 0.02
