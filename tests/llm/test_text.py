"""Text operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from conftest import assert_same_rows
from recordflow.llm import bpe, components, lines, packing, quality, repeats, simhash, toxicity, urls

DOCS = "doc_id long, text string, source string, __row string, count string"


def documents(spark, texts):
    """Rows with ids from 0 and extra columns whose names clash with internal ones."""
    return spark.createDataFrame([(i, x, f"s{i % 3}", "x", None) for i, x in enumerate(texts)], DOCS)


def made_up_texts(seed=1, n=60):
    """Invented texts that share passages, with null, empty and very long ones."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = [[r.choice(words) for _ in range(k)] for k in (34, 35, 50, 80)]
    out = [None, "", " \t\n", "one", "The " * 90, "x" * 50_000]
    for _ in range(n):
        x = [r.choice(words) for _ in range(r.randint(0, 60))]
        if r.random() < 0.6:
            x[r.randint(0, len(x)):0] = r.choice(shared)
        out.append(r.choice([" ", "\n"]).join(x))
    return out + out[-3:]


def test_url_rules_match_sql(spark, sf, odd):
    for folder in (sf, odd):
        assert_same_rows(urls.page_verdicts(spark, folder), urls.PAGE_VERDICTS_SQL, folder)


def test_url_rule_edges(spark):
    rules = spark.createDataFrame([("a.com/", "block"), ("a.com/x", "allow"), ("b.a.com/", "allow"), (None, "block"),
                                   ("c.org/", "allow"), ("c.org/", "block")], "rule string, verdict string")
    want = {"http://A.com/y": ("a.com/", "block"), "http://a.com/xyz?q": ("a.com/x", "allow"),
            "http://z.b.a.com/y": ("b.a.com/", "allow"), "http://ba.com/": (None, "allow"),
            "http://a.com": (None, "allow"), "a.com/x": (None, "allow"), None: (None, "allow"),
            "http://c.org/#t": ("c.org/", "block")}
    pages = spark.createDataFrame([(u, "old") for u in want], "url string, host string")
    got = {r.url: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == want
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_url_rules_of_whole_hosts_and_with_capitals(spark):
    rules = spark.createDataFrame([("bad.com", "block"), ("Worse.ORG/Ab", "block")], "rule string, verdict string")
    urls_ = ["http://bad.com", "http://a.bad.com/x", "http://worse.org/Abc", "http://worse.org/abc", "http://notbad.com/"]
    pages = spark.createDataFrame([(x,) for x in urls_], "url string")
    got = {r.url: r.verdict for r in urls.judge_urls(pages, rules).collect()}
    assert [got[x] for x in urls_] == ["block", "block", "block", "allow", "allow"]


def test_shared_lines_go_but_for_one(spark):
    common, rare = "a line that stands on every site", "a line that two sites have, no more"
    texts = [f"own {i}\n{common}" + (f"\n{rare}" if i < 2 else "") for i in range(6)] + [None, ""]
    rows = {r.doc_id: r for r in lines.drop_shared_lines(documents(spark, texts), min_sites=3).collect()}
    assert rows[0].text == texts[0] and rows[1].text == f"own 1\n{rare}" and rows[5].text == "own 5"
    assert rows[5].n_removed == 1 and rows[6].text is None and rows[6].n_lines == 0 and rows[7].text == ""
    assert lines.drop_shared_lines(documents(spark, texts).limit(0)).count() == 0


def test_short_shared_lines_go_and_blank_ones_stay(spark):
    texts = [f"own {i}\n\n \t\r\nShare\nmore {i}" for i in range(4)]
    rows = {r.doc_id: r for r in lines.drop_shared_lines(documents(spark, texts), min_sites=3).collect()}
    assert rows[0].text == texts[0]
    assert [rows[i].text for i in (1, 2, 3)] == [f"own {i}\n\n \t\r\nmore {i}" for i in (1, 2, 3)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tree_encoding_is_exact(name):
    spec = bpe.read_spec(name)
    tokenizer, encoder, r = Tokenizer.from_str(spec), bpe.Encoder(spec, leaf=40), random.Random(2)
    texts = ["", " ", "a  b \n c ", "x<|endoftext|>y" * 20]
    for letters in ("abcdefghij", "ab", "''st.,!", "0123af", "éàüß́", "日本語中文a", "👍🏽‍b", "Σσİı", "a\n b\t　"):
        texts += ["".join(r.choice(letters) for _ in range(n)) for n in (39, 41, 100, 700) for _ in range(8)]
    want = [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
    assert [list(memoryview(x).cast("I")) for x in encoder.encode(texts)] == want
    if encoder.keeps_space:
        fast = packing.byte_encoding(spec)
        assert [list(memoryview(packing.encode_document(fast, spec, x)).cast("I")) for x in texts] == want


def test_new_words_are_encoded_together():
    spec, r, seen = bpe.read_spec("word_bpe_49k.json"), random.Random(7), []
    tokenizer, encoder = Tokenizer.from_str(spec), bpe.Encoder(spec)

    class Watched:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    words = ["".join(r.choices("abcdefghijßéÀ", k=r.randint(1, 12))) for _ in range(2000)]
    text = " ".join(r.choice([w, w.upper(), w.title()]) + r.choice(["", *bpe.STOPS]) for w in words)
    assert list(memoryview(encoder.encode([text])[0]).cast("I")) == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(seen) < 100
    again = text + " 1 2."  # has no new run of letters
    assert list(memoryview(encoder.encode([again])[0]).cast("I")) == tokenizer.encode(again, add_special_tokens=False).ids


def test_encode_then_decode(spark):
    spec, texts = bpe.read_spec("byte_bpe_50k.json"), [x for x in made_up_texts(n=5)]
    rows = bpe.decode_ids(bpe.encode_texts(documents(spark, texts), spec), spec).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: x or "" for i, x in enumerate(texts)}


def test_packing_places_every_token_once(spark):
    spec, texts = bpe.read_spec("byte_bpe_50k.json"), made_up_texts(n=40)
    pieces = packing.token_pieces(documents(spark, texts), spec, capacity=64).cache()
    rows = packing.pack_pieces(pieces, capacity=64).collect()
    tokenizer = Tokenizer.from_str(spec)
    for i, x in enumerate(texts):
        own = sorted((r.start, r.tokens) for r in rows if r.doc_id == i)
        ids = [t for _, tokens in own for t in memoryview(tokens).cast("I")]
        assert ids == tokenizer.encode(x or "", add_special_tokens=False).ids + [0]
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) == 64 and sum(filled.values()) > 0.9 * 64 * len(filled)
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_fingerprints_and_groups(spark):
    texts = made_up_texts(3) + [f"some words that hardly change {'at all ' * 30}{i}" for i in range(8)]
    prints = []
    for x in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (x or "").lower())
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in h) > len(h)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: x for i, x in enumerate(zip(prints, group))}
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    order = random.Random(4).sample(range(100), 100)
    edges = [*zip(order, order[1:]), (200, 201), (201, 200), (300, 300), (None, 5)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in got} == {(i, 0) for i in range(100)} | {(200, 200), (201, 200)}


def test_repeated_passages_go(spark):
    texts = made_up_texts(5)
    words = [re.findall(r"[^\x20\x09-\x0D]+", x or "") for x in texts]
    count = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = {}
    for i, w in enumerate(words):
        gone = {k for s in range(len(w) - 34) if count[tuple(w[s:s + 35])] > 1 for k in range(s, s + 35)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.drop_repeats(documents(spark, texts)).collect()}
    assert got == want and sum(n for _, n, _ in want.values())
    assert repeats.drop_repeats(documents(spark, texts).limit(0)).count() == 0


def test_quality_on_held_out_labels(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    rows = quality.document_quality(spark, sf).where("held_out").join(labels, "doc_id").where("quality IS NOT NULL").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_quality_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.quality_scores(documents(spark, [None, "", "a b"]), labels).collect()
    assert [r.score for r in rows] == [0.5] * 3


def test_severity_rises_with_abuse(spark):
    """The abusive words are invented for this test."""
    r = random.Random(6)
    plain, bad = [f"w{i}" for i in range(50)], ["grumblix", "snarfle", "blorgh"]
    texts = [" ".join(r.choices(plain, k=30) + (bad[:1 + i % 3] if i % 4 == 0 else [])) for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(5, None)], "doc_id long, toxic int")
    rows = {x.doc_id: x for x in toxicity.severity(documents(spark, texts), labels).collect()}
    assert all(rows[i].toxic == (i % 4 == 0) for i in range(400))
    assert rows[204].severity < rows[200].severity  # one abusive word, and three
    assert not rows[400].toxic and not rows[401].toxic
    assert not any(x.toxic for x in toxicity.severity(documents(spark, texts), labels.limit(0)).collect())


def test_runs_of_equal_words_have_equal_hashes():
    words = [b"%d" % (i % 50) for i in range(repeats.USUAL + 100)]  # longer than the powers kept at hand
    for base in (repeats.BASE, repeats.CHECK_BASE):
        every = repeats.Runs(repeats.word_hashes(words), base).every(35)
        some = repeats.Runs(repeats.word_hashes(words[:99]), base)
        assert len(set(every.tolist())) == 50
        assert (some.at(np.arange(65), 35) == every[:65]).all() and (some.every(35) == every[:65]).all()
