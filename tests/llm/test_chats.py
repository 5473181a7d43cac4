"""Chat formatting, fill-in-the-middle and the prefix tree against round trips and plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from recordflow.llm import chat, infill, tries

CHAT = f"conv_id long, turn int, role string, parts {chat.PARTS}, formatted string, mask string"

# Made-up turns with marks of chat templates in their texts.
SAYINGS = [None, "", "<", "<\\", "|text|>", "<|text|>", "<\\|end|>", "<\\\\|turn|>user", "a<|turn|>b\n<|end|>", "👍 <||", "é$1\\"]


def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
    return kind, text, uri, width, height, seconds, pages


def test_chats_read_back_exactly(spark):
    r = random.Random(1)
    said = {c: [(r.choice(["user", "assistant", None, "<|turn|>", "a\nb"]), [r.choice(SAYINGS) for _ in range(r.randint(0, 3))])
                for _ in range(r.randint(1, 9))] for c in range(60)}
    rows = [(c, i or None, role, [part("text", x) for x in texts], "x", None)
            for c, turns in said.items() for i, (role, texts) in enumerate(turns)]
    r.shuffle(rows)
    got = (chat.format_chats(spark.createDataFrame(rows, CHAT))
           .withColumns({"turns": chat.read_turns("formatted"), "learned": chat.read_learned("formatted", "mask")}).collect())
    assert len(got) == len(said)
    for row in got:
        turns = [(role or "", "".join(x or "" for x in texts)) for role, texts in said[row.conv_id]]
        assert [tuple(x) for x in row.turns] == turns
        assert row.learned == "".join(text for role, text in turns if role == "assistant")
        assert sum(x.skip + x.learn for x in row["mask"]) == len(row.formatted)


def test_attachments_leave_placeholders(spark):
    parts = [part("text", "see"), part("image", uri="a.png", width=57, height=28), None, part("audio", uri="b.wav", seconds=1.5),
             part("document", uri="c.pdf", pages=2), part("image"), part("video", uri="d.mp4"), part(None, "x")]
    rows = [(1, 0, "user", parts, None, None), (2, 0, None, None, None, None), (None, 0, "user", [], None, None)]
    got = {x.conv_id: x for x in chat.format_chats(spark.createDataFrame(rows, CHAT)).collect()}
    assert got[1].formatted == ("<|turn|>user<|text|>see<|image|><|text|><|audio|><|document|><|image|><|file|><|file|><|end|>")
    assert [tuple(x) for x in got[1].attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("image", None, 1), ("file", "d.mp4", 1),
        ("file", None, 1)]
    assert got[1].attachment_tokens == 2092 and got[2].attachment_tokens == 0
    assert got[2].formatted == "<|turn|><|end|>" and got[None].formatted == "<|turn|>user<|end|>"
    assert chat.format_chats(spark.createDataFrame([], CHAT)).count() == 0


def test_units_of_long_texts_are_found_in_stretches():
    text = "ab1 c,d  é👍\n" * 50
    for unit in (infill.CODE_POINT, r"\w+|\W+"):
        assert list(infill.unit_ends(text, unit, 7)) == list(infill.unit_ends(text, unit))
    assert list(infill.unit_ends("", stretch=0)) == [] and infill.unit_ends("a1", "[a-z]") is None
    assert infill.unit_ends("aa1", "[a-z]", 1) is None


def test_infill_cuts_as_told_and_restores(spark):
    r = random.Random(3)
    texts = [None, "", "a", "<P>", "x<M>y", "<", "<S", "👍é\n" * 40, "z" * 50_000]
    texts += ["".join(r.choice("ab<PSM>é👍 \n") for _ in range(r.randint(1, 40))) for _ in range(300)]
    ids = [None, *range(len(texts) - 1)]
    docs = spark.createDataFrame([(i, x, "x") for i, x in zip(ids, texts)], "doc_id long, text string, form string")
    docs = docs.union(docs.limit(3))
    rows = infill.fill_in_middle(docs).withColumn("restored", infill.restored("output", "form")).collect()
    assert len(rows) == len(texts) + 3 and {x.form for x in rows} == {"plain", "psm", "spm"}
    for x in rows:
        text = x.text or ""
        key = "" if x.doc_id is None else x.doc_id
        h = [int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(v % (len(text) + 1) for v in h[:2])
        assert x.n == len(text) and x.restored == text
        if not text or any(m in text for m in infill.MARKS) or h[2] % 100 >= 90:
            assert (x.form, x.output, x.prefix_chars, x.middle_chars) == ("plain", text, None, None)
            continue
        prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
        assert (x.prefix_chars, x.middle_chars) == (a, b - a)
        assert x.output == (suffix + prefix + middle if h[3] % 100 < 20 else prefix + suffix + middle)
        assert x.form == ("spm" if h[3] % 100 < 20 else "psm")
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def plain_tree(convs):
    """The prefix tree by brute force, from ``{id: [(role, text), ...]}``."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in sorted(convs.items()):
        ends[tuple(turns)].append(str(c))
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    out = []
    for node, convs_ in members.items():
        below = [x for x in members if x[:len(node)] == node]
        out.append((
            min(convs_), len(node), min(members[node[:-1]]) if node else None, len(convs_),
            sum(len(x) == len(node) + 1 for x in below),
            sum(not any(y[:len(x)] == x and len(y) > len(x) for y in below) for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
            hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return sorted(out, key=str)


def test_prefix_tree_matches_brute_force(spark, monkeypatch):
    r = random.Random(4)
    convs = {c - 5: [(r.choice(["user", ""]), r.choice(["", "a", "é" * 9])) for _ in range(r.randint(0, 5))] for c in range(120)}
    convs |= {9000 + c: [("user", "same")] * 12 for c in range(9)} | {7: [("user", "same")] * 30}
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "x", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*convs, 7, None]], "conv_id long")
    want = plain_tree(convs)
    assert sorted(map(tuple, tries.prefix_tree(turns, ids).collect()), key=str) == want
    monkeypatch.setattr(tries, "SHARD", 60)
    monkeypatch.setattr(tries, "DEEP", 7)
    assert sorted(map(tuple, tries.prefix_tree(turns, ids).collect()), key=str) == want
    assert tries.prefix_tree(turns.limit(0)).count() == 0
    with_turns = {c: x for c, x in convs.items() if x}
    assert sorted(map(tuple, tries.prefix_tree(turns).collect()), key=str) == plain_tree(with_turns)


def test_perfect_hash_has_no_gaps_and_whole_digests_are_compared():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    assert sorted(tries.PerfectHash(keys)(keys)) == list(range(len(keys)))
    nodes = np.array([[1, 5], [2, 4], [1, 5], [9, 9]], np.uint64)  # the first two have the same sum
    slots, above, row = tries.node_slots(nodes, np.array([[0, 0], [1, 5], [0, 0], [3, 3]], np.uint64))
    assert slots[0] == slots[2] and len(set(slots)) == 3 == len(row)
    assert list(above) == [-1, slots[0], -1, -1]
