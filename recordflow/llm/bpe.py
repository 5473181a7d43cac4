"""BPE encoding and decoding of whole texts with a public tokenizer's vocabulary.

Text is cut where the tokenizer itself always cuts, and each distinct word is encoded once per
worker. New words are encoded many at a time where the tokenizer marks the ends of words. A very long stretch without such a place (encoded data, say) is encoded by tree
concatenation: its parts are encoded in parallel, and neighbours are joined pairwise. At each join
a window of text around it is encoded again, and grows until its first tokens agree with the left
side and its last tokens with the right side. BPE tokens depend only on their neighbours, so the
joined sequence is then exactly that of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from recordflow.sources.tables import read_table

LEAF = 4096  # characters of unsplit text that are encoded in one go
WINDOW = 16  # tokens on either side of a join that are encoded again at first
AGREE = 3  # neighbouring tokens that must be the same for two encodings to agree
KNOWN = 500_000  # distinct words that a worker remembers,
KNOWN_BYTES = 64 << 20  # and bytes of text and tokens
ROWS = 256  # texts that are encoded before their tokens are handed on

#: A single blank between two other characters; white space elsewhere may belong together.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
WIDE_SPACE = re.compile(r"\s\s")

#: How tokenizers that mark the ends of words split normalized text: a run of letters is one word.
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Letters that normalization at most puts in lower case.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
STOPS = ".,:;!?"
JOINED = 500  # words that are encoded as one text


class Encoded:
    """Tokens of a stretch of text: ids, and the first and last + 1 character of each."""

    def __init__(self, ids, starts, ends):
        self.ids, self.starts, self.ends = ids, starts, ends

    def __len__(self):
        return len(self.ids)

    def part(self, a, b):
        return Encoded(self.ids[a:b], self.starts[a:b], self.ends[a:b])

    def __add__(self, other):
        return Encoded(self.ids + other.ids, self.starts + other.starts, self.ends + other.ends)

    def at(self, i):
        """The ``AGREE`` tokens from the i-th on, with their places."""
        return self.ids[i:i + AGREE], self.starts[i:i + AGREE], self.ends[i:i + AGREE]


class Encoder:
    """Encodes whole texts as ``tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, spec: str, leaf: int = LEAF):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf = leaf
        self.keeps_space = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.known: dict[str, bytes] = {}
        self.size = 0
        self.ends = word_ends(json.loads(spec))
        self.stops = {x: self.one(x) for x in STOPS}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        found = self.encode_column(pa.array(texts, pa.string()))
        ends, ids = found.offsets.to_numpy(), found.values.to_numpy()
        return [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text of a column without nulls."""
        split = self.words(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > KNOWN or self.size > KNOWN_BYTES:
            self.known.clear()
            self.size = 0
        found = [*map(self.known.get, distinct)]
        new = [i for i, x in enumerate(found) if x is None]
        self.learn([distinct[i] for i in new])
        for i in new:
            found[i] = self.known[distinct[i]]
            self.size += len(distinct[i]) + len(found[i])
        ids = id_lists(found).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.values)

    def words(self, texts: pa.Array) -> pa.ListArray:
        if not self.keeps_space:
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        return pa.array(map(self.spaced_words, texts.to_pylist()), pa.list_(pa.string()))

    @staticmethod
    def spaced_words(text: str) -> list[str]:
        if WIDE_SPACE.search(text):
            return BETWEEN_WORDS.split(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def one(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def learn(self, words: list[str]) -> None:
        short = [w for w in words if len(w) <= self.leaf]
        if self.ends is not None:
            short = self.learn_runs(short)
        found = self.tokenizer.encode_batch_fast(short, add_special_tokens=False)
        self.known.update((w, pack(f"<{len(x)}I", *x.ids)) for w, x in zip(short, found))
        for word in words:
            if len(word) > self.leaf:
                ids = self.by_tree(word).ids
                self.known[word] = pack(f"<{len(ids)}I", *ids)

    def learn_runs(self, words: list[str]) -> list[str]:
        """Learn the words that are a run of letters, with or without a stop behind it; returns the others."""
        runs, others = [], []
        for word in words:
            run, stop = (word[:-1], word[-1]) if word[-1:] in self.stops else (word, "")
            if LETTERS.fullmatch(run):
                runs.append((word, run.lower(), stop))
            else:
                others.append(word)
        new = list({run for _, run, _ in runs}.difference(self.known))
        found = self.tokenizer.encode_batch_fast(
            [" ".join(new[i:i + JOINED]) for i in range(0, len(new), JOINED)], add_special_tokens=False)
        ids = np.array([i for x in found for i in x.ids], "<u4")
        ends = (np.flatnonzero(self.ends[ids]) + 1).tolist()
        data = ids.tobytes()
        self.known.update((w, data[4 * a:4 * b]) for w, a, b in zip(new, [0, *ends][:len(ends)], ends, strict=True))
        self.known.update((word, self.known[run] + self.stops.get(stop, b"")) for word, run, stop in runs)
        return others

    def by_tree(self, text: str) -> Encoded:
        """Encode a long text in parts and join neighbours until one sequence is left."""
        cuts = range(0, len(text), self.leaf)
        found = self.tokenizer.encode_batch([text[a:a + self.leaf] for a in cuts], add_special_tokens=False)
        parts = [self.placed(x, a) for x, a in zip(found, cuts)]
        spans = [(a, min(a + self.leaf, len(text))) for a in cuts]
        while len(parts) > 1:
            pairs = range(0, len(parts) - 1, 2)
            odd = slice(len(parts) - len(parts) % 2, None)
            parts, spans = (
                [self.joined(text, parts[i], parts[i + 1], spans[i][0], spans[i + 1][1]) for i in pairs] + parts[odd],
                [(spans[i][0], spans[i + 1][1]) for i in pairs] + spans[odd])
        return parts[0]

    @staticmethod
    def placed(found, at: int) -> Encoded:
        offsets = found.offsets
        return Encoded(list(found.ids), [a + at for a, _ in offsets], [b + at for _, b in offsets])

    def joined(self, text: str, left: Encoded, right: Encoded, begin: int, end: int) -> Encoded:
        """The tokens of ``text[begin:end]`` from those of its two parts."""
        size = WINDOW
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            start = left.starts[a] if a else begin
            stop = right.ends[b - 1] if b < len(right) else end
            found = self.tokenizer.encode(text[start:stop], add_special_tokens=False)
            window = self.placed(found, start)
            i = (0, 0) if not a else self.agreement(window, left, range(len(window) // 2))
            j = ((len(window), len(right)) if b == len(right)
                 else self.agreement(window, right, range(len(window) - AGREE, len(window) // 2, -1)))
            if i and j:
                return left.part(0, i[1]) + window.part(i[0], j[0]) + right.part(j[1], None)
            size *= 2

    @staticmethod
    def agreement(window: Encoded, side: Encoded, places) -> tuple[int, int] | None:
        """First of the places in the window from which on ``AGREE`` tokens are also the side's."""
        index = {start: k for k, start in enumerate(side.starts)}
        for i in places:
            k = index.get(window.starts[i])
            if k is not None and len(window.at(i)[0]) == AGREE and window.at(i) == side.at(k):
                return i, k
        return None


def word_ends(described: dict) -> np.ndarray | None:
    """By id, whether a token ends a word; None unless the tokenizer takes each run of letters as a word."""
    kinds = [x["type"] for x in (described["normalizer"] or {}).get("normalizers", [])]
    splits = (described["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    suffix, vocab = described["model"].get("end_of_word_suffix"), described["model"]["vocab"]
    if (not suffix or kinds != ["NFC", "Replace", "Lowercase"] or splits[0].get("pattern") != {"Regex": RUNS}
            or any(LETTERS.fullmatch(x["content"]) for x in described["added_tokens"])):
        return None
    ends = np.zeros(max(vocab.values()) + 1, bool)
    ends[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
    return ends


def id_lists(found: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))


_ENCODERS: dict[tuple, Encoder] = {}  # those of this worker process, which serves many tasks


def encoder(spec: str, leaf: int = LEAF) -> Encoder:
    """This worker's encoder. It uses one thread, as a task has one core, unless the environment says more."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = hash(spec), leaf
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(spec, leaf)
    return _ENCODERS[key]


def read_spec(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; its folder defaults to that in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, spec: str, text: str = "text", ids: str = "ids", leaf: int = LEAF) -> DataFrame:
    """Add the token ids of each whole text, as ``array<int>``; the text column goes.

    The ids are those of the tokenizer without added special tokens, truncation or padding. A null
    or empty text has none. A column named like ``ids`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name.lower() not in (text.lower(), ids.lower())]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    names = [f.name for f in kept]
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # a vocabulary file of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value, leaf)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                found = enc.encode_column(pc.fill_null(batch.column(text), ""))
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), found], names=[*names, ids])

    return docs.select(*names, text).mapInArrow(run, schema)


def decode_ids(rows: DataFrame, spec: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids, special tokens included.

    Null or no ids give an empty text. A column named like ``text`` is replaced.
    """
    names = [c for c in rows.columns if c.lower() != text.lower()]
    schema = T.StructType([*(rows.schema[n] for n in names), T.StructField(text, T.StringType())])
    shared = rows.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(shared.value)
        tokens = pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])
        has_decoder = bool(json.loads(shared.value).get("decoder"))
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                found = batch.column(ids)
                if has_decoder:
                    texts = pa.array(tokenizer.decode_batch([x or [] for x in found.to_pylist()], skip_special_tokens=False))
                else:  # then a text is its tokens with blanks between
                    ends = pc.subtract(found.offsets, found.offsets[0])
                    texts = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(found.flatten())), " ")
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), texts], names=[*names, text])

    return rows.select(*names).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    spec = read_spec("word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode_ids(encode_texts(docs, spec), spec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
