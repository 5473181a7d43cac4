"""Substring deduplication: remove passages that occur more than once anywhere in the corpus.

Seed and extend. Documents meet on winnowed anchors: of every stretch as long as a window, the
smallest hash of ``ANCHOR`` words, so that equal stretches have equal anchors. Around anchors that
more than one document has, the match is extended both ways: every window of words over such an
anchor is hashed, and windows found twice are joined to maximal repeats. Windows are the same if two
independent hashes, 96 bits together, agree; among 10^13 windows less than one false match is to be
expected. The repeated anchors are
remembered in a bitmap of fixed size. If it fills up on a very large corpus, more windows are
hashed than necessary, but the result stays the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recordflow.llm.lines import free_name, row_key, with_new_text
from recordflow.sources.tables import read_table, shuffles_removed, work_dir

WINDOW = 35
ANCHOR = 12
BITMAP = 1 << 26  # bits
USUAL = 1 << 16  # words of a text for which powers are kept at hand

BASE = np.uint64(0x9E3779B97F4A7C15)
CHECK_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


WORD = re.compile(rb"[^ \t-\r]+")


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


@lru_cache
def first_powers(base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse, enough for most texts."""
    return powers(base, USUAL), powers(np.uint64(pow(int(base), -1, 1 << 64)), USUAL)


def mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


class Runs:
    """64-bit hashes of runs of consecutive words, from the hashes of the words."""

    def __init__(self, hashes: np.ndarray, base: np.uint64 = BASE):
        n = len(hashes)
        up, self.down = first_powers(base)
        if n > USUAL:
            up, self.down = powers(base, n), powers(np.uint64(pow(int(base), -1, 1 << 64)), n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * up[:n], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all runs of that length."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the runs of that length from some words on."""
        return mixed((self.sums[starts + length] - self.sums[starts]) * self.down[starts])


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring hashes."""
    least, have = hashes, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def shared_anchors(docs: DataFrame, text: str, window: int) -> np.ndarray:
    """Bitmap of the anchors that more than one document has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for x in batch.column(0).to_pylist():
                words = split_words(x)
                if len(words) >= window:
                    found.append(np.unique(anchors(Runs(word_hashes(words)).every(ANCHOR), window - ANCHOR + 1)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["anchor"])

    place = F.pmod("anchor", F.lit(BITMAP))
    parts = (docs.select(text).mapInArrow(run, "anchor long")
             .groupBy("anchor").count().where("count > 1")
             .groupBy(F.shiftright(place, 5).alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(anchor, {BITMAP}) & 31 as int)))").alias("bits"))
             .toPandas())  # at most BITMAP / 32 rows
    bitmap = np.zeros(BITMAP // 32, np.uint32)
    bitmap[parts["word"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64).astype(np.uint32)
    return bitmap


def without_words(text: str, keep: np.ndarray) -> str:
    """The text without some of its words and the white space behind each of them."""
    raw = text.encode("utf-8", "surrogatepass")
    starts = [m.start() for m in WORD.finditer(raw)]
    pieces = [raw[a:b] for a, b, kept in zip(starts, [*starts[1:], len(raw)], keep) if kept]
    return (raw[:starts[0]] + b"".join(pieces)).decode("utf-8", "surrogatepass")


def seeded_windows(docs: DataFrame, row: str, text: str, window: int, bitmap: np.ndarray) -> DataFrame:
    """Windows over a shared anchor, one row ``(row, pos, hash, check)`` for each hash in a document.

    Windows that occur twice in their document have position -1: they are repeats anyway.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows, places = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
                found, checks = [np.empty(0, np.uint64)], [np.empty(0, np.uint32)]
                for key, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    words = split_words(x)
                    if len(words) < window:
                        continue
                    each = word_hashes(words)
                    runs = Runs(each)
                    place = anchors(runs.every(ANCHOR), window - ANCHOR + 1) & np.uint64(BITMAP - 1)
                    start = np.nonzero(bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32) & 1)[0]
                    if not len(start):
                        continue
                    hashes, first, count = np.unique(runs.at(start, window), return_index=True, return_counts=True)
                    rows.append(np.full(len(hashes), key))
                    places.append(np.where(count > 1, -1, start[first]).astype(np.int32))
                    found.append(hashes)
                    checks.append(Runs(each, CHECK_BASE).at(start[first], window).astype(np.uint32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rows)), pa.array(np.concatenate(places)),
                     pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(checks).view(np.int32))],
                    names=["row", "pos", "hash", "check"])

    return docs.select(row, text).mapInArrow(run, "row long, pos int, hash long, check int")


def drop_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW,
                 keep_space: bool = False) -> DataFrame:
    """Add ``kept``, the words outside repeats joined by one blank, ``n_words`` and ``n_removed``.

    With ``keep_space``, the white space in ``kept`` is that of the text, line breaks included.

    A word is removed if a window of ``window`` words over it also starts anywhere else, in the same
    document or another. All occurrences go. Words are separated by ASCII white space and compared
    as they are. A null text has no words; texts shorter than a window keep all. Repeated rows
    are repeats of each other. Columns named like a result column are replaced.
    """
    if window < ANCHOR:
        raise ValueError(f"a window has at least {ANCHOR} words")
    row, starts, result = (free_name(docs, x) for x in ("__row", "__starts", "__out"))
    rows = docs.withColumn(row, row_key(doc_id, text))
    staged = work_dir(docs.sparkSession, "repeats")
    with shuffles_removed(docs.sparkSession):
        found = seeded_windows(rows, row, text, window, shared_anchors(docs, text, window))
        found.groupBy("hash", "check").count().where("count > 1").select("hash", "check").write.parquet(staged)
    marks = (found.where("pos >= 0").join(docs.sparkSession.read.parquet(staged), ["hash", "check"])
             .groupBy(F.col("row").alias(row)).agg(F.collect_list("pos").alias(starts)))

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def without(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for x, start in zip(texts, starts):
            words = split_words(x)
            edge = np.zeros(len(words) + 1, np.int64)  # +1 where a repeat starts, -1 behind its end
            if len(words) >= window:
                every = Runs(word_hashes(words)).every(window)
                _, which, count = np.unique(every, return_inverse=True, return_counts=True)
                repeated = count[which] > 1
                if start is not None:
                    repeated[start] = True
                start = np.nonzero(repeated)[0]
                edge[start] += 1
                np.add.at(edge, start + window, -1)
            keep = np.cumsum(edge[:-1]) == 0
            kept = words if keep.all() else [words[i] for i in np.nonzero(keep)[0]]
            if keep_space:
                left = without_words(x, keep) if len(kept) < len(words) else x or ""
            else:
                left = b" ".join(kept).decode("utf-8", "surrogatepass")
            out.append((left, len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])

    return (rows.join(marks, row, "left")
            .withColumn(result, without(F.col(text), F.col(starts)))
            .withColumns({c: F.col(f"{result}.{c}") for c in ("kept", "n_words", "n_removed")})
            .drop(row, starts, result))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeats(docs).select("doc_id", "n_words", "n_removed",
                                     F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents without passages that occur more than once."""
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return with_new_text(docs, lambda rows: drop_repeats(rows, keep_space=True).withColumn("text", text))
