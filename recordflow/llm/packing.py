"""Packing: fill training sequences of a fixed length with documents, with little padding.

Documents longer than a sequence are cut into full sequences and a rest. The rests are packed
shortest-pack-first over the histogram of their lengths: from the longest length down, pieces
go to the pack with most room left. All pieces of a length are placed together, so the work
depends on the sequence length and not on the number of documents. The result is a list of packing
patterns with counts. Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm.bpe import ROWS, encoder, read_spec
from recordflow.sources.tables import read_table, work_dir

#: How byte-level BPE splits text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SEQUENCE = 1024
SLICE = 50_000  # pieces of one length that one task ranks


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``{length: pieces}`` into packs of ``capacity``: patterns of lengths, with their counts."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by total length
    totals: list[int] = []  # heap of the keys of ``packs``

    def add(pattern: tuple[int, ...], total: int, count: int) -> None:
        if not packs[total]:
            heapq.heappush(totals, total)
        packs[total].append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not totals or totals[0] + length > capacity:
                add((length,), length, left)
                break
            total = totals[0]
            pattern, count = packs[total].pop()
            if not packs[total]:
                heapq.heappop(totals)
            used = min(left, count)
            if count > used:
                add(pattern, total, count - used)
            add((*pattern, length), total + length, used)
            left -= used
    return [x for total in sorted(packs, reverse=True) for x in packs[total]]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, list[tuple[int, int, int, int]]]]:
    """For each length, runs ``(first rank, rank after the last, first sequence, offset)``."""
    runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    ranked: dict[int, int] = defaultdict(int)
    sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            first = ranked[length]
            ranked[length] += count
            runs[length].append((first, first + count, sequence, offset))
            offset += length
        sequence += count
    return list(runs.items())


def byte_encoding(spec: str) -> tiktoken.Encoding:
    """A faster encoder for the vocabulary of a byte-level BPE tokenizer's JSON description.

    The description writes each byte as a character: printable ones as they are, the others, in
    order, as those from 256 on.
    """
    described = json.loads(spec)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {x["content"]: x["id"] for x in described["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_document(encoding: tiktoken.Encoding, spec: str, text: str) -> bytes:
    """Ids of a whole text, as little-endian unsigned 32-bit integers."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
    except ValueError:  # its pattern gives up on very long white space
        return encoder(spec).encode([text])[0]


def token_pieces(docs: DataFrame, spec: str, text: str = "text", end_id: int = 0, capacity: int = SEQUENCE) -> DataFrame:
    """Tokens of each document and ``end_id``, in pieces of at most ``capacity``.

    ``spec`` is the JSON description of a byte-level BPE tokenizer.
    The text column gives way to ``start`` (tokens of the document before the piece), ``length``,
    ``tokens`` (binary, little-endian unsigned 32-bit ids) and ``doc_tokens``. A null or empty text
    is one piece that holds only ``end_id``. Columns named like these are replaced.
    """
    added = [T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
             T.StructField("tokens", T.BinaryType()), T.StructField("doc_tokens", T.LongType())]
    taken = {text.lower(), *(f.name for f in added)}
    kept = [f for f in docs.schema.fields if f.name.lower() not in taken]
    names = [f.name for f in kept]
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # a vocabulary file of a few MB
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                row, start, tokens, total = [], [], [], []
                for i, x in enumerate(batch.column(text).to_pylist()):
                    ids = encode_document(encoding, shared.value, x or "") + end
                    for a in range(0, len(ids), 4 * capacity):
                        row.append(i)
                        start.append(a // 4)
                        tokens.append(ids[a:a + 4 * capacity])
                        total.append(len(ids) // 4)
                length = [len(x) // 4 for x in tokens]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n).take(pa.array(row)) for n in names),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(tokens, pa.binary()), pa.array(total, pa.int64())],
                    names=[*names, *(f.name for f in added)])

    return docs.select(*names, text).mapInArrow(run, T.StructType([*kept, *added]))


def pack_pieces(pieces: DataFrame, order: tuple[str, ...] = ("doc_id", "start"), capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences hold pieces without gaps from offset 0. ``order`` should tell the pieces of a length
    apart; those it doesn't are interchangeable. ``pieces`` is read three times, so it should be a
    written table rather than a long computation. No pieces give no rows. Columns named like a
    result column are replaced.
    """
    counts = dict(pieces.groupBy("length").count().collect())  # one row for each length
    found = places(shortest_pack_first(counts, capacity))
    run = "array<struct<first: bigint, after: bigint, sequence: bigint, offset: bigint>>"
    # One row for each length: at most ``capacity`` rows.
    table = pieces.sparkSession.createDataFrame(
        [(length, -(-counts[length] // SLICE), runs) for length, runs in found],
        f"length bigint, __slices bigint, __runs {run}")

    # A common length is ranked in slices, each by its own task, and the slices follow each other.
    sliced = pieces.join(F.broadcast(table.select("length", "__slices")), "length").withColumn(
        "__slice", F.pmod(F.xxhash64(*order), F.col("__slices")))
    before = (sliced.groupBy("length", "__slice").count()
              .withColumn("__before", F.sum("count").over(Window.partitionBy("length").orderBy("__slice")) - F.col("count"))
              .select("length", "__slice", "__before"))
    in_slice = Window.partitionBy("length", "__slice").orderBy(*order)
    rank = F.col("__rank")
    return (sliced.withColumn("__rank", F.row_number().over(in_slice) - 1)
            .join(before, ["length", "__slice"])
            .withColumn("__rank", rank + F.col("__before"))
            .join(F.broadcast(table.select("length", "__runs")), "length")
            .withColumn("__run", F.filter("__runs", lambda r: (r["first"] <= rank) & (rank < r["after"]))[0])
            .withColumns({"sequence_id": F.col("__run.sequence") + rank - F.col("__run.first"),
                          "offset": F.col("__run.offset")})
            .drop("__slices", "__slice", "__before", "__rank", "__runs", "__run"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences, with a checksum per piece."""
    return pack_documents(spark, read_table(spark, folder, "documents"), folder)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: pack the documents into sequences of 1,024 tokens."""
    pieces = (token_pieces(docs.select("doc_id", "text"), read_spec("byte_bpe_50k.json"))
              .withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
    staged = work_dir(spark, "pieces")
    pieces.write.parquet(staged)
    return pack_pieces(spark.read.parquet(staged), ("doc_id", "start", "ids_crc32")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
