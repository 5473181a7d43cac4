"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

The fingerprints are found by multi-index hashing. Each one enumerates, segment by segment, the
values within half the allowed distance of it, and is filed under each of them. Two fingerprints
within the distance meet halfway, in at least one entry. An entry holds only fingerprints around
one value, so it stays small (at most 65 for a distance of 2) however many copies a text has, and
linking each to the smallest in its entry keeps every group together without listing its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recordflow.llm.components import connected_components
from recordflow.llm.lines import free_name
from recordflow.sources.tables import read_table, work_dir

BITS = 64
SEGMENTS = 4
SEED = 42
WORDS = 3  # words in a shingle
DISTANCE = 2  # bits in which near-duplicates may differ
CHUNK = 1 << 18  # hashes whose bits are counted at a time


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; a text without words has fingerprint zero.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = [b" ".join(found)] if len(found) < words else map(
        b" ".join, zip(*(found[i:] for i in range(words))))
    hashes = np.fromiter((xxh64_intdigest(x, SEED) for x in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str, words: int, name: str) -> DataFrame:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, words) for x in texts], dtype="int64")

    return docs.withColumn(name, fingerprints(F.col(text)))


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints ``p`` within a bit distance of 2, or 0."""
    if distance not in (0, 2):
        raise ValueError("the bit distance must be 0 or 2")
    width = BITS // SEGMENTS
    flips = [1 << bit for s in range(SEGMENTS) for bit in range(s * width, (s + 1) * width)] if distance else []
    ball = np.array([0, *flips], np.uint64).view(np.int64).tolist()
    filed = (prints.select("p", F.explode(F.array(*map(F.lit, ball))).alias("flip"))
             .select("p", F.col("p").bitwiseXOR(F.col("flip")).alias("entry")))
    return (filed.withColumn("b", F.min("p").over(Window.partitionBy("entry")))
            .where((F.col("p") != F.col("b")) & (F.bit_count(F.col("p").bitwiseXOR(F.col("b"))) <= distance))
            .select(F.col("p").alias("a"), "b").distinct())


def with_components(prints: DataFrame, distance: int) -> DataFrame:
    """Add ``component``, the smallest fingerprint reachable over links, to distinct fingerprints ``p``."""
    parts = connected_components(near_links(prints, distance))
    return (prints.join(parts, prints.p == parts.node, "left")
            .select(*prints.columns, F.coalesce("component", "p").alias("component")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
                    distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Documents link if their fingerprints differ in at most ``distance`` bits; the component is the
    smallest document id reachable over links. Null and empty texts have fingerprint zero and link
    like any other. A null id never names a component unless all its members' ids are null. Repeated
    rows each keep their row; an empty table gives an empty result.
    """
    staged = work_dir(docs.sparkSession, "fingerprints")
    with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), text), text, words, "p").drop(text).write.parquet(staged)
    rows = docs.sparkSession.read.parquet(staged)
    named = with_components(rows.groupBy("p").agg(F.min("doc_id").alias("first")), distance)
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (rows.join(named.join(least, "component").select("p", "component_id"), "p", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("p"), 16, "0")).alias("fingerprint"), "component_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: of each near-duplicate group, one row stays, that with the smallest id.

    Rows without an id stay only where no row of their group has one. Of rows that share the smallest
    id, or have none, any one stays.
    """
    staged, row, found = work_dir(spark, "fingerprinted"), free_name(docs, "__row"), free_name(docs, "__print")
    # Written with the documents, since a row's key may differ when they are read again.
    with_fingerprints(docs, "text", WORDS, found).withColumn(row, F.monotonically_increasing_id()).write.parquet(staged)
    rows = spark.read.parquet(staged)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))).alias("first")
    prints = rows.groupBy(F.col(found).alias("p")).agg(first)
    kept = with_components(prints, DISTANCE).groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").select(docs.columns)
