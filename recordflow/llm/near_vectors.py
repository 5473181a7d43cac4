"""Embedding near-duplicates: vectors whose cosine reaches a threshold, and their groups.

Vectors are dealt over overlapping clusters: each joins the few whose centres are nearest. Every
cluster gets a robust-pruned graph, and a vector's edges from all its clusters are united. From the
medoid of a cluster, each of its vectors then searches for its surroundings and spreads over all
vectors in range. What it finds is verified in double precision, and counted where the two vectors
first meet. Clusters beyond a task's size are cut into blocks, and every block searches every other.

Only counts and a spanning set of links leave a task. A sample of vectors is compared with all
others to audit the recall.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.graphs import NONE, build, in_range, medoid
from recordflow.llm.vectors import SHARD, comparable, matrix, padded
from recordflow.sources.tables import read_table, work_dir

OVERLAP = 3  # clusters that a vector joins
CENTRES = 1024  # at most; larger clusters are cut into blocks
SAMPLE = 16_384  # vectors that the centres are fitted on, at most
AUDITED = 256  # vectors whose links are counted by comparing them with all others
RECALL = 0.9  # share of those links that must have been found


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def fit_centres(sample: np.ndarray, count: int, steps: int = 5) -> np.ndarray:
    """Centres of ``count`` clusters of unit vectors, by k-means on their directions."""
    centres = sample[:count].copy()
    for _ in range(steps):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        full = (sums ** 2).sum(axis=1) > 0
        centres[full] = unit(sums[full])
    return centres


def spanning(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each node's group, after joining the groups of every pair."""
    while True:
        least = np.minimum(labels[a], labels[b])
        joined = labels.copy()
        for side in (a, b, labels[a], labels[b]):
            np.minimum.at(joined, side, least)
        joined = joined[joined]
        if (joined == labels).all():
            return labels
        labels = joined


def linker(part: pd.DataFrame) -> pd.DataFrame:
    """Edges of one cluster block, by id."""
    part = part.sort_values("id", ignore_index=True)
    ids = part["id"].to_numpy()
    edges, _ = build(unit(matrix(part["vector"])))
    return pd.DataFrame({"id": ids, "edges": [ids[e[e != NONE]] for e in edges]})


def searcher(threshold: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Function that finds the links from one block of a cluster to another."""
    def search(nodes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(nodes) or not len(queries):
            return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
        nodes = nodes.sort_values("id", ignore_index=True)
        ids, copies, asked = nodes["id"].to_numpy(), nodes["copies"].to_numpy(), queries["id"].to_numpy()
        vectors, wanted = unit(matrix(nodes["vector"])), unit(matrix(queries["vector"]))
        united = padded(nodes["edges"], NONE, np.int64)  # some lead to vectors of other clusters
        slots = np.minimum(np.searchsorted(ids, united), len(ids) - 1)
        edges = np.where(ids[slots] == united, slots, NONE).astype(np.int32)
        points = vectors.astype(np.float32)
        cluster = nodes["cluster"][0]
        there, here = np.stack(nodes["clusters"].to_list()), np.stack(queries["clusters"].to_list())

        every = np.union1d(ids, asked)
        node_at, query_at = np.searchsorted(every, ids), np.searchsorted(every, asked)
        labels, links = np.arange(len(every)), np.zeros(len(asked), np.int64)
        for q, x in in_range(points, edges, medoid(points), wanted.astype(np.float32), 2 - 2 * threshold + 1e-4):
            true = (asked[q] != ids[x]) & ((wanted[q] * vectors[x]).sum(axis=1) >= threshold)
            q, x = q[true], x[true]
            labels = spanning(labels, query_at[q], node_at[x])
            shared = (here[q][:, :, None] == there[x][:, None, :]).any(axis=2)
            first = np.where(shared, here[q], np.iinfo(np.int32).max).min(axis=1, initial=np.iinfo(np.int32).max)
            np.add.at(links, q[first == cluster], copies[x[first == cluster]])
        found = np.zeros(len(every), np.int64)
        found[query_at] = links
        told = (found > 0) | (labels != np.arange(len(every)))
        return pd.DataFrame({"id": every[told], "links": found[told], "root": every[labels[told]]})

    return search


def distinct_links(nodes: DataFrame, threshold: float, shard: int = SHARD) -> DataFrame:
    """From distinct vectors ``(id, copies, vector)``, rows ``(id, links, root)`` that add up to
    the number of linked vectors, and whose pairs ``(id, root)`` connect each group."""
    # Bounded: the sample, and the centres fitted on it.
    count = min(CENTRES, -(-OVERLAP * nodes.count() // shard) or 1)
    picked = nodes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    centres = fit_centres(unit(matrix(picked)), count) if len(picked) else np.zeros((1, 1))

    @F.pandas_udf("array<int>")
    def nearest_clusters(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        near = np.argsort(-(matrix(vectors) @ centres.T), axis=1, kind="stable")[:, :OVERLAP]
        return pd.Series(list(np.sort(near, axis=1).astype(np.int32)))

    staged = work_dir(nodes.sparkSession, "clusters")
    (nodes.withColumn("clusters", nearest_clusters("vector"))
     .withColumn("cluster", F.explode("clusters")).write.parquet(staged))
    members = nodes.sparkSession.read.parquet(staged)
    # One row for each cluster.
    blocks = F.broadcast(members.groupBy("cluster").agg(F.ceil(F.count("*") / shard).alias("blocks")))
    members = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))

    edges = (members.select("cluster", "block", "id", "vector").groupBy("cluster", "block")
             .applyInPandas(linker, "id long, edges array<long>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    key = ["cluster", "block", "other"]
    bases = members.join(edges, "id").withColumn("other", others)
    asking = (members.select(*(F.col(c).alias(c) for c in members.columns))
              .withColumnRenamed("block", "other").withColumn("block", others))
    return bases.groupBy(*key).cogroup(asking.groupBy(*key)).applyInPandas(
        searcher(threshold), "id long, links long, root long")


def audit(nodes: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of the links of a bounded sample of vectors that were found."""
    sample = nodes.orderBy(F.xxhash64("id", F.lit(1))).limit(AUDITED).select("id", "vector").toPandas()
    if not len(sample):
        return 1.0
    ids, wanted = sample["id"].to_numpy(), unit(matrix(sample["vector"]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            if len(x):
                near = (unit(matrix(x["vector"])) @ wanted.T >= threshold) & (x["id"].to_numpy()[:, None] != ids)
                yield pd.DataFrame({"links": [int((near * x["copies"].to_numpy()[:, None]).sum())]})

    there = nodes.mapInPandas(count, "links long").agg(F.sum("links")).first()[0] or 0
    found = links.where(F.col("id").isin(ids.tolist())).agg(F.sum("links")).first()[0] or 0
    return found / there if there else 1.0


def near_vectors(rows: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id", vector: str = "embedding",
                 shard: int = SHARD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two vectors link if their cosine is at least ``threshold``. The component is the smallest id
    reachable over links, and its row is kept. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and so do rows with a null id. Vectors are
    compared with those of their own number of components only, one number after the other. Repeated
    rows link like other copies; different vectors with one id share its links.
    Raises an error if the audit of any number of components finds a recall under ``RECALL``.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    usable = rows.where(F.col("vec_id").isNotNull() & comparable("vector"))
    staged = work_dir(spark, "distinct")
    usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).write.parquet(staged)
    nodes = spark.read.parquet(staged)
    folders = []
    # One row for each number of components.
    for (size,) in nodes.select(F.size("vector")).distinct().collect() or [(0,)]:
        alike = nodes.where(F.size("vector") == size)
        folders.append(work_dir(spark, "links"))
        distinct_links(alike, threshold, shard).write.parquet(folders[-1])
        recall = audit(alike, spark.read.parquet(folders[-1]), threshold)
        if recall < RECALL:
            raise RuntimeError(f"only {recall:.3f} of the sampled links between vectors of {size} components were found")
    links = spark.read.parquet(*folders)

    parts = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (nodes.join(counted, "id", "left").join(parts, F.col("id") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    known = F.col("vec_id").isNotNull()
    return (rows.join(found, "vector", "left")
            .select("vec_id", F.when(known, F.col("n_links")).alias("n_links"),
                    F.when(known, F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumns({"n_links": F.coalesce("n_links", F.lit(0)),
                          "kept": F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))}))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings, at a cosine of 0.9."""
    return near_vectors(read_table(spark, folder, "embeddings"))
