"""Approximate nearest neighbours by inner product, for a stated set of query vectors.

The vectors are dealt over shards of bounded size and similar length, and each shard gets a robust-pruned
search graph over their directions. Every query searches every shard's graph, and the best results of all
shards are merged. Queries come in blocks, so a task holds one shard and one block however many there are.

A sample of the queries is also compared with every vector. Where too few of its neighbours were found, the
search is repeated with a wider beam.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.graphs import NONE, beam_search, build
from recordflow.llm.near_vectors import unit
from recordflow.llm.vectors import SHARD, comparable, matrix, padded
from recordflow.sources.tables import read_table, work_dir

BEAM = 96  # best nodes that a query keeps in a shard, at least; recall of 20 neighbours is about 0.97
BLOCK = 8192  # queries searched by one task
LONGER = 1.5  # how many times longer than another a vector of the same shard may be
AUDITED = 64  # queries whose neighbours are checked against all vectors
RECALL = 0.9  # share of their neighbours that must be found


def length_band(vector: str) -> Column:
    """Number of the band of lengths that a vector belongs to. Length 1 lies amid its band."""
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return F.coalesce(F.floor(F.log(length) / F.log(F.lit(LONGER)) + 0.5), F.lit(0))


def shard_graphs(rows: DataFrame, k: int, shard: int = SHARD) -> DataFrame:
    """Search graphs over rows ``(id, vector)``: ``(shard, slot, ids, vector, edges, entry)``.

    Equal vectors are one node. It has their ``k + 1`` smallest ids: no search for ``k`` neighbours
    of another row can return more of them.
    """
    same = Window.partitionBy("vector").orderBy("id")
    nodes = (rows.distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    staged = work_dir(rows.sparkSession, "nodes")
    nodes.write.parquet(staged)
    nodes = rows.sparkSession.read.parquet(staged)
    kind = ["dimensions", "band"]
    nodes = nodes.withColumns({"dimensions": F.size("vector"), "band": length_band("vector")})
    sizes = nodes.groupBy(*kind).agg(F.ceil(F.count("*") / shard).alias("shards"))

    def linked(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("ids", key=lambda ids: ids.str[0], ignore_index=True)
        edges, entry = build(unit(matrix(part["vector"])).astype(np.float32))
        return part.assign(slot=range(len(part)), edges=list(edges), entry=entry)

    return (nodes.join(sizes, kind)
            .select("dimensions", F.xxhash64("band", F.pmod(F.xxhash64("vector"), "shards")).alias("shard"), "ids", "vector")
            .groupBy("dimensions", "shard")
            .applyInPandas(linked, "dimensions int, shard long, slot int, ids array<long>, "
                                   f"vector {nodes.schema['vector'].dataType.simpleString()}, "
                                   "edges array<int>, entry int"))


def searcher(k: int, beam: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Function that searches one shard's graph for one block of queries."""
    def search(nodes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(nodes) and len(queries):
            nodes = nodes.sort_values("slot", ignore_index=True)
            vectors, asked = matrix(nodes["vector"]), matrix(queries["vector"])
            found, _ = beam_search(unit(vectors).astype(np.float32), np.stack(nodes["edges"].to_list()), int(nodes["entry"][0]),
                                   unit(asked).astype(np.float32), min(beam, len(nodes)))
            ids = padded(nodes["ids"], NONE, np.int64)
            copies = nodes["ids"].str.len().to_numpy()
            for query, vector, hits in zip(queries["id"], asked, found):
                hits = hits[hits != NONE]
                score = np.repeat(vectors[hits] @ vector, copies[hits])
                vec = ids[hits][np.arange(ids.shape[1]) < copies[hits][:, None]]
                score, vec = score[vec != query], vec[vec != query]
                best = np.lexsort([vec, -score])[:k]
                out["query_id"].append(np.full(len(best), query))
                out["vec_id"].append(vec[best])
                out["score"].append(score[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pd.DataFrame({c: np.concatenate([np.empty(0, kinds[c]), *x]) for c, x in out.items()})

    return search


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, ranked."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def measured_recall(rows: DataFrame, asked: DataFrame, found: DataFrame, k: int, sample: int = AUDITED) -> float:
    """Share of the true ``k`` nearest neighbours that was found for a sample of the queries."""
    some = asked.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    if some.empty:
        return 1.0

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimensions, part in batch.groupby(batch["vector"].str.len()):
                queries, vectors, ids = some[some["vector"].str.len() == dimensions], matrix(part["vector"]), part["id"].to_numpy()
                for query, vector in zip(queries["id"], queries["vector"]):
                    score = np.where(ids == query, -np.inf, vectors @ np.asarray(vector, float))
                    top = np.argsort(-score)[:k]
                    top = top[score[top] > -np.inf]
                    yield pd.DataFrame({"query_id": query, "vec_id": ids[top], "score": score[top]})

    true = best(rows.distinct().mapInPandas(compare, "query_id long, vec_id long, score double"), k)
    # Copies of a vector are equally good, so scores are compared and not ids.
    least = true.groupBy("query_id").agg(F.count("*").alias("n"), (F.min("score") - 1e-9 * F.max(F.abs("score"))).alias("least"))
    hits = found.join(least, "query_id").where("score >= least").groupBy("query_id").agg(F.count("*").alias("hits"))
    share = least.join(hits, "query_id", "left").agg(F.sum("hits") / F.sum("n")).first()[0]
    return 1.0 if least.isEmpty() else share or 0.0


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
            vector: str = "embedding", shard: int = SHARD, beam: int = BEAM) -> DataFrame:
    """The ``k`` rows found with the largest inner product for each query row.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties in the order of
    ``vec_id``. A query is not its own neighbour. Rows with a null id take no part, nor do vectors
    that are null, empty, zero or hold null or non-finite components. Vectors are compared with
    those of the same number of components only. Repeated rows count once; other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
                .where(F.col("id").isNotNull() & comparable("vector")))

    staged = work_dir(rows.sparkSession, "graphs")
    shard_graphs(usable(rows), k, shard).write.parquet(staged)
    graphs = rows.sparkSession.read.parquet(staged)
    asked = usable(queries).distinct()
    blocks = -(-asked.count() // BLOCK) or 1
    # One row for each shard, for the queries to be sent to.
    shards = graphs.select("dimensions", "shard").distinct().groupBy("dimensions").agg(
        F.collect_list("shard").alias("shards"))
    sent = (asked.withColumn("dimensions", F.size("vector")).join(shards, "dimensions")
            .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
            .withColumn("shard", F.explode("shards")).drop("shards"))
    ready = graphs.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    key = ["dimensions", "shard", "block"]
    beam = max(beam, 4 * k)
    while True:
        staged = work_dir(rows.sparkSession, "neighbours")
        (best(ready.groupBy(*key).cogroup(sent.groupBy(*key)).applyInPandas(
            searcher(k, beam), "query_id long, vec_id long, score double"), k)
         .select("query_id", "rank", "vec_id", "score").write.parquet(staged))
        found = rows.sparkSession.read.parquet(staged)
        # A beam as wide as a shard has seen all of it.
        if beam >= shard or measured_recall(usable(rows), asked, found, k) >= RECALL:
            return found
        beam *= 4


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    rows = read_table(spark, folder, "embeddings")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
