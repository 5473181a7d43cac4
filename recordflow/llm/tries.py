"""Prefix tree of conversations: which beginnings do they share, and what would caching those save?

A node is a distinct sequence of first turns. Its name is a digest of that sequence, so all
conversations find the same node without meeting. Sums over subtrees are taken in shards of
conversations: each shard numbers its nodes with a minimal perfect hash, scatters its counts into flat
arrays by that number and adds them up towards the root, deepest nodes first. Every node is counted in one
shard only, that of its smallest conversation, so the shards' sums add up to those of the whole tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.sources.tables import work_dir

SHARD = 50_000  # turns that a task holds at once, roughly
DEEP = 5_000  # turns of one conversation that stay in one shard

PATHS = "conv_id long, depth long, node binary, parent binary, size long, ends boolean"
SUMS = "node binary, n_leaves long, saved_tokens long"


def prefix_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every beginning of every conversation, from the empty one on.

    Rows come in order of conversation and turn; one without a turn's digest opens a conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("size", pa.int64()), ("ends", pa.bool_())])
    rows, state, depth, node = [], None, 0, None
    for batch in batches:
        for conv, digest, size in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "digest", "size"))):
            if digest is None:
                if rows:
                    rows[-1][5] = True
                state, depth, parent = hashlib.blake2b(digest_size=16), 0, None
            else:
                state.update(digest)
                depth, parent = depth + 1, node
            node = state.digest()
            rows.append([conv, depth, node, parent, size, False])
        if len(rows) > 1:  # whether the last one ends its conversation shows with the next
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows[:-1]), schema)], schema=schema)
            rows = rows[-1:]
    if rows:
        rows[-1][5] = True
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps.

    Keys that fall on a place of their own get its number; the others try again in a smaller table. A
    key that isn't among them gets any number or -1, so what stands there has to be compared.
    """

    def __init__(self, keys: np.ndarray):
        self.tables, known = [], 0
        while len(keys):
            at = self.place(keys, len(self.tables), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            self.tables.append(np.where(alone, known + np.cumsum(alone) - 1, -1))
            known += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = (keys ^ np.uint64(level * 0x5851F42D4C957F2D % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, table in enumerate(self.tables):
            slots[left] = table[self.place(keys[left], level, len(table))]
            left = left[slots[left] < 0]
        return slots


def node_slots(nodes: np.ndarray, parents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of each node, slot of its parent (-1 if that isn't among the nodes), and a row for each slot.

    Digests are rows of two 64-bit halves. Whole digests are compared; should two share a key, others are tried.
    """
    for salt in count(1, 2):
        keys, parent_keys = (x[:, 0] * np.uint64(salt) + x[:, 1] for x in (nodes, parents))
        distinct, first = np.unique(keys, return_index=True)
        slot_of = PerfectHash(distinct)
        row = np.empty(len(distinct), np.int64)
        row[slot_of(distinct)] = first
        slots, above = slot_of(keys), slot_of(parent_keys)
        if (nodes[row[slots]] == nodes).all():
            known = (above >= 0) & (nodes[row[above]] == parents).all(axis=1)
            return slots, np.where(known, above, -1), row


def subtree_sums(shard: pa.Table) -> pa.Table:
    """Each node of a shard with the counts that stand in the subtree below it."""
    def digests(name):
        joined = b"".join(x or bytes(16) for x in shard.column(name).to_pylist())
        return np.frombuffer(joined, "<u8").reshape(-1, 2)

    column = {x: shard.column(x).to_numpy() for x in ("depth", "n_leaves", "saved_tokens")}
    slots, above, row = node_slots(digests("node"), digests("parent"))
    sums = np.zeros((len(row), 2), np.int64)
    np.add.at(sums, slots, np.stack([column["n_leaves"], column["saved_tokens"]], axis=1))
    parent, depth = np.full(len(row), -1), column["depth"][row]
    np.maximum.at(parent, slots, above)
    by_depth = np.argsort(-depth, kind="stable")
    for same in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        same = same[parent[same] >= 0]
        np.add.at(sums, parent[same], sums[same])
    return pa.table([shard.column("node").take(pa.array(row)), *sums.T], names=["node", "n_leaves", "saved_tokens"])


def ending_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ``ids`` of each node, whose rows come one after the other."""
    last, state = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == last:
                state.update(b"," + ids.encode())
                continue
            if state:
                done.append((last, state.hexdigest()))
            last, state = node, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    - ``conv_id``, ``depth``: the smallest conversation that begins so, and the number of turns;
    - ``parent_conv_id``: the ``conv_id`` of the beginning that is one turn shorter, null for the root;
    - ``n_convs``, ``n_children``: conversations that begin so, and distinct next turns;
    - ``n_leaves``: ends without continuation in the subtree, the node included;
    - ``saved_tokens``: bytes in the subtree that needn't be processed again if every shared turn is cached;
    - ``ends_sha256``: digest of the ids of the conversations that end here, in order, joined by commas.

    ``conversations`` may list ids, so that those without turns count as well. Turns are ordered by
    ``turn``, nulls first; equal ones by a digest of role and text. A repeated row is a repeated turn. A null role
    or text counts as empty. Rows with a null id are left out, and other columns are ignored. Without
    conversations there are no nodes.
    """
    spark = turns.sparkSession
    name, said = (F.coalesce(F.col(x), F.lit("")) for x in (role, text))
    digest = F.unhex(F.sha2(F.concat(F.length(name).cast("string"), F.lit(":"), name, said).cast("binary"), 256))
    turns = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), digest.alias("digest"),
        F.octet_length(said).cast("long").alias("size"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv_id")))
    opened = ids.distinct().withColumn("size", F.lit(0).cast("long"))
    staged = work_dir(spark, "prefix-paths")
    (opened.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
     .sortWithinPartitions("conv_id", F.col("digest").isNotNull(), F.col("turn").asc_nulls_first(), "digest")
     .select("conv_id", "digest", "size").mapInArrow(prefix_paths, PATHS).write.parquet(staged))
    paths = spark.read.parquet(staged)

    staged = work_dir(spark, "prefix-nodes")
    (paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("size").alias("size"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"))
     .write.parquet(staged))
    nodes = spark.read.parquet(staged)

    # Each node's own counts, at its smallest conversation.
    own = nodes.select("conv_id", "depth", "node", "parent",
                       (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    nothing = F.lit(0).cast("long")
    ways = paths.select("conv_id", "depth", "node", "parent", nothing.alias("n_leaves"), nothing.alias("saved_tokens"))
    # A very long conversation is cut into sections. What lies in deeper ones is added at the end of each.
    section = F.floor(F.col("depth") / DEEP)
    summed = [F.sum(x).alias(x) for x in ("n_leaves", "saved_tokens")]
    deeper = (own.where(F.col("depth") >= DEEP).groupBy("conv_id", section.alias("section")).agg(*summed)
              .withColumn("depth", F.explode(F.expr(f"transform(sequence(1, section), x -> x * {DEEP} - 1)")))
              .groupBy("conv_id", "depth").agg(*summed))
    deeper = (paths.where(F.col("depth") % DEEP == DEEP - 1).select("conv_id", "depth", "node", "parent")
              .join(deeper, ["conv_id", "depth"]))
    counts = own.unionByName(ways).unionByName(deeper).withColumn("parent", F.when(F.col("depth") % DEEP != 0, F.col("parent")))
    shards = 2 * paths.count() // SHARD + 1
    sums = (counts.withColumn("shard", F.pmod(F.xxhash64("conv_id", section), F.lit(shards)))
            .groupBy("shard").applyInArrow(subtree_sums, SUMS))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))

    # The ids that end at a node are joined in blocks first, as one node may hold most of them.
    ends = (paths.where("ends").groupBy("node", F.shiftright("conv_id", 12).alias("block"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(ending_digests, "node binary, ends_sha256 string"))

    merged = (sums.unionByName(children, allowMissingColumns=True)
              .unionByName(ends, allowMissingColumns=True)
              .unionByName(nodes.drop("size", "n_ends"), allowMissingColumns=True)
              .groupBy("node").agg(
                  *(F.max(x).alias(x) for x in ("conv_id", "depth", "parent", "n_convs", "ends_sha256")),
                  *(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("n_children", "n_leaves", "saved_tokens"))))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return merged.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
