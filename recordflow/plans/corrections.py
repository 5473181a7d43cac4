"""Correction chains: a record may supersede an earlier one, which may supersede another.

For each record, the chain is followed to its original (root) by pointer jumping: every
round moves the pointers of the records still inside a chain, doubling the distance each
covers, so a chain of length L is resolved in about log2(L) rounds of one distributed join
each. Records that have reached their root are set aside; later rounds only look them up.
Each round is checkpointed to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans.ingest import earliest_deliveries, load_source_records
from recordflow.sources.tables import ensure_checkpoint_dir

# Upper bound on pointer-jumping rounds; 2**62 steps exceed any chain.
MAX_ROUNDS = 62


def resolve_roots(links: DataFrame) -> DataFrame:
    """Given (record_id, parent) links, where parent is a record of the table, the root and depth
    of every record that has a link: columns record_id, root_id, depth."""
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    inside = links.select("record_id", F.col("parent").alias("anc"), F.lit(1).alias("depth")).checkpoint()
    done = inside.limit(0)
    for _ in range(MAX_ROUNDS):
        pointers = inside.unionByName(done).select(
            F.col("record_id").alias("anc"), F.col("anc").alias("anc2"), F.col("depth").alias("d2"))
        moved = inside.join(pointers, "anc", "left").select(
            "record_id",
            F.coalesce("anc2", "anc").alias("anc"),
            (F.col("depth") + F.coalesce("d2", F.lit(0))).alias("depth"),
            F.col("anc2").isNotNull().alias("moved"),
        ).checkpoint()
        done = done.unionByName(moved.where("NOT moved").drop("moved"))
        inside = moved.where("moved").drop("moved")
        if inside.isEmpty():
            break
    else:
        raise ValueError("corrections form a circle")
    return done.select("record_id", F.col("anc").alias("root_id"), F.col("depth").cast("int").alias("depth"))


def correction_chains(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct record: the original it ultimately corrects (itself when it corrects nothing
    in the table), its depth in the chain, and the deepest record of its chain (ties to the
    larger record_id)."""
    d = earliest_deliveries(load_source_records(spark, root)).select("record_id", "supersedes_id")
    ids = d.select(F.col("record_id").alias("supersedes_id"))
    links = (d.where(F.col("supersedes_id").isNotNull())
              .join(ids, "supersedes_id", "left_semi")
              .select("record_id", F.col("supersedes_id").alias("parent")))
    linked = resolve_roots(links)
    allr = d.select("record_id").join(linked, "record_id", "left").select(
        "record_id", F.coalesce("root_id", "record_id").alias("root_id"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"))
    latest = allr.groupBy("root_id").agg(
        F.max_by("record_id", F.struct("depth", "record_id")).alias("latest_id"))
    return allr.join(latest, "root_id").select("record_id", "root_id", "depth", "latest_id")


CORRECTION_CHAINS_SQL = """WITH RECURSIVE d AS (
  SELECT record_id, arg_min(supersedes_id, (ingested_at, batch_id)) AS supersedes_id FROM source_records GROUP BY 1
), e AS (
  SELECT d.record_id, d.supersedes_id AS parent FROM d WHERE d.supersedes_id IN (SELECT record_id FROM d)
), walk(record_id, cur, depth) AS (
  SELECT record_id, record_id, 0 FROM d
  UNION ALL
  SELECT w.record_id, e.parent, w.depth + 1 FROM walk w JOIN e ON e.record_id = w.cur
), r AS (
  SELECT record_id, arg_max(cur, depth) AS root_id, CAST(max(depth) AS INTEGER) AS depth FROM walk GROUP BY 1
)
SELECT record_id, root_id, depth, arg_max(record_id, (depth, record_id)) OVER (PARTITION BY root_id) AS latest_id FROM r"""
