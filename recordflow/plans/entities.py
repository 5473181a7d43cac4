"""Jobs over the account change feed: current state, merge into a state table, validity
history, point-in-time snapshots and conflicting events.

The key of an account is its entity_key upper-cased and trimmed; exact repeat rows count once;
``op`` is compared lower-cased and rows without one are ignored. Changes of an account are
ordered by (seq, changed_at, change_id); the last one wins and a winning delete removes the
account. The winner per account is a ``max_by`` aggregate, combined on every map task, so
the hot account costs one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.values import account_key
from recordflow.operators.groups import last_row_per_group, next_in_order
from recordflow.sources.tables import read_table, staged, write_partitions

STATE_COLUMNS = ("entity_key", "seq", "changed_at", "change_id", "display_name", "tier", "credit_limit", "email")
ORDER = ("seq", "changed_at", "change_id")
# Sequence numbers per bucket when ordering one account's changes across tasks.
SEQ_BUCKET = 1024
# Hash buckets (partitions) of the account state table.
STATE_BUCKETS = 64
# Point in time of the default snapshot.
SNAPSHOT_AT = dt.datetime(2026, 4, 1, 0, 0, 0)


def entity_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "entity_changes")


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Changes with the account key normalized, ``op`` lower-cased, rows without op dropped and
    the attributes flattened; a ``deleted`` flag marks deletes."""
    op = F.lower(F.col("op"))
    return changes.where(op.isNotNull()).select(
        account_key(F.col("entity_key")).alias("entity_key"), "seq", "changed_at", "change_id",
        op.alias("op"),
        F.col("attrs.display_name").alias("display_name"), F.col("attrs.tier").alias("tier"),
        F.col("attrs.credit_limit").alias("credit_limit"), F.col("attrs.email").alias("email"),
        (op == "delete").alias("deleted"))


def winners(changes: DataFrame) -> DataFrame:
    """The winning change per account, deletes included (``deleted`` true)."""
    cols = [*STATE_COLUMNS, "deleted"]
    return last_row_per_group(changes.select(*cols), ["entity_key"], list(ORDER))


def current_state(changes: DataFrame) -> DataFrame:
    """Current-state rows: the winning change of every account whose winner is not a delete."""
    return winners(normalized_changes(changes)).where(~F.col("deleted")).select(*STATE_COLUMNS)


def entity_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every account from the whole change feed."""
    return current_state(entity_changes(spark, root))


ENTITY_UPSERT_SQL = """WITH c AS (
  SELECT DISTINCT upper(trim(entity_key)) AS entity_key, seq, changed_at, change_id, lower(op) AS op,
    attrs.display_name AS display_name, attrs.tier AS tier, attrs.credit_limit AS credit_limit, attrs.email AS email
  FROM entity_changes WHERE op IS NOT NULL
), w AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY entity_key ORDER BY seq DESC, changed_at DESC, change_id DESC) = 1
)
SELECT entity_key, seq, changed_at, change_id, display_name, tier, credit_limit, email FROM w WHERE op <> 'delete'"""


def entity_snapshot(spark: SparkSession, root: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Account state as it stood at ``at``, from the changes recorded up to then."""
    c = entity_changes(spark, root).where(F.col("changed_at") <= F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"))
    return current_state(c)


ENTITY_SNAPSHOT_SQL = ENTITY_UPSERT_SQL.replace(
    "WHERE op IS NOT NULL", "WHERE op IS NOT NULL AND changed_at <= TIMESTAMP '2026-04-01 00:00:00'")


def merge_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge normalized changes into a state table that keeps deletes as tombstones.

    A change replaces an account's row only when it comes later in (seq, changed_at, change_id)
    order, so merging the same feed again, or an older change, leaves the state unchanged.
    """
    cols = [*STATE_COLUMNS, "deleted"]
    return winners(state.select(*cols).unionByName(changes.select(*cols)))


def state_bucket(key: F.Column, buckets: int = STATE_BUCKETS) -> F.Column:
    """The state-table partition of an account key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def run_entity_upsert(
    spark: SparkSession, changes: DataFrame, state_path: str, buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Merge a change feed into the state table at ``state_path`` (created when absent).

    The state table is partitioned by a hash bucket of the account key, and keeps the number of
    buckets it was created with; ``buckets`` only counts for a new table. A run reads only the
    buckets its feed touches (the semi join on the partition column prunes the others), merges
    them with the feed, stages the result as a Parquet table in a fresh folder under the
    shared checkpoint folder, and replaces just those buckets. Updates, inserts and deletes
    are applied this way; merging the same feed again, or an older change, changes nothing.
    Returns the current-state view of the new table.
    """
    try:
        state = spark.read.parquet(state_path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no table, or no rows yet
            raise
        state = None
    else:
        known = state.select("buckets").first()
        buckets = known["buckets"] if known else buckets
    new = normalized_changes(changes).withColumn("bucket", state_bucket(F.col("entity_key"), buckets))
    if state is None:
        merged = winners(new)
    else:
        touched = new.select("bucket").distinct()
        merged = merge_state(state.drop("buckets").join(touched, "bucket", "left_semi"), new)
    merged = merged.withColumns({"bucket": state_bucket(F.col("entity_key"), buckets), "buckets": F.lit(buckets)})
    with staged(merged, "entity-state") as rows:
        write_partitions(rows, state_path, ["bucket"])
    return read_current(spark, state_path)


def read_current(spark: SparkSession, state_path: str) -> DataFrame:
    """The current-state view of a state table: accounts whose last change is not a delete."""
    return spark.read.parquet(state_path).where(~F.col("deleted")).select(*STATE_COLUMNS)


def entity_history(spark: SparkSession, root: str, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Validity intervals: one row per change with its validity start (changed_at), end (the
    next change's changed_at, NULL for the last) and whether it is the current upsert."""
    c = normalized_changes(entity_changes(spark, root)).dropDuplicates(["change_id"])
    c = c.select("entity_key", "change_id", "seq", "op", "changed_at")
    h = next_in_order(c, ["entity_key"], list(ORDER), "changed_at", "valid_to",
                      F.floor(F.col("seq") / seq_bucket), has_next="has_next")
    return h.select("entity_key", "change_id", "seq", "op", F.col("changed_at").alias("valid_from"), "valid_to",
                    (~F.col("has_next") & (F.col("op") == "upsert")).alias("is_current"))


ENTITY_HISTORY_SQL = """WITH c AS (
  SELECT DISTINCT upper(trim(entity_key)) AS entity_key, change_id, seq, lower(op) AS op, changed_at
  FROM entity_changes WHERE op IS NOT NULL
)
SELECT entity_key, change_id, seq, op, changed_at AS valid_from,
  lead(changed_at) OVER w AS valid_to,
  (lead(changed_at) OVER w IS NULL AND op = 'upsert') AS is_current
FROM c WINDOW w AS (PARTITION BY entity_key ORDER BY seq, changed_at, change_id)"""


def change_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(account, seq) pairs carried by two or more distinct change events: events, distinct
    (op, attrs) variants, and the smallest and largest change_id."""
    c = entity_changes(spark, root).dropDuplicates(["change_id"])
    g = c.groupBy(account_key(F.col("entity_key")).alias("entity_key"), "seq").agg(
        F.count_distinct("change_id").alias("events"),
        F.count_distinct(F.struct("op", "attrs")).alias("variants"),
        F.min("change_id").alias("first_change_id"),
        F.max("change_id").alias("last_change_id"),
    )
    return g.where(F.col("events") >= 2)


CHANGE_CONFLICTS_SQL = """WITH c AS (SELECT DISTINCT * FROM entity_changes)
SELECT upper(trim(entity_key)) AS entity_key, seq, count(DISTINCT change_id) AS events,
  count(DISTINCT (op, attrs)) AS variants, min(change_id) AS first_change_id, max(change_id) AS last_change_id
FROM c GROUP BY 1, 2 HAVING count(DISTINCT change_id) >= 2"""
