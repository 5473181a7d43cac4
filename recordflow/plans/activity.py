"""Jobs on what accounts do over time: the attributes in force at each event, and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.timelines import as_of_join, sessions
from recordflow.plans.entities import ORDER, entity_changes, normalized_changes
from recordflow.plans.ingest import CLEAN_RECORDS_SQL, clean_records
from recordflow.sources.tables import work_dir

ACCOUNT_COLUMNS = ("change_id", "display_name", "tier", "credit_limit", "email")
SESSION_GAP = 3600  # seconds without activity that end a session


def timed_records(spark: SparkSession, root: str) -> DataFrame:
    """Clean records with the time they happened, or arrived where that is unknown."""
    return clean_records(spark, root).select(
        "record_id", "entity_key", F.coalesce("event_ts", "ingested_at").alias("event_time"))


def write_accounts_at_events(spark: SparkSession, root: str) -> DataFrame:
    """Write each clean record with the account attributes in force when it happened, and return the
    table as read back.

    The attributes come from the change with the highest sequence number among those made by then. A
    deleted or unknown account has none.
    """
    changes = normalized_changes(entity_changes(spark, root))
    held = as_of_join(timed_records(spark, root), changes, ["entity_key"], "event_time", "changed_at",
                      [*ACCOUNT_COLUMNS, "deleted"], latest=ORDER)
    account = F.when(~F.col("matched.deleted"), F.col("matched"))
    out = work_dir(spark, "accounts-at-events")
    held.select("record_id", "entity_key", "event_time", *(account[c].alias(c) for c in ACCOUNT_COLUMNS)).write.parquet(out)
    return spark.read.parquet(out)


TIMED_RECORDS_SQL = f"SELECT record_id, entity_key, coalesce(event_ts, ingested_at) AS event_time FROM ({CLEAN_RECORDS_SQL})"

ACCOUNTS_AT_EVENTS_SQL = f"""
WITH r AS ({TIMED_RECORDS_SQL}), c AS (
  SELECT DISTINCT upper(trim(entity_key)) AS entity_key, seq, changed_at, change_id, lower(op) AS op, attrs
  FROM entity_changes WHERE op IS NOT NULL
), w AS (
  SELECT r.*, c.op, c.change_id, c.attrs FROM r LEFT JOIN c ON r.entity_key = c.entity_key AND c.changed_at <= r.event_time
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC NULLS LAST, changed_at DESC, c.change_id DESC) = 1
)
SELECT record_id, entity_key, event_time, CASE WHEN op <> 'delete' THEN change_id END AS change_id,
  CASE WHEN op <> 'delete' THEN attrs.display_name END AS display_name, CASE WHEN op <> 'delete' THEN attrs.tier END AS tier,
  CASE WHEN op <> 'delete' THEN attrs.credit_limit END AS credit_limit, CASE WHEN op <> 'delete' THEN attrs.email END AS email
FROM w"""


def account_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each account's clean records in sessions that end after an hour without activity."""
    return sessions(timed_records(spark, root), ["entity_key"], "event_time", SESSION_GAP)


ACCOUNT_SESSIONS_SQL = f"""
WITH r AS ({TIMED_RECORDS_SQL}), g AS (
  SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) >= 3600000000, true) AS opens FROM r
  WINDOW w AS (PARTITION BY entity_key ORDER BY event_time, record_id)
), n AS (
  SELECT *, sum(opens::int) OVER (PARTITION BY entity_key ORDER BY event_time, record_id ROWS UNBOUNDED PRECEDING) AS session
  FROM g
)
SELECT entity_key, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS records
FROM n GROUP BY entity_key, session"""
