"""The record ingest job: deduplicate deliveries, parse and validate records, write the clean
table and the reject table.

Deduplication keeps the earliest delivery of each record_id (earliest ingested_at; exact
copies are identical). Checks run in order and the first failure rejects the record:

- parse_payload (500): payload is null, empty, not a JSON object, or repeats a key;
- check_type (422): the normalized record type is unknown or differs from the payload _type;
- check_amount (422): amount missing for payments, invoices and refunds, or too large;
- check_currency (422): an amount without a known currency.

The clean table and the reject table are partitioned by ingest_date. Running the job again for some
batches, or after a stop part way, replaces the rows of those batches and leaves each record once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.json import json_int, json_string, parse_json_object
from recordflow.functions.values import account_key, currency_code, kind_name
from recordflow.operators.groups import first_rows
from recordflow.operators.results import ERROR, barrier, step, try_steps
from recordflow.sources.jsonl import json_rows, write_json
from recordflow.sources.tables import read_table, replace_rows, staged, work_dir

# Record kinds the job accepts.
RECORD_TYPES = ("payment", "invoice", "refund", "adjustment", "account")
# Kinds that must carry an amount.
AMOUNT_TYPES = ("payment", "invoice", "refund")
# Accepted ISO currency codes.
CURRENCIES = ("EUR", "USD", "GBP", "NZD", "AUD", "JPY")
# Largest accepted absolute amount.
AMOUNT_LIMIT = 1000000

CHECK_STEPS = ("parse_payload", "check_type", "check_amount", "check_currency")

CLEAN_SCHEMA = """record_id bigint, batch_id bigint, entity_key string, record_type string, event_ts timestamp_ntz,
  ingested_at timestamp_ntz, amount decimal(18,4), currency string, k bigint, ingest_date date"""
CLEAN_COLUMNS = ("record_id", "batch_id", "entity_key", "record_type", "event_ts", "ingested_at",
                 "amount", "currency", "k", "ingest_date")
REJECT_SCHEMA = "record_id bigint, batch_id bigint, step string, code int, message string"
REJECT_COLUMNS = ("record_id", "batch_id", "step", "code", "message")
EXPORT_COLUMNS = ("record_id", "entity_key", "record_type", "event_ts", "amount", "currency", "k")


def load_source_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw deliveries, read with the declared schema."""
    return read_table(spark, root, "source_records")


def earliest_deliveries(records: DataFrame) -> DataFrame:
    """One row per record_id: its earliest delivery by ingested_at (then batch_id)."""
    return first_rows(records, ["record_id"], ["ingested_at", "batch_id"], 1)


def with_parsed_payload(records: DataFrame) -> DataFrame:
    """Add the parsed payload ``_doc`` (NULL unless one JSON object without repeated keys),
    the normalized kind ``t``, the payload ``_type`` and ``k`` (attrs.k when a JSON integer)."""
    parsed = barrier(records.withColumn("_doc", parse_json_object(F.col("payload"))), "_doc")
    return (parsed
            .withColumns({
                "t": kind_name(F.col("record_type")),
                "payload_type": json_string(F.col("_doc"), "$._type"),
                "k": json_int(F.col("_doc"), "$.attrs.k"),
            }))


def record_checks() -> list:
    """The ordered checks of the ingest job, as fallible steps over prepared records."""
    t = F.col("t")
    amount = F.col("amount")
    cur = currency_code(F.col("currency"))
    type_ok = t.isin(*RECORD_TYPES) & t.eqNullSafe(F.col("payload_type"))
    amount_ok = ~(t.isin(*AMOUNT_TYPES) & amount.isNull()) & F.coalesce(F.abs(amount) <= AMOUNT_LIMIT, F.lit(True))
    currency_ok = amount.isNull() | cur.isin(*CURRENCIES)
    return [
        step("parse_payload", F.col("_doc").isNotNull(), code=500,
             message="payload is not a JSON object with unique keys", klass="ValueError"),
        step("check_type", type_ok, code=422,
             message=F.concat(F.lit("unknown record type '"), F.coalesce(F.col("record_type"), F.lit("null")),
                              F.lit("'")),
             klass="ValueError"),
        step("check_amount", amount_ok, code=422,
             message=F.concat(F.lit("amount missing or out of range: "),
                              F.coalesce(amount.cast("string"), F.lit("null"))),
             klass="ValueError"),
        step("check_currency", currency_ok, code=422,
             message=F.concat(F.lit("unknown currency '"), F.coalesce(F.col("currency"), F.lit("null")),
                              F.lit("'")),
             klass="ValueError"),
    ]


def checked_records(records: DataFrame) -> DataFrame:
    """Distinct records with the ingest checks applied: ``_error`` NULL for good rows.

    Payloads are checked before deliveries are deduplicated, so that their texts aren't shuffled.
    """
    checked = try_steps(with_parsed_payload(records), record_checks())
    return earliest_deliveries(checked.drop("payload", "_doc"))


def clean_projection(checked: DataFrame) -> DataFrame:
    """Good rows in the clean table's shape."""
    return checked.where(F.col(ERROR).isNull()).select(
        "record_id", "batch_id",
        account_key(F.col("entity_key")).alias("entity_key"),
        F.col("t").alias("record_type"),
        "event_ts", "ingested_at", "amount",
        currency_code(F.col("currency")).alias("currency"),
        "k",
        F.to_date("ingested_at").alias("ingest_date"),
    )


def reject_projection(checked: DataFrame) -> DataFrame:
    """Failed rows in the reject table's shape: the first failing step, code and message."""
    e = F.col(ERROR)
    return checked.where(e.isNotNull()).select(
        "record_id", "batch_id",
        e["name"].alias("step"), e["code"].alias("code"), e["message"].alias("message"),
    )


def outcomes(checked: DataFrame, *more: str) -> DataFrame:
    """Checked rows in one shape for both tables: the clean columns, and the failing step with its
    code and message, or nulls. Columns named in ``more`` are kept too."""
    e = F.col(ERROR)
    return checked.select(
        "record_id", "batch_id",
        account_key(F.col("entity_key")).alias("entity_key"),
        F.col("t").alias("record_type"),
        "event_ts", "ingested_at", "amount",
        currency_code(F.col("currency")).alias("currency"),
        "k",
        F.to_date("ingested_at").alias("ingest_date"),
        e["name"].alias("step"), e["code"].alias("code"), e["message"].alias("message"), *more,
    )


def write_outcomes(rows: DataFrame, key: str, values: DataFrame, clean_path: str, reject_path: str | None,
                   days: Sequence[date] | None = None) -> None:
    """Replace the rows whose ``key`` occurs in ``values`` by ``rows``, in the clean table and, unless
    its path is None, in the reject table. Rows to replace are searched on all days, or only on ``days``."""
    good = rows.where(F.col("step").isNull()).select(*CLEAN_COLUMNS)
    replace_rows(good, clean_path, key, values, "ingest_date", days)
    if reject_path is not None:
        bad = rows.where(F.col("step").isNotNull()).select(*REJECT_COLUMNS, "ingest_date")
        replace_rows(bad, reject_path, key, values, "ingest_date", days)


def run_ingest(
    spark: SparkSession,
    records: DataFrame,
    clean_path: str,
    reject_path: str,
    batches: DataFrame | None = None,
    write_rejects: bool = True,
) -> None:
    """Run the ingest job for all batches in ``records``, or only for the batch_id values in ``batches``.

    A record belongs to the batch of its earliest delivery, so a run for some batches looks at all
    deliveries of the records in them, and at no others. The checked rows are written once under
    the shared checkpoint folder; each table then reads only its own columns.
    """
    if batches is not None:
        again = (records.join(batches.select("batch_id"), "batch_id", "left_semi")
                 .select(F.col("record_id").alias("_again")).distinct())
        records = records.join(again, F.col("record_id").eqNullSafe(F.col("_again")), "left_semi")
    checked = outcomes(checked_records(records))
    if batches is not None:
        checked = checked.join(batches.select("batch_id"), "batch_id", "left_semi")
    with staged(checked, "ingest-outcomes") as rows:
        write_outcomes(rows, "batch_id", records if batches is None else batches, clean_path,
                       reject_path if write_rejects else None)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table, columns in their declared order."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)


def read_rejects(spark: SparkSession, reject_path: str) -> DataFrame:
    """The reject table, columns in their declared order."""
    return spark.read.schema(REJECT_SCHEMA).parquet(reject_path)


def record_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job over ``<root>/source_records.parquet`` and return the clean table."""
    base = work_dir(spark, "ingest")
    run_ingest(spark, load_source_records(spark, root), f"{base}/clean", f"{base}/rejects")
    return read_clean(spark, f"{base}/clean")


def ingest_reject_rows(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job and return its reject table: one row per rejected record."""
    base = work_dir(spark, "ingest")
    run_ingest(spark, load_source_records(spark, root), f"{base}/clean", f"{base}/rejects")
    return read_rejects(spark, f"{base}/rejects")


def rerun_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Load every batch, then re-run the batches the manifest marks failed or quarantined: the
    first re-run stops after writing the clean table, before the reject table, and is
    restarted. Returns the clean table, which holds each record once."""
    base = work_dir(spark, "ingest-rerun")
    clean, rejects = f"{base}/clean", f"{base}/rejects"
    records = load_source_records(spark, root)
    run_ingest(spark, records, clean, rejects)
    again = read_table(spark, root, "record_batches").where(F.col("status").isin("failed", "quarantined"))
    run_ingest(spark, records, clean, rejects, batches=again, write_rejects=False)
    run_ingest(spark, records, clean, rejects, batches=again)
    return read_clean(spark, clean)


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Export the clean records as JSON lines files into a fresh folder and return the written
    lines with their record_id: one JSON object per record that keeps null fields and exact
    decimal digits."""
    out = work_dir(spark, "json-export")
    run_json_export(spark, root, out)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.record_id").cast("bigint").alias("record_id"),
                        F.col("value").alias("doc"))


def run_json_export(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the clean records as JSON lines files under ``out_path``."""
    write_json(clean_records(spark, root).select(*EXPORT_COLUMNS), out_path)


def clean_records(spark: SparkSession, root: str) -> DataFrame:
    """The clean table's rows as a plan, without writing them."""
    return clean_projection(checked_records(load_source_records(spark, root)))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records per (status, first failing step)."""
    checked = checked_records(load_source_records(spark, root))
    e = F.col(ERROR)
    return (checked
            .select(F.when(e.isNull(), "ok").otherwise("fail").alias("status"), e["name"].alias("step"))
            .groupBy("status", "step").agg(F.count(F.lit(1)).alias("n")))


PAYLOAD_DOC_SQL = r"""
    CASE WHEN payload IS NOT NULL AND regexp_matches(payload, '^\s*\{') AND json_valid(payload)
          AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
          AND (json_type(payload, '$.attrs') IS DISTINCT FROM 'OBJECT'
               OR len(json_keys(payload, '$.attrs')) = len(list_distinct(json_keys(payload, '$.attrs'))))
    THEN payload END"""

# SQL expression over ``doc``: attrs.k when it is a JSON integer, else NULL.
PAYLOAD_K_SQL = r"""
    CASE WHEN json_type(doc, '$.attrs.k') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(doc, '$.attrs.k') AS BIGINT) END"""

# SQL WITH prefix ending in the view ``d``: the earliest delivery of each record_id.
DISTINCT_RECORDS_SQL = r"""
WITH d AS (
  SELECT * FROM source_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at, batch_id) = 1
)"""

CHECKED_RECORDS_SQL = DISTINCT_RECORDS_SQL + r""", p AS (
  SELECT *, lower(trim(record_type)) AS t,""" + PAYLOAD_DOC_SQL + r""" AS doc
  FROM d
), c AS (
  SELECT *,
    CASE WHEN json_type(doc, '$._type') = 'VARCHAR' THEN json_extract_string(doc, '$._type') END AS payload_type,
""" + PAYLOAD_K_SQL + r""" AS k
  FROM p
), chk AS (
  SELECT *,
    CASE WHEN doc IS NULL THEN 'parse_payload'
         WHEN NOT coalesce(t IN ('payment', 'invoice', 'refund', 'adjustment', 'account')
                           AND t IS NOT DISTINCT FROM payload_type, false) THEN 'check_type'
         WHEN coalesce(t IN ('payment', 'invoice', 'refund') AND amount IS NULL, false)
              OR coalesce(abs(amount) > 1000000, false) THEN 'check_amount'
         WHEN amount IS NOT NULL
              AND NOT coalesce(upper(trim(currency)) IN ('EUR', 'USD', 'GBP', 'NZD', 'AUD', 'JPY'), false)
              THEN 'check_currency'
    END AS step
  FROM c
)
"""

CLEAN_RECORDS_SQL = CHECKED_RECORDS_SQL + r"""
SELECT record_id, batch_id, upper(trim(entity_key)) AS entity_key, t AS record_type, event_ts,
       ingested_at, amount, upper(trim(currency)) AS currency, k, CAST(ingested_at AS DATE) AS ingest_date
FROM chk WHERE step IS NULL
"""

REJECTED_RECORDS_SQL = CHECKED_RECORDS_SQL + r"""
SELECT record_id, batch_id, step,
       CASE WHEN step = 'parse_payload' THEN 500 ELSE 422 END AS code
FROM chk WHERE step IS NOT NULL
"""

VALIDATION_SUMMARY_SQL = CHECKED_RECORDS_SQL + r"""
SELECT CASE WHEN step IS NULL THEN 'ok' ELSE 'fail' END AS status, step, count(*) AS n
FROM chk GROUP BY 1, 2
"""
