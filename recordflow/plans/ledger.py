"""Jobs on amounts and order lines: running balances per account, the table of order lines, and the
ledger after corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.values import account_key, currency_code
from recordflow.operators.groups import running_offset
from recordflow.operators.results import ERROR, split_results, step, try_steps
from recordflow.plans.ingest import CLEAN_RECORDS_SQL, checked_records, clean_projection, earliest_deliveries
from recordflow.plans.ingest import load_source_records
from recordflow.sources.tables import ensure_checkpoint_dir, staged, table_read, table_write, work_dir


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Per account and currency, the running total of clean amounts in event order, with the day
    on which it first fell below zero.

    Sums run per day and are then linked, so an account with many of the records is spread over
    many tasks.
    """
    ensure_checkpoint_dir(spark)
    key = ["entity_key", "currency"]
    clean = clean_projection(checked_records(load_source_records(spark, root))).where(F.col("amount").isNotNull())
    rows = clean.select("record_id", *key, F.coalesce("event_ts", "ingested_at").alias("event_time"), "amount")
    balances = (running_offset(rows, key, ["event_time", "record_id"], F.col("amount"), "before", F.to_date("event_time"))
                .withColumn("balance", (F.col("before") + F.col("amount")).cast("decimal(28,4)"))
                .drop("before").checkpoint())
    fell = balances.where("balance < 0").groupBy(*key).agg(F.to_date(F.min("event_time")).alias("first_negative_day"))
    return balances.join(fell, key, "left").select(
        "record_id", *key, "event_time", "amount", "balance", "first_negative_day")


ACCOUNT_BALANCES_SQL = f"""
WITH r AS (
  SELECT record_id, entity_key, currency, coalesce(event_ts, ingested_at) AS event_time, amount
  FROM ({CLEAN_RECORDS_SQL}) WHERE amount IS NOT NULL
), b AS (
  SELECT *, sum(amount) OVER (PARTITION BY entity_key, currency ORDER BY event_time, record_id
                              ROWS UNBOUNDED PRECEDING) AS balance FROM r
)
SELECT *, CAST(min(CASE WHEN balance < 0 THEN event_time END) OVER (PARTITION BY entity_key, currency) AS DATE)
  AS first_negative_day FROM b"""


def order_lines(records: DataFrame) -> DataFrame:
    """One row per order line of each record's earliest delivery, with the first check it fails."""
    first = earliest_deliveries(records.select("record_id", "batch_id", "ingested_at", "lines"))
    lines = first.select("record_id", F.to_date("ingested_at").alias("ingest_date"),
                         F.posexplode("lines").alias("pos", "line"))
    flat = lines.select("record_id", (F.col("pos") + 1).alias("line_no"), "line.sku", "line.qty", "line.unit_price",
                        (F.col("line.qty") * F.col("line.unit_price")).cast("decimal(38,4)").alias("line_total"),
                        "ingest_date")
    return try_steps(flat, [
        step("check_sku", F.col("sku").isNotNull(), code=422, message="line has no product"),
        step("check_qty", F.col("qty") >= 1, code=422, message="quantity is missing or below 1"),
        step("check_price", F.col("unit_price").isNotNull(), code=422, message="line has no price"),
    ])


def write_order_lines(spark: SparkSession, source: str, good: str, rejected: str) -> DataFrame:
    """Flatten the order lines of catalog table ``source`` into table ``good``, and write the lines
    that fail a check to table ``rejected``. Returns the good lines as read back."""
    e = F.col(ERROR)
    with staged(order_lines(table_read(spark, source)), "order-lines") as lines:
        passed, failed = split_results(lines)
        table_write(passed.drop(ERROR), good)
        table_write(failed.select("record_id", "line_no", e["name"].alias("step"), e["code"].alias("code"),
                                  e["message"].alias("message")), rejected)
    return table_read(spark, good)


ORDER_LINES_SQL = """
WITH d AS (
  SELECT * FROM source_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at, batch_id) = 1
), l AS (
  SELECT record_id, CAST(ingested_at AS DATE) AS ingest_date, unnest(range(1, len(lines) + 1)) AS line_no, lines FROM d
)
SELECT record_id, CAST(line_no AS INTEGER) AS line_no, lines[line_no].sku AS sku, lines[line_no].qty AS qty,
  lines[line_no].unit_price AS unit_price,
  CAST(CAST(lines[line_no].qty AS DECIMAL(19,0)) * lines[line_no].unit_price AS DECIMAL(38,4)) AS line_total, ingest_date
FROM l WHERE lines[line_no].sku IS NOT NULL AND lines[line_no].qty >= 1 AND lines[line_no].unit_price IS NOT NULL"""


def write_corrected_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean records that no other clean record corrects, and return them as read back."""
    good = checked_records(load_source_records(spark, root)).where(F.col(ERROR).isNull())
    rows = good.select(
        "record_id", account_key(F.col("entity_key")).alias("entity_key"), F.col("t").alias("record_type"), "event_ts",
        "amount", currency_code(F.col("currency")).alias("currency"), F.col("supersedes_id").alias("corrects_id"))
    ledger = work_dir(spark, "ledger")
    with staged(rows, "clean-records") as clean:
        replaced = (clean.where(F.col("corrects_id").isNotNull() & ~F.col("corrects_id").eqNullSafe(F.col("record_id")))
                    .select(F.col("corrects_id").alias("record_id")).distinct())
        clean.join(replaced, "record_id", "left_anti").write.parquet(ledger)
    return spark.read.parquet(ledger)


CORRECTED_LEDGER_SQL = f"""
WITH r AS (
  SELECT c.*, s.supersedes_id AS corrects_id FROM ({CLEAN_RECORDS_SQL}) c
  JOIN (SELECT record_id, supersedes_id FROM source_records
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at, batch_id) = 1) s USING (record_id)
)
SELECT record_id, entity_key, record_type, event_ts, amount, currency, corrects_id FROM r
WHERE NOT EXISTS (SELECT 1 FROM r x WHERE x.corrects_id = r.record_id AND x.record_id <> r.record_id)"""
