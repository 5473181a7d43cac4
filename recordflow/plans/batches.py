"""Incremental loading: ingest the batches that no production run has ingested yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans.ingest import CHECKED_RECORDS_SQL, load_source_records, read_clean, read_rejects, run_ingest
from recordflow.sources.schemas import TABLES
from recordflow.sources.tables import read_table, staged, work_dir

JOB_NAME, ENV = "ingest_records", "prod"


def pending_batches(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Batches without a successful production run of the ingest job."""
    done = runs.where((F.col("job_name") == JOB_NAME) & (F.col("env") == ENV) & (F.col("outcome") == "ok"))
    return batches.join(done.select("batch_id"), "batch_id", "left_anti")


def load_pending_batches(spark: SparkSession, root: str, run_log: str, clean: str, rejects: str) -> DataFrame:
    """Ingest the pending batches into the ``clean`` and ``rejects`` tables, add one run per batch to the
    table at ``run_log``, and return how many records each batch brought.

    Runs are logged last. A load that stops part way leaves its batches pending, and loading them
    again replaces their rows.
    """
    runs = spark.read.schema(TABLES["job_runs"]).parquet(run_log)
    pending = pending_batches(read_table(spark, root, "record_batches"), runs).select(
        "batch_id", "source_system", F.localtimestamp().alias("started_at"))
    report = work_dir(spark, "loaded-batches")
    with staged(pending, "pending-batches") as batches:
        run_ingest(spark, load_source_records(spark, root), clean, rejects, batches=batches)
        good = read_clean(spark, clean).groupBy("batch_id").agg(F.count("*").alias("clean"))
        bad = read_rejects(spark, rejects).groupBy("batch_id").agg(F.count("*").alias("rejected"))
        n_good, n_bad = F.coalesce("clean", F.lit(0)), F.coalesce("rejected", F.lit(0))
        batches.join(good, "batch_id", "left").join(bad, "batch_id", "left").select(
            "batch_id", "source_system", (n_good + n_bad).alias("records"), n_good.alias("clean"),
            n_bad.alias("rejected"), "started_at").write.parquet(report)
    loaded = spark.read.parquet(report)
    top = runs.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]
    known = {"run_id": F.monotonically_increasing_id() + top + 1, "job_name": F.lit(JOB_NAME), "env": F.lit(ENV),
             "batch_id": F.col("batch_id"), "started_at": F.col("started_at"), "ended_at": F.localtimestamp(),
             "outcome": F.lit("ok"), "attempt": F.lit(1), "triggered_by": F.lit("schedule"), "config_json": F.lit("{}")}
    loaded.select(*[known[f.name].cast(f.dataType).alias(f.name) for f in TABLES["job_runs"]]).write.mode("append").parquet(run_log)
    return loaded.drop("started_at")


PENDING_BATCHES_SQL = CHECKED_RECORDS_SQL + """
SELECT b.batch_id, b.source_system, count(c.record_id) AS records,
  count(c.record_id) FILTER (WHERE c.step IS NULL) AS clean, count(c.record_id) FILTER (WHERE c.step IS NOT NULL) AS rejected
FROM record_batches b LEFT JOIN chk c ON c.batch_id = b.batch_id
WHERE b.batch_id NOT IN (SELECT batch_id FROM job_runs WHERE batch_id IS NOT NULL AND job_name = 'ingest_records'
                         AND env = 'prod' AND outcome = 'ok')
GROUP BY 1, 2"""
