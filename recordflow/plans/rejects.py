"""Jobs over the reject log: reports, trends, groupings of failures and retry selection.

Each job is a function ``(spark, root) -> DataFrame`` over the tables under ``root``. Per-run and
per-record searches are ranked windows with a per-task group limit, or aggregates combined on
the map side (``min_by``/``max_by``), so a run or record with many rejects costs one row per
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import last_frame, message_template
from recordflow.operators.groups import find_first, find_first_truthy, head_tail, last_row_per_group
from recordflow.operators.nested import get_key, pairs_to_map
from recordflow.operators.results import ERROR, error_report, error_value
from recordflow.sources.tables import ensure_checkpoint_dir, read_table

# Base of the error identifiers in reject reports.
URN_BASE = "urn:recordjob"
# Steps whose failures can be cured by retrying.
RETRY_STEPS = ("resolve_entity", "write_sink")
# A record is not retried once it has this many rejects.
MAX_ATTEMPTS = 3


def reject_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reject_log")


def status_code(code) -> F.Column:
    """The logged status code, with a missing code read as 500."""
    return F.coalesce(F.col(code) if isinstance(code, str) else code, F.lit(500)).cast("int")


def first_422_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run, its first reject with status code 422 by failed_at, then reject_id."""
    r = reject_log(spark, root).select("run_id", "reject_id", "record_id", "step", "failed_at", "code")
    return find_first(r, F.col("code") == 422, ["run_id"], ["failed_at", "reject_id"]).select(
        "run_id", "reject_id", "record_id", "step")


FIRST_422_PER_RUN_SQL = """SELECT run_id, reject_id, record_id, step FROM reject_log WHERE code = 422
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY failed_at, reject_id) = 1"""


def first_parse_failure_with_message(spark: SparkSession, root: str) -> DataFrame:
    """Per run, its first parse_payload reject whose message is not empty."""
    r = reject_log(spark, root).select("run_id", "reject_id", "message", "step", "failed_at")
    return find_first_truthy(r, "message", F.col("step") == "parse_payload", ["run_id"],
                             ["failed_at", "reject_id"]).select("run_id", "reject_id", "message")


FIRST_PARSE_FAILURE_WITH_MESSAGE_SQL = """SELECT run_id, reject_id, message FROM reject_log
WHERE step = 'parse_payload' AND length(message) > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY failed_at, reject_id) = 1"""


def reject_class_and_later_steps(spark: SparkSession, root: str) -> DataFrame:
    """Per rejected record: the first non-empty error class, and the steps of every reject
    after the first, in order of failed_at, then reject_id."""
    r = reject_log(spark, root).select("record_id", "reject_id", "failed_at", "klass", "step")
    return head_tail(r, "klass", ["record_id"], ["failed_at", "reject_id"], tail_col="step",
                     head_out="head", tail_out="tail")


REJECT_CLASS_AND_LATER_STEPS_SQL = """
WITH o AS (
  SELECT record_id, klass, step,
    row_number() OVER (PARTITION BY record_id ORDER BY failed_at, reject_id) AS rn FROM reject_log
)
SELECT record_id,
  arg_min(klass, rn) FILTER (WHERE klass IS NOT NULL AND length(klass) > 0) AS head,
  coalesce(list(step ORDER BY rn) FILTER (WHERE rn > 1), []) AS tail
FROM o GROUP BY record_id"""


def context_field(spark: SparkSession, root: str, key: str = "field") -> DataFrame:
    """Each reject's context value for ``key``; the last pair wins when the key repeats."""
    r = reject_log(spark, root).select("reject_id", "ctx")
    return get_key(r, "ctx", key, key).select("reject_id", key)


CONTEXT_FIELD_SQL = """SELECT reject_id,
  (list_filter(ctx, lambda p: p.key = 'field'))[-1].value AS field FROM reject_log"""


def reject_report(spark: SparkSession, root: str, urn_base: str = URN_BASE) -> DataFrame:
    """Logged failures as error reports: error text, status code (500 when missing), step,
    context map (later pairs win), identifier ``<urn_base>:error:<step>`` and error class."""
    r = reject_log(spark, root)
    failed = r.select(
        "reject_id", "record_id",
        error_value(F.col("step"), F.col("message"), F.col("code"), F.coalesce(F.col("klass"), F.lit("")),
                    pairs_to_map(F.col("ctx")), F.coalesce(F.col("retryable"), F.lit(False)),
                    F.col("traceback")).alias("_error"))
    return error_report(failed, ["reject_id", "record_id"], urn_base)


REJECT_REPORT_SQL = """SELECT reject_id, record_id, message AS error, CAST(coalesce(code, 500) AS INTEGER) AS code,
  step, 'urn:recordjob:error:' || step AS urn, coalesce(klass, '') AS klass FROM reject_log"""


def reject_trends_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rejects per day, step and status code, with the number of distinct records affected."""
    r = reject_log(spark, root)
    return r.groupBy(F.to_date("failed_at").alias("day"), "step", status_code("code").alias("code")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("record_id").alias("records"))


REJECT_TRENDS_DAILY_SQL = """SELECT CAST(failed_at AS DATE) AS day, step, CAST(coalesce(code, 500) AS INTEGER) AS code,
  count(*) AS n, count(DISTINCT record_id) AS records FROM reject_log GROUP BY 1, 2, 3"""


def repeat_reject_records(spark: SparkSession, root: str) -> DataFrame:
    """Records rejected in at least two runs: runs, rejects, first and last failure and the
    sorted distinct steps (at most one entry per step name)."""
    r = reject_log(spark, root)
    per = r.groupBy("record_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("rejects"),
        F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"),
        F.array_sort(F.collect_set("step")).alias("steps"),
    )
    return per.where(F.col("runs") >= 2)


REPEAT_REJECT_RECORDS_SQL = """SELECT record_id, count(DISTINCT run_id) AS runs, count(*) AS rejects,
  min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at,
  list_sort(list_distinct(list(step))) AS steps
FROM reject_log GROUP BY record_id HAVING count(DISTINCT run_id) >= 2"""


def error_message_templates(spark: SparkSession, root: str) -> DataFrame:
    """Error messages grouped into templates (numbers masked as #, quoted spans as ?)."""
    r = reject_log(spark, root).select("step", "reject_id", message_template(F.col("message")).alias("template"))
    return r.groupBy("step", "template").agg(
        F.count(F.lit(1)).alias("n"), F.min("reject_id").alias("example_reject_id"))


ERROR_MESSAGE_TEMPLATES_SQL = r"""SELECT step, template, count(*) AS n, min(reject_id) AS example_reject_id FROM (
  SELECT step, reject_id,
    trim(regexp_replace(regexp_replace(regexp_replace(message, '''[^'']*''', '?', 'g'),
                                       '[0-9]+(\.[0-9]+)*', '#', 'g'), '\s+', ' ', 'g')) AS template
  FROM reject_log) GROUP BY 1, 2"""


def traceback_last_frame(spark: SparkSession, root: str) -> DataFrame:
    """Rejects per error class and innermost stack frame (file, function) of their traceback."""
    r = reject_log(spark, root).select("klass", last_frame(F.col("traceback")).alias("f"))
    return (r.where(F.col("f").isNotNull())
             .groupBy("klass", F.col("f")["file"].alias("file"), F.col("f")["function"].alias("function"))
             .agg(F.count(F.lit(1)).alias("n")))


TRACEBACK_LAST_FRAME_SQL = r"""WITH f AS (
  SELECT klass, list_filter(string_split_regex(traceback, '\r?\n'),
                            lambda l: regexp_matches(l, '^\s*File "([^"]*)", line [0-9]+, in (.*)$'))[-1] AS fr
  FROM reject_log WHERE traceback IS NOT NULL
)
SELECT klass, regexp_extract(fr, '^\s*File "([^"]*)", line [0-9]+, in (.*)$', 1) AS file,
  regexp_extract(fr, '^\s*File "([^"]*)", line [0-9]+, in (.*)$', 2) AS function, count(*) AS n
FROM f WHERE fr IS NOT NULL GROUP BY 1, 2, 3"""


def _earliest_batch(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """batch_id of the earliest delivery of each record in ``ids`` (a semi join first, so only
    the deliveries of those records are shuffled)."""
    d = read_table(spark, root, "source_records").select("record_id", "batch_id", "ingested_at")
    d = d.join(ids, "record_id", "left_semi")
    return d.groupBy("record_id").agg(F.min_by("batch_id", F.struct("ingested_at", "batch_id")).alias("batch_id"))


def due_retries(spark: SparkSession, root: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Rejected records due for a retry: the latest reject is retryable, failed in a step a retry
    can cure and has not been retried successfully, and the record has fewer than
    ``max_attempts`` rejects. Adds the batch of the record's earliest delivery."""
    due = due_records(reject_log(spark, root), max_attempts)
    batch = _earliest_batch(spark, root, due.select("record_id"))
    return due.join(batch, "record_id", "left")


def due_records(rejects: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The records that a reject log says are due for a retry."""
    r = rejects.select("record_id", "reject_id", "failed_at", "step", "retryable", "retry_ok")
    last = last_row_per_group(r, ["record_id"], ["failed_at", "reject_id"])
    counts = r.groupBy("record_id").agg(F.count(F.lit(1)).alias("attempts"))
    return (last.join(counts, "record_id")
               .where(F.coalesce(F.col("retryable"), F.lit(False))
                      & F.col("step").isin(*RETRY_STEPS)
                      & ~F.coalesce(F.col("retry_ok") == 1, F.lit(False))
                      & (F.col("attempts") < max_attempts))
               .select("record_id", "attempts", F.col("step").alias("last_step"),
                       F.col("failed_at").alias("last_failed_at")))


DUE_RETRIES_SQL = """WITH l AS (
  SELECT record_id, step, failed_at, retryable, retry_ok, count(*) OVER (PARTITION BY record_id) AS attempts
  FROM reject_log QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY failed_at DESC, reject_id DESC) = 1
), b AS (
  SELECT record_id, arg_min(batch_id, (ingested_at, batch_id)) AS batch_id FROM source_records GROUP BY 1
)
SELECT l.record_id, attempts, step AS last_step, failed_at AS last_failed_at, b.batch_id
FROM l LEFT JOIN b USING (record_id)
WHERE coalesce(retryable, false) AND step IN ('resolve_entity', 'write_sink')
  AND retry_ok IS DISTINCT FROM 1 AND attempts < 3"""


def retry_due_records(spark: SparkSession, root: str, reject_path: str, run_id: int) -> DataFrame:
    """Check again the records that the reject log at ``reject_path`` says are due, as run ``run_id``.

    Every outcome is appended to that log: a record that fails again with its new failure, one that
    passes with ``retry_ok = 1`` under the step it had failed in, so it is no longer due. New
    reject ids lie above the largest one there. Returns one row per retried record with its
    failing step, or NULL when it now passes."""
    from recordflow.plans.ingest import checked_records

    log = spark.read.parquet(reject_path)
    due = due_records(log).select("record_id", "last_step")
    records = read_table(spark, root, "source_records").join(due, "record_id", "left_semi")
    ensure_checkpoint_dir(spark)
    checked = (checked_records(records).select("record_id", "batch_id", F.col(ERROR))
               .join(due, "record_id").checkpoint())
    # One scalar: the largest reject id in the log, read before the append.
    top = log.agg(F.coalesce(F.max("reject_id"), F.lit(0))).first()[0]
    e = F.col(ERROR)
    outcomes = checked.select(
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("reject_id"),
        F.lit(run_id).cast("bigint").alias("run_id"), "record_id",
        F.current_timestamp().cast("timestamp_ntz").alias("failed_at"),
        F.coalesce(e["name"], "last_step").alias("step"), e["code"].alias("code"), e["klass"].alias("klass"),
        F.coalesce(e["message"], F.lit("")).alias("message"),
        F.array(F.struct(F.lit("batch").alias("key"), F.col("batch_id").cast("string").alias("value"))).alias("ctx"),
        F.lit(False).alias("retryable"), F.lit(None).cast("string").alias("traceback"),
        e.isNull().cast("int").alias("retry_ok"),
    )
    outcomes.write.mode("append").parquet(reject_path)
    return checked.select("record_id", e["name"].alias("step"))


def error_urn_daily(spark: SparkSession, root: str, urn_base: str = URN_BASE) -> DataFrame:
    """Error reports per job, environment, day, identifier and status code.

    Rejects are counted per run before the runs are joined, so a run with many costs no more.
    """
    per_run = reject_log(spark, root).groupBy(
        "run_id", F.to_date("failed_at").alias("day"), "step", status_code("code").alias("code")).count()
    jobs = read_table(spark, root, "job_runs").select("run_id", "job_name", "env")
    urn = F.concat(F.lit(f"{urn_base}:error:"), F.col("step")).alias("urn")
    return per_run.join(jobs, "run_id", "left").groupBy("job_name", "env", "day", urn, "code").agg(
        F.sum("count").alias("n"))


ERROR_URN_DAILY_SQL = """SELECT job_name, env, CAST(failed_at AS DATE) AS day, 'urn:recordjob:error:' || step AS urn,
  CAST(coalesce(code, 500) AS INTEGER) AS code, count(*) AS n
FROM reject_log LEFT JOIN job_runs USING (run_id) GROUP BY ALL"""


def reject_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, its rejected records that are still open, how many can be retried and are due, and
    the due share of the batch, to decide which batches to run again."""
    log = reject_log(spark, root)
    last = last_row_per_group(log.select("record_id", "reject_id", "failed_at", "retryable", "retry_ok"),
                              ["record_id"], ["failed_at", "reject_id"])
    still = last.where(~F.coalesce(F.col("retry_ok") == 1, F.lit(False))).select("record_id", F.lit(1).alias("open"), "retryable")
    due = due_records(log).select("record_id", F.lit(1).alias("due"))
    owners = read_table(spark, root, "source_records").groupBy("record_id").agg(
        F.min_by("batch_id", F.struct("ingested_at", "batch_id")).alias("batch_id"))
    per = owners.join(still.join(due, "record_id", "left"), "record_id", "left").groupBy("batch_id").agg(
        F.count("open").alias("open_records"), F.count_if("retryable").alias("retryable"), F.count("due").alias("due"),
        F.count("*").alias("records"))
    return per.where("open_records > 0").withColumn("due_share", F.col("due") / F.col("records"))


REJECT_BACKLOG_SQL = f"""WITH l AS (
  SELECT * FROM reject_log QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY failed_at DESC, reject_id DESC) = 1
), o AS (SELECT record_id, retryable FROM l WHERE retry_ok IS DISTINCT FROM 1),
b AS (SELECT record_id, arg_min(batch_id, (ingested_at, batch_id)) AS batch_id FROM source_records GROUP BY 1)
SELECT b.batch_id, count(o.record_id) AS open_records, count(*) FILTER (o.retryable) AS retryable,
  count(q.record_id) AS due, count(*) AS records, count(q.record_id) / count(*) AS due_share
FROM b LEFT JOIN o USING (record_id) LEFT JOIN ({DUE_RETRIES_SQL}) q USING (record_id)
GROUP BY 1 HAVING count(o.record_id) > 0"""
