"""Jobs over job runs, batches and settings: run history, restart chains, overlapping runs,
landing-file checks and configuration resolution."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.filters import regex_match
from recordflow.operators.groups import last_row_per_group
from recordflow.functions.values import wall_micros
from recordflow.plans.logs import PARSE_LOG_SQL, log_lines, parse_lines, structured
from recordflow.sources.tables import read_table

# Environments a job runs in; 'default' entries apply where an environment has none.
ENVS = ("prod", "test", "dev")
DEFAULT_ENV = "default"
# Landing-zone URI: container and host of an abfss:// location.
LANDING_PATTERN = r"abfss://([^@/]+)@([^/]+)/"
# Width of the time buckets used to find overlapping runs, in seconds.
OVERLAP_BUCKET_S = 3600


def job_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_runs")


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Per job, environment and start date: runs, ok and failed outcomes, unfinished runs, and the
    longest duration of the runs that finished after they started."""
    r = job_runs(spark, root)
    finished = F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at"))
    return r.groupBy("job_name", "env", F.to_date("started_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "fail").alias("failed"),
        F.count_if(F.col("ended_at").isNull()).alias("unfinished"),
        F.max(F.when(finished, _seconds(F.col("started_at"), F.col("ended_at")))).alias("max_duration_s"),
    )


RUN_HISTORY_SQL = """SELECT job_name, env, CAST(started_at AS DATE) AS run_date, count(*) AS runs,
  count(*) FILTER (WHERE outcome = 'ok') AS ok, count(*) FILTER (WHERE outcome = 'fail') AS failed,
  count(*) FILTER (WHERE ended_at IS NULL) AS unfinished,
  max(date_diff('microsecond', started_at, ended_at) / 1e6) FILTER (WHERE ended_at >= started_at) AS max_duration_s
FROM job_runs GROUP BY 1, 2, 3"""


def restart_chains(spark: SparkSession, root: str, job_name: str = "ingest_records") -> DataFrame:
    """Per batch and environment of a job's runs: runs, restarts, the last run (latest start, then
    larger run_id) with its outcome, and whether any run succeeded."""
    r = job_runs(spark, root).where((F.col("job_name") == job_name) & F.col("batch_id").isNotNull())
    r = r.select("batch_id", "env", "run_id", "started_at", "outcome", "triggered_by")
    counts = r.groupBy("batch_id", "env").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("triggered_by") == "restart").alias("restarts"),
        (F.count_if(F.col("outcome") == "ok") > 0).alias("succeeded"),
    )
    last = last_row_per_group(r.select("batch_id", "env", "run_id", "started_at", "outcome"),
                              ["batch_id", "env"], ["started_at", "run_id"])
    return counts.join(last, ["batch_id", "env"]).select(
        "batch_id", "env", "runs", "restarts", F.col("run_id").alias("last_run_id"),
        F.col("outcome").alias("last_outcome"), "succeeded")


RESTART_CHAINS_SQL = """SELECT batch_id, env, count(*) AS runs, count(*) FILTER (WHERE triggered_by = 'restart') AS restarts,
  arg_max(run_id, (started_at, run_id)) AS last_run_id, arg_max(outcome, (started_at, run_id)) AS last_outcome,
  coalesce(bool_or(outcome = 'ok'), false) AS succeeded
FROM job_runs WHERE job_name = 'ingest_records' AND batch_id IS NOT NULL GROUP BY 1, 2"""


def overlapping_runs(spark: SparkSession, root: str, bucket_s: int = OVERLAP_BUCKET_S) -> DataFrame:
    """Pairs of runs of the same job and environment whose intervals overlap, with the seconds of
    common time.

    Each run is listed once per time bucket its interval touches, and runs are joined on job,
    environment and bucket, so only runs active in the same bucket are compared; a pair is kept
    in the one bucket where its overlap begins. Unfinished runs and runs that end before they
    start have no interval.
    """
    r = job_runs(spark, root).where(
        F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at"))
    ).select("run_id", "job_name", "env", "started_at", "ended_at")
    s = wall_micros(F.col("started_at")) / (bucket_s * 1_000_000)
    e = wall_micros(F.col("ended_at")) / (bucket_s * 1_000_000)
    spans = r.withColumn("bucket", F.explode(F.sequence(F.floor(s), F.floor(e))))
    a = spans.alias("a")
    b = spans.alias("b")
    start = F.greatest(F.col("a.started_at"), F.col("b.started_at"))
    end = F.least(F.col("a.ended_at"), F.col("b.ended_at"))
    start_bucket = F.floor(wall_micros(start) / (bucket_s * 1_000_000))
    pairs = a.join(
        b,
        (F.col("a.job_name") == F.col("b.job_name")) & (F.col("a.env") == F.col("b.env"))
        & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.run_id") < F.col("b.run_id"))
        & (F.col("a.started_at") < F.col("b.ended_at")) & (F.col("b.started_at") < F.col("a.ended_at")),
    ).where(F.col("a.bucket") == start_bucket)
    return pairs.select(
        F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"),
        F.col("a.job_name").alias("job_name"), F.col("a.env").alias("env"),
        _seconds(start, end).alias("overlap_s"))


OVERLAPPING_RUNS_SQL = """WITH r AS (SELECT * FROM job_runs WHERE ended_at IS NOT NULL AND ended_at >= started_at)
SELECT a.run_id AS run_a, b.run_id AS run_b, a.job_name, a.env,
  date_diff('microsecond', greatest(a.started_at, b.started_at), least(a.ended_at, b.ended_at)) / 1e6 AS overlap_s
FROM r a JOIN r b ON a.job_name = b.job_name AND a.env = b.env AND a.run_id < b.run_id
  AND a.started_at < b.ended_at AND b.started_at < a.ended_at"""


def duration_outliers(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Runs that took longer than 95% of the runs of the same job and environment that ended in the
    ``days`` before their start.

    Runs meet in time buckets as wide as that period, each finished run in its own and the next, so a job
    with many runs is spread over its buckets. In a bucket, one pass in order of time keeps the durations
    of the period sorted; runs aren't compared pair by pair.
    """
    width = days * 86_400_000_000
    runs = job_runs(spark, root).where("ended_at >= started_at AND job_name IS NOT NULL AND env IS NOT NULL").select(
        "run_id", "job_name", "env", "started_at", wall_micros(F.col("started_at")).alias("start"),
        wall_micros(F.col("ended_at")).alias("end"),
        _seconds(F.col("started_at"), F.col("ended_at")).alias("duration_s"))
    own = F.expr(f"floor(end / {width})")
    # Columns get names of their own, as cogroup mixes up those that both sides have from one table.
    ended = runs.select(F.col("job_name").alias("job"), F.col("env").alias("place"), F.explode(F.array(own, own + 1)).alias("time"),
                        "end", F.col("duration_s").alias("lasted"))
    started = runs.drop("end").withColumn("bucket", F.expr(f"floor(start / {width})"))

    def compare(started: pa.Table, ended: pa.Table) -> pa.Table:
        started = started.sort_by("start")
        ends, lasted = (ended.sort_by("end").column(c).to_pylist() for c in ("end", "lasted"))
        period: list[float] = []
        first = last = 0  # the period holds the durations from first to last - 1
        p95, earlier = [], []
        for start in started.column("start").to_pylist():
            while last < len(ends) and ends[last] < start:
                insort(period, lasted[last])
                last += 1
            while first < last and ends[first] < start - width:
                del period[bisect_left(period, lasted[first])]
                first += 1
            p95.append(period[(95 * len(period) + 99) // 100 - 1] if period else None)  # 95% of them, rounded up
            earlier.append(len(period))
        return (started.select(["run_id", "job_name", "env", "started_at", "duration_s"])
                .append_column("p95_s", pa.array(p95, pa.float64()))
                .append_column("earlier_runs", pa.array(earlier, pa.int64())))

    return (started.groupBy("job_name", "env", "bucket").cogroup(ended.groupBy("job", "place", "time"))
            .applyInArrow(compare, "run_id long, job_name string, env string, started_at timestamp_ntz, "
                                   "duration_s double, p95_s double, earlier_runs long")
            .where("duration_s > p95_s"))


DURATION_OUTLIERS_SQL = """WITH r AS (
  SELECT *, date_diff('microsecond', started_at, ended_at) / 1e6 AS duration_s FROM job_runs WHERE ended_at >= started_at
), p AS (
  SELECT a.run_id, a.job_name, a.env, a.started_at, a.duration_s, list_sort(list(b.duration_s)) AS d, count(*) AS earlier_runs
  FROM r a JOIN r b ON a.job_name = b.job_name AND a.env = b.env AND b.ended_at < a.started_at
    AND b.ended_at >= a.started_at - INTERVAL 30 DAY GROUP BY ALL
)
SELECT run_id, job_name, env, started_at, duration_s, d[(95 * earlier_runs + 99) // 100] AS p95_s, earlier_runs
FROM p WHERE duration_s > d[(95 * earlier_runs + 99) // 100]"""


def landing_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose file URI, as stored, starts with an abfss:// landing location, with its
    container and host."""
    b = read_table(spark, root, "record_batches").select("batch_id", "file_uri")
    return regex_match(b, "file_uri", LANDING_PATTERN, groups=["container", "host"]).select(
        "batch_id", "container", "host")


LANDING_BATCHES_SQL = """SELECT batch_id, regexp_extract(file_uri, '^abfss://([^@/]+)@([^/]+)/', 1) AS container,
  regexp_extract(file_uri, '^abfss://([^@/]+)@([^/]+)/', 2) AS host
FROM record_batches WHERE regexp_matches(file_uri, '^abfss://([^@/]+)@([^/]+)/')"""


# ---------------------------------------------------------------- settings


def setting_winners(spark: SparkSession, root: str) -> DataFrame:
    """The current entry per environment and normalized path (trimmed, lower case): the latest
    updated_at, then the larger setting_id."""
    s = read_table(spark, root, "job_settings").select(
        "env", F.lower(F.trim("path")).alias("path"), "value_json", "updated_at", "setting_id")
    return last_row_per_group(s, ["env", "path"], ["updated_at", "setting_id"]).select("env", "path", "value_json")


def resolve_settings(spark: SparkSession, root: str, envs=ENVS) -> DataFrame:
    """Effective configuration per environment: its own entry for a path, else the default one."""
    w = setting_winners(spark, root)
    own = w.where(F.col("env").isin(*envs)).select("env", "path", F.col("value_json").alias("own"))
    dflt = w.where(F.col("env") == DEFAULT_ENV).select(
        F.explode(F.array(*[F.lit(e) for e in envs])).alias("env"), "path", F.col("value_json").alias("dflt"))
    j = own.join(dflt, ["env", "path"], "full")
    return j.select(
        "env", "path", F.coalesce("own", "dflt").alias("value_json"),
        F.when(F.col("own").isNotNull(), "env").otherwise("default").alias("source"))


SETTING_WINNERS_SQL = """WITH w AS (
  SELECT env, lower(trim(path)) AS path, value_json FROM job_settings
  QUALIFY row_number() OVER (PARTITION BY env, lower(trim(path)) ORDER BY updated_at DESC, setting_id DESC) = 1
)"""

RESOLVE_SETTINGS_SQL = SETTING_WINNERS_SQL + """, e AS (SELECT unnest(['prod', 'test', 'dev']) AS env),
own AS (SELECT * FROM w WHERE env IN ('prod', 'test', 'dev')),
d AS (SELECT e.env, w.path, w.value_json FROM e, w WHERE w.env = 'default')
SELECT coalesce(own.env, d.env) AS env, coalesce(own.path, d.path) AS path,
  coalesce(own.value_json, d.value_json) AS value_json,
  CASE WHEN own.path IS NOT NULL THEN 'env' ELSE 'default' END AS source
FROM own FULL JOIN d ON own.env = d.env AND own.path = d.path"""


def canonical_json(text: Column) -> Column:
    """JSON text in one canonical form, so that spacing does not matter; the text itself when
    it does not parse."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def settings_drift(spark: SparkSession, root: str, envs=ENVS) -> DataFrame:
    """Entries of an environment whose value differs from the default one (compared as parsed
    JSON), or whose path has no default entry."""
    w = setting_winners(spark, root)
    own = w.where(F.col("env").isin(*envs)).select("env", "path", F.col("value_json").alias("env_value"))
    dflt = w.where(F.col("env") == DEFAULT_ENV).select("path", F.col("value_json").alias("default_value"))
    j = own.join(dflt, "path", "left")
    differs = ~canonical_json(F.col("env_value")).eqNullSafe(canonical_json(F.col("default_value")))
    return j.where(F.col("default_value").isNull() | differs).select("env", "path", "env_value", "default_value")


SETTINGS_DRIFT_SQL = SETTING_WINNERS_SQL + """
SELECT o.env, o.path, o.value_json AS env_value, d.value_json AS default_value
FROM w o LEFT JOIN (SELECT * FROM w WHERE env = 'default') d USING (path)
WHERE o.env IN ('prod', 'test', 'dev') AND (d.value_json IS NULL OR CAST(json(o.value_json) AS VARCHAR) <> CAST(json(d.value_json) AS VARCHAR))"""


def failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every run that failed or never finished, with the last error it logged, the number of records it
    rejected, and the step that rejected most of them."""
    failed = job_runs(spark, root).where(~F.col("outcome").eqNullSafe("ok")).select(
        "run_id", "job_name", "env", "batch_id", "started_at")
    ids = failed.select("run_id")
    errors = (structured(parse_lines(log_lines(spark, root).join(ids, "run_id", "left_semi"))).where("level = 'error'")
              .groupBy("run_id").agg(F.max_by("msg", F.struct("logged_at", "line_id")).alias("last_error")))
    steps = read_table(spark, root, "reject_log").join(ids, "run_id", "left_semi").groupBy("run_id", "step").agg(
        F.count("*").alias("n"))
    rejects = steps.groupBy("run_id").agg(
        F.sum("n").alias("rejects"), F.min_by("step", F.struct(-F.col("n"), "step")).alias("top_step"))
    return failed.join(errors, "run_id", "left").join(rejects, "run_id", "left").select(
        *failed.columns, "last_error", F.coalesce("rejects", F.lit(0)).alias("rejects"), "top_step")


FAILED_RUNS_SQL = f"""
WITH e AS (
  SELECT run_id, msg FROM ({PARSE_LOG_SQL}) WHERE level = 'error'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, line_id DESC) = 1
), s AS (
  SELECT run_id, step, count(*) AS n FROM reject_log GROUP BY ALL
), t AS (
  SELECT run_id, sum(n) OVER (PARTITION BY run_id) AS rejects, step AS top_step FROM s
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY n DESC, step) = 1
)
SELECT run_id, job_name, env, batch_id, started_at, msg AS last_error, CAST(coalesce(rejects, 0) AS BIGINT) AS rejects, top_step
FROM job_runs LEFT JOIN e USING (run_id) LEFT JOIN t USING (run_id) WHERE outcome IS DISTINCT FROM 'ok'"""
