"""Jobs over raw log lines: parsing with a quarantine, timing reports and per-run sequences.

A line is parsed once into a variant; lines that are not one JSON object (stack fragments,
warnings, truncated output) go to a quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.results import barrier
from recordflow.functions.json import at_path, json_int, json_kind, json_string, parse_json_object
from recordflow.operators.groups import rest_rows
from recordflow.sources.tables import ensure_checkpoint_dir, read_table, work_dir

PARSED_COLUMNS = ("line_id", "run_id", "logged_at", "level", "msg", "status", "time_ms", "fn", "delta_t")
# Digits with an optional sign, point and exponent.
NUMERIC_TEXT = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
# Relative accuracy parameter of the percentile sketch (1 / accuracy of the rank).
PERCENTILE_ACCURACY = 10000


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def number_or_numeric_text(x: Column) -> Column:
    """A JSON number, or a JSON string holding a number, as double; else NULL."""
    text = F.try_variant_get(x, "$", "string")
    numeric = json_kind(x).isin("integer", "number") | (json_kind(x) == "string") & text.rlike(NUMERIC_TEXT)
    return F.when(numeric, text.try_cast("double"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Log lines with their parsed document ``_doc``; NULL when the line is not a JSON object."""
    return barrier(lines.withColumn("_doc", parse_json_object(F.col("line"))), "_doc")


def structured(parsed: DataFrame) -> DataFrame:
    """Parsed lines as structured rows: level, msg, status (JSON strings), time_ms (JSON integer),
    fn and delta_t from ctx (delta_t a number or numeric text)."""
    d = F.col("_doc")
    return parsed.where(d.isNotNull()).select(
        "line_id", "run_id", "logged_at",
        json_string(d, "$.level").alias("level"),
        json_string(d, "$.msg").alias("msg"),
        json_string(d, "$.status").alias("status"),
        json_int(d, "$.time").alias("time_ms"),
        json_string(d, "$.ctx.fn").alias("fn"),
        number_or_numeric_text(at_path(d, "$.ctx.delta_t")).alias("delta_t"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that are not one JSON object: line_id and text."""
    return parsed.where(F.col("_doc").isNull()).select("line_id", F.col("line").alias("text"))


def parse_log(spark: SparkSession, root: str) -> DataFrame:
    """Structured rows of the lines that are JSON objects (see :func:`structured`)."""
    return structured(parse_lines(log_lines(spark, root)))


def run_parse_log(spark: SparkSession, root: str, out_path: str, quarantine_path: str) -> None:
    """Write structured lines to ``out_path`` and unparseable lines to ``quarantine_path``.

    The parsed lines are checkpointed once so the text is parsed a single time for both outputs.
    """
    ensure_checkpoint_dir(spark)
    parsed = parse_lines(log_lines(spark, root)).checkpoint()
    structured(parsed).write.mode("overwrite").parquet(out_path)
    quarantine(parsed).write.mode("overwrite").parquet(quarantine_path)


def log_parse_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse the log lines into a structured table and a quarantine table, both written to a
    fresh folder, and return the structured table."""
    base = work_dir(spark, "log-parse")
    run_parse_log(spark, root, f"{base}/structured", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/structured")


def _is_object_sql(col: str) -> str:
    return rf"(regexp_matches({col}, '^\s*\{{') AND json_valid({col}))"


QUARANTINE_SQL = f"SELECT line_id, line AS text FROM log_lines WHERE NOT coalesce({_is_object_sql('line')}, false)"


PARSE_LOG_SQL = rf"""SELECT line_id, run_id, logged_at,
  CASE WHEN json_type(line, '$.level') = 'VARCHAR' THEN json_extract_string(line, '$.level') END AS level,
  CASE WHEN json_type(line, '$.msg') = 'VARCHAR' THEN json_extract_string(line, '$.msg') END AS msg,
  CASE WHEN json_type(line, '$.status') = 'VARCHAR' THEN json_extract_string(line, '$.status') END AS status,
  CASE WHEN json_type(line, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.time') AS BIGINT) END AS time_ms,
  CASE WHEN json_type(line, '$.ctx.fn') = 'VARCHAR' THEN json_extract_string(line, '$.ctx.fn') END AS fn,
  CASE WHEN json_type(line, '$.ctx.delta_t') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
       THEN TRY_CAST(json_extract_string(line, '$.ctx.delta_t') AS DOUBLE) END AS delta_t
FROM log_lines WHERE {_is_object_sql('line')}"""


def timed_calls(spark: SparkSession, root: str) -> DataFrame:
    """call_timing lines with a function name and a non-negative duration; repeats kept."""
    return structured_calls(log_lines(spark, root))


def structured_calls(lines: DataFrame) -> DataFrame:
    """The timed calls among raw log lines."""
    return structured(parse_lines(lines)).where((F.col("msg") == "call_timing") & F.col("fn").isNotNull() & (F.col("delta_t") >= 0)).select(
        "line_id", "run_id", "logged_at", "fn", "delta_t")


TIMED_CALLS_SQL = f"SELECT * FROM ({PARSE_LOG_SQL}) WHERE msg = 'call_timing' AND fn IS NOT NULL AND delta_t >= 0"


def perf_report(spark: SparkSession, root: str) -> DataFrame:
    """Per function: calls, total, mean, minimum and maximum duration in milliseconds."""
    return timed_calls(spark, root).groupBy("fn").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("delta_t").alias("total_ms"),
        F.avg("delta_t").alias("mean_ms"),
        F.min("delta_t").alias("min_ms"),
        F.max("delta_t").alias("max_ms"),
    )


PERF_REPORT_SQL = f"""SELECT fn, count(*) AS calls, sum(delta_t) AS total_ms, avg(delta_t) AS mean_ms,
  min(delta_t) AS min_ms, max(delta_t) AS max_ms FROM ({TIMED_CALLS_SQL}) GROUP BY fn"""


def slowest_calls(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per function, its ``n`` slowest calls (ties to the smaller line_id) with their run.

    A ranked window with a rank limit: Spark applies the limit on every map task before the
    shuffle, so a function with most of the calls sends at most ``n`` rows per task.
    """
    w = Window.partitionBy("fn").orderBy(F.col("delta_t").desc(), F.col("line_id").asc())
    ranked = timed_calls(spark, root).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("fn", "rank", "line_id", "run_id", "delta_t")


SLOWEST_CALLS_SQL = f"""SELECT fn, CAST(rank AS INTEGER) AS rank, line_id, run_id, delta_t FROM (
  SELECT *, row_number() OVER (PARTITION BY fn ORDER BY delta_t DESC, line_id) AS rank FROM ({TIMED_CALLS_SQL}))
WHERE rank <= 5"""


def perf_percentiles(spark: SparkSession, root: str, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per function: exact call count and approximate 50th, 95th and 99th percentile durations.

    One mergeable quantile sketch per function and map task; each reported value is an observed
    duration whose rank is within ``calls / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("delta_t", [0.5, 0.95, 0.99], accuracy)
    per = timed_calls(spark, root).groupBy("fn").agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
    return per.select("fn", "calls", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def lines_after_first(spark: SparkSession, root: str) -> DataFrame:
    """Per run, every log line after its first (by logged_at, then line_id)."""
    lines = log_lines(spark, root).select("run_id", "line_id", "logged_at")
    return rest_rows(lines, ["run_id"], ["logged_at", "line_id"], key="line_id")


LINES_AFTER_FIRST_SQL = """SELECT run_id, line_id, logged_at FROM log_lines
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at, line_id) > 1"""


# How an unparsed line starts: a stack frame with its file, a warning with its first word.
UNPARSED_FRAME = r'(?U)^\s*File "([^"]*)", line [0-9]+'
UNPARSED_WARNING = r"(?U)^\s*WARN\s+([\p{L}\p{M}]*)"


def unparsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines that are no JSON object, counted by kind and by the file or subject they name."""
    line = F.col("line")
    kind = (F.when(line.rlike(UNPARSED_FRAME), "frame").when(line.rlike(UNPARSED_WARNING), "warning")
            .when(line.rlike(r"(?U)^\s*\{"), "cut_json").otherwise("other"))
    subject = (F.when(kind == "frame", F.regexp_extract("line", UNPARSED_FRAME, 1))
               .when(kind == "warning", F.nullif(F.regexp_extract("line", UNPARSED_WARNING, 1), F.lit(""))))
    return (parse_lines(log_lines(spark, root)).where(F.col("_doc").isNull())
            .groupBy(kind.alias("kind"), subject.alias("subject"))
            .agg(F.count("*").alias("n"), F.count_distinct("run_id").alias("runs"), F.min("line_id").alias("first_line_id")))


UNPARSED_LINES_SQL = rf"""
WITH q AS (SELECT * FROM log_lines WHERE NOT coalesce({_is_object_sql('line')}, false)),
k AS (SELECT *, CASE WHEN regexp_matches(line, '^\s*File "([^"]*)", line [0-9]+') THEN 'frame'
    WHEN regexp_matches(line, '^\s*WARN\s+') THEN 'warning' WHEN regexp_matches(line, '^\s*\{{') THEN 'cut_json'
    ELSE 'other' END AS kind FROM q)
SELECT kind, CASE kind WHEN 'frame' THEN regexp_extract(line, '^\s*File "([^"]*)"', 1)
    WHEN 'warning' THEN nullif(regexp_extract(line, '^\s*WARN\s+([\p{{L}}\p{{M}}]*)', 1), '') END AS subject,
  count(*) AS n, count(DISTINCT run_id) AS runs, min(line_id) AS first_line_id
FROM k GROUP BY ALL"""
