"""Stored summaries of call durations, from which percentiles of any period follow.

A day's calls of a function are kept as one quantile sketch of bounded size. Sketches merge, so months or
years are answered from a few rows per day, and the logs needn't be kept or read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans.logs import log_lines, structured_calls
from recordflow.sources.tables import replace_rows, staged

SKETCH_SIZE = 2000  # a sketch takes at most about 50 kB, and its ranks are off by some 0.2%
SUMMARY_SCHEMA = "fn string, calls long, durations binary, day date"


def summarize_calls(lines: DataFrame, path: str) -> None:
    """Store the durations of the timed calls in ``lines`` in the summary table at ``path``.

    ``lines`` holds all log lines of the days to process. The summaries of those days are replaced, so
    processing a day again counts nothing twice; other days stay as they are.
    """
    per_day = structured_calls(lines).groupBy("fn", F.to_date("logged_at").alias("day")).agg(
        F.count("*").alias("calls"), F.kll_sketch_agg_double("delta_t", SKETCH_SIZE).alias("durations"))
    days = lines.select(F.to_date("logged_at").alias("day")).distinct()
    with staged(per_day.select("fn", "calls", "durations", "day"), "call-summaries") as rows:
        replace_rows(rows, path, "day", days, "day")


def call_percentiles(spark: SparkSession, path: str, period: Column) -> DataFrame:
    """Calls and their 50th, 95th and 99th percentile duration per function and ``period``, a function of
    ``day``, from the summaries at ``path`` alone."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    merged = stored.groupBy("fn", period.alias("period")).agg(
        F.sum("calls").alias("calls"), F.kll_merge_agg_double("durations", SKETCH_SIZE).alias("durations"))
    return merged.select("fn", "period", "calls", *(
        F.kll_sketch_get_quantile_double("durations", F.lit(q / 100).cast("double")).alias(f"p{q}") for q in (50, 95, 99)))


def monthly_call_times(spark: SparkSession, path: str) -> DataFrame:
    """Percentiles of call durations per function and calendar month."""
    month = F.trunc("day", "month")
    return call_percentiles(spark, path, month).withColumnRenamed("period", "month")


def summarize_day(spark: SparkSession, root: str, path: str, day: str) -> None:
    """Process one day's log lines again."""
    summarize_calls(log_lines(spark, root).where(F.to_date("logged_at") == F.lit(day).cast("date")), path)
