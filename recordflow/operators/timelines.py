"""Operators that match rows by time: the value in force at a moment, and runs of activity.

Groups are cut into spans of time, and small summaries link the spans. A group with a large share of all
rows is therefore spread over many tasks, and rows are never paired with all earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.values import wall_micros


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    take: Sequence[str],
    latest: Sequence[str] | None = None,
    span: str = "day",
    out: str = "matched",
) -> DataFrame:
    """Add ``out`` to every row of ``left``: the ``take`` columns of the group's row of ``right`` in force then.

    Of the rows at or before the time of the left row, the one with the greatest ``latest`` columns
    is in force; by default the latest. ``out`` is NULL where there is none, or where the left row has no
    time. Every left row is kept once. ``span`` is a unit of ``date_trunc``.
    """
    order = F.struct(*(F.col(c) for c in latest or [right_time]))
    told = right.where(F.col(right_time).isNotNull()).select(
        *by, F.col(right_time).alias("_at"), F.struct(order.alias("o"), F.struct(*take).alias("v")).alias("_told"))
    asked = left.select(*by, F.col(left_time).alias("_at"), F.struct(*left.columns).alias("_row"))
    both = told.unionByName(asked, allowMissingColumns=True).withColumn("_span", F.date_trunc(span, "_at"))

    greatest = F.max_by("_told", "_told.o")
    before = Window.partitionBy(*by).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    # Told once at the start of each span: what the spans before it leave in force.
    carried = (both.where("_span IS NOT NULL").groupBy(*by, "_span").agg(greatest.alias("_told"))
               .withColumn("_told", greatest.over(before)).where("_told IS NOT NULL"))
    # Changes come before the rows they hold for at the same instant; carried ones have no instant.
    so_far = (Window.partitionBy(*by, "_span").orderBy(F.col("_at").asc_nulls_first(), F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.unionByName(carried, allowMissingColumns=True)
            .withColumn("_told", greatest.over(so_far)).where("_row IS NOT NULL")
            .select("_row.*", F.col("_told.v").alias(out)))


def sessions(df: DataFrame, by: Sequence[str], time: str, gap_seconds: int) -> DataFrame:
    """Group each group's rows into sessions that end once nothing happens for ``gap_seconds``.

    Returns per session the group columns, ``session_start``, ``session_end`` and ``records``. Rows without
    a time are left out. Rows within one span of that length always share a session, so they are counted
    together first; what is then put in order grows with the time covered, not with the number of rows.
    """
    gap = gap_seconds * 1_000_000
    spans = (df.where(F.col(time).isNotNull()).groupBy(*by, F.floor(wall_micros(F.col(time)) / gap).alias("_span"))
             .agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.count("*").alias("_n")))
    order = Window.partitionBy(*by).orderBy("_span")
    quiet = F.timestamp_diff("MICROSECOND", F.lag("_last").over(order), F.col("_first"))
    opened = spans.withColumn("_opens", F.coalesce(quiet >= gap, F.lit(True)).cast("int"))
    return opened.withColumn("_session", F.sum("_opens").over(order)).groupBy(*by, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_n").alias("records")).drop("_session")
