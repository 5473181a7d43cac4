"""Layout of the clean table for readers who look for one account, or for one day.

Files are the cells of a grid: accounts are cut into slices with about equally many rows, and each slice
is cut by day. With F files, a reader of either kind opens about the square root of F. Parquet's
statistics per file tell which.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans.ingest import clean_records
from recordflow.sources.tables import staged, work_dir

ROWS_PER_FILE = 2_000_000
MIN_FILES = 16


def write_grid(rows: DataFrame, path: str, key: str, day: str, unique: str, files: int) -> None:
    """Write ``rows`` to about ``files`` Parquet files of equal size, laid out by ``key`` and ``day``.

    ``unique`` divides the rows of one day where these are too many for a file. Days run forwards in one slice
    of keys and backwards in the next, so that a file between two slices still covers few days.
    """
    slices = math.isqrt(files - 1) + 1
    sliced = rows.repartitionByRange(slices, key).withColumn("_slice", F.spark_partition_id())
    place = F.datediff(day, F.lit("1970-01-01"))
    place = F.when(F.col("_slice") % 2 == 0, place).otherwise(-place)
    (sliced.withColumn("_place", place).repartitionByRange(slices * slices, "_slice", "_place", F.xxhash64(unique))
     .sortWithinPartitions(key, day).drop("_slice", "_place").write.parquet(path))


def file_ranges(spark: SparkSession, path: str, key: str, day: str) -> DataFrame:
    """Per data file its rows and its range of keys and days."""
    return spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count("*").alias("rows"), F.min(key).alias("first_key"), F.max(key).alias("last_key"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def write_clean_grid(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the clean table in this layout and return the range of accounts and days in each file."""
    path = path or work_dir(spark, "clean-grid")
    with staged(clean_records(spark, root), "clean-records") as rows:
        files = max(MIN_FILES, rows.count() // ROWS_PER_FILE)
        write_grid(rows, path, "entity_key", "ingest_date", "record_id", files)
    return file_ranges(spark, path, "entity_key", "ingest_date")
