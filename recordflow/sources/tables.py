"""Reading and writing tables.

Input tables are Parquet files or catalog tables. Output tables are written partitioned, and
re-runs replace only the partitions they produce, so a job can be re-run for some batches, or
restarted after a stop, without duplicating or losing rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with the declared schema when the table has one."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_read(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table; filters on partition columns prune partitions at planning time."""
    return spark.table(name)


def table_write(
    df: DataFrame,
    name: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    format: str = "parquet",
    path: str | None = None,
) -> None:
    """Create, append to or overwrite a catalog table.

    With ``mode="overwrite"`` and ``partition_by`` set, only the partitions present in ``df``
    are replaced (dynamic partition overwrite); other partitions stay as they are. This needs an
    existing table to be partitioned by these columns: otherwise rows would be lost that ``df``
    doesn't replace, so a ``ValueError`` is raised. Partitioned writes are rebalanced on the partition
    columns first, as in ``write_partitions``.
    """
    spark = df.sparkSession
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if mode == "overwrite" and partition_by and _table_exists(spark, name):
        by = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
        if [c.lower() for c in by] != [c.lower() for c in partition_by]:
            raise ValueError(f"{name} is partitioned by {by or 'nothing'}, not by {list(partition_by)}")
        # Rows go in by the table's column order. Inserts into catalog tables take the overwrite mode
        # from the session only.
        key = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
        finally:
            spark.conf.set(key, before)
        return
    if mode == "append" and _table_exists(spark, name):
        df.select(*spark.table(name).columns).write.insertInto(name)
        return
    writer = df.write.format(format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` to a partitioned Parquet folder, replacing only the partitions it holds.

    Rows are first rebalanced on the partition columns, so each table partition is written
    by few tasks instead of every task writing a small file into every partition; adaptive
    execution splits a partition that holds a large share of the rows over several tasks
    and merges small ones. The commit protocol stages files and moves them at job commit, so
    a job stopped part way leaves the previous content of its partitions in place; running
    it again is safe.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def replace_rows(new: DataFrame, path: str, key: str, values: DataFrame, partition_by: str,
                 among: Sequence | None = None) -> None:
    """Put ``new`` in place of those rows of the table at ``path`` whose ``key`` occurs in ``values``.

    The table is created when absent. Only partitions that lose or gain rows are written again, and
    those that lose all their rows are emptied. Repeating the call changes nothing, so a run that
    stopped part way can be started anew.

    If the caller knows which partitions may hold rows to replace, ``among`` names them, and no others
    are searched but that of null.
    """
    spark = new.sparkSession
    try:
        old = spark.read.schema(new.schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        write_partitions(new, path, [partition_by])
        return
    part, hit = F.col(partition_by), F.col(key).eqNullSafe(F.col("_value"))
    values = values.select(F.col(key).alias("_value")).distinct()
    searched = old if among is None else old.where(part.isNull() | part.isin(list(among)))
    lost = searched.join(values, hit, "left_semi").select(partition_by)
    # One value per partition of the table, so that the scan below lists only their files.
    touched = {r[0] for r in lost.union(new.select(partition_by)).distinct().collect()}
    inside = part.isin([v for v in touched if v is not None])
    if None in touched:
        inside = F.coalesce(inside, F.lit(True))
    with staged(old.where(inside).join(values, hit, "left_anti").unionByName(new), "partitions") as rows:
        write_partitions(rows, path, [partition_by])
        for value in touched - {r[0] for r in rows.select(partition_by).distinct().collect()}:
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            rows.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_by}={folder}")


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written once to a fresh work folder and read back, which cuts its lineage. The folder
    is removed at the end of the ``with`` block."""
    spark = df.sparkSession
    with work_dirs_removed(spark):
        folder = work_dir(spark, name)
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)


#: Work folders to remove at the end of the innermost ``work_dirs_removed`` block, if there is one.
_TO_REMOVE: ContextVar[list[str] | None] = ContextVar("to_remove", default=None)


@contextmanager
def work_dirs_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders made inside the ``with`` block at its end, when what was read from them
    has been written elsewhere."""
    made: list[str] = []
    before = _TO_REMOVE.set(made)
    try:
        yield
    finally:
        _TO_REMOVE.reset(before)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query built and run inside the ``with`` block as soon as it ends,
    not when the driver next collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint directory),
    falling back to the catalog warehouse, both of which are shared storage on a cluster.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{base.rstrip('/')}/recordflow/{name}-{uuid.uuid4().hex}"
    if _TO_REMOVE.get() is not None:
        _TO_REMOVE.get().append(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: use the configured folder if the context has none."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    spark.sparkContext.setCheckpointDir(base)
