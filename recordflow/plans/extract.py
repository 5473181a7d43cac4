"""A small, self-contained copy of the tables, for testing jobs on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.values import account_key
from recordflow.sources.tables import read_table, work_dir

SHARE = 0.05


def chosen(account: Column, seed: int, share: float) -> Column:
    """Whether an account is in the extract. Its key and the seed alone decide."""
    return F.pmod(F.xxhash64(F.lit(seed), account), F.lit(1_000_000)) < round(share * 1_000_000)


def write_extract(spark: SparkSession, root: str, out: str, seed: int = 1, share: float = SHARE) -> DataFrame:
    """Write a ``share`` of the accounts with everything that belongs to them to tables under ``out``.

    That is their records and changes, the rejects of these records, the runs that logged those, and the
    batches of both records and runs. Rows are copied as stored. Returns the number of records, changes and rejects
    per account.
    """
    def copy(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{out}/{name}.parquet")
        return read_table(spark, out, name)

    account = account_key(F.col("entity_key"))
    records, changes = (copy(x, read_table(spark, root, x).where(chosen(account, seed, share)))
                        for x in ("source_records", "entity_changes"))
    rejects = copy("reject_log", read_table(spark, root, "reject_log").join(records, "record_id", "left_semi"))
    runs = copy("job_runs", read_table(spark, root, "job_runs").join(rejects, "run_id", "left_semi"))
    batches = records.select("batch_id").union(runs.select("batch_id"))
    copy("record_batches", read_table(spark, root, "record_batches").join(batches, "batch_id", "left_semi"))

    owners = records.select("record_id", account.alias("entity_key")).distinct()
    counted = [("records", records.select(account.alias("entity_key"))), ("changes", changes.select(account.alias("entity_key"))),
               ("rejects", rejects.select("record_id").join(owners, "record_id").select("entity_key"))]
    rows = [df.withColumn("of", F.lit(name)) for name, df in counted]
    return rows[0].union(rows[1]).union(rows[2]).groupBy("entity_key").agg(
        *(F.count_if(F.col("of") == name).alias(name) for name, _ in counted))


def local_test_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write an extract to a fresh folder and tell what it holds."""
    return write_extract(spark, root, work_dir(spark, "extract"))
