"""Table sources and sinks: catalog round trips, partition replacement on re-runs, and the
ingest job run again for some batches."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from recordflow.plans import ingest
from recordflow.sources import table_read, table_write, write_partitions
from recordflow.sources.tables import replace_rows, shuffles_removed


def test_catalog_write_read_and_partition_replace(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([(1, "a", 10), (1, "b", 11), (2, "c", 20)], "p int, s string, v int")
    table_write(first, name, mode="overwrite", partition_by=["p"])
    assert sorted(tuple(r) for r in table_read(spark, name).select("s", "v", "p").collect()) == [
        ("a", 10, 1), ("b", 11, 1), ("c", 20, 2)]
    # Replacing partition 2 leaves partition 1 as it was.
    table_write(spark.createDataFrame([(2, "d", 21)], "p int, s string, v int").select("s", "v", "p"), name,
                mode="overwrite", partition_by=["p"])
    got = sorted(tuple(r) for r in table_read(spark, name).where(F.col("p") == 2).select("s", "v").collect())
    assert got == [("d", 21)]
    assert table_read(spark, name).where(F.col("p") == 1).count() == 2
    table_write(spark.createDataFrame([("e", 30, 3)], "s string, v int, p int"), name, mode="append")
    assert table_read(spark, name).count() == 4
    spark.sql(f"DROP TABLE {name}")


def test_partitions_of_a_table_without_them_are_not_overwritten(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "p int, s string")
    table_write(rows, name)
    with pytest.raises(ValueError, match="partitioned by nothing"):
        table_write(rows.where("p = 2"), name, mode="overwrite", partition_by=["p"])
    assert table_read(spark, name).count() == 2
    spark.sql(f"DROP TABLE {name}")


def test_write_partitions_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(b, i) for b in range(4) for i in range(5)], "b int, i int")
    write_partitions(df, path, ["b"])
    write_partitions(df.where("b = 2"), path, ["b"])
    write_partitions(df.where("b = 2"), path, ["b"])
    back = spark.read.parquet(path)
    assert back.count() == 20
    assert back.groupBy("b").count().where("count <> 5").count() == 0


def test_rerun_of_some_batches_keeps_each_record_once(spark, data_root):
    root = str(data_root / "odd")
    assert_same_rows(ingest.rerun_after_stop(spark, root), ingest.CLEAN_RECORDS_SQL, root)


def test_rows_are_replaced_in_the_partitions_that_may_hold_them(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitions(spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, None)], "id int, p int"), path, ["p"])
    new = spark.createDataFrame([(1, 30), (4, 20)], "id int, p int")
    replace_rows(new, path, "id", new, "p", among=[10])
    rows = spark.read.schema("id int, p int").parquet(path).collect()
    assert sorted(map(tuple, rows)) == [(1, 30), (2, 10), (3, 20), (4, 20)]


def test_shuffle_files_of_finished_queries_go(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    counts = lambda: spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    before = disk.getAllFiles().length()
    with shuffles_removed(spark):
        assert len(counts().toPandas()) == 10
    assert disk.getAllFiles().length() <= before
    assert len(counts().toPandas()) == 10
    assert disk.getAllFiles().length() > before
