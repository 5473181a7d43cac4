import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck

from recordflow.plans import ingest


def test_validation_summary_matches_sql(spark, sf):
    assert_same_rows(ingest.validation_summary(spark, sf), ingest.VALIDATION_SUMMARY_SQL, sf)


def test_validation_summary_odd_rows(spark, odd):
    assert_same_rows(ingest.validation_summary(spark, odd), ingest.VALIDATION_SUMMARY_SQL, odd)


def test_clean_table_matches_sql(spark, sf):
    df = ingest.record_ingest_job(spark, sf)
    assert df.columns == list(ingest.CLEAN_COLUMNS)
    assert_same_rows(df, ingest.CLEAN_RECORDS_SQL, sf)


def test_rejects_and_clean_partition_records(spark, odd):
    clean = ingest.record_ingest_job(spark, odd)
    rejects = ingest.ingest_reject_rows(spark, odd)
    assert_same_rows(rejects.drop("message"), ingest.REJECTED_RECORDS_SQL, odd)
    assert rejects.where("message is null or length(message) = 0").count() == 0
    ids = clean.select("record_id").union(rejects.select("record_id"))
    _, n = duck("SELECT count(DISTINCT record_id) FROM source_records", odd)
    assert ids.count() == ids.distinct().count() == n[0][0]


def test_rerun_of_repaired_batch(spark, tmp_path):
    """The payloads are made up for this test. Batch 2 is sent again after its payload was mended, and
    batch 3 redelivers a record of batch 1 a day later."""
    from recordflow.sources.schemas import TABLES

    def records(mended):
        day = dt.datetime(2026, 3, 1)
        good = '{"_type": "payment", "attrs": {"k": 1}}'
        rows = [(1, 1, day, good), (2, 2, day, good if mended else '{"_type": "payment"'), (3, 2, day, good),
                (1, 3, day + dt.timedelta(1), good), (4, 3, day + dt.timedelta(1), "" if mended else good)]
        raw = spark.createDataFrame(rows, "record_id long, batch_id long, ingested_at timestamp_ntz, payload string")
        known = {"record_type": F.lit("payment"), "amount": F.lit(5), "currency": F.lit("EUR")}
        return raw.select(*[(F.col(f.name) if f.name in raw.columns else known.get(f.name, F.lit(None)))
                            .cast(f.dataType).alias(f.name) for f in TABLES["source_records"]])

    clean, rejects = str(tmp_path / "clean"), str(tmp_path / "rejects")

    def ids():
        return (sorted((r.record_id, r.batch_id) for r in ingest.read_clean(spark, clean).collect()),
                [r.record_id for r in ingest.read_rejects(spark, rejects).collect()])

    ingest.run_ingest(spark, records(False), clean, rejects)
    assert ids() == ([(1, 1), (3, 2), (4, 3)], [2])
    again = spark.createDataFrame([(2,)], "batch_id long")
    for _ in range(2):
        ingest.run_ingest(spark, records(True), clean, rejects, batches=again)
        assert ids() == ([(1, 1), (2, 2), (3, 2), (4, 3)], [])
    # The only clean record of the second day fails now, which leaves its partition empty.
    ingest.run_ingest(spark, records(True), clean, rejects)
    assert ids() == ([(1, 1), (2, 2), (3, 2)], [4])
