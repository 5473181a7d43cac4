"""Rules of the jobs on hand-made rows with the results they must give. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordflow.functions.json import json_kind, parse_json_object
from recordflow.functions.text import anchored
from recordflow.operators.nested import check_schema, get_path
from conftest import assert_same_rows
from recordflow.plans import checks, ingest, ledger, logs, rejects, runs
from recordflow.sources.schemas import TABLES

INCOMPLETE = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},{"a":2}', '{"a":1', '[{"a":1}]', "", None,
              '{"a":1,"a":2}', '{"a":1},"end of document"] {']


def test_only_complete_objects_are_parsed(spark):
    texts = INCOMPLETE + ['{"a":1}', ' {"a":1}\n']
    df = spark.createDataFrame([(x,) for x in texts], "x string")
    good = [r.x for r in df.where(parse_json_object(F.col("x")).isNotNull()).collect()]
    assert good == texts[-2:]
    assert [r.v for r in get_path(df, "x", ["a"], "v", "int", default=-1).collect()] == [-1] * 10 + [1, 1]
    assert [r.mismatch for r in check_schema(df, "x", {"a": ("integer",)}).collect()] == [True] * 10 + [False] * 2


def test_documents_are_parsed_once(spark, sf):
    df = spark.read.parquet(f"{sf}/source_records.parquet")
    for plan in (get_path(df, "payload", ["attrs", "k"], "v", "int"), logs.perf_report(spark, sf)):
        assert plan._jdf.queryExecution().optimizedPlan().toString().count("parse_json") <= 1


def test_integers_of_any_length_are_integers(spark):
    numbers = {"5": "integer", "123456789012345678901234567890": "integer", "1.5": "number", "5.00": "number"}
    df = spark.createDataFrame([(f'{{"a":{n}}}', k) for n, k in numbers.items()], "x string, k string")
    assert df.where(json_kind(F.variant_get(parse_json_object(F.col("x")), "$.a", "variant")) != F.col("k")).count() == 0


def test_durations_are_numbers_or_numeric_text(spark):
    lines = [f'{{"ctx":{{"delta_t":{x}}}}}' for x in ('"12.5"', "3", '"12d"', '"NaN"', '"Infinity"', '" 7 "', "true")]
    df = spark.createDataFrame([(i, 1, None, x) for i, x in enumerate(lines)], TABLES["log_lines"])
    assert [r.delta_t for r in logs.structured(logs.parse_lines(df)).collect()] == [12.5, 3.0, None, None, None, 7.0, None]


@pytest.mark.parametrize("payload", ['{"total":"12\\n"}', '{"total":"1","note":NaN}', '{"total":"x"}', "[]"])
def test_totals_must_be_exact(payload):
    with pytest.raises((ValueError, TypeError)):
        checks.parse_total(payload)


def test_amount_fields_take_numbers_and_nothing_but_numeric_text(spark, tmp_path):
    totals = ['"12 EUR"', '"1e5x"', '"12\\n"', '""', "true", '"-12.50"', "7", "1.5", '".5"']
    rows = [(i, 1, "ACC", "payment", None, dt.datetime(2026, 1, 1), None, None, f'{{"schema":1,"total":{x}}}', None, None, None)
            for i, x in enumerate(totals)]
    spark.createDataFrame(rows, TABLES["source_records"]).write.parquet(f"{tmp_path}/source_records.parquet")
    field = [(1, "payment", 1, "total", "decimal(18,4)", True)]
    spark.createDataFrame(field, TABLES["type_schemas"]).write.parquet(f"{tmp_path}/type_schemas.parquet")
    found = {r.record_id: r.mismatched for r in checks.schema_conformance(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(len(totals))] == [["total"]] * 5 + [[]] * 4


def test_expected_fields_may_lie_at_any_depth(spark, tmp_path):
    documents = ['{"schema":1,"a":{"b":{"c":"x"}}}', '{"schema":1,"a":{"b":{"c":5}}}', '{"schema":1,"a":{"b":null}}',
                 '{"schema":1,"a":[1]}', '{"schema":99999999999}']
    rows = [(i, 1, "ACC", "payment", None, dt.datetime(2026, 1, 1), None, None, x, None, None, None) for i, x in enumerate(documents)]
    spark.createDataFrame(rows, TABLES["source_records"]).write.parquet(f"{tmp_path}/source_records.parquet")
    field = [(1, "payment", 1, "a.b.c", "string", True)]
    spark.createDataFrame(field, TABLES["type_schemas"]).write.parquet(f"{tmp_path}/type_schemas.parquet")
    found = checks.schema_conformance(spark, str(tmp_path))
    assert dict(found.dtypes)["version"] == "int"
    path = ["a.b.c"]
    assert {r.record_id: (r.missing, r.mismatched) for r in found.collect()} == {0: ([], []), 1: ([], path), 2: (path, []), 3: (path, [])}


def test_patterns_match_all_scripts(spark):
    df = spark.createDataFrame([("éa",), ("-a",)], "x string")
    assert [r.x for r in df.where(F.col("x").rlike(anchored(r"\w+"))).collect()] == ["éa"]


def test_overlaps_in_the_hour_that_spring_skips(spark, tmp_path):
    at = lambda h, m: dt.datetime(2026, 3, 8, h, m)
    rows = [(1, "j", "prod", 1, at(1, 50), at(2, 40), "ok", 1, "manual", "{}"),
            (2, "j", "prod", 1, at(2, 30), at(3, 10), "ok", 1, "manual", "{}"),
            (3, "j", "prod", 1, at(3, 10), at(3, 20), "ok", 1, "manual", "{}"),
            (4, "j", "test", 1, at(1, 50), None, None, 1, "manual", "{}")]
    spark.createDataFrame(rows, TABLES["job_runs"]).write.parquet(f"{tmp_path}/job_runs.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = runs.overlapping_runs(spark, str(tmp_path)).collect()
            assert [tuple(r)[-1] for r in found] == [600.0] and len(found) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rerun_of_a_repaired_batch(spark, sf, tmp_path):
    records = ingest.load_source_records(spark, sf).where("batch_id < 6").cache()
    clean, rejects = f"{tmp_path}/clean", f"{tmp_path}/rejects"
    ingest.run_ingest(spark, records, clean, rejects)
    batch = ingest.read_rejects(spark, rejects).first().batch_id
    bad = ingest.read_rejects(spark, rejects).where(F.col("batch_id") == batch).select("record_id").distinct()
    repaired = records.join(bad, "record_id", "left_anti")
    again = spark.createDataFrame([(batch,)], "batch_id long")
    ingest.run_ingest(spark, repaired, clean, rejects, batches=again)
    assert ingest.read_rejects(spark, rejects).where(F.col("batch_id") == batch).count() == 0
    assert ingest.read_clean(spark, clean).join(ingest.read_rejects(spark, rejects), "record_id").count() == 0


@pytest.mark.parametrize("job, sql", [
    (ledger.account_balances, ledger.ACCOUNT_BALANCES_SQL), (rejects.error_urn_daily, rejects.ERROR_URN_DAILY_SQL),
    (rejects.reject_backlog, rejects.REJECT_BACKLOG_SQL), (logs.unparsed_lines, logs.UNPARSED_LINES_SQL)])
def test_reports_match_their_sql(spark, sf, odd, job, sql):
    for folder in (sf, odd):
        assert_same_rows(job(spark, folder), sql, folder)


def test_order_lines_go_to_one_of_two_tables(spark, sf):
    spark.catalog.createTable("given_records", path=f"{sf}/source_records.parquet", source="parquet")
    try:
        assert_same_rows(ledger.write_order_lines(spark, "given_records", "good_lines", "bad_lines"), ledger.ORDER_LINES_SQL, sf)
        total = ledger.order_lines(spark.table("given_records")).count()
        assert spark.table("good_lines").count() + spark.table("bad_lines").count() == total
        assert {r.step for r in spark.table("bad_lines").collect()} <= {"check_sku", "check_qty", "check_price"}
    finally:
        for name in ("given_records", "good_lines", "bad_lines"):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
