"""Summaries, patterns, the layout of the clean table and the local extract."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from recordflow.plans import extract, layout, logs, runs, summaries
from recordflow.plans.ingest import CLEAN_RECORDS_SQL
from recordflow.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(runs.failed_runs, runs.FAILED_RUNS_SQL),
                                      ])
def test_jobs_match_their_sql(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, str(data_root / folder)), sql, str(data_root / folder))


def test_percentiles_follow_from_daily_summaries(spark, data_root, tmp_path):
    folder, path = str(data_root / "sf0.1"), str(tmp_path / "summaries")
    summaries.summarize_calls(logs.log_lines(spark, folder), path)
    for day in ("2026-03-05", "2026-03-06"):
        summaries.summarize_day(spark, folder, path, day)
    _, calls = duck(f"SELECT fn, date_trunc('month', logged_at)::date, delta_t FROM ({logs.TIMED_CALLS_SQL})", folder)
    exact = defaultdict(list)
    for fn, month, delta in calls:
        exact[fn, month].append(delta)
    got = summaries.monthly_call_times(spark, path).collect()
    assert {(r.fn, r.month): r.calls for r in got} == {k: len(v) for k, v in exact.items()}
    for r in got:
        values = sorted(exact[r.fn, r.month])
        for q, found in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            off, rank = math.ceil(len(values) / 100), math.ceil(q * len(values))
            assert found in values[max(0, rank - 1 - off):rank + off]
    stored = spark.read.schema(summaries.SUMMARY_SCHEMA).parquet(path)
    assert stored.agg(F.max(F.octet_length("durations"))).first()[0] < 100_000
    assert stored.groupBy("fn", "day").count().where("count > 1").count() == 0


def test_readers_of_an_account_or_day_skip_most_files(spark, sf, tmp_path):
    files = layout.write_clean_grid(spark, sf, str(tmp_path / "grid")).collect()
    assert_same_rows(spark.read.parquet(str(tmp_path / "grid")), CLEAN_RECORDS_SQL, sf)
    _, clean = duck(CLEAN_RECORDS_SQL, sf)
    assert len(files) >= 16 and sum(f.rows for f in files) == len(clean)
    for column, first, last in ((2, "first_key", "last_key"), (9, "first_day", "last_day")):
        values = {r[column] for r in clean}
        opened = sum(f.rows for v in values for f in files if f[first] <= v <= f[last]) / len(values)
        assert opened <= 2.5 / math.sqrt(len(files)) * len(clean)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_extract_is_complete(spark, data_root, folder, tmp_path):
    root, out = str(data_root / folder), str(tmp_path / "extract")
    share = 0.05 if folder == "sf0.1" else 0.3
    got = {r.entity_key: (r.records, r.changes, r.rejects) for r in extract.write_extract(spark, root, out, 3, share).collect()}
    accounts = {r[0] for r in duck("SELECT upper(trim(entity_key)) FROM source_records UNION SELECT upper(trim(entity_key)) FROM entity_changes", root)[1]}
    assert abs(len(got) - share * len(accounts)) <= 4 * math.sqrt(share * len(accounts)) + 1
    counts = [Counter(r[0] for r in duck(sql, root)[1]) for sql in (
        "SELECT upper(trim(entity_key)) FROM source_records", "SELECT upper(trim(entity_key)) FROM entity_changes",
        """SELECT k FROM reject_log JOIN (SELECT DISTINCT record_id, upper(trim(entity_key)) AS k FROM source_records)
           USING (record_id)""")]
    assert got == {k: tuple(c[k] for c in counts) for k in got}
    kept = {name: read_table(spark, out, name) for name in ("source_records", "reject_log", "job_runs", "record_batches")}
    named = kept["source_records"].select("batch_id").union(kept["job_runs"].select("batch_id")).distinct()
    assert kept["record_batches"].count() == read_table(spark, root, "record_batches").join(named, "batch_id", "left_semi").count()
    assert kept["reject_log"].join(kept["job_runs"], "run_id", "left_semi").count() == \
        kept["reject_log"].join(read_table(spark, root, "job_runs"), "run_id", "left_semi").count()
