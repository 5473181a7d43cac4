"""Incremental loads, the corrected ledger, run durations and settings in force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from recordflow.plans import batches, corrections, ledger, runs, settings
from recordflow.sources.tables import read_table


@pytest.mark.parametrize("job, sql, folder", [
    (ledger.write_corrected_ledger, ledger.CORRECTED_LEDGER_SQL, "odd"),
    (runs.duration_outliers, runs.DURATION_OUTLIERS_SQL, "sf0.1"),
    (settings.settings_history, settings.SETTINGS_HISTORY_SQL, "sf0.01"),
    (settings.settings_history, settings.SETTINGS_HISTORY_SQL, "odd"),
])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    df = job(spark, str(data_root / folder))
    assert df.count() > 0
    assert_same_rows(df, sql, str(data_root / folder))


def test_loaded_batches_are_no_longer_pending(spark, odd, tmp_path):
    paths = [str(tmp_path / x) for x in ("runs", "clean", "rejects")]
    read_table(spark, odd, "job_runs").write.parquet(paths[0])
    assert_same_rows(batches.load_pending_batches(spark, odd, *paths), batches.PENDING_BATCHES_SQL, odd)
    assert batches.load_pending_batches(spark, odd, *paths).count() == 0


def test_run_settings_match_plain_python(spark, sf):
    history = settings.settings_history(spark, sf).collect()
    all_runs = sorted(read_table(spark, sf, "job_runs").collect(), key=lambda r: (r.started_at, r.run_id))
    last, want = {}, {}
    for r in all_runs:
        now = {h.path: h.value_json for h in history if h.env == r.env and h.valid_from <= r.started_at
               and (h.valid_to is None or h.valid_to > r.started_at)}
        before, old = last.get((r.job_name, r.env), (None, now))
        want[r.run_id] = (now, before, sorted(p for p in now.keys() | old.keys() if now.get(p) != old.get(p)))
        last[r.job_name, r.env] = (r.run_id, now)
    got = {r.run_id: (r.settings, r.previous_run_id, r.changed) for r in settings.run_settings(spark, sf).collect()}
    assert got == want


def test_long_and_short_correction_chains_end_at_their_roots(spark):
    # Made-up chains: 1 <- 2 <- ... <- 40, and 100 <- 101, with 102 also correcting 100.
    links = [(i, i - 1) for i in range(2, 41)] + [(101, 100), (102, 100)]
    found = corrections.resolve_roots(spark.createDataFrame(links, "record_id long, parent long"))
    want = [(i, 1, i - 1) for i in range(2, 41)] + [(101, 100, 1), (102, 100, 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_earlier_runs_end_within_the_period(spark, tmp_path):
    # Made-up runs: one ends exactly 30 days before the last starts, one a microsecond earlier, one as it starts.
    last, tick = dt.datetime(2026, 3, 1), dt.timedelta(microseconds=1)
    ends = [last - dt.timedelta(days=30), last - dt.timedelta(days=30) - tick, last]
    rows = [(i, end - dt.timedelta(seconds=5), end) for i, end in enumerate(ends)] + [(9, last, last + dt.timedelta(seconds=60))]
    (spark.createDataFrame(rows, "run_id long, started_at timestamp_ntz, ended_at timestamp_ntz")
     .select("run_id", F.lit("load").alias("job_name"), F.lit("prod").alias("env"), "started_at", "ended_at")
     .write.parquet(f"{tmp_path}/job_runs.parquet"))
    found = runs.duration_outliers(spark, str(tmp_path)).select("run_id", "p95_s", "earlier_runs").collect()
    assert [tuple(r) for r in found] == [(9, 5.0, 1)]
