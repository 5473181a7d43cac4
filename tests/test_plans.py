"""Every job with a SQL statement of its result, run over the sf0.01 tables and over the
small tables with nulls, repeated rows and repeated keys, must return the same rows and
columns as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from conftest import duck, norm, rows_of
from recordflow.plans import checks, corrections, entities, ingest, logs, records, rejects, runs

JOBS = [
    (ingest.record_ingest_job, ingest.CLEAN_RECORDS_SQL),
    (ingest.validation_summary, ingest.VALIDATION_SUMMARY_SQL),
    (ingest.rerun_after_stop, ingest.CLEAN_RECORDS_SQL),
    (entities.entity_upsert, entities.ENTITY_UPSERT_SQL),
    (entities.entity_history, entities.ENTITY_HISTORY_SQL),
    (entities.entity_snapshot, entities.ENTITY_SNAPSHOT_SQL),
    (entities.change_conflicts, entities.CHANGE_CONFLICTS_SQL),
    (rejects.due_retries, rejects.DUE_RETRIES_SQL),
    (rejects.reject_report, rejects.REJECT_REPORT_SQL),
    (rejects.reject_trends_daily, rejects.REJECT_TRENDS_DAILY_SQL),
    (rejects.repeat_reject_records, rejects.REPEAT_REJECT_RECORDS_SQL),
    (rejects.error_message_templates, rejects.ERROR_MESSAGE_TEMPLATES_SQL),
    (rejects.traceback_last_frame, rejects.TRACEBACK_LAST_FRAME_SQL),
    (rejects.first_422_per_run, rejects.FIRST_422_PER_RUN_SQL),
    (rejects.first_parse_failure_with_message, rejects.FIRST_PARSE_FAILURE_WITH_MESSAGE_SQL),
    (rejects.reject_class_and_later_steps, rejects.REJECT_CLASS_AND_LATER_STEPS_SQL),
    (rejects.context_field, rejects.CONTEXT_FIELD_SQL),
    (logs.parse_log, logs.PARSE_LOG_SQL),
    (logs.log_parse_job, logs.PARSE_LOG_SQL),
    (logs.perf_report, logs.PERF_REPORT_SQL),
    (logs.slowest_calls, logs.SLOWEST_CALLS_SQL),
    (logs.lines_after_first, logs.LINES_AFTER_FIRST_SQL),
    (runs.run_history, runs.RUN_HISTORY_SQL),
    (runs.restart_chains, runs.RESTART_CHAINS_SQL),
    (runs.overlapping_runs, runs.OVERLAPPING_RUNS_SQL),
    (runs.landing_batches, runs.LANDING_BATCHES_SQL),
    (runs.resolve_settings, runs.RESOLVE_SETTINGS_SQL),
    (runs.settings_drift, runs.SETTINGS_DRIFT_SQL),
    (records.batch_reconcile, records.BATCH_RECONCILE_SQL),
    (records.batch_latency, records.BATCH_LATENCY_SQL),
    (records.orphan_references, records.ORPHAN_REFERENCES_SQL),
    (records.type_mix_per_source, records.TYPE_MIX_PER_SOURCE_SQL),
    (records.late_records, records.LATE_RECORDS_SQL),
    (records.hot_accounts, records.HOT_ACCOUNTS_SQL),
    (records.delivery_counts, records.DELIVERY_COUNTS_SQL),
    (records.account_daily_totals, records.ACCOUNT_DAILY_TOTALS_SQL),
    (records.invoice_line_totals, records.INVOICE_LINE_TOTALS_SQL),
    (records.sku_revenue_top, records.SKU_REVENUE_TOP_SQL),
    (records.tag_counts, records.TAG_COUNTS_SQL),
    (records.payload_key_inventory, records.PAYLOAD_KEY_INVENTORY_SQL),
    (records.amount_above_100, records.AMOUNT_ABOVE_100_SQL),
    (records.amount_not_above_100, records.AMOUNT_NOT_ABOVE_100_SQL),
    (records.k_equals, records.K_IS_NULL_SQL),
    (records.refund_kind, records.REFUND_KIND_SQL),
    (records.nonzero_amounts, records.NONZERO_AMOUNTS_SQL),
    (records.first_truthy_k, records.FIRST_TRUTHY_K_SQL),
    (records.has_refund, records.HAS_REFUND_SQL),
    (records.single_refund, records.SINGLE_REFUND_SQL),
    (records.first_refund, records.FIRST_REFUND_SQL),
    (records.large_or_refund, records.LARGE_OR_REFUND_SQL),
    (records.payload_k_with_default, records.PAYLOAD_K_WITH_DEFAULT_SQL),
    (records.batch_tag_sequence, records.BATCH_TAG_SEQUENCE_SQL),
    (checks.amount_check, checks.AMOUNT_CHECK_SQL),
    (checks.currency_recovered, checks.CURRENCY_RECOVERED_SQL),
    (checks.step_or_type, checks.STEP_OR_TYPE_SQL),
    (checks.record_status, checks.RECORD_STATUS_SQL),
    (checks.payload_schema_check, checks.PAYLOAD_SCHEMA_CHECK_SQL),
    (checks.payments_with_truthy_k, checks.PAYMENTS_WITH_TRUTHY_K_SQL),
    (checks.schema_conformance, checks.SCHEMA_CONFORMANCE_SQL),
    (corrections.correction_chains, corrections.CORRECTION_CHAINS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    root = str(data_root / folder)
    df = job(spark, root)
    names, expected = duck(sql, root)
    # The SQL may leave out columns it cannot state (maps); the rest keep their order.
    assert [c for c in df.columns if c in names] == names
    got = sorted(rows_of(df.select(*names)), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(f"{len(got)} rows vs {len(want)}; only in Spark: {[r for r in got if r not in ws][:3]}; "
                             f"only in SQL: {[r for r in want if r not in gs][:3]}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_parse_writes_structured_and_quarantine_tables(spark, data_root, folder, tmp_path):
    root = str(data_root / folder)
    logs.run_parse_log(spark, root, str(tmp_path / "structured"), str(tmp_path / "quarantine"))
    for path, sql in (("structured", logs.PARSE_LOG_SQL), ("quarantine", logs.QUARANTINE_SQL)):
        df = spark.read.parquet(str(tmp_path / path))
        names, expected = duck(sql, root)
        assert df.columns == names
        assert sorted(rows_of(df), key=repr) == sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
