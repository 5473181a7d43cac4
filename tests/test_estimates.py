"""Jobs whose output is an estimate, a model or a text encoding, checked against exact
answers computed in plain Python or DuckDB, a round trip, or held-out accuracy."""

from __future__ import annotations

import decimal
import json
import math
import re
from collections import Counter

import pytest

from conftest import duck
from recordflow.plans import checks, ingest, logs, model, records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_are_observed_values_of_close_rank(spark, data_root, folder):
    root = str(data_root / folder)
    calls = {}
    for r in logs.timed_calls(spark, root).select("fn", "delta_t").collect():
        calls.setdefault(r.fn, []).append(r.delta_t)
    got = logs.perf_percentiles(spark, root).collect()
    assert {r.fn for r in got} == set(calls)
    for r in got:
        values = sorted(calls[r.fn])
        n = len(values)
        assert r.calls == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{r.fn}: {v} is not an observed duration"
            assert min(abs(k - exact) for k in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_accounts_within_five_percent(spark, data_root, folder):
    root = str(data_root / folder)
    _, exact = duck("""SELECT b.source_system, date_trunc('month', s.ingested_at)::DATE AS month,
        count(*) AS n, count(DISTINCT upper(trim(s.entity_key))) AS accounts
        FROM source_records s JOIN record_batches b USING (batch_id) GROUP BY 1, 2""", root)
    want = {(s, m): (n, a) for s, m, n, a in exact}
    got = {(r.source_system, r.month): (r.rows, r.accounts)
           for r in records.distinct_accounts_per_month(spark, root).collect()}
    assert set(got) == set(want)
    for key, (n, a) in want.items():
        assert got[key][0] == n
        assert abs(got[key][1] - a) <= 0.05 * a


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_accounts_cover_heavy_hitters(spark, data_root, folder):
    root = str(data_root / folder)
    keys = [r.k for r in records.deliveries(spark, root).selectExpr("upper(trim(entity_key)) AS k").collect()]
    counts, total = Counter(keys), len(keys)
    got = {r.entity_key: r.est_rows for r in records.top_accounts(spark, root).collect()}
    assert len(got) == min(10, len(counts))
    # The counts are exact, so the ten listed accounts are ten largest ones.
    tenth = sorted(counts.values(), reverse=True)[len(got) - 1]
    assert all(counts[k] >= tenth for k in got)
    heavy = [k for k, n in counts.items() if n > 0.01 * total]
    if len(heavy) <= 10:
        assert set(heavy) <= set(got)
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * total


TOTAL_TEXT = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")


def _expected_total(payload):
    """The rule for the payload total, written out separately: (value, failed)."""
    def pairs(kv):
        keys = [k for k, _ in kv]
        if len(keys) != len(set(keys)):
            raise ValueError
        return dict(kv)
    try:
        doc = json.loads(payload, object_pairs_hook=pairs, parse_float=decimal.Decimal,
                         parse_int=decimal.Decimal)
    except (TypeError, ValueError):
        return None, True
    if not isinstance(doc, dict) or doc.get("total") is None:
        return None, True
    t = doc["total"]
    if isinstance(t, str):
        if not TOTAL_TEXT.match(t):
            return None, True
        t = decimal.Decimal(t)
    if isinstance(t, bool) or not isinstance(t, decimal.Decimal):
        return None, True
    v = t.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    if abs(v) >= decimal.Decimal("1e14"):
        return None, True
    return v, False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_totals_match_plain_python(spark, data_root, folder):
    root = str(data_root / folder)
    payloads = {r.record_id: r.payload for r in checks.distinct_records(spark, root).select(
        "record_id", "payload").collect()}
    got = {r.record_id: r for r in checks.payload_totals(spark, root).collect()}
    assert set(got) == set(payloads)
    for rid, payload in payloads.items():
        value, failed = _expected_total(payload)
        r = got[rid]
        assert (r.value, r.failed) == (value, failed), (rid, payload)
        if failed:
            assert r.step == "parse_total" and r.code == 500 and r.klass
        else:
            assert r.step is None and r.code is None and r.klass is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_export_round_trips(spark, data_root, folder):
    root = str(data_root / folder)
    clean = {r.record_id: r for r in ingest.clean_records(spark, root).collect()}
    docs = {r.record_id: r.doc for r in ingest.export_json(spark, root).collect()}
    assert set(docs) == set(clean)
    for rid, text in docs.items():
        doc = json.loads(text)
        row = clean[rid]
        assert list(doc) == list(ingest.EXPORT_COLUMNS)
        assert doc["record_id"] == row.record_id
        assert doc["entity_key"] == row.entity_key and doc["record_type"] == row.record_type
        assert doc["currency"] == row.currency and doc["k"] == row.k
        if row.amount is None:
            assert doc["amount"] is None
        else:
            assert re.fullmatch(r"-?[0-9]+\.[0-9]{4}", doc["amount"])
            assert decimal.Decimal(doc["amount"]) == row.amount
        if row.event_ts is None:
            assert doc["event_ts"] is None
        else:
            assert doc["event_ts"] == row.event_ts.strftime("%Y-%m-%dT%H:%M:%S.%f")


def test_json_files_keep_null_fields(spark, data_root, tmp_path):
    root = str(data_root / "odd")
    out = str(tmp_path / "export")
    ingest.run_json_export(spark, root, out)
    lines = [json.loads(x) for x in spark.read.text(out).toPandas()["value"]]
    assert len(lines) == ingest.clean_records(spark, root).count()
    assert all(list(d) == list(ingest.EXPORT_COLUMNS) for d in lines)
    assert any(d["k"] is None for d in lines)


def test_retry_model_scores_unlabelled_rejects(spark, data_root):
    root = str(data_root / "sf0.1")
    trained = model.train_retry_model(spark, root)
    assert trained.holdout_auc >= 0.75
    scores = model.retry_outcome_scores(spark, root)
    _, want = duck("SELECT reject_id FROM reject_log WHERE retry_ok IS NULL", root)
    got = scores.collect()
    assert sorted(r.reject_id for r in got) == sorted(r[0] for r in want)
    assert all(0.0 <= r.p_ok <= 1.0 for r in got)
