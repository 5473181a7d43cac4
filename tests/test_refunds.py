"""Refunds matched to invoices, against going down the whole ranking in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import duck
from recordflow.plans import refunds
from recordflow.plans.ledger import CORRECTED_LEDGER_SQL

MONTH = dt.timedelta(days=30)
COLUMNS = "record_id, entity_key, record_type, event_ts, amount, currency"


def ranked_matches(rows):
    """Refund, invoice and what remains of it, for every refund."""
    invoices, back, pairs = defaultdict(list), {}, []
    for i, who, kind, at, amount, currency in rows:
        if kind == "invoice" and at and amount is not None and amount > 0:
            invoices[who, currency].append((i, at, amount))
        if kind == "refund" and amount is not None and amount < 0:
            back[i] = (None, None)
    for r, who, kind, at, amount, currency in rows:
        if r in back and at:
            pairs += [(x + amount, at - t, r, i) for i, t, x in invoices[who, currency] if t <= at <= t + MONTH and x + amount >= 0]
    used = set()
    for rest, _, r, i in sorted(pairs):
        if back[r] == (None, None) and i not in used:
            back[r] = (i, rest)
            used.add(i)
    return {(r, *v) for r, v in back.items()}


@pytest.mark.parametrize("pairs", [20, 0])
def test_busy_accounts_and_ties(spark, pairs):
    r = random.Random(3)  # the rows are made up
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(300):
        kind = r.choice(["refund", "invoice", "payment"])
        amount = Decimal(r.choice([0, 5, 5, 7, r.randint(1, 90)])) / r.choice([1, 1, 100]) * (-1 if kind == "refund" else 1)
        at = None if r.random() < 0.05 else start + dt.timedelta(days=r.choice([0, 30, r.randint(0, 60)]), seconds=r.randint(0, 1))
        rows.append((i, r.choice("aaab"), kind, at, None if r.random() < 0.05 else amount, r.choice(["EUR", "EUR", "USD"])))
    schema = "record_id long, entity_key string, record_type string, event_ts timestamp_ntz, amount decimal(18,4), currency string"
    got = refunds.match_refunds(spark.createDataFrame(rows, schema), pairs).collect()
    assert len(got) == len({x.refund_id for x in got})
    assert set(map(tuple, got)) == ranked_matches(rows)


def test_no_refunds(spark):
    schema = "record_id long, entity_key string, record_type string, event_ts timestamp_ntz, amount decimal(18,4), currency string"
    assert refunds.match_refunds(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refunds_of_the_ledger(spark, data_root, folder):
    root = str(data_root / folder)
    _, rows = duck(f"SELECT {COLUMNS} FROM ({CORRECTED_LEDGER_SQL})", root)
    got = refunds.write_refund_matches(spark, root)
    assert got.dtypes == [("refund_id", "bigint"), ("invoice_id", "bigint"), ("remaining", "decimal(18,4)")]
    assert sorted(map(tuple, got.collect())) == sorted(ranked_matches(rows))
