"""The reject report's context map, checked against the stored pairs in plain Python."""

from __future__ import annotations

import pytest

from conftest import duck
from recordflow.plans import rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_context_is_pairs_with_later_keys_winning(spark, data_root, folder):
    root = str(data_root / folder)
    _, stored = duck("SELECT reject_id, ctx FROM reject_log", root)
    want = {}
    for rid, pairs in stored:
        m = {}
        for p in pairs or []:
            if p["key"] is not None:
                m[p["key"]] = p["value"]
        want[rid] = m
    got = {r.reject_id: dict(r.ctx) for r in rejects.reject_report(spark, root).select("reject_id", "ctx").collect()}
    assert got == want
