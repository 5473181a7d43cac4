"""Matching by time, against plain Python and the SQL of the jobs. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import assert_same_rows
from recordflow.operators.timelines import as_of_join, sessions
from recordflow.plans import activity

START = dt.datetime(2026, 3, 1)


def test_value_in_force(spark):
    r = random.Random(1)
    moment = lambda: None if r.random() < 0.05 else START + dt.timedelta(hours=r.randint(0, 200))
    left = [(i, r.choice("ab"), moment()) for i in range(200)]
    right = [(r.choice("abc"), moment(), r.randint(0, 9), i) for i in range(60)]
    rows = as_of_join(spark.createDataFrame(left, "id int, who string, t timestamp_ntz"),
                      spark.createDataFrame(right, "who string, since timestamp_ntz, rank int, v int"),
                      ["who"], "t", "since", ["v"], latest=["rank", "v"]).collect()
    got = {x.id: x.matched and x.matched.v for x in rows}
    assert len(rows) == len(left)
    for i, who, t in left:
        known = [(rank, v) for w, since, rank, v in right if w == who and since and t and since <= t]
        assert got[i] == (max(known)[1] if known else None)


def test_sessions_end_after_a_gap(spark):
    minutes = [0, 59, 118, 178, 178, 1400, 1459, 1500, 4000]
    rows = [("a", START + dt.timedelta(minutes=m), i) for i, m in enumerate(minutes)] + [("b", None, 1), ("b", START, 2)]
    got = sessions(spark.createDataFrame(rows, "who string, t timestamp_ntz, id int"), ["who"], "t", 3600).collect()
    found = sorted((x.who, (x.session_start - START).seconds // 60 + (x.session_start - START).days * 1440, x.records) for x in got)
    assert found == [("a", 0, 3), ("a", 178, 2), ("a", 1400, 3), ("a", 4000, 1), ("b", 0, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(activity.write_accounts_at_events, activity.ACCOUNTS_AT_EVENTS_SQL),
                                      (activity.account_sessions, activity.ACCOUNT_SESSIONS_SQL)])
def test_jobs_match_their_sql(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, str(data_root / folder)), sql, str(data_root / folder))
