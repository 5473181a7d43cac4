"""The retry job appends to a reject log in its own schema, and the account merge applied to
an existing state table gives the same state as one pass over the feed and is idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows
from recordflow.plans import entities, rejects
from recordflow.sources.schemas import TABLES
from recordflow.sources.tables import read_table


def test_retry_appends_every_outcome_in_log_schema(spark, data_root, tmp_path):
    root = str(data_root / "sf0.01")
    log = str(tmp_path / "log")
    original = read_table(spark, root, "reject_log")
    original.write.parquet(log)
    top = original.agg(F.max("reject_id")).first()[0]
    outcomes = rejects.retry_due_records(spark, root, log, run_id=10**9).collect()
    assert len(outcomes) == rejects.due_retries(spark, root).count()
    after = spark.read.parquet(log)
    assert after.schema == TABLES["reject_log"]
    new = after.where(F.col("run_id") == 10**9)
    assert new.count() == len(outcomes)
    assert new.where("retry_ok = 1").count() == sum(1 for r in outcomes if r.step is None) > 0
    assert new.where(F.col("reject_id") <= top).count() == 0
    assert new.select("reject_id").distinct().count() == new.count()
    assert after.count() == original.count() + new.count()
    # Records that passed are no longer due, and a second run on the same log sees that.
    passed = [r.record_id for r in outcomes if r.step is None]
    assert rejects.due_records(after).where(F.col("record_id").isin(passed)).count() == 0
    assert not set(passed) & {r.record_id for r in rejects.retry_due_records(spark, root, log, run_id=10**9 + 1).collect()}


def test_merge_into_existing_state_is_idempotent(spark, data_root, tmp_path):
    root = str(data_root / "odd")
    changes = read_table(spark, root, "entity_changes")
    state = str(tmp_path / "state")
    t = F.unix_micros(F.col("changed_at").cast("timestamp"))
    mid = changes.select(((F.min(t) + F.max(t)) / 2).alias("m")).first()["m"]
    entities.run_entity_upsert(spark, changes.where(t < F.lit(mid)), state)
    entities.run_entity_upsert(spark, changes, state)
    first = sorted(map(tuple, spark.read.parquet(state).collect()), key=repr)
    again = entities.run_entity_upsert(spark, changes, state, buckets=8)  # the table keeps its own number
    assert sorted(map(tuple, spark.read.parquet(state).collect()), key=repr) == first
    assert_same_rows(again, entities.ENTITY_UPSERT_SQL, root)


def test_merge_rewrites_only_touched_buckets(spark, data_root, tmp_path):
    root = str(data_root / "sf0.01")
    changes = read_table(spark, root, "entity_changes")
    state = tmp_path / "state"
    entities.run_entity_upsert(spark, changes, str(state))
    before = {p.name: sorted(f.name for f in p.iterdir()) for p in state.iterdir() if p.is_dir()}
    one = changes.where(F.upper(F.trim("entity_key")) == changes.select(
        F.max(F.upper(F.trim("entity_key")))).first()[0])
    entities.run_entity_upsert(spark, one, str(state))
    after = {p.name: sorted(f.name for f in p.iterdir()) for p in state.iterdir() if p.is_dir()}
    changed = [b for b in before if before[b] != after.get(b)]
    assert len(changed) == 1
    assert_same_rows(entities.read_current(spark, str(state)), entities.ENTITY_UPSERT_SQL, root)
