"""Jobs over the history of configuration changes: when each setting was in force, and which
settings each run worked with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.groups import last_row_per_group, next_in_order
from recordflow.operators.timelines import as_of_join
from recordflow.plans.runs import DEFAULT_ENV, ENVS
from recordflow.sources.tables import read_table


def settings_history(spark: SparkSession, root: str, envs=ENVS) -> DataFrame:
    """Per environment and path, the intervals in which one change was in force.

    An environment's own entry hides the default one. A null value removes an entry. Paths are
    compared without surrounding blanks and case.
    """
    changes = read_table(spark, root, "setting_changes").withColumn("path", F.lower(F.trim("path")))
    last = last_row_per_group(changes, ["env", "path", "valid_from"], ["change_id"])
    is_default = F.col("env") == DEFAULT_ENV
    change = F.struct("change_id", "value_json")
    moments = last.where(is_default | F.col("env").isin(*envs)).select(
        F.explode(F.when(is_default, F.array(*map(F.lit, envs))).otherwise(F.array("env"))).alias("env"),
        "path", "valid_from",
        F.when(~is_default, change).alias("own"), F.when(is_default, change).alias("default"),
    ).groupBy("env", "path", "valid_from").agg(F.max("own").alias("own"), F.max("default").alias("default"))
    entry = Window.partitionBy("env", "path").orderBy("valid_from")
    so_far = moments.select("env", "path", "valid_from", F.last("own", True).over(entry).alias("own"),
                            F.last("default", True).over(entry).alias("default"))
    source = (F.when(F.col("own.value_json").isNotNull(), "env")
              .when(F.col("default.value_json").isNotNull(), "default"))
    in_force = so_far.select("env", "path", "valid_from", source.alias("source"),
                             F.when(source == "env", F.col("own")).when(source == "default", F.col("default")).alias("c"))
    starts = (in_force.withColumn("before", F.lag("c.change_id").over(entry))
              .where(~F.col("c.change_id").eqNullSafe(F.col("before"))))
    return starts.withColumn("valid_to", F.lead("valid_from").over(entry)).where("source IS NOT NULL").select(
        "env", "path", "valid_from", "valid_to", "c.value_json", "source", "c.change_id")


def settings_snapshots(history: DataFrame) -> DataFrame:
    """Per environment and moment ``at`` on which a setting changed, all settings in force from then on.

    The history of settings is small however much data there is, and so are its snapshots.
    """
    moments = history.select("env", F.explode(F.array("valid_from", "valid_to")).alias("at")).where("at IS NOT NULL").distinct()
    in_force = history.select(F.col("env").alias("of_env"), "path", "value_json", "valid_from", "valid_to")
    held = ((F.col("env") == F.col("of_env")) & (F.col("valid_from") <= F.col("at"))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at"))))
    entry = F.when(F.col("path").isNotNull(), F.struct("path", "value_json"))
    return moments.join(in_force, held, "left").groupBy("env", "at").agg(
        F.map_from_entries(F.collect_list(entry)).alias("settings"))


def run_settings(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the settings in force when it started, the run before it of the same job and
    environment, and the paths whose settings differ between the two."""
    runs = read_table(spark, root, "job_runs").select("run_id", "job_name", "env", "started_at")
    none = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))
    settings = as_of_join(runs, settings_snapshots(settings_history(spark, root)), ["env"], "started_at", "at",
                          ["settings"]).select("run_id", F.coalesce("matched.settings", none).alias("settings"))
    following = next_in_order(runs, ["job_name", "env"], ["started_at", "run_id"], "run_id", "next", F.to_date("started_at"))
    previous = following.where("next IS NOT NULL").select(F.col("next").alias("run_id"), F.col("run_id").alias("previous_run_id"))
    before = previous.join(settings.select(F.col("run_id").alias("previous_run_id"), F.col("settings").alias("old")),
                           "previous_run_id")
    paths = F.array_sort(F.array_union(F.map_keys("settings"), F.map_keys("old")))
    changed = F.filter(paths, lambda p: ~F.try_element_at("settings", p).eqNullSafe(F.try_element_at("old", p)))
    return settings.join(before, "run_id", "left").select(
        "run_id", "settings", "previous_run_id", F.coalesce(changed, F.array().cast("array<string>")).alias("changed"))


SETTINGS_HISTORY_SQL = """
WITH c AS (
  SELECT env, lower(trim(path)) AS path, valid_from, change_id, value_json FROM setting_changes
  QUALIFY row_number() OVER (PARTITION BY env, lower(trim(path)), valid_from ORDER BY change_id DESC) = 1
), t AS (
  SELECT DISTINCT e.env, c.path, c.valid_from
  FROM (SELECT unnest(['prod', 'test', 'dev']) AS env) e JOIN c ON c.env = e.env OR c.env = 'default'
), s AS (
  SELECT t.env, t.path, t.valid_from,
    CASE WHEN o.value_json IS NOT NULL THEN 'env' WHEN d.value_json IS NOT NULL THEN 'default' END AS source,
    coalesce(o.value_json, d.value_json) AS value_json,
    CASE WHEN o.value_json IS NOT NULL THEN o.change_id WHEN d.value_json IS NOT NULL THEN d.change_id END AS change_id
  FROM t ASOF LEFT JOIN c o ON t.env = o.env AND t.path = o.path AND t.valid_from >= o.valid_from
  ASOF LEFT JOIN (SELECT * FROM c WHERE env = 'default') d ON t.path = d.path AND t.valid_from >= d.valid_from
), n AS (
  SELECT * FROM s QUALIFY change_id IS DISTINCT FROM lag(change_id) OVER (PARTITION BY env, path ORDER BY valid_from)
), h AS (
  SELECT env, path, valid_from, lead(valid_from) OVER (PARTITION BY env, path ORDER BY valid_from) AS valid_to,
    value_json, source, change_id FROM n
)
SELECT * FROM h WHERE source IS NOT NULL"""
