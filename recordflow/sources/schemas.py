"""Declared schemas of the job's input tables.

Reading with a declared schema keeps a job stable when a file carries extra or reordered
columns, and lets streaming sources start without schema inference.
"""

from pyspark.sql import types as T

_TS = T.TimestampNTZType()

LINE_ITEM = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("unit_price", T.DecimalType(18, 4)),
])

SOURCE_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("entity_key", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("event_ts", _TS),
    T.StructField("ingested_at", _TS),
    T.StructField("amount", T.DecimalType(18, 4)),
    T.StructField("currency", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("lines", T.ArrayType(LINE_ITEM)),
    T.StructField("supersedes_id", T.LongType()),
])

RECORD_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("file_uri", T.StringType()),
    T.StructField("received_at", _TS),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("status", T.StringType()),
])

JOB_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("env", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("started_at", _TS),
    T.StructField("ended_at", _TS),
    T.StructField("outcome", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("triggered_by", T.StringType()),
    T.StructField("config_json", T.StringType()),
])

CTX_PAIR = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

REJECT_LOG = T.StructType([
    T.StructField("reject_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("failed_at", _TS),
    T.StructField("step", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("klass", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("ctx", T.ArrayType(CTX_PAIR)),
    T.StructField("retryable", T.BooleanType()),
    T.StructField("traceback", T.StringType()),
    T.StructField("retry_ok", T.IntegerType()),
])

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("logged_at", _TS),
    T.StructField("line", T.StringType()),
])

ENTITY_ATTRS = T.StructType([
    T.StructField("display_name", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("credit_limit", T.DecimalType(18, 2)),
    T.StructField("email", T.StringType()),
])

ENTITY_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("entity_key", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", _TS),
    T.StructField("attrs", ENTITY_ATTRS),
])

JOB_SETTINGS = T.StructType([
    T.StructField("setting_id", T.LongType()),
    T.StructField("env", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("value_json", T.StringType()),
    T.StructField("updated_at", _TS),
])

SETTING_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("env", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("value_json", T.StringType()),
    T.StructField("valid_from", _TS),
])

TYPE_SCHEMAS = T.StructType([
    T.StructField("field_id", T.LongType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("field_path", T.StringType()),
    T.StructField("field_type", T.StringType()),
    T.StructField("required", T.BooleanType()),
])

TABLES = {
    "source_records": SOURCE_RECORDS,
    "record_batches": RECORD_BATCHES,
    "job_runs": JOB_RUNS,
    "reject_log": REJECT_LOG,
    "log_lines": LOG_LINES,
    "entity_changes": ENTITY_CHANGES,
    "job_settings": JOB_SETTINGS,
    "setting_changes": SETTING_CHANGES,
    "type_schemas": TYPE_SCHEMAS,
}
