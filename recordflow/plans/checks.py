"""Jobs that present the ingest checks' results per record, check payload schemas and apply
record-level transformations and fallible functions.

"Distinct records" are the earliest delivery of each record_id.
"""

from __future__ import annotations

import decimal
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.json import json_int, json_kind, parse_json_object
from recordflow.functions.values import currency_code, kind_name
from recordflow.operators.compose import chain
from recordflow.operators.filters import drop_falsy, filter_rows
from recordflow.operators.nested import check_schema
from recordflow.operators.results import ERROR, barrier, fold_result, recover, result_status, try_map, validate
from recordflow.plans.ingest import (
    CHECKED_RECORDS_SQL,
    DISTINCT_RECORDS_SQL,
    PAYLOAD_DOC_SQL,
    checked_records,
    earliest_deliveries,
    load_source_records,
)
from recordflow.plans.records import payload_k
from recordflow.sources.tables import read_table

AMOUNT_LIMIT = 1000000


def distinct_records(spark: SparkSession, root: str) -> DataFrame:
    return earliest_deliveries(load_source_records(spark, root))


def amount_check(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct record: the amount check (present and within +-1,000,000) as a result,
    code 422 and step check_amount on failure."""
    d = distinct_records(spark, root).select("record_id", "amount")
    v = validate(d, F.col("amount").between(-AMOUNT_LIMIT, AMOUNT_LIMIT), "check_amount", code=422,
                 message="amount missing or out of range")
    return v.select("record_id", F.col(ERROR)["code"].alias("code"), F.col(ERROR)["name"].alias("step"))


AMOUNT_CHECK_SQL = DISTINCT_RECORDS_SQL + """
SELECT record_id, CASE WHEN coalesce(amount BETWEEN -1000000 AND 1000000, false) THEN NULL ELSE 422 END AS code,
  CASE WHEN coalesce(amount BETWEEN -1000000 AND 1000000, false) THEN NULL ELSE 'check_amount' END AS step FROM d"""


def currency_recovered(spark: SparkSession, root: str, fallback: str = "XXX") -> DataFrame:
    """The ingest checks with failures of the currency check recovered: such records pass with
    currency ``fallback``."""
    c = checked_records(load_source_records(spark, root)).withColumn("currency", currency_code(F.col("currency")))
    r = recover(c, {"currency": F.lit(fallback)}, where=F.col(ERROR)["name"] == "check_currency")
    return r.select("record_id", "currency", F.col(ERROR)["name"].alias("step"), "recovered")


CURRENCY_RECOVERED_SQL = CHECKED_RECORDS_SQL + """
SELECT record_id, CASE WHEN step = 'check_currency' THEN 'XXX' ELSE upper(trim(currency)) END AS currency,
  CASE WHEN step = 'check_currency' THEN NULL ELSE step END AS step, coalesce(step = 'check_currency', false) AS recovered
FROM chk"""


def step_or_type(spark: SparkSession, root: str) -> DataFrame:
    """Each record's result as one text: its failing step, or its normalized type when it passes."""
    c = checked_records(load_source_records(spark, root))
    return fold_result(c, F.col(ERROR)["name"], F.col("t"), "v").select("record_id", "v")


STEP_OR_TYPE_SQL = CHECKED_RECORDS_SQL + "SELECT record_id, coalesce(step, t) AS v FROM chk"


def record_status(spark: SparkSession, root: str) -> DataFrame:
    """Each record's result labelled ok or fail."""
    return result_status(checked_records(load_source_records(spark, root))).select("record_id", "status")


RECORD_STATUS_SQL = CHECKED_RECORDS_SQL + \
    "SELECT record_id, CASE WHEN step IS NULL THEN 'ok' ELSE 'fail' END AS status FROM chk"


# JSON kinds allowed at each path of a record payload.
PAYLOAD_SCHEMA = {
    "_type": ("string",),
    "ref": ("string",),
    "schema": ("integer",),
    "attrs": ("object",),
    "attrs.k": ("integer",),
    "attrs.region": ("string",),
    "attrs.channel": ("string",),
    "total": ("string", "integer", "number"),
    "note": ("string",),
}


def payload_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct record: whether its payload does not fit the payload schema, with k and
    region typed for payloads that fit."""
    d = load_source_records(spark, root).select("record_id", "batch_id", "ingested_at", "payload")
    checked = check_schema(d, "payload", PAYLOAD_SCHEMA, out="mismatch",
                           typed={"k": ("attrs.k", "bigint"), "region": ("attrs.region", "string")})
    return earliest_deliveries(checked.drop("payload")).select("record_id", "k", "region", "mismatch")


def _kind_sql(path: str) -> str:
    return f"json_type(doc, '$.{path}')"


def _bad_sql(path: str, types: tuple[str, ...]) -> str:
    return f"({_kind_sql(path)} IS NOT NULL AND {_kind_sql(path)} <> 'NULL' AND {_kind_sql(path)} NOT IN ({types}))"


PAYLOAD_SCHEMA_CHECK_SQL = DISTINCT_RECORDS_SQL + f""", p AS (SELECT record_id, {PAYLOAD_DOC_SQL} AS doc FROM d),
m AS (SELECT record_id, doc, doc IS NULL
  OR {_bad_sql('_type', "'VARCHAR'")} OR {_bad_sql('ref', "'VARCHAR'")} OR {_bad_sql('schema', "'BIGINT', 'UBIGINT'")}
  OR {_bad_sql('attrs', "'OBJECT'")} OR {_bad_sql('attrs.k', "'BIGINT', 'UBIGINT'")}
  OR {_bad_sql('attrs.region', "'VARCHAR'")} OR {_bad_sql('attrs.channel', "'VARCHAR'")}
  OR {_bad_sql('total', "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'")} OR {_bad_sql('note', "'VARCHAR'")} AS mismatch FROM p)
SELECT record_id,
  CASE WHEN NOT mismatch THEN CAST(json_extract(doc, '$.attrs.k') AS BIGINT) END AS k,
  CASE WHEN NOT mismatch THEN json_extract_string(doc, '$.attrs.region') END AS region, mismatch FROM m"""


# ---------------------------------------------------------------- chained transformations


def payments_with_truthy_k(spark: SparkSession, root: str) -> DataFrame:
    """Record transformations applied left to right: take attrs.k from the payload, keep the earliest
    delivery per record, normalize the type, keep payments, keep records whose k is truthy."""
    steps = [
        lambda df: df.withColumn("k", payload_k(F.col("payload"))).drop("payload"),
        earliest_deliveries,
        lambda df: df.withColumn("t", kind_name(F.col("record_type"))),
        lambda df: filter_rows(df, F.col("t") == "payment"),
        lambda df: drop_falsy(df, "k"),
    ]
    return chain(load_source_records(spark, root), steps).select("record_id", "k")


PAYMENTS_WITH_TRUTHY_K_SQL = DISTINCT_RECORDS_SQL + f""", k AS (
  SELECT record_id, CASE WHEN json_type(doc, '$.attrs.k') IN ('BIGINT', 'UBIGINT')
    THEN CAST(json_extract(doc, '$.attrs.k') AS BIGINT) END AS k
  FROM (SELECT *, {PAYLOAD_DOC_SQL} AS doc FROM d) WHERE lower(trim(record_type)) = 'payment'
)
SELECT record_id, k FROM k WHERE k <> 0"""


# ---------------------------------------------------------------- fallible user function

# A decimal number written as text: optional sign, digits, optional point.
NUMERIC_TEXT = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")
_FOUR_PLACES = decimal.Decimal("0.0001")
_MAX_TOTAL = decimal.Decimal("99999999999999.9999")


class DuplicateKeyError(ValueError):
    """A JSON object repeats a key."""


def _unique_keys(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise DuplicateKeyError(f"repeated key {k!r}")
        out[k] = v
    return out


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def parse_total(payload: str) -> decimal.Decimal:
    """The payload's ``total`` (a JSON number, or text holding a decimal number) as a
    decimal with four places. Raises for an unparseable payload and a missing, null or
    non-numeric total."""
    if payload is None:
        raise ValueError("payload is null")
    doc = json.loads(payload, object_pairs_hook=_unique_keys, parse_float=decimal.Decimal,
                     parse_int=decimal.Decimal, parse_constant=_no_constant)
    if not isinstance(doc, dict):
        raise TypeError("payload is not a JSON object")
    total = doc.get("total")
    if total is None:
        raise KeyError("total is absent or null")
    if isinstance(total, str):
        if not NUMERIC_TEXT.fullmatch(total):
            raise ValueError(f"total is not numeric: {total!r}")
        total = decimal.Decimal(total)
    elif isinstance(total, bool) or not isinstance(total, decimal.Decimal):
        raise TypeError(f"total is a {type(total).__name__}")
    value = total.quantize(_FOUR_PLACES, rounding=decimal.ROUND_HALF_UP)
    if abs(value) > _MAX_TOTAL:
        raise OverflowError("total does not fit decimal(18,4)")
    return value


def payload_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct record, the payload total as decimal(18,4) through a fallible Python
    function; failures become error values (step parse_total, code 500) instead of stopping."""
    d = load_source_records(spark, root).select("record_id", "batch_id", "ingested_at", "payload")
    r = try_map(d, parse_total, ["payload"], "value", T.DecimalType(18, 4), name="parse_total", code=500)
    e = F.col(ERROR)
    results = r.select("record_id", "batch_id", "ingested_at", "value", e.isNotNull().alias("failed"),
                       e["name"].alias("step"), e["code"].alias("code"), e["klass"].alias("klass"))
    return earliest_deliveries(results).drop("batch_id", "ingested_at")


# ---------------------------------------------------------------- schema conformance

# JSON kinds accepted for each declared field type.
FIELD_TYPE_KINDS = {
    "string": ("string",),
    "int": ("integer",),
    "bigint": ("integer",),
}
# Declared types that accept a JSON number or text holding a number.
NUMERIC_FIELD_TYPES = ("decimal(18,4)",)


def members(v: F.Column) -> F.Column:
    """The values of a JSON object by key; NULL for any other value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct record whose payload parses and whose (type, schema version) has an expected
    field list: required fields that are missing or null, present fields of the wrong JSON
    kind, and whether both lists are empty. An unparsed payload has no version.

    Expected fields are gathered into one row per type and version and joined to the records, so
    every record stays a single row.
    """
    path = F.split("field_path", r"\.")
    fields = read_table(spark, root, "type_schemas").groupBy(F.col("record_type").alias("t"), "version").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("field_path").alias("path"), F.col("field_type").alias("type"), "required",
            path[0].alias("first"), F.slice(path, 2, F.size(path)).alias("rest")))).alias("fields"))
    doc = F.col("_doc")
    parsed = barrier(load_source_records(spark, root).withColumn("_doc", parse_json_object(F.col("payload"))), "_doc")
    records = parsed.select("record_id", "batch_id", "ingested_at", kind_name(F.col("record_type")).alias("t"),
                            json_int(doc, "$.schema").try_cast("int").alias("version"), members(doc).alias("members"))
    records = barrier(records, "members").join(fields, ["t", "version"], "left")

    def value(f: F.Column) -> F.Column:
        x = F.aggregate(f["rest"], F.try_element_at("members", f["first"]), lambda x, key: F.try_element_at(members(x), key))
        return F.struct(f["path"].alias("path"), f["type"].alias("type"), f["required"].alias("required"), x.alias("value"))

    def found(f: F.Column) -> F.Column:
        return F.struct(f["path"].alias("path"), f["type"].alias("type"), f["required"].alias("required"),
                        json_kind(f["value"]).alias("kind"), F.try_variant_get(f["value"], "$", "string").alias("text"))

    def present(f: F.Column) -> F.Column:
        return F.coalesce(f["kind"] != "null", F.lit(False))

    def fits(f: F.Column) -> F.Column:
        number = f["kind"].isin("integer", "number") | (
            (f["kind"] == "string") & F.coalesce(f["text"].rlike(NUMERIC_TEXT.pattern + r"\z"), F.lit(False)))
        out = F.when(f["type"].isin(*NUMERIC_FIELD_TYPES), number)
        for name, kinds in FIELD_TYPE_KINDS.items():
            out = out.when(f["type"] == name, f["kind"].isin(*kinds))
        return out.otherwise(f["kind"] == f["type"])

    checked = barrier(records.withColumn("found", F.transform(F.transform("fields", value), found))
                      .drop("fields", "members"), "found")
    lists = checked.select(
        "record_id", "batch_id", "ingested_at", F.col("t").alias("record_type"), "version",
        F.transform(F.filter("found", lambda f: f["required"] & ~present(f)), lambda f: f["path"]).alias("missing"),
        F.transform(F.filter("found", lambda f: present(f) & ~fits(f)), lambda f: f["path"]).alias("mismatched"),
    )
    # Deduplicated last, so that payloads aren't shuffled. Unknown types and versions have no lists.
    return earliest_deliveries(lists).where(F.col("missing").isNotNull()).select(
        "record_id", "record_type", "version", "missing", "mismatched",
        ((F.size("missing") == 0) & (F.size("mismatched") == 0)).alias("ok"))


SCHEMA_CONFORMANCE_SQL = DISTINCT_RECORDS_SQL + f""", p AS (
  SELECT record_id, lower(trim(record_type)) AS t, {PAYLOAD_DOC_SQL} AS doc FROM d
), v AS (
  SELECT record_id, t, doc, CASE WHEN json_type(doc, '$.schema') IN ('BIGINT', 'UBIGINT')
    THEN CAST(json_extract(doc, '$.schema') AS INTEGER) END AS version FROM p WHERE doc IS NOT NULL
), f AS (
  SELECT v.record_id, v.t, v.version, s.field_path, s.field_type, s.required,
    json_type(v.doc, '$.' || s.field_path) AS jt, json_extract_string(v.doc, '$.' || s.field_path) AS txt
  FROM v JOIN type_schemas s ON s.record_type = v.t AND s.version = v.version
), g AS (
  SELECT record_id, t, version,
    list_sort(coalesce(list(field_path) FILTER (WHERE required AND (jt IS NULL OR jt = 'NULL')), [])) AS missing,
    list_sort(coalesce(list(field_path) FILTER (WHERE jt IS NOT NULL AND jt <> 'NULL' AND NOT (
      CASE field_type WHEN 'string' THEN jt = 'VARCHAR'
                      WHEN 'int' THEN jt IN ('BIGINT', 'UBIGINT') WHEN 'bigint' THEN jt IN ('BIGINT', 'UBIGINT')
                      WHEN 'decimal(18,4)' THEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                           OR (jt = 'VARCHAR' AND regexp_matches(txt, '^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)$'))
                      ELSE false END)), [])) AS mismatched
  FROM f GROUP BY 1, 2, 3
)
SELECT record_id, t AS record_type, version, missing, mismatched, len(missing) = 0 AND len(mismatched) = 0 AS ok FROM g"""
