"""Jobs over raw deliveries (``source_records``) and their batches.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables under ``root``.
"Distinct records" means the earliest delivery of each record_id; "account" means the
entity_key upper-cased and trimmed. Every job is one declarative plan: filters and column
selections reach the Parquet scan, aggregates are combined on the map side before their
shuffle, and a per-account group holding a large share of all rows is reduced on every map
task rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.json import json_int, json_kind, json_string, parse_json_object
from recordflow.functions.values import account_key, kind_name, wall_micros
from recordflow.operators.compose import concat_tables
from recordflow.operators.filters import drop_falsy, filter_equals, filter_rows, filter_type, reject_rows
from recordflow.operators.groups import find_by_type, first_truthy, not_empty, only_one, running_offset
from recordflow.operators.nested import get_path
from recordflow.plans.ingest import (
    CLEAN_RECORDS_SQL,
    DISTINCT_RECORDS_SQL,
    PAYLOAD_DOC_SQL,
    PAYLOAD_K_SQL,
    earliest_deliveries,
)
from recordflow.sources.tables import read_table

LINE_TOTAL_TYPE = T.DecimalType(38, 4)
# Seconds after which a record counts as late (two days).
LATE_AFTER_S = 172800


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_records")


def distinct_records(spark: SparkSession, root: str) -> DataFrame:
    return earliest_deliveries(deliveries(spark, root))


def payload_k(payload: Column) -> Column:
    """attrs.k of a payload when it is a JSON integer inside one valid JSON object, else NULL."""
    return json_int(parse_json_object(payload), "$.attrs.k")


def _micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


# ---------------------------------------------------------------- row filters


def amount_above_100(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose amount is above 100; a NULL amount is not kept."""
    cols = ["record_id", "batch_id", "ingested_at", "amount"]
    return filter_rows(deliveries(spark, root).select(*cols), F.col("amount") > 100)


AMOUNT_ABOVE_100_SQL = "SELECT record_id, batch_id, ingested_at, amount FROM source_records WHERE amount > 100"


def amount_not_above_100(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose amount is not above 100, NULL amounts included: the complement of
    amount_above_100."""
    cols = ["record_id", "batch_id", "ingested_at", "amount"]
    return reject_rows(deliveries(spark, root).select(*cols), F.col("amount") > 100)


AMOUNT_NOT_ABOVE_100_SQL = """SELECT record_id, batch_id, ingested_at, amount FROM source_records
WHERE NOT coalesce(amount > 100, false)"""


def k_equals(spark: SparkSession, root: str, value=None) -> DataFrame:
    """Deliveries whose payload attrs.k equals ``value``, NULL matching NULL."""
    df = deliveries(spark, root).select("record_id", "batch_id", payload_k(F.col("payload")).alias("k"))
    return filter_equals(df, "k", value)


K_IS_NULL_SQL = f"""SELECT record_id, batch_id, k FROM (
  SELECT record_id, batch_id, {PAYLOAD_K_SQL.replace('doc', '({doc})')} AS k FROM source_records)
WHERE k IS NOT DISTINCT FROM NULL""".replace("{doc}", PAYLOAD_DOC_SQL)


def refund_kind(spark: SparkSession, root: str, kind: str = "refund") -> DataFrame:
    """Deliveries whose payload ``_type`` is exactly ``kind``."""
    doc = parse_json_object(F.col("payload"))
    df = deliveries(spark, root).select("record_id", "batch_id", json_string(doc, "$._type").alias("kind"))
    return filter_type(df, kind, "kind")


REFUND_KIND_SQL = f"""SELECT record_id, batch_id, kind FROM (
  SELECT record_id, batch_id,
    CASE WHEN json_type(doc, '$._type') = 'VARCHAR' THEN json_extract_string(doc, '$._type') END AS kind
  FROM (SELECT *, {PAYLOAD_DOC_SQL} AS doc FROM source_records))
WHERE kind = 'refund'"""


def nonzero_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose amount is neither NULL nor zero."""
    return drop_falsy(deliveries(spark, root).select("record_id", "batch_id", "amount"), "amount")


NONZERO_AMOUNTS_SQL = "SELECT record_id, batch_id, amount FROM source_records WHERE amount <> 0"


def large_or_refund(spark: SparkSession, root: str) -> DataFrame:
    """Two selections of deliveries, concatenated with duplicates kept: part 0 holds amounts
    above 1000, part 1 the refunds; a row in both appears twice."""
    d = deliveries(spark, root)
    big = d.where(F.col("amount") > 1000).select("record_id", "batch_id", "amount")
    refunds = d.where(kind_name(F.col("record_type")) == "refund").select("record_id", "batch_id", "amount")
    return concat_tables([big, refunds], batch_col="part")


LARGE_OR_REFUND_SQL = """
SELECT record_id, batch_id, amount, 0 AS part FROM source_records WHERE amount > 1000
UNION ALL
SELECT record_id, batch_id, amount, 1 AS part FROM source_records WHERE lower(trim(record_type)) = 'refund'"""


def payload_k_with_default(spark: SparkSession, root: str) -> DataFrame:
    """attrs.k of every delivery: -1 when the path is absent, NULL for a stored JSON null or a
    value that is not an integer."""
    d = deliveries(spark, root).select("record_id", "batch_id", "payload")
    return get_path(d, "payload", ["attrs", "k"], "v", "bigint", default=-1).drop("payload")


PAYLOAD_K_WITH_DEFAULT_SQL = f"""SELECT record_id, batch_id,
  CASE WHEN doc IS NULL OR json_type(doc, '$.attrs') IS DISTINCT FROM 'OBJECT'
            OR json_type(doc, '$.attrs.k') IS NULL THEN -1
       WHEN json_type(doc, '$.attrs.k') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.attrs.k') AS BIGINT)
  END AS v
FROM (SELECT *, {PAYLOAD_DOC_SQL} AS doc FROM source_records)"""


# ---------------------------------------------------------------- per-account searches


def first_truthy_k(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the first non-zero attrs.k in arrival order, else -1."""
    df = deliveries(spark, root).select(
        account_key(F.col("entity_key")).alias("entity_key"), "ingested_at", "record_id", "batch_id",
        payload_k(F.col("payload")).alias("k"))
    return first_truthy(earliest_deliveries(df), "k", ["entity_key"], ["ingested_at", "record_id"], default=-1, out="v")


FIRST_TRUTHY_K_SQL = DISTINCT_RECORDS_SQL + f""", x AS (
  SELECT upper(trim(entity_key)) AS entity_key, ingested_at, record_id,
    {PAYLOAD_K_SQL.replace('doc', '({doc})')} AS k FROM d
)
SELECT entity_key, coalesce(arg_min(k, (ingested_at, record_id)) FILTER (WHERE k IS NOT NULL AND k <> 0), -1) AS v
FROM x GROUP BY entity_key""".replace("{doc}", PAYLOAD_DOC_SQL)


def _accounts_with_refund_test(spark: SparkSession, root: str) -> DataFrame:
    return deliveries(spark, root).select(
        account_key(F.col("entity_key")).alias("entity_key"),
        (kind_name(F.col("record_type")) == "refund").alias("is_refund"))


def has_refund(spark: SparkSession, root: str) -> DataFrame:
    """Per account, whether at least one of its deliveries is a refund."""
    return not_empty(_accounts_with_refund_test(spark, root), ["entity_key"], where=F.col("is_refund"))


HAS_REFUND_SQL = """SELECT upper(trim(entity_key)) AS entity_key,
  count(*) FILTER (WHERE lower(trim(record_type)) = 'refund') > 0 AS flag
FROM source_records GROUP BY 1"""


def single_refund(spark: SparkSession, root: str) -> DataFrame:
    """Per account, whether exactly one of its deliveries is a refund; repeats count."""
    return only_one(_accounts_with_refund_test(spark, root), ["entity_key"], where=F.col("is_refund"))


SINGLE_REFUND_SQL = """SELECT upper(trim(entity_key)) AS entity_key,
  count(*) FILTER (WHERE lower(trim(record_type)) = 'refund') = 1 AS flag
FROM source_records GROUP BY 1"""


def first_refund(spark: SparkSession, root: str) -> DataFrame:
    """Per account, its first refund record in arrival order."""
    df = distinct_records(spark, root).select(
        account_key(F.col("entity_key")).alias("entity_key"), "record_id", "ingested_at", "amount",
        kind_name(F.col("record_type")).alias("t"))
    return (find_by_type(df, "refund", ["entity_key"], ["ingested_at", "record_id"], type_col="t")
            .select("entity_key", "record_id", "ingested_at", "amount"))


FIRST_REFUND_SQL = DISTINCT_RECORDS_SQL + """
SELECT upper(trim(entity_key)) AS entity_key, record_id, ingested_at, amount FROM d
WHERE lower(trim(record_type)) = 'refund'
QUALIFY row_number() OVER (PARTITION BY upper(trim(entity_key)) ORDER BY ingested_at, record_id) = 1"""


# ---------------------------------------------------------------- reshaping


def batch_tag_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the tags of its deliveries in arrival order as one sequence with 0-based
    positions. NULL lists are skipped; NULL tags and repeats are kept.

    Exact copies of a delivery are counted once per (batch_id, ingested_at, record_id) on the
    map side, so a delivery repeated many times is one row until its tags are written out.
    Each delivery's offset in its batch is the running sum of list sizes before it, computed
    per (batch, minute of ingestion) with a small table of minute totals, so a batch holding
    a large share of the rows is spread over many tasks. Tags are exploded last.
    """
    d = deliveries(spark, root).select("batch_id", "ingested_at", "record_id", "tags").where(F.size("tags") > 0)
    copies = d.groupBy("batch_id", "ingested_at", "record_id").agg(
        F.first("tags").alias("tags"), F.count(F.lit(1)).alias("copies"))
    minute = F.floor(wall_micros(F.col("ingested_at")) / 60_000_000)
    n = F.size("tags")
    placed = running_offset(copies, ["batch_id"], ["ingested_at", "record_id"], n * F.col("copies"), "offset",
                            minute)
    per_copy = placed.select("batch_id", "offset", "tags", n.alias("n"),
                             F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    return per_copy.select(
        "batch_id", (F.col("offset") + F.col("copy") * F.col("n")).alias("start"),
        F.posexplode("tags").alias("p", "tag"),
    ).select("batch_id", (F.col("start") + F.col("p")).cast("int").alias("pos"), "tag")


BATCH_TAG_SEQUENCE_SQL = """
WITH r AS (
  SELECT batch_id, tags, ingested_at, record_id,
    coalesce(sum(len(tags)) OVER (PARTITION BY batch_id ORDER BY ingested_at, record_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM source_records WHERE tags IS NOT NULL AND len(tags) > 0
)
SELECT batch_id, CAST(off + i - 1 AS INTEGER) AS pos, tags[i] AS tag
FROM r, range(1, len(tags) + 1) t(i)"""


def delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per record_id: its earliest delivery and how often, in how many batches and
    with how many exact repeats it was delivered.

    Repeats are counted per record, batch and time first, and then per record and batch.
    """
    moments = deliveries(spark, root).groupBy("record_id", "batch_id", "ingested_at").agg(F.count("*").alias("n"))
    batches = moments.groupBy("record_id", "batch_id").agg(
        F.min("ingested_at").alias("at"), F.sum("n").alias("n"),
        F.count(F.when(F.col("batch_id").isNotNull(), F.col("ingested_at"))).alias("moments"))
    return batches.groupBy("record_id").agg(
        F.min_by("batch_id", F.struct("at", "batch_id")).alias("first_batch_id"),
        F.min("at").alias("first_ingested_at"),
        F.sum("n").alias("deliveries"),
        F.count("batch_id").alias("batches"),
        (F.sum("n") - F.sum("moments")).alias("exact_repeats"),
    )


DELIVERY_COUNTS_SQL = """SELECT record_id,
  arg_min(batch_id, (ingested_at, batch_id)) AS first_batch_id, min(ingested_at) AS first_ingested_at,
  count(*) AS deliveries, count(DISTINCT batch_id) AS batches,
  count(*) - count(DISTINCT (batch_id, ingested_at)) AS exact_repeats
FROM source_records GROUP BY record_id"""


# ---------------------------------------------------------------- money


def account_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact daily totals per account and currency over clean records with an amount."""
    from recordflow.plans.ingest import clean_records

    c = clean_records(spark, root).where(F.col("amount").isNotNull())
    return c.groupBy("entity_key", "currency", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("amount").cast(T.DecimalType(28, 4)).alias("total"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
    )


ACCOUNT_DAILY_TOTALS_SQL = f"""SELECT entity_key, currency, CAST(event_ts AS DATE) AS day, count(*) AS records,
  CAST(sum(amount) AS DECIMAL(28,4)) AS total, count(*) FILTER (WHERE amount < 0) AS refunds
FROM ({CLEAN_RECORDS_SQL}) WHERE amount IS NOT NULL GROUP BY 1, 2, 3"""


def valid_lines(lines: Column) -> Column:
    return F.filter(lines, lambda x: x["sku"].isNotNull() & x["qty"].isNotNull()
                    & x["unit_price"].isNotNull() & (x["qty"] > 0))


def _line_value(x: Column) -> Column:
    return (x["qty"].cast(LINE_TOTAL_TYPE) * x["unit_price"]).cast(LINE_TOTAL_TYPE)


def invoice_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct record with order lines: line count, valid lines, exact total of the
    valid lines, and whether the record's amount disagrees with it."""
    d = distinct_records(spark, root).where(F.col("lines").isNotNull())
    valid = valid_lines(F.col("lines"))
    total = F.aggregate(valid, F.lit(0).cast(LINE_TOTAL_TYPE),
                        lambda acc, x: (acc + _line_value(x)).cast(LINE_TOTAL_TYPE))
    return d.select(
        "record_id",
        F.size("lines").alias("n_lines"),
        F.size(valid).alias("valid_lines"),
        total.alias("line_total"),
        F.coalesce(F.col("amount").isNotNull() & (F.abs("amount") != total), F.lit(False)).alias("mismatch"),
    )


INVOICE_LINE_TOTALS_SQL = DISTINCT_RECORDS_SQL + """, v AS (
  SELECT record_id, amount, len(lines) AS n_lines,
    list_filter(lines, lambda x: x.sku IS NOT NULL AND x.qty IS NOT NULL AND x.unit_price IS NOT NULL AND x.qty > 0) AS vl
  FROM d WHERE lines IS NOT NULL
)
SELECT record_id, CAST(n_lines AS INTEGER) AS n_lines, CAST(len(vl) AS INTEGER) AS valid_lines,
  CAST(coalesce(list_sum(list_transform(vl, lambda x: CAST(x.qty AS DECIMAL(38,4)) * x.unit_price)), 0) AS DECIMAL(38,4)) AS line_total,
  amount IS NOT NULL AND abs(amount) <> coalesce(list_sum(list_transform(vl, lambda x: CAST(x.qty AS DECIMAL(38,4)) * x.unit_price)), 0) AS mismatch
FROM v"""


def sku_revenue_top(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` products with the largest line revenue over distinct invoice records, ties to
    the smaller sku. Revenue is aggregated per sku with map-side combining; the top rows are
    taken with a per-partition top-k before the final merge."""
    d = distinct_records(spark, root).where(kind_name(F.col("record_type")) == "invoice")
    lines = d.select(F.explode(valid_lines(F.col("lines"))).alias("x"))
    per_sku = lines.groupBy(F.col("x")["sku"].alias("sku")).agg(
        F.sum(_line_value(F.col("x"))).cast(LINE_TOTAL_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    top = per_sku.orderBy(F.col("revenue").desc(), F.col("sku").asc()).limit(n)
    # The window runs over the n rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("sku").asc()))
    return top.select("sku", "revenue", "lines", rank.cast("int").alias("rank"))


SKU_REVENUE_TOP_SQL = DISTINCT_RECORDS_SQL + """, l AS (
  SELECT unnest(lines) AS x FROM d WHERE lower(trim(record_type)) = 'invoice'
), s AS (
  SELECT x.sku AS sku, CAST(sum(CAST(x.qty AS DECIMAL(38,4)) * x.unit_price) AS DECIMAL(38,4)) AS revenue, count(*) AS lines
  FROM l WHERE x.sku IS NOT NULL AND x.qty IS NOT NULL AND x.unit_price IS NOT NULL AND x.qty > 0
  GROUP BY 1
)
SELECT sku, revenue, lines, CAST(row_number() OVER (ORDER BY revenue DESC, sku) AS INTEGER) AS rank
FROM s QUALIFY rank <= 20"""


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per lower-cased tag over distinct records: records using it and total uses.

    A tag counts once per record for ``records``: each element is flagged when it is the
    first of its value in the record, so one aggregate with map-side combining suffices.
    """
    d = distinct_records(spark, root).select(
        F.transform(F.filter("tags", lambda t: t.isNotNull()), lambda t: F.lower(t)).alias("tl"))
    e = d.select("tl", F.posexplode("tl").alias("p", "tag"))
    first = F.array_position(F.col("tl"), F.col("tag")) == F.col("p") + 1
    return e.groupBy("tag").agg(F.count_if(first).alias("records"), F.count(F.lit(1)).alias("uses"))


TAG_COUNTS_SQL = DISTINCT_RECORDS_SQL + """, t AS (
  SELECT record_id, lower(unnest(tags)) AS tag FROM d WHERE tags IS NOT NULL
)
SELECT tag, count(DISTINCT record_id) AS records, count(*) AS uses FROM t WHERE tag IS NOT NULL GROUP BY tag"""


# ---------------------------------------------------------------- payload structure


def payload_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Which payload fields occur per record type: top-level keys and, under object values,
    key.subkey paths, with the number of distinct records per JSON kind."""
    def fields(v: Column) -> Column:
        return F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))

    def described(path: Column, v: Column) -> Column:
        return F.struct(path.alias("path"), json_kind(v).alias("kind"))

    def with_subfields(field: Column) -> Column:
        below = F.transform(fields(field.value), lambda x: described(F.concat_ws(".", field.key, x.key), x.value))
        nothing = F.array().cast("array<struct<path:string,kind:string>>")  # below values that aren't objects
        return F.concat(F.array(described(field.key, field.value)), F.coalesce(below, nothing))

    # Described before deliveries are deduplicated, so that payloads aren't shuffled.
    found = F.flatten(F.transform(fields(parse_json_object(F.col("payload"))), with_subfields))
    d = deliveries(spark, root).select("record_id", "batch_id", "ingested_at",
                                       kind_name(F.col("record_type")).alias("record_type"), found.alias("found"))
    return (earliest_deliveries(d).select("record_type", F.inline("found"))
            .groupBy("record_type", "path", "kind").agg(F.count(F.lit(1)).alias("n")))


PAYLOAD_KEY_INVENTORY_SQL = DISTINCT_RECORDS_SQL + f""", v AS (
  SELECT lower(trim(record_type)) AS record_type, doc FROM (SELECT *, {PAYLOAD_DOC_SQL} AS doc FROM d)
  WHERE doc IS NOT NULL
), top AS (
  SELECT record_type, doc, unnest(json_keys(doc)) AS key FROM v
), kinds AS (
  SELECT record_type, key AS path, json_type(doc, '$."' || key || '"') AS jt, doc, key FROM top
), sub AS (
  SELECT record_type, key || '.' || unnest(json_keys(doc, '$."' || key || '"')) AS path,
         doc, key FROM kinds WHERE jt = 'OBJECT'
), subk AS (
  SELECT record_type, path, json_type(doc, '$."' || key || '"."' || split_part(path, '.', 2) || '"') AS jt FROM sub
), allp AS (
  SELECT record_type, path, jt FROM kinds UNION ALL SELECT record_type, path, jt FROM subk
)
SELECT record_type, path,
  CASE jt WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
          WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
          WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
  count(*) AS n
FROM allp GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- batches and sources


def batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "record_batches")


def type_mix_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records per sending system and record type, with each type's share of its
    system. Records are counted per batch first, so the join sees one row per batch and type."""
    per_batch = distinct_records(spark, root).groupBy(
        "batch_id", kind_name(F.col("record_type")).alias("record_type")).agg(F.count(F.lit(1)).alias("n"))
    joined = per_batch.join(batches(spark, root).select("batch_id", "source_system"), "batch_id", "left")
    counts = joined.groupBy("source_system", "record_type").agg(F.sum("n").alias("n"))
    # One row per system and type: the window over systems runs on a small table.
    total = F.sum("n").over(Window.partitionBy("source_system"))
    return counts.select("source_system", "record_type", "n", (F.col("n") / total).alias("share"))


TYPE_MIX_PER_SOURCE_SQL = DISTINCT_RECORDS_SQL + """, j AS (
  SELECT b.source_system, lower(trim(d.record_type)) AS record_type FROM d LEFT JOIN record_batches b USING (batch_id)
)
SELECT source_system, record_type, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY source_system) AS share
FROM j GROUP BY 1, 2"""


def late_records(spark: SparkSession, root: str, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Distinct records ingested more than ``late_after_s`` seconds after their event time."""
    d = distinct_records(spark, root).select("record_id", "entity_key", "event_ts", "ingested_at")
    lag = _micros_between(F.col("event_ts"), F.col("ingested_at"))
    return d.where(F.col("event_ts").isNotNull() & (lag > late_after_s * 1_000_000)).select(
        "record_id", "entity_key", "event_ts", "ingested_at", (lag / 3.6e9).alias("lag_hours"))


LATE_RECORDS_SQL = DISTINCT_RECORDS_SQL + """
SELECT record_id, entity_key, event_ts, ingested_at,
  date_diff('microsecond', event_ts, ingested_at) / 3.6e9 AS lag_hours
FROM d WHERE event_ts IS NOT NULL AND date_diff('microsecond', event_ts, ingested_at) > 172800000000"""


def hot_accounts(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Accounts holding more than ``min_share`` of all deliveries. The total is a scalar
    subquery, computed once."""
    d = deliveries(spark, root)
    total = d.select(F.count(F.lit(1))).scalar()
    per = d.groupBy(account_key(F.col("entity_key")).alias("entity_key")).agg(F.count(F.lit(1)).alias("rows"))
    return per.where(F.col("rows") > total * min_share).select(
        "entity_key", "rows", (F.col("rows") / total).alias("share"))


HOT_ACCOUNTS_SQL = """SELECT entity_key, rows, rows / (SELECT count(*) FROM source_records) AS share FROM (
  SELECT upper(trim(entity_key)) AS entity_key, count(*) AS rows FROM source_records GROUP BY 1)
WHERE rows > 0.01 * (SELECT count(*) FROM source_records)"""


def top_accounts(spark: SparkSession, root: str, n: int = 10, min_share: float = 0.005) -> DataFrame:
    """The ``n`` accounts with the most deliveries, of those with at least ``min_share`` of all.

    Counts are exact: partial counts are combined on every map task, so the shuffle carries
    one row per account and task however skewed the accounts are; the top rows are taken
    with a per-partition top-k."""
    d = deliveries(spark, root)
    per = d.groupBy(account_key(F.col("entity_key")).alias("entity_key")).agg(F.count(F.lit(1)).alias("est_rows"))
    per = per.where(F.col("est_rows") >= min_share * d.select(F.count(F.lit(1))).scalar())
    return per.orderBy(F.col("est_rows").desc(), F.col("entity_key")).limit(n)


def distinct_accounts_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Per sending system and month of ingestion: deliveries, and an estimate of distinct
    accounts (HyperLogLog++, 1% relative standard deviation)."""
    d = deliveries(spark, root).select("batch_id", "entity_key", "ingested_at")
    j = d.join(batches(spark, root).select("batch_id", "source_system"), "batch_id")
    return j.groupBy("source_system", F.trunc("ingested_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(account_key(F.col("entity_key")), 0.01).alias("accounts"),
    )


def batch_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per batch with deliveries: rows, seconds from receipt to first and last ingestion, and
    the largest event lag in hours. Deliveries are reduced per batch before the join."""
    d = deliveries(spark, root)
    lag = _micros_between(F.col("event_ts"), F.col("ingested_at"))
    per = d.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
        F.max(lag).alias("max_lag_us"),
    )
    j = per.join(batches(spark, root).select("batch_id", "received_at"), "batch_id")
    return j.select(
        "batch_id", "rows",
        (_micros_between(F.col("received_at"), F.col("first_at")) / 1e6).alias("first_ingest_s"),
        (_micros_between(F.col("received_at"), F.col("last_at")) / 1e6).alias("last_ingest_s"),
        (F.col("max_lag_us") / 3.6e9).alias("max_event_lag_h"),
    )


BATCH_LATENCY_SQL = """SELECT b.batch_id, count(*) AS rows,
  date_diff('microsecond', b.received_at, min(s.ingested_at)) / 1e6 AS first_ingest_s,
  date_diff('microsecond', b.received_at, max(s.ingested_at)) / 1e6 AS last_ingest_s,
  max(date_diff('microsecond', s.event_ts, s.ingested_at)) / 3.6e9 AS max_event_lag_h
FROM source_records s JOIN record_batches b USING (batch_id) GROUP BY b.batch_id, b.received_at"""


def batch_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: declared rows against received rows and distinct records, with a verdict."""
    per_record = deliveries(spark, root).groupBy("batch_id", "record_id").agg(F.count(F.lit(1)).alias("c"))
    per_batch = per_record.groupBy("batch_id").agg(
        F.sum("c").alias("received_rows"), F.count(F.lit(1)).alias("distinct_records"))
    b = batches(spark, root).select("batch_id", "source_system", "declared_rows")
    j = b.join(per_batch, "batch_id", "left")
    received = F.coalesce(F.col("received_rows"), F.lit(0)).cast("bigint")
    declared = F.col("declared_rows")
    verdict = (F.when(declared.isNull(), "missing_count").when(declared == received, "match")
               .when(received < declared, "short").otherwise("over"))
    return j.select("batch_id", "source_system", "declared_rows", received.alias("received_rows"),
                    F.coalesce(F.col("distinct_records"), F.lit(0)).cast("bigint").alias("distinct_records"),
                    verdict.alias("verdict"))


BATCH_RECONCILE_SQL = """SELECT b.batch_id, b.source_system, b.declared_rows,
  count(s.record_id) AS received_rows, count(DISTINCT s.record_id) AS distinct_records,
  CASE WHEN b.declared_rows IS NULL THEN 'missing_count' WHEN b.declared_rows = count(s.record_id) THEN 'match'
       WHEN count(s.record_id) < b.declared_rows THEN 'short' ELSE 'over' END AS verdict
FROM record_batches b LEFT JOIN source_records s USING (batch_id)
GROUP BY b.batch_id, b.source_system, b.declared_rows"""


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References that point at nothing, as (kind, id) rows; each check is an anti join."""
    rejects = read_table(spark, root, "reject_log").select("reject_id", "run_id", "record_id")
    runs = read_table(spark, root, "job_runs").select("run_id", "batch_id")
    recs = deliveries(spark, root).select("record_id", "batch_id")
    b = batches(spark, root).select("batch_id")
    reject_record = rejects.join(recs.select("record_id"), "record_id", "left_anti").select(
        F.lit("reject_record").alias("kind"), F.col("reject_id").alias("id"))
    reject_run = rejects.join(runs.select("run_id"), "run_id", "left_anti").select(
        F.lit("reject_run").alias("kind"), F.col("reject_id").alias("id"))
    record_batch = recs.join(b, "batch_id", "left_anti").select(
        F.lit("record_batch").alias("kind"), F.col("record_id").alias("id")).distinct()
    run_batch = runs.where(F.col("batch_id").isNotNull()).join(b, "batch_id", "left_anti").select(
        F.lit("run_batch").alias("kind"), F.col("run_id").alias("id"))
    return concat_tables([reject_record, reject_run, record_batch, run_batch])


ORPHAN_REFERENCES_SQL = """
SELECT 'reject_record' AS kind, reject_id AS id FROM reject_log r
  WHERE NOT EXISTS (SELECT 1 FROM source_records s WHERE s.record_id = r.record_id)
UNION ALL SELECT 'reject_run', reject_id FROM reject_log r
  WHERE NOT EXISTS (SELECT 1 FROM job_runs j WHERE j.run_id = r.run_id)
UNION ALL SELECT DISTINCT 'record_batch', record_id FROM source_records s
  WHERE NOT EXISTS (SELECT 1 FROM record_batches b WHERE b.batch_id = s.batch_id)
UNION ALL SELECT 'run_batch', run_id FROM job_runs j
  WHERE j.batch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM record_batches b WHERE b.batch_id = j.batch_id)"""
