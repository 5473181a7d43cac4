"""Which invoice does each refund pay back?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.values import wall_micros
from recordflow.operators.matching import match_one_to_one
from recordflow.plans.ledger import write_corrected_ledger
from recordflow.sources.tables import work_dir, work_dirs_removed

WITHIN = 2_592_000 * 1_000_000  # microseconds between an invoice and its refund, at most
WIDER = 16  # by how much each band of differences is wider than the one before
PAIRS = 20  # pairs for each invoice that are compared at once, roughly

RANK = ("difference", "apart", "refund_id", "invoice_id")


def _in_cells(rows: DataFrame, width: str, refunds: bool) -> DataFrame:
    """Rows with cells of amount and time. An invoice is in one; a refund in all that may hold its invoice."""
    amount, time = F.expr(f"units div {width}"), F.expr(f"at div {WITHIN}")
    if not refunds:
        return rows.withColumns({"a": amount, "t": time})
    return (rows.withColumn("a", F.explode(F.array(amount, amount + 1)))
            .withColumn("t", F.explode(F.array(time - 1, time))))


def _next_width(refunds: DataFrame, invoices: DataFrame, done: int, pairs: int) -> int | None:
    """The widest band whose pairs can be compared at once, but one wider than ``done``; None after the last.

    Pairs are counted by cell, for all widths in one pass.
    """
    top = invoices.agg(F.max("units")).first()[0] or 0
    if done > top:
        return None
    widths = [max(1, done * WIDER)]
    while widths[-1] <= top:
        widths.append(widths[-1] * WIDER)
    each = F.explode(F.array(*map(F.lit, widths)).cast("array<long>"))
    cell = ["entity_key", "currency", "width", "a", "t"]
    asked, offered = (_in_cells(rows.withColumn("width", each), "width", is_refund).select(*cell, F.lit(is_refund).alias("refund"))
                      for rows, is_refund in ((refunds, True), (invoices, False)))
    n, m = F.count_if("refund"), F.count_if(~F.col("refund"))
    counted = (asked.unionByName(offered).groupBy(*cell)
               .agg((n * m).alias("pairs"), m.alias("invoices"))
               .groupBy("width").agg(F.sum("pairs").alias("pairs"), F.sum("invoices").alias("invoices")).collect())
    return max([widths[0], *(r.width for r in counted if r.pairs <= pairs * r.invoices)])


def match_refunds(ledger: DataFrame, pairs: int = PAIRS) -> DataFrame:
    """Each refund with the invoice it most likely pays back and what ``remaining`` of that invoice; nulls if none fits.

    An invoice fits if it is of the same account and currency, at most 30 days older and not smaller. The smallest
    difference between the amounts decides, then the shortest time apart, and every invoice is used once.

    Differences are searched in bands, smallest first, and what was matched leaves before the next. A busy account's
    refunds are therefore compared with invoices of similar amounts only, not with all of a month.
    """
    spark = ledger.sparkSession
    rows = ledger.where("event_ts IS NOT NULL").select(
        "record_id", "entity_key", "currency", "record_type", (F.col("amount") * 10_000).cast("long").alias("units"),
        wall_micros(F.col("event_ts")).alias("at"))
    refunds = rows.where("record_type = 'refund' AND units < 0").select(
        F.col("record_id").alias("refund_id"), "entity_key", "currency", (-F.col("units")).alias("units"), "at")
    invoices = rows.where("record_type = 'invoice' AND units > 0").select(
        F.col("record_id").alias("invoice_id"), "entity_key", "currency", "units", "at")
    out = work_dir(spark, "refund-matches")
    with work_dirs_removed(spark):
        matched, width = None, 0
        while width := _next_width(refunds, invoices, width, pairs):
            r, i = _in_cells(refunds, str(width), True).alias("r"), _in_cells(invoices, str(width), False).alias("i")
            fitting = (r.join(i, ["entity_key", "currency", "a", "t"])
                       .select("refund_id", "invoice_id", (F.col("i.units") - F.col("r.units")).alias("difference"),
                               (F.col("r.at") - F.col("i.at")).alias("apart"))
                       .where((F.col("difference") >= 0) & (F.col("difference") < width) & F.col("apart").between(0, WITHIN)))
            found = match_one_to_one(fitting, "refund_id", "invoice_id", RANK)
            matched = found if matched is None else matched.unionByName(found)
            refunds = refunds.join(found, "refund_id", "left_anti")
            invoices = invoices.join(found, "invoice_id", "left_anti")
        wanted = ledger.where("record_type = 'refund' AND amount < 0").select(F.col("record_id").alias("refund_id"))
        remaining = (F.col("difference").cast("decimal(19,0)") / 10_000).cast("decimal(18,4)")
        (wanted.join(matched, "refund_id", "left").select("refund_id", "invoice_id", remaining.alias("remaining"))
         .write.parquet(out))
    return spark.read.parquet(out)


def write_refund_matches(spark: SparkSession, root: str) -> DataFrame:
    """Write which invoice each refund of the corrected ledger pays back, and return the table as read back."""
    return match_refunds(write_corrected_ledger(spark, root))
