"""Per-group operators: first matches, existence tests, positional heads and tails.

A group stands for an ordered list: ``by`` names the group columns and ``order`` the
columns that order rows inside a group (unique within the group). Aggregates run with
map-side partial aggregation and first-row searches with a partial per-group limit before
the shuffle, so a group holding a large share of all rows is reduced on every map task
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.values import truthy


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(o) for o in order])


def first_truthy(
    df: DataFrame,
    c: str,
    by: Sequence[str],
    order: Sequence[str],
    default=None,
    where: Column | None = None,
    out: str | None = None,
) -> DataFrame:
    """Per group, the first truthy value of ``c`` in ``order``, else ``default``.

    A ``where`` predicate replaces the truthiness test, so the result may then be falsy.
    Every group present in ``df`` gets a row.
    """
    test = where if where is not None else truthy(F.col(c), df.schema[c].dataType)
    test = F.coalesce(test, F.lit(False))
    picked = F.min_by(F.col(c), F.when(test, _order_struct(order)))
    value = F.when(F.count_if(test) > 0, picked).otherwise(F.lit(default).cast(df.schema[c].dataType))
    return df.groupBy(*by).agg(value.alias(out or c))


def not_empty(df: DataFrame, by: Sequence[str], where: Column | None = None, out: str = "flag") -> DataFrame:
    """Per group, whether at least one row (matching ``where``) exists; groups without one get false."""
    test = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
    return df.groupBy(*by).agg((F.count_if(test) > 0).alias(out))


def only_one(df: DataFrame, by: Sequence[str], where: Column | None = None, out: str = "flag") -> DataFrame:
    """Per group, whether exactly one row (matching ``where``) exists; duplicates count."""
    test = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
    return df.groupBy(*by).agg((F.count_if(test) == 1).alias(out))


def first_rows(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, columns as in ``df``.

    A ranked window filtered on its rank: Spark plans it with a per-task group limit before
    the shuffle, so a group holding a large share of the rows sends at most ``n`` rows per
    map task. Columns that later steps do not use are pruned from the scan.
    """
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")



def last_row_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per group: the row with the largest ``order`` values, columns as in ``df``."""
    rest = [c for c in df.columns if c not in by]
    key = F.struct(*_cols(order))
    picked = df.groupBy(*by).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), key).alias("_r"))
    return picked.select(*[F.col(c) if c in by else F.col("_r")[c].alias(c) for c in df.columns])


def find_first(df: DataFrame, pred: Column, by: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Per group, the first row that matches ``pred``, even a falsy one; no row when none matches."""
    return first_rows(df.where(pred), by, order, 1)


def find_first_truthy(
    df: DataFrame, c: str, pred: Column, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Per group, the first row that matches ``pred`` and whose ``c`` is truthy."""
    return find_first(df, pred & truthy(F.col(c), df.schema[c].dataType), by, order)


def find_by_type(
    df: DataFrame,
    kind: str,
    by: Sequence[str],
    order: Sequence[str | Column],
    type_col: str | Column = "_type",
) -> DataFrame:
    """Per group, the first row of one kind."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    return find_first(df, t.eqNullSafe(F.lit(kind)), by, order)


def rest_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str], key: str | None = None
) -> DataFrame:
    """Every row after the first of its group; a group of one row gives nothing.

    With a unique ``key`` column, the first row of each group is found with a per-group
    limit and removed by an anti join on ``key``, which spreads evenly however large a group
    is. Without one, a ranked window is used.
    """
    if key is None:
        w = Window.partitionBy(*by).orderBy(*_cols(order))
        return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1).drop("_rn")
    cols = list(dict.fromkeys([*by, *order, key]))
    heads = first_rows(df.select(*cols), by, order, 1).select(key)
    return df.join(heads, on=key, how="left_anti").select(*df.columns)


def head_tail(
    df: DataFrame,
    c: str,
    by: Sequence[str],
    order: Sequence[str],
    tail_col: str | None = None,
    head_out: str = "head",
    tail_out: str = "tail",
) -> DataFrame:
    """Per group, the first truthy ``c`` (head) and the values after the first position (tail).

    One aggregate computes both, so the table is shuffled once. The tail is an array per
    group by definition, so each group's tail is built by one task.
    """
    tail_src = tail_col or c
    test = F.coalesce(truthy(F.col(c), df.schema[c].dataType), F.lit(False))
    ordered = F.array_sort(F.collect_list(F.struct(_order_struct(order).alias("o"), F.col(tail_src).alias("v"))))
    return df.groupBy(*by).agg(
        F.min_by(F.col(c), F.when(test, _order_struct(order))).alias(head_out),
        ordered.alias("_a"),
    ).select(
        *by, head_out,
        F.transform(F.slice(F.col("_a"), 2, F.greatest(F.size("_a") - 1, F.lit(0))), lambda x: x["v"]).alias(tail_out),
    )


def next_in_order(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket: Column,
    has_next: str | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same group in ``order``, NULL for the last.

    ``bucket`` must not decrease along ``order`` within a group (for instance a sequence number
    divided by a constant). Rows are windowed per (group, bucket), so a group holding a large
    share of all rows is spread over many tasks; the last row of each bucket takes the first
    value of the group's next non-empty bucket from a small per-bucket summary. With
    ``has_next``, a boolean column tells whether a next row exists.
    """
    d = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*by, "_bk").orderBy(*[F.col(o) for o in order])
    d = d.withColumns({
        "_nx": F.lead(F.col(value)).over(w),
        "_last": F.lead(F.lit(True)).over(w).isNull(),
    })
    heads = d.groupBy(*by, "_bk").agg(F.min_by(F.col(value), _order_struct(order)).alias("_first"))
    wb = Window.partitionBy(*by).orderBy("_bk")
    heads = heads.select(*by, "_bk", F.lead("_first").over(wb).alias("_nb"),
                         F.lead(F.lit(True)).over(wb).isNotNull().alias("_has_nb"))
    j = d.join(heads, [*by, "_bk"], "left")
    cols = {out: F.when(F.col("_last"), F.col("_nb")).otherwise(F.col("_nx"))}
    if has_next:
        cols[has_next] = ~F.col("_last") | F.col("_has_nb")
    return j.withColumns(cols).drop("_bk", "_nx", "_last", "_nb", "_has_nb")


def running_offset(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weight: Column,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows before each row of its group in ``order``.

    ``bucket`` must not decrease along ``order`` within a group. Running sums are windowed per
    (group, bucket), so a group holding a large share of all rows is spread over many tasks;
    a small table of bucket totals per group gives each bucket its starting offset.
    """
    d = df.withColumns({"_bk": bucket, "_w": F.coalesce(weight, F.lit(0))})
    w = Window.partitionBy(*by, "_bk").orderBy(*[F.col(o) for o in order]).rowsBetween(
        Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.coalesce(F.sum("_w").over(w), F.lit(0)))
    totals = d.groupBy(*by, "_bk").agg(F.sum("_w").alias("_t"))
    wb = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(*by, "_bk", F.coalesce(F.sum("_t").over(wb), F.lit(0)).alias("_base"))
    return (d.join(base, [*by, "_bk"])
             .withColumn(out, F.col("_base") + F.col("_local"))
             .drop("_bk", "_w", "_local", "_base"))

