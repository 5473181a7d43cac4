"""Row filters. Predicates are Column expressions, so Catalyst can push them to the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import anchored
from recordflow.functions.values import truthy


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_rows(df: DataFrame, pred: Column) -> DataFrame:
    """Keep rows where ``pred`` is true; NULL verdicts are dropped."""
    return df.where(pred)


def reject_rows(df: DataFrame, pred: Column) -> DataFrame:
    """Drop rows where ``pred`` is true; NULL verdicts are kept. Exact complement of filter_rows."""
    return df.where(~F.coalesce(pred, F.lit(False)))


def filter_equals(df: DataFrame, c: str | Column, value) -> DataFrame:
    """Keep rows whose column or computed value equals ``value``, with NULL equal to NULL."""
    return df.where(_col(c).eqNullSafe(F.lit(value)))


def filter_type(df: DataFrame, kind: str, type_col: str | Column = "_type") -> DataFrame:
    """Keep tagged rows of one kind, by an exact match of the discriminator column."""
    return df.where(_col(type_col).eqNullSafe(F.lit(kind)))


def drop_falsy(df: DataFrame, c: str) -> DataFrame:
    """Drop rows whose column is falsy: NULL, false, zero, empty text or an empty collection."""
    return df.where(truthy(F.col(c), df.schema[c].dataType))


def regex_match(
    df: DataFrame,
    c: str | Column,
    pattern: str,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose text matches ``pattern`` at its start, exposing the capture groups.

    ``groups`` names the output columns of groups 1, 2, ... The pattern uses Java syntax.
    """
    p = anchored(pattern)
    text = _col(c)
    out = df.where(text.rlike(p))
    for i, name in enumerate(groups or (), start=1):
        out = out.withColumn(name, F.regexp_extract(text, p, i))
    return out
