"""Composition: concatenating tables and chaining transformations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Step = Callable[[DataFrame], DataFrame]


def concat_tables(dfs: Sequence[DataFrame], batch_col: str | None = None) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates.

    Missing columns are filled with NULL. With ``batch_col``, each row records the position
    of its input table, so the input order can be recovered. No shuffle is involved.
    """
    if not dfs:
        raise ValueError("concat_tables needs at least one table")
    parts = [d.withColumn(batch_col, F.lit(i)) if batch_col else d for i, d in enumerate(dfs)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def chain(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply transformations left to right; no steps return the input unchanged."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)
