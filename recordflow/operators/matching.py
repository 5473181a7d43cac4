"""One-to-one matching of rows that several partners would fit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.sources.tables import work_dir


def match_one_to_one(pairs: DataFrame, left: str, right: str, rank: Sequence[str]) -> DataFrame:
    """The pairs that are matched if, going down the ranking, each is taken whose sides are both still free.

    ``rank`` names the columns to rank by, smallest first; no two pairs may be equal in all of them. Each
    round takes every pair that is the best for both of its sides, wherever it stands in the ranking, and
    then drops the pairs that lost a side. That gives the same matches as going down one by one.
    """
    spark = pairs.sparkSession
    order = F.struct(*rank)

    def best(side: str) -> Column:
        return order == F.min(order).over(Window.partitionBy(side))

    rounds = []
    while not rounds or not pairs.isEmpty():
        rounds.append(work_dir(spark, "matching"))
        pairs.withColumn("_taken", best(left) & best(right)).write.parquet(rounds[-1])
        marked = spark.read.parquet(rounds[-1])
        taken = marked.where("_taken")
        pairs = marked.where("NOT _taken").drop("_taken")
        for side in (left, right):
            pairs = pairs.join(taken.select(side), side, "left_anti")
    return spark.read.parquet(*rounds).where("_taken").drop("_taken")
