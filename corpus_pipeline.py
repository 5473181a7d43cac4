"""Builds training sequences from raw documents: filter, deduplicate, pack.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written and read again
as the next stage's documents. The last stage returns where each document's tokens lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.llm import lines, packing, quality, repeats, simhash
from recordflow.sources.tables import read_table, work_dir, work_dirs_removed

STAGES = [
    ("quality classifier", quality.keep_good),
    ("line dedup", lines.drop_boilerplate),
    ("SimHash near-dedup", simhash.keep_one_of_each),
    ("substring dedup", repeats.remove_repeats),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``. Only the last stage's table stays."""
    packed = work_dir(spark, "packed")
    docs = read_table(spark, folder, "documents")
    with work_dirs_removed(spark):
        for name, stage in STAGES:
            staged = packed if name == STAGES[-1][0] else work_dir(spark, name.lower().replace(" ", "-"))
            with work_dirs_removed(spark):
                stage(spark, docs, folder).write.parquet(staged)
            docs = spark.read.parquet(staged)
    return docs
