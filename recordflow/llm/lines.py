"""Line deduplication: remove boilerplate that many sites share.

A line is boilerplate if it stands on at least ``min_sites`` different sites. HyperLogLog sketches
count the sites of every line; Spark merges them as it aggregates, so the most common line costs
no more than any other. Only lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.tables import read_table

LG_K = 10  # 1,024 registers: a relative standard error of about 3.3%
ERRORS = 4  # standard errors around the threshold that are counted exactly
RELATIVE_ERROR = 1.04 / 2 ** (LG_K / 2)


def row_key(*columns: str) -> Column:
    """64-bit key of a row. Rows that are equal in these columns share it; nulls are allowed."""
    return F.xxhash64(*columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_new_text(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Documents with the texts that ``change`` gives them, and ``n_chars`` to match.

    All other columns stay as they are, also those named like a column that ``change`` adds.
    """
    others = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars")))
    changed = change(docs.select("doc_id", "source", "text", others.alias("others")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*((new[c] if c in new else F.col("others")[c]).cast(docs.schema[c].dataType).alias(c)
                            for c in docs.columns))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Of rows ``(line, site, id)``, the lines on at least ``min_sites`` sites.

    Returns ``line`` and ``keeper``, the smallest id it occurs with. Null sites don't count.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", LG_K)).alias("sites"),
        F.min("id").alias("keeper"))
    margin = ERRORS * RELATIVE_ERROR * min_sites
    likely = spread.where(F.col("sites") >= min_sites - margin)
    near = likely.where(F.col("sites") < min_sites + margin)
    exact = (lines.join(near.select("line"), "line", "left_semi")
             .where("site IS NOT NULL").select("line", "site").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites))
    return (likely.where(F.col("sites") >= min_sites + margin).select("line", "keeper")
            .unionByName(near.join(exact, "line", "left_semi").select("line", "keeper")))


def drop_shared_lines(docs: DataFrame, text: str = "text", site: str = "source", doc_id: str = "doc_id",
                      min_sites: int = 10) -> DataFrame:
    """Remove lines that stand on many sites; adds ``n_lines`` and ``n_removed``.

    Lines are compared without surrounding blanks, whatever their length. Lines of white space only
    stay, since they part paragraphs. Each removed line stays in the document with the smallest id
    that has it, so no text leaves the corpus altogether; where all its ids are null it stays
    everywhere.

    A null text stays null, with no lines. Rows that repeat an id and text are treated alike.
    Columns named like a result column are replaced.
    """
    row, drop = free_name(docs, "__row"), free_name(docs, "__drop")
    rows = docs.withColumn(row, row_key(doc_id, text))
    split = F.split(F.col(text), "\n")
    lines = (rows.select(F.col(row).alias("row"), F.col(doc_id).alias("id"), F.col(site).cast("string").alias("site"),
                         F.posexplode(split).alias("pos", "raw"))
             .withColumn("raw", F.trim("raw"))
             .where(F.col("raw").rlike(r"(?U)\S"))
             .select("row", "id", "site", "pos", F.xxhash64("raw").alias("line")))
    marks = (lines.join(shared_lines(lines.select("line", "site", "id"), min_sites), "line")
             .where("id IS NULL AND keeper IS NOT NULL OR id != keeper")
             .groupBy(F.col("row").alias(row)).agg(F.collect_set("pos").alias(drop)))
    kept = F.array_join(F.filter(split, lambda _, i: ~F.array_contains(drop, i)), "\n")
    return (rows.join(marks, row, "left")
            .withColumns({"n_lines": F.coalesce(F.size(split), F.lit(0)),
                          "n_removed": F.coalesce(F.size(drop), F.lit(0)),
                          text: F.when(F.col(drop).isNull(), F.col(text)).otherwise(kept)})
            .drop(row, drop))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines it shares with ten or more sites."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents with their shared boilerplate lines removed."""
    return with_new_text(docs, drop_shared_lines)
