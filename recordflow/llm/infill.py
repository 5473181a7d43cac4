"""Fill-in-the-middle: cut texts in three and move the middle to the end.

A model that reads prefix and suffix first learns to write what belongs between them. One match of
``(unit)*`` over a text keeps every repetition of its group, so the ends of the repetitions give the
number of units and both places to cut at. Only those numbers come back from Python; Spark cuts the
texts itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.tables import read_table

CODE_POINT = r"(?s:.)"
MARKS = ("<P>", "<S>", "<M>")  # stand before prefix, suffix and middle
STRETCH = 1_000_000  # characters matched at once; bounds what a match of a very long text remembers

CUTS = "n long, prefix_chars long, middle_chars long"


def unit_ends(text: str, unit: str = CODE_POINT, stretch: int = STRETCH) -> np.ndarray | None:
    """Where each unit of the text ends; None if the text isn't a sequence of units."""
    if len(text) <= stretch:
        found = regex.fullmatch(f"({unit})*", text)
        return None if found is None else np.array(found.ends(1), dtype=np.int64)
    some, ends, at = regex.compile(f"({unit}){{1,{stretch}}}+"), [], 0
    while at < len(text):
        found = some.match(text, at)
        if found is None or found.end() == at:
            return None
        ends.append(np.array(found.ends(1), dtype=np.int64))
        at = found.end()
    return np.concatenate(ends)


def cut(text: str, first: int, second: int, unit: str = CODE_POINT) -> tuple[int | None, int | None, int | None]:
    """Number of units, and the characters of prefix and middle; ``first`` and ``second`` choose the cuts."""
    ends = unit_ends(text, unit)
    if ends is None:
        return None, None, None
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    start, stop = (int(ends[i - 1]) if i else 0 for i in (low, high))
    return len(ends), start, stop - start


def _draw(digest: Column, place: int) -> Column:
    """The ``place``-th group of eight hexadecimal digits, as a number."""
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = CODE_POINT, percent: int = 90,
                   suffix_first: int = 20, seed: int = 1, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, and of those ``suffix_first`` percent begin with the
    suffix (form ``spm``), the others with the prefix (``psm``). The rest is ``plain``: its output is
    the text. Seed and key alone decide, so repeated rows get equal results, and so does a task that
    runs again. Texts that are empty, hold one of the marks or aren't made of units
    (then ``n`` is null) stay plain. A null text counts as empty, a null key as an empty one. Columns
    named like a result are replaced.
    """
    @F.pandas_udf(CUTS)
    def cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        found = [cut(x, a, b, unit) for x, a, b in zip(texts, first, second)]
        return pd.DataFrame(found, columns=["n", "prefix_chars", "middle_chars"]).astype("Int64")

    before, after, between = map(F.lit, marks)
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    marked = whole.contains(before) | whole.contains(after) | whole.contains(between)
    at = F.col("__cuts")
    form = (F.when((whole == "") | marked | at.n.isNull() | (_draw(digest, 2) % 100 >= percent), "plain")
            .when(_draw(digest, 3) % 100 < suffix_first, "spm").otherwise("psm"))
    prefix = F.concat(before, F.left(whole, at.prefix_chars.cast("int")))
    middle = F.concat(between, F.substring(whole, (at.prefix_chars + 1).cast("int"), at.middle_chars.cast("int")))
    suffix = F.concat(after, F.substring(whole, (at.prefix_chars + at.middle_chars + 1).cast("int"), F.length(whole)))
    moved = F.col("__form") != "plain"
    rows = docs.withColumn("__cuts", cuts(whole, _draw(digest, 0), _draw(digest, 1))).withColumn("__form", form)
    return rows.withColumns({
        "output": F.when(F.col("__form") == "psm", F.concat(prefix, suffix, middle))
                   .when(F.col("__form") == "spm", F.concat(suffix, prefix, middle)).otherwise(whole),
        "n": at.n, "form": F.col("__form"),
        "prefix_chars": F.when(moved, at.prefix_chars), "middle_chars": F.when(moved, at.middle_chars),
    }).drop("__cuts", "__form")


def restored(output: str, form: str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, "|".join(rf"\Q{x}\E" for x in marks), -1)
    prefix, suffix = (F.when(F.col(form) == "psm", parts[i]).otherwise(parts[3 - i]) for i in (1, 2))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, parts[3], suffix))


def document_infill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the output and of the
    text restored from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored("output", "form").cast("binary"), 256).alias("restored_sha256"))
