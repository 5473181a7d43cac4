"""Toxicity: how severe the abuse in a text is, by cumulative-link ordinal regression.

One weight for each indicative word gives a text a position on a scale of severity, and ordered
thresholds cut the scale into grades. All thresholds share the weights. The result is the expected
grade. Words are chosen by how unevenly they fall on toxic and other texts.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.tables import read_table, work_dir

SAMPLE = 20_000  # labelled texts to learn from, at most
WORDS = 1_000  # indicative words, at most
UNEVEN = 25.0  # chi-squared from which a word is indicative
RIDGE = 1e-4

WORD = re.compile(r"\w+")


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds for grades from 0: P(grade > k) = sigmoid(x w - threshold k)."""
    top = int(grade.max(initial=0))
    above = np.array([(grade > k).mean() for k in range(top)]).clip(1e-6, 1 - 1e-6)
    first = np.log((1 - above) / above)
    gaps = np.log(np.maximum(np.diff(first), 1e-2))
    value = np.concatenate([np.zeros(x.shape[1]), first[:1], gaps])
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    n, width = x.shape
    ends = np.arange(top + 1)
    for step in range(1, steps + 1):
        weights, thresholds = value[:width], np.cumsum(np.concatenate([value[width:width + 1], np.exp(value[width + 1:])]))
        over = sigmoid((x @ weights)[:, None] - thresholds)
        slope = over * (1 - over)
        # The grade's probability lies between those of exceeding the threshold below it and its own.
        full, flat = np.column_stack([np.ones(n), over, np.zeros(n)]), np.column_stack([np.zeros(n), slope, np.zeros(n)])
        rows = np.arange(n)
        chance = np.maximum(full[rows, grade] - full[rows, grade + 1], 1e-12)
        lower, upper = flat[rows, grade] / chance, flat[rows, grade + 1] / chance
        to_weights = -(x.T @ (lower - upper)) / n + RIDGE * weights
        to_thresholds = np.array([lower[grade == k + 1].sum() - upper[grade == k].sum() for k in ends[:-1]]) / n
        later = np.cumsum(to_thresholds[::-1])[::-1]  # a gap moves all thresholds behind it
        slope_all = np.concatenate([to_weights, later[:1], later[1:] * np.exp(value[width + 1:])])
        mean = 0.9 * mean + 0.1 * slope_all
        spread = 0.999 * spread + 0.001 * slope_all ** 2
        value = value - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return value[:width], np.cumsum(np.concatenate([value[width:width + 1], np.exp(value[width + 1:])]))


def severity_grades(hits: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """0 for texts that aren't toxic; 1, or 2 if they have more indicative words than the median toxic text."""
    middle = np.median(hits[toxic]) if toxic.any() else 0
    return np.where(toxic, 1 + (hits > middle), 0)


def fit_words(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str):
    """Indicative words with their weights, and the thresholds."""
    picked = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(label).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(SAMPLE))

    @F.pandas_udf("array<string>")
    def words_of(texts: pd.Series) -> pd.Series:
        return pd.Series([list(distinct_words(x)) for x in texts], dtype=object)

    staged = work_dir(docs.sparkSession, "labelled")
    (docs.select(F.col(doc_id).alias("doc_id"), text).join(F.broadcast(picked), "doc_id")  # SAMPLE rows at most
     .select("doc_id", "toxic", words_of(text).alias("words")).write.parquet(staged))
    rows = docs.sparkSession.read.parquet(staged)
    n, bad = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < n:
        return [], np.zeros(0), np.zeros(0)
    with_word, toxic = F.col("n"), F.col("toxic")
    expected = with_word * (bad / n)
    uneven = (toxic - expected) ** 2 / expected / (1 - bad / n) / (1 - with_word / (n + 1))
    chosen = (rows.select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
              .select("word", uneven.alias("uneven"), (toxic > expected).alias("more")).where(F.col("uneven") >= UNEVEN)
              .orderBy(F.desc("uneven"), "word").limit(WORDS).toPandas())
    words = chosen["word"].tolist()
    has = F.array_intersect("words", F.array(*map(F.lit, words)).cast("array<string>"))
    table = rows.select("toxic", has.alias("words")).toPandas()
    place = {w: i for i, w in enumerate(words)}
    x = np.zeros((len(table), len(words)))
    for i, found in enumerate(table["words"]):
        x[i, [place[w] for w in found]] = 1
    hits = x @ chosen["more"].to_numpy(float) if words else np.zeros(len(x))
    weights, thresholds = fit_ordinal(x, severity_grades(hits, table["toxic"].to_numpy() > 0))
    return words, weights, thresholds


def severity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
             label: str = "toxic") -> DataFrame:
    """``doc_id``, expected ``severity`` from 0 to 2, and whether the text is ``toxic``.

    The model learns from at most ``SAMPLE`` labelled texts. Null labels are ignored, null texts
    count as empty, and repeated rows each get a result. Without labels of both kinds every
    severity is 0.
    """
    words, weights, thresholds = fit_words(docs, labels, doc_id, text, label)
    weight = dict(zip(words, weights.tolist()))

    @F.pandas_udf("severity double, toxic boolean")
    def graded(texts: pd.Series) -> pd.DataFrame:
        # Sorted, as sums depend on the order.
        total = np.array([sum(weight[w] for w in sorted(distinct_words(x) & weight.keys())) for x in texts], float)
        over = sigmoid(total[:, None] - thresholds)
        likely = over[:, 0] >= 0.5 if len(thresholds) else np.zeros(len(total), bool)
        return pd.DataFrame({"severity": over.sum(axis=1), "toxic": likely})

    return (docs.select(F.col(doc_id).alias("doc_id"), graded(text).alias("out"))
            .select("doc_id", "out.severity", "out.toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of abuse in every document."""
    return severity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
