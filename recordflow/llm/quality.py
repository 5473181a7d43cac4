"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow decision trees propose rules: every path from a root to a node is a conjunction of
conditions on the statistics. A lasso logistic regression weighs the rules and drops most of them.
What is left is compiled into one Spark column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.results import barrier
from recordflow.sources.tables import read_table, work_dir

SAMPLE = 20_000  # labelled rows to learn from, at most
TREES = 12
DEPTH = 3
LASSO = 0.001
ACCEPT = 0.7  # documents with a lower score are rejected

CONDITION = re.compile(r"(\s*)(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def text_statistics(text: str) -> dict[str, Column]:
    """Shares and means that tell prose from junk. A null text counts as empty."""
    x = F.coalesce(F.col(text), F.lit(""))
    chars = F.greatest(F.length(x), F.lit(1))
    words = F.split(x, " ")
    count = F.size(words)
    return {
        "symbols": F.regexp_count(x, F.lit(r"[#$%&*|!<>{}=\\^~_]")) / chars,
        "capitals": F.regexp_count(x, F.lit(r"\p{Lu}")) / chars,
        "stutter": F.regexp_count(x, F.lit(r"(?<!\S)(\S++)(?=\s\1(?!\S))")) / count,
        "distinct": F.size(F.array_distinct(words)) / count,
        "word_length": chars / count,
        "line_length": chars / (F.regexp_count(x, F.lit("\n")) + 1),
        "log_words": F.log(count.cast("double")),
    }


def tree_rules(description: str) -> list[tuple[tuple[int, str, float], ...]]:
    """All paths of the trees in a model's description, as ``(feature, comparison, value)`` conditions."""
    rules, path = {}, []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree"):
            path = []
        elif found := CONDITION.match(line):
            depth, _, feature, sign, value = found.groups()
            path = [x for x in path if x[0] < len(depth)] + [(len(depth), (int(feature), sign, float(value)))]
            rules[tuple(sorted({x for _, x in path}))] = True
    return list(rules)


def rule_column(rule: tuple[tuple[int, str, float], ...], names: list[str]) -> Column:
    """1 where every condition holds, else 0."""
    held = F.lit(True)
    for feature, sign, value in rule:
        x = F.col(names[feature])
        held = held & (x <= value if sign == "<=" else x > value)
    return held.cast("double")


def fit_rules(labelled: DataFrame, names: list[str], label: str = "label") -> Column:
    """Score column, from 0 to 1, learned from statistics ``names`` and a label of 0 or 1.

    Without rows of both labels the score is the share of label 1, or 0.5 if there are no rows.
    """
    counts = {int(k): n for k, n in labelled.groupBy(label).count().collect()}  # two rows
    if len(counts) < 2:
        return F.lit(float(next(iter(counts), 0.5)))
    vector = labelled.select(F.col(label).cast("double").alias("label"), *names,
                             array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=1).fit(vector)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return F.lit(counts[1] / sum(counts.values()))
    told = vector.select("label", array_to_vector(F.array(*(rule_column(r, names) for r in rules))).alias("features"))
    model = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60).fit(told)
    total = F.lit(float(model.intercept))
    for rule, weight in zip(rules, model.coefficients.toArray()):
        if weight and math.isfinite(weight):
            total = total + float(weight) * rule_column(rule, names)
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "quality") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    A quarter of the ids, by checksum, is held out: their labels are never used. The model learns
    from at most ``SAMPLE`` of the other labelled rows and sees only statistics of the text. Null
    labels are ignored, null ids are never held out, null texts count as empty, and repeated rows
    each get a score.
    """
    statistics = text_statistics(text)
    staged = work_dir(docs.sparkSession, "statistics")
    docs.select(F.col(doc_id).alias("doc_id"), *(c.alias(n) for n, c in statistics.items())).write.parquet(staged)
    rows = docs.sparkSession.read.parquet(staged).withColumn("held_out", held_out("doc_id"))
    labels = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label"))
    return (rows.withColumn("score", learned_score(rows, labels, list(statistics)))
            .select("doc_id", "held_out", "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")))


def held_out(doc_id: str) -> Column:
    """Whether a document's label must not be learned from: true for a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learned_score(rows: DataFrame, labels: DataFrame, names: list[str]) -> Column:
    """Score column over the statistics ``names``, learned from those of ``rows`` that have a label."""
    known = labels.where("label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    staged = work_dir(rows.sparkSession, "labelled")
    (rows.where(~held_out("doc_id")).select("doc_id", *names).join(known, "doc_id")
     .orderBy(F.xxhash64("doc_id"), *names).limit(SAMPLE).write.parquet(staged))
    return fit_rules(rows.sparkSession.read.parquet(staged), names)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents that the quality classifier accepts.

    Every row is judged by its own text, whatever its id.
    """
    statistics = text_statistics("text")
    measured = docs.select("doc_id", F.struct(*docs.columns).alias("given"), *(c.alias(n) for n, c in statistics.items()))
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    score = learned_score(measured, labels, list(statistics))
    # Behind a barrier, the statistics aren't worked out anew for every rule that reads them.
    return barrier(measured.withColumn("good", score >= ACCEPT), "good").where("good").select("given.*")
