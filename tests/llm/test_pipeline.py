"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from recordflow.llm import quality, repeats, simhash
from recordflow.sources.tables import read_table


def test_stages_keep_the_columns_and_only_drop_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == docs.columns
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        assert 0.6 * docs.count() < after.count() <= docs.count(), name
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_one_copy_of_repeated_rows_keeps_its_text(spark):
    # Invented texts of 60 words.
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcde")
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (2, c), (3, d), (None, e), (4, a), (4, d)]
    docs = spark.createDataFrame([(i, x, "s", len(x)) for i, x in rows], "doc_id long, text string, source string, n_chars long")
    once = simhash.keep_one_of_each(spark, docs, "").cache()
    left = repeats.remove_repeats(spark, once, "").collect()
    assert sorted((r.text, r.doc_id) for r in left) == [(a, 1), (b, None), (c, 2), (d, 3), (e, None)]
    assert simhash.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_quality_stage_judges_rows_not_ids(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs, labels = (read_table(spark, folder, x) for x in ("documents", "labels"))
    texts = {q: docs.join(labels.where(f"quality = {q}"), "doc_id").orderBy("doc_id").first().text for q in (0, 1)}
    rows = [(None, texts[0]), (None, texts[1]), (10**9, texts[0]), (10**9, texts[1])]
    # Two ids of the rows are null, and two are the same.
    added = spark.createDataFrame([(i, x, "en", "s", len(x)) for i, x in rows], docs.schema)
    kept = quality.keep_good(spark, docs.union(added), folder).where("doc_id IS NULL OR doc_id = 1000000000").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, texts[1]), (10**9, texts[1])]


def test_stages_keep_columns_of_any_name(spark, data_root):
    clashing = ["__row", "__drop", "__print", "__starts", "__out", "others", "n_lines", "n_removed", "kept", "n_words", "symbols"]
    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    docs = docs.select("*", *(F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in clashing))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(data_root / "sf0.001")).cache()
        assert after.columns == docs.columns and after.count() > 0.6 * docs.count()
        assert after.where(" OR ".join(f"`{c}` IS DISTINCT FROM concat('{c} ', doc_id)" for c in clashing)).count() == 0, name
        assert after.where("n_chars IS DISTINCT FROM length(text)").count() == 0


def test_removed_passages_leave_line_breaks(spark):
    passage = " ".join(f"p{i}" for i in range(40))  # invented, as are the lines around it
    texts = [f" one\n\ntwo {passage}\nthree\tfour ", f"{passage}\nfive", "six\nseven"]
    docs = spark.createDataFrame([(i, x, "s", len(x)) for i, x in enumerate(texts)], "doc_id long, text string, source string, n_chars int")
    left = {r.doc_id: r.text for r in repeats.remove_repeats(spark, docs, "").collect()}
    assert left == {0: " one\n\ntwo three\tfour ", 1: "five", 2: "six\nseven"}


def test_only_the_packed_table_stays(spark, data_root):
    base = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")) / "recordflow"
    before = set(base.glob("*")) if base.exists() else set()
    packed = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert [p.name.split("-")[0] for p in set(base.glob("*")) - before] == ["packed"] and packed.count() > 0
