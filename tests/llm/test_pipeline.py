"""The corpus pipeline from documents to tokens, on a small folder of tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.limit(1).select(F.lit(10 ** 6).alias("doc_id"), F.lit(None), "lang", "source", F.lit(0)))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.staged(stage(spark, docs, folder), "test")
        assert docs.join(before, "doc_id", "left_anti").isEmpty()
        if name != "tokens":
            assert docs.columns == columns
        if name in ("toxicity", "near-duplicates"):
            assert 0.6 * before.count() < docs.count() <= before.count()
    assert docs.where("not exact").isEmpty() and docs.where("n_tokens > 0").count() > 100


def test_one_row_of_each_group_stays(spark):
    text, other = (" ".join(f"{x}{k}" for k in range(40)) for x in "ab")
    rows = [(2, text), (1, text), (1, text), (1, f"{text} end"), (1, other), (None, "c d e f g h"), (None, "c d e f g h"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 5 and {(1, other), (None, "c d e f g h"), (3, None), (4, "")} < set(kept)
    assert [k for k, x in kept if x and x.startswith(text)] == [1]
