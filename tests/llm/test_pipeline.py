"""The corpus pipeline on the small sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from ortsblick.llm.shared import stored, table


def test_every_stage_keeps_the_columns_and_most_documents(spark, sf001):
    docs = table(spark, sf001, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        after = stored(stage(spark, docs, sf001), "stage")
        assert after.columns[:len(docs.columns)] == docs.columns or name == "subwords"
        assert after.count() > 0.7 * docs.count() and {r.doc_id for r in after.select("doc_id").collect()} <= ids
        docs = after
    assert "token_ids" in docs.columns


def test_stages_take_odd_rows_and_empty_tables(spark, sf001):
    """Rows without text, source or language pass all stages; one of two copies goes; no rows give no rows."""
    docs = table(spark, sf001, "documents")
    first = docs.agg(F.max("doc_id")).first()[0] + 1
    words = "A quiet walk along the canal ends at the old mill, where bread is baked every morning before six."
    texts = [None, "", " \n\t", words, words, "word " * 60_000, "no source"]
    odd = spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    mixed = docs.unionByName(odd, allowMissingColumns=True)
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf001).count() == 0, name
        mixed = stored(stage(spark, mixed, sf001), "stage")
        left = {r.doc_id - first for r in mixed.where(F.col("doc_id") >= first).select("doc_id").collect()}
        if name == "toxicity":
            assert left == set(range(len(texts)))
        if name == "near duplicates":
            assert {0, 1, 2, 3, 5, 6} <= left and 4 not in left
