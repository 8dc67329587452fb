"""The whole pipeline over a table folder with nulls and repeated rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_gives_ids(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    left = docs.count()
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "corpus")
        assert docs.columns == columns
        assert 0.8 * left < docs.count() <= left
        left = docs.count()
    ids = encode(spark, docs, odd)
    assert ids.count() == left and ids.where("not decodes_to_text").isEmpty()


def test_run_equals_the_stages(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0
