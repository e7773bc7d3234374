"""The pipeline's decisions take effect, and clean documents reach its end."""

import os

import corpus_pipeline
from mercata.llm.personal_data import find_spans


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    kept, ids = docs, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, sf001), "stage")
        assert kept.schema.names == docs.columns
        after = {r.doc_id for r in kept.collect()}
        assert after <= ids and len(after) > 0.75 * len(ids), name
        ids = after
    assert not any(find_spans(r.text) for r in kept.collect())
    assert {r.doc_id for r in corpus_pipeline.run(spark, sf001).collect()} == ids
