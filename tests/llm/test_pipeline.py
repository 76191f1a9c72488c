"""The corpus pipeline on a sample corpus: every stage acts and leaves clean documents alone."""

import os

import corpus_pipeline
from repaycast.llm.common import read_corpus
from repaycast.llm.decontaminate import mark_contamination


def test_stages(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_corpus(spark, data_dir, "documents")
    mixed = corpus_pipeline.run(spark, data_dir)
    assert mixed.columns == [*docs.columns, "pass", "weight", "position"]
    kept = mixed.select("doc_id", "text").distinct()
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert mark_contamination(kept, read_corpus(spark, data_dir, "benchmark")).where("contamination.contaminated").isEmpty()
