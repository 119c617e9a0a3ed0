"""The corpus pipeline over the smallest sample tables."""

import corpus_pipeline
from tests.conftest import data_dir


def test_pipeline_runs_and_keeps_most_documents(spark):
    tokens = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert tokens.columns == ["doc_id", "source", "n_tokens", "ids"]
    assert tokens.select("doc_id").distinct().count() > 80
