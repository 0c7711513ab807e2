"""The corpus pipeline over a whole small table folder."""

import os

import corpus_pipeline
from pricewake.llm.tables import DOCUMENT_COLUMNS, materialize, read_table


def test_each_stage_works_on_what_the_one_before_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, folder), "test")
        assert kept.columns == list(DOCUMENT_COLUMNS)
        assert 0 < kept.count() <= docs.count()
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()
        docs = kept
    stored = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert sorted(r.doc_id for r in stored.collect()) == sorted(r.doc_id for r in docs.select("doc_id").collect())
