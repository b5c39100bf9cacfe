import os

import corpus_pipeline
from corpus_rows import odd_documents, stored_table
from tradelake.llm.text import staged


def test_every_stage_takes_odd_and_missing_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for docs in (odd_documents(spark), odd_documents(spark).filter("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = staged(stage(spark, docs, tables), "stage")
            assert kept.columns == docs.columns, name
            docs = kept
        corpus_pipeline.STAGES[-1][1](spark, docs, tables).count()


def test_the_pipeline_packs_clean_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    labels = {r.doc_id: r.quality for r in stored_table(spark, "labels").collect()}
    good, poor = ([d for d, q in labels.items() if q == x] for x in (1, 0))
    assert len([d for d in poor if d in packed]) <= 0.1 * len(poor) + 1 and len([d for d in good if d in packed]) >= 0.6 * len(good)
