"""The pipeline from documents to packed sequences."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_pass_documents_on(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, root), "test-stage")
        assert out.schema.names == docs.schema.names, name
        assert 0 < out.count() and out.join(docs, "doc_id", "left_anti").count() == 0, name
        docs = out
    packed = corpus_pipeline.packed_sequences(spark, docs, root)
    assert packed.where("piece = 0").count() == docs.count()
    # Without documents, each stage gives none.
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus_pipeline.stored(docs.limit(0), "test-none"), root).count() == 0, name
