"""Empty tables for every operator that has no such test beside it, and the whole pipeline on odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticketscope.llm import fingerprints, licenses, pii, quality, simhash, topk, toxicity


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(60)] + [(61, None, None), (3, 1, 1), (3, 1, 1)], "doc_id long, quality int, toxic int")


def test_operators_on_empty_tables(spark, no_docs, labels):
    assert quality.score_documents(no_docs, labels).count() == 0
    assert simhash.near_duplicates(no_docs, words=3, bits=3).count() == 0
    assert simhash.keep_one_of_each(no_docs, words=3, bits=3).count() == 0
    assert no_docs.select(fingerprints.fingerprint_versions(F.col("text"), F.col("text"))).count() == 0
    assert toxicity.drop_toxic(no_docs, toxicity.learn(no_docs, labels)).count() == 0
    assert licenses.scan_licences(no_docs).count() == 0
    assert pii.mask_personal_data(no_docs).count() == 0
    vectors = topk.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert topk.top_products(vectors, vectors, k=3).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies")
def test_pipeline_on_odd_and_on_no_rows(spark, docs, no_docs, labels, scratch_dir):
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept.count(), stage(spark, kept, scratch_dir).checkpoint()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns and kept.count() > 0, name
        if name == "drop_near_duplicates":
            # Texts 3, 60 and 61 are equal; of null, empty and blank ones one stays.
            assert before - kept.count() >= 4 and kept.where("doc_id in (3, 60, 61)").count() == 1
    assert kept.where("length > 2048").isEmpty()
    for name, table in (("some", docs), ("none", no_docs)):
        folder = f"{scratch_dir}/{name}"
        table.write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        assert (corpus_pipeline.run(spark, folder).count() > 0) == (name == "some")
