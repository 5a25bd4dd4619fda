"""Stages of the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("label", [None, "en", "und"])
def test_only_texts_without_a_letter_go(spark, odd_documents, label):
    documents = odd_documents.withColumn("lang", F.lit(label).cast("string"))
    kept = corpus_pipeline.identify_language(spark, documents, "")
    assert kept.columns == documents.columns
    expected = [(r.doc_id, r.text, label) for r in documents.collect() if any(c.isalpha() for c in r.text or "")]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.text, r.lang)) for r in kept.collect())


def test_columns_named_like_the_stages_own_stay(spark, odd_documents):
    own = {"mix": 7, "predicted": 8, "copies": 9, "row": 10, "n": 11}
    documents = odd_documents.select("*", *[F.lit(value).alias(name) for name, value in own.items()])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, "")
        assert kept.columns == documents.columns
        assert {tuple(r) for r in kept.select(*own).collect()} == {tuple(own.values())}


def test_run_packs_what_all_stages_keep(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    docs = odd_documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in pieces} == kept and kept.isdisjoint({1, 3, 4, 5, 8, 13})
