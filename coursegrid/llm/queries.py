"""The corpus jobs over the tables of one folder."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid.llm import exact_dedup, language_id, license_scan, ngram_join, packing, quality, source_mix, token_files, url_filter, winnowing
from coursegrid.sources.sinks import new_output_dir

#: Ids that end a document in token files and in packed sequences.
FILE_END_ID = 2
PACK_END_ID = 0


def byte_bpe_file() -> str:
    """The tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    phrases = [
        license_scan.phrase("cc by", "cc-by"),
        license_scan.phrase("general public license", "gpl"),
        license_scan.phrase("all rights reserved", "reserved"),
    ]
    return license_scan.scan_licenses(_table(spark, folder, "documents"), phrases)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of 1.5 times the corpus takes."""
    plan = source_mix.mix_plan(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return plan.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source", "mix.copies")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document, texts compared without white space."""
    return exact_dedup.mark_duplicates(_table(spark, folder, "documents")).withColumnRenamed("text_digest", "text_sha256")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), byte_bpe_file(), PACK_END_ID)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a Jaccard index of 0.9 or more on runs of three words."""
    found = ngram_join.near_duplicates(_table(spark, folder, "documents"), size=3, threshold=Fraction(9, 10))
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, against an edited copy and the next document."""
    return winnowing.compare_with_edit(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    documents = _table(spark, folder, "documents")
    apart = language_id.held_out(F.col("doc_id"))
    model = language_id.train(documents.filter(~apart))
    return language_id.predict_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", apart.alias("held_out"), F.col("predicted.lang").alias("lang_pred"), "predicted.score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    rules = [
        url_filter.host_rule("net/", "block"),
        url_filter.host_rule("example.net/en/", "allow"),
        url_filter.host_rule("example.com/de/", "block"),
        url_filter.host_rule("org/fr/", "allow"),
    ]
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and list what the files hold."""
    path = new_output_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, byte_bpe_file(), FILE_END_ID)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    apart = quality.held_out(F.col("doc_id"))
    model = quality.train(documents, _table(spark, folder, "labels").filter(~apart))
    scored = documents.select("doc_id", apart.alias("held_out"), quality.quality_score(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
