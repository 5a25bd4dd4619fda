"""A training corpus from raw documents, in five stages.

Each stage takes all that the one before it kept.  Its result is written to the
shared checkpoint folder and read again, so that a lost executor repeats one
stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid.llm import exact_dedup, language_id, ngram_join, packing, source_mix
from coursegrid.llm.common import stored
from coursegrid.llm.queries import PACK_END_ID, byte_bpe_file


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the language of the text; texts without a letter go.

    Without any labelled text to learn from, `lang` stays as it is."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    predicted = language_id.predict_languages(rows, model).filter("predicted.score > 0")
    return predicted.select(*[F.col("predicted.lang").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ in white space at most."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group linked by 0.8 of their runs of five words."""
    return ngram_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until sources reach their target weights."""
    return source_mix.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences.

    Workers still hold memory of the stages before, so they remember fewer words."""
    return packing.pack_documents(docs, byte_bpe_file(), PACK_END_ID, max_words=100_000)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
