"""Token totals by source, language and tokenizer version, kept up to date by
signed changes.

A change holds a document's state before and after it: an insert has no state
before, a delete none after, a revised count has both.  Totals are sums, so a
batch of changes is summed alone and only added.  A batch may be committed any
number of times, also at once: its sums are appended under a fresh attempt, a
commit row then names that attempt, and readers take the first one per batch.
Nothing is overwritten, and an attempt that failed half-way is never read."""

from __future__ import annotations

import uuid
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid.llm.common import encoder

GROUP = ("source", "lang", "tokenizer")
SUMS_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
COMMITS_SCHEMA = "batch string, attempt string, committed timestamp"


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text (NULL: 0)."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            slices = (texts.iloc[i : i + 250].fillna("").tolist() for i in range(0, len(texts), 250))
            yield pd.Series([len(ids) // 4 for part in slices for ids in encoder(tokenizer_file).encode(part)], dtype="int64")

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "long")(text)


def signed_sums(changes: DataFrame) -> DataFrame:
    """Documents and tokens that changes (`before`, `after`) add to each group.

    NULL sources, languages and tokenizers are groups of their own."""
    signs = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("state"))))
    states = changes.select(signs.alias("change")).filter("change.state IS NOT NULL").select("change.sign", "change.state.*")
    return states.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).alias("tokens"))


def commit(store: str, batch: str, changes: DataFrame) -> None:
    """Add a batch of changes to the totals in the folder `store`.

    Committing a batch again has no effect on the totals."""
    attempt = uuid.uuid4().hex
    spark = changes.sparkSession
    sums = signed_sums(changes).withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
    sums.write.mode("append").parquet(f"{store}/sums")
    row = spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed"))
    row.write.mode("append").parquet(f"{store}/commits")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer version.

    Groups whose documents are all deleted are left out."""
    commits = spark.read.schema(COMMITS_SCHEMA).parquet(f"{store}/commits")
    first = commits.groupBy("batch").agg(F.min_by("attempt", F.struct("committed", "attempt")).alias("attempt"))
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{store}/sums").join(first, ["batch", "attempt"], "left_semi")
    return sums.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents != 0 OR tokens != 0")
