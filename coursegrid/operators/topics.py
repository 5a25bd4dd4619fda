"""Words that set a chat channel apart from the others."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coursegrid.operators.chat import distinct_messages


def fold_marks(text: str) -> str:
    """Canonical decomposition without any combining marks, lower case."""
    if text.isascii():
        return text.lower()
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M").lower()


@F.pandas_udf(StringType())
def _fold_marks(texts: pd.Series) -> pd.Series:
    return texts.map(fold_marks, na_action="ignore")


def words_of(content) -> Column:
    """The folded text's runs of letters and decimal digits, in order."""
    return F.regexp_extract_all(_fold_marks(content), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def channel_topics(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each channel with the highest weight: the messages that hold
    the word, times the logarithm of how few channels know it."""
    rows = distinct_messages(messages).filter("content IS NOT NULL").select("channel_id", F.explode(F.array_distinct(words_of("content"))).alias("word"))
    counts = rows.groupBy("channel_id", "word").agg(F.count("*").alias("n_messages"))
    spread = counts.groupBy("word").agg(F.count("*").alias("known_in"))
    channels = counts.agg(F.countDistinct("channel_id").alias("channels"))
    weight = F.round(F.col("n_messages") * F.log(F.col("channels") / F.col("known_in")), 6)
    scored = counts.join(spread, "word").join(F.broadcast(channels)).withColumn("score", weight).filter("score > 0")
    order = Window.partitionBy("channel_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("channel_id", "rank", "word", "n_messages", "score")
