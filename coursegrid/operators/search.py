"""Search of chat messages by words and phrases, through an index of word positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.operators.chat import distinct_messages
from coursegrid.operators.topics import words_of


def word_index(messages: DataFrame) -> DataFrame:
    """One row per word and message with the word's places in it, counted from 1.

    Words are compared without case and accents.  Messages without words, such as NULL,
    empty or emoji ones, have no row."""
    words = distinct_messages(messages).select("channel_id", "ts", "user_id", F.posexplode(words_of("content")).alias("place", "word"))
    return words.groupBy("channel_id", "word", "ts", "user_id").agg(F.array_sort(F.collect_list(F.col("place") + 1)).alias("positions"))


def in_search_order(index: DataFrame) -> DataFrame:
    """The index sorted by channel and word across files.

    Each file and row group then holds a narrow range of them, so Parquet's statistics let a
    search skip the rest.  Time is part of the range, which splits a frequent word."""
    order = ["channel_id", "word", "ts", "user_id"]
    return index.repartitionByRange(*order).sortWithinPartitions(*order)


def find_phrase(index: DataFrame, channel_id: int, phrase: str) -> DataFrame:
    """(ts, user_id) of the channel's messages in which the phrase's words stand side by
    side in that order.  A phrase without words is in no message."""
    spark = index.sparkSession
    words = spark.range(1).select(words_of(F.lit(phrase)).alias("words")).first().words
    if not words:
        return index.select("ts", "user_id").limit(0)
    found = index.filter((F.col("channel_id") == channel_id) & F.col("word").isin(sorted(set(words))))
    places = F.filter(F.transform(F.lit(words), lambda w, i: F.when(w == F.col("word"), i + 1)), lambda i: i.isNotNull())
    starts = found.select("ts", "user_id", "positions", F.explode(places).alias("nth")).select(
        "ts", "user_id", F.explode(F.transform("positions", lambda p: p - F.col("nth"))).alias("start")
    )
    whole = starts.groupBy("ts", "user_id", "start").agg(F.count("*").alias("n")).filter(F.col("n") == len(words))
    return whole.select("ts", "user_id").distinct()
