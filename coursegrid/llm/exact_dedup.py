"""Exact duplicates: documents whose texts are equal but for white space.

Copies are combined in three steps, so that a text with very many copies never
meets in one task: each task first combines its own rows, then tasks with the
same salt merge theirs, and last the salts' winners are merged.  Every step
groups by the whole text beside its digest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 16
#: Groups with the most copies, whose rows get their result without a shuffle by text.
LARGEST = 1000


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _prepared(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """_row, the text without white space, its digest and a second key."""
    rows = documents.select(F.struct("*").alias("_row"), F.regexp_replace(F.coalesce("text", F.lit("")), "[ \t-\r]+", "").alias("_content"))
    return rows.select("_row", "_content", digest(F.col("_content")).alias("_digest"), F.xxhash64("_content").alias("_check"))


def _groups(rows: DataFrame) -> DataFrame:
    """_digest, _check, the doc_id that stays and the rows of each distinct text."""
    length = F.char_length(F.coalesce("_row.text", F.lit("")))
    order = F.struct((-length).alias("longest"), F.col("_row.doc_id").isNull().alias("unknown"), F.col("_row.doc_id").alias("doc_id"))
    salted = rows.select("_digest", "_check", "_content", order.alias("best"), (F.spark_partition_id() % SALTS).alias("salt"))
    merged = salted.groupBy("_digest", "_check", "_content", "salt").agg(F.min("best").alias("best"), F.count("*").alias("n"))
    texts = merged.groupBy("_digest", "_check", "_content").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
    keys = texts.groupBy("_digest", "_check").agg(F.min("best.doc_id").alias("_keep_id"), F.sum("n").alias("_size"), F.count("*").alias("texts"))
    clash = F.raise_error(F.lit("two different texts share both digests")).cast("long")
    return keys.select("_digest", "_check", "_keep_id", F.when(F.col("texts") > 1, clash).otherwise(F.col("_size")).alias("_size"))


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each row's `_keep_id` and `_size`.

    The largest groups, at most LARGEST rows, are sent to every task.  Their members
    are then dealt by their own ids, so a text with very many copies fills no task."""
    keys = ["_digest", "_check"]
    # Digests are never NULL; saying so gives both uses of the groups one plan, so texts are shuffled once.
    groups = groups.filter(F.col("_digest").isNotNull())
    largest = groups.orderBy(F.desc("_size")).limit(LARGEST).select(*keys, F.struct("_keep_id", "_size").alias("_large"))
    found = members.join(F.broadcast(largest), keys, "left")
    dealt = F.when(F.col("_large").isNull(), F.col("_digest")).otherwise(F.concat(F.lit("row "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    rest = groups.select(F.col("_digest").alias("_key"), F.col("_check").alias("_key_check"), F.struct("_keep_id", "_size").alias("_small"))
    joined = found.withColumn("_dealt", dealt).join(rest, (F.col("_dealt") == F.col("_key")) & (F.col("_check") == F.col("_key_check")), "left")
    group = F.coalesce("_large", "_small")
    return joined.select(*members.columns, group["_keep_id"].alias("_keep_id"), group["_size"].alias("_size"))


def mark_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """One row per row of `documents` (doc_id, text): doc_id, keep_id, group_size,
    kept and the text's digest.

    Of equal texts the longest original stays, then the smallest doc_id; a NULL
    id comes last.  A NULL text counts as empty, and all empty texts are equal.
    If rows repeat both doc_id and text, one of them is marked as kept.  Other
    columns are ignored."""
    rows = _prepared(documents.select("doc_id", "text"), digest)
    again = Window.partitionBy("doc_id", "_digest", "_check").orderBy(F.desc("length"))
    members = rows.select(F.col("_row.doc_id").alias("doc_id"), "_digest", "_check", F.char_length("_row.text").alias("length"))
    members = members.select("doc_id", "_digest", "_check", (F.row_number().over(again) > 1).alias("repeats"))
    return _with_groups(members, _groups(rows)).select(
        "doc_id",
        F.col("_keep_id").alias("keep_id"),
        F.col("_size").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("_keep_id")) & ~F.col("repeats")).alias("kept"),
        F.col("_digest").alias("text_digest"),
    )


def drop_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """`documents` without the rows that `mark_duplicates` does not keep."""
    rows = _prepared(documents, digest)
    known = lambda doc_id: F.coalesce(doc_id.cast("string"), F.lit("")).alias("_id")
    keys = ["_id", "_digest", "_check"]
    stays = _groups(rows).filter("_size > 0").select(known(F.col("_keep_id")), "_digest", "_check")
    kept = rows.select("_row", known(F.col("_row.doc_id")), "_digest", "_check").join(stays, keys, "left_semi")
    length = F.coalesce(F.char_length("_row.text"), F.lit(0))
    return kept.groupBy(*keys).agg(F.max_by("_row", length).alias("_row")).select("_row.*")
