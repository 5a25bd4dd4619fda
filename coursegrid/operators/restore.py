"""Restoring the services' database from an export: rows it accepts, under new ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coursegrid.functions.text import fold
from coursegrid.operators.integrity import UNIQUE_NAMES
from coursegrid.operators.loads import MAX_TEXT, assign_ids
from coursegrid.sources import schemas

# Tables whose rows get a new id, each after the tables that it refers to.
NUMBERED = {"users": "user_id", "channels": "channel_id", "courses": "course_id"}


def judge_rows(name: str, rows: DataFrame, new_ids: dict[str, DataFrame]) -> DataFrame:
    """The table's distinct rows with `reason` and their references' new ids.

    ``new_ids`` holds (old_id, new_id) of the accepted rows of each table referred to.
    `reason` is NULL for accepted rows, else the first of 'too_long' (a text of over 255
    characters), 'no_parent' (a reference to a missing or refused row) and 'taken' (an
    accepted row with a smaller id has the name, without regard to case and accents).
    For each reference `<column>` there is `new_<column>`."""
    texts = [f.name for f in schemas.ALL[name].fields if isinstance(f.dataType, StringType)]
    too_long = reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > MAX_TEXT, F.lit(False)) for c in texts], F.lit(False))
    judged = rows.distinct()
    no_parent = F.lit(False)
    for child, column, parent, _ in schemas.FOREIGN_KEYS:
        if child == name:
            parents = new_ids[parent].select(F.col("old_id").alias(column), F.col("new_id").alias(f"new_{column}"))
            judged = judged.join(parents, column, "left")
            no_parent = no_parent | (F.col(column).isNotNull() & F.col(f"new_{column}").isNull())
    judged = judged.withColumn("reason", F.when(too_long, "too_long").when(no_parent, "no_parent"))
    if name in UNIQUE_NAMES:
        key = NUMBERED[name]
        judged = judged.withColumn("folded", fold(UNIQUE_NAMES[name]))
        holders = judged.filter("reason IS NULL AND folded IS NOT NULL").groupBy("folded").agg(F.min(key).alias("holder"))
        judged = judged.join(holders, "folded", "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("holder") < F.col(key), "taken"))
        ).drop("folded", "holder")
    return judged


def number_accepted(name: str, judged: DataFrame) -> DataFrame:
    """(old_id, new_id) of the accepted rows, numbered from 1 in the old ids' order."""
    accepted = judged.filter("reason IS NULL").select(F.col(NUMBERED[name]).alias("old_id"))
    return assign_ids(accepted, 0, "old_id", "new_id").withColumn("new_id", F.col("new_id").cast("int"))


def with_new_ids(name: str, judged: DataFrame, new_ids: dict[str, DataFrame]) -> DataFrame:
    """The accepted rows in the table's own columns, every id replaced by the new one."""
    renewed = {column: f"new_{column}" for child, column, _, _ in schemas.FOREIGN_KEYS if child == name}
    rows = judged.filter("reason IS NULL")
    if name in NUMBERED:
        key = NUMBERED[name]
        rows = rows.join(new_ids[name].select(F.col("old_id").alias(key), F.col("new_id").alias("own_id")), key)
        renewed[key] = "own_id"
    return rows.select(*[F.col(renewed.get(f.name, f.name)).alias(f.name) for f in schemas.ALL[name].fields])
