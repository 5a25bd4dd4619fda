"""Exam slots: a colouring of the graph of courses that share students.

Every course takes the lowest slot that none of the clashing courses ranked above it
has taken.  So two clashing courses never share a slot, and no course could move to
a lower one.  Courses rank by how many other enrolments their students have, which
leaves each with few clashing courses above it; a hash of the id breaks ties.

Courses are settled in order of rank, a batch at a time.  Spark gathers the slots that
clashing courses of earlier batches took; one task then goes through the batch in order.
A batch ends after a fixed number of clashes, so that task never gets more, and the
number of batches grows with the clashes instead of the longest chain of courses that
wait for one another."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.operators.ordered import number_rows, running_total
from coursegrid.operators.similarity import course_members
from coursegrid.operators.spread import partitions_for
from coursegrid.sources.sinks import ensure_checkpoint_dir, new_output_dir, write_new


def ranked_courses(members: DataFrame, at_once: int) -> DataFrame:
    """(course_id, n_students, weight, place, batch): places 1, 2, ... by falling weight.

    The weight counts the other enrolments of a course's students, so it is at least the
    number of clashing courses.  A batch ends once its weights reach ``at_once``."""
    taken = members.groupBy("user_id").agg(F.count("*").alias("taken"))
    courses = members.join(taken, "user_id").groupBy("course_id").agg(
        F.count("*").alias("n_students"), F.sum(F.col("taken") - 1).alias("weight")
    )
    order, level = ["_light", "_tie", "course_id"], F.col("_light")
    keyed = courses.withColumns({"_light": -F.col("weight"), "_tie": F.xxhash64("course_id")})
    placed = number_rows(running_total(keyed, [], order, level, F.col("weight"), "_sum", include_current=False), [], order, level, "place")
    return placed.select("course_id", "n_students", "weight", "place", F.floor(F.col("_sum") / F.lit(at_once)).cast("long").alias("batch"))


def clashes(members: DataFrame, courses: DataFrame, parts: int) -> DataFrame:
    """(batch, place, above): places of clashing courses, the second ranked above the first."""
    placed = members.join(courses.select("course_id", "place", "batch"), "course_id").select("user_id", "place", "batch").repartition(parts, "user_id")
    other = placed.select("user_id", F.col("place").alias("above"))
    return placed.join(other, "user_id").filter("above < place").select("batch", "place", "above").repartition(parts, "place").distinct()


def _settle_in_order(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Slots of courses that come in order, each with the slots that earlier batches
    took from it and the courses of this batch above it."""
    slots: dict[int, int] = {}
    for frame in frames:
        for place, taken, above in zip(frame["place"], frame["taken"], frame["above"]):
            used = np.fromiter((slots[other] for other in above), "int64", len(above))
            used = np.concatenate([used, np.asarray(taken, "int64")])
            free = np.ones(len(used) + 2, bool)
            free[used[used < len(free)]] = False
            slots[place] = 1 + int(free[1:].argmax())
    yield pd.DataFrame({"place": list(slots), "slot": list(slots.values())}).astype({"place": "int64", "slot": "int32"})


def exam_timetable(enrolments: DataFrame, courses: DataFrame, at_once: int = 40_000_000) -> DataFrame:
    """An exam slot for every course with students, so that nobody has two at once.

    One task settles courses with about ``at_once`` clashes at a time."""
    spark = enrolments.sparkSession
    ensure_checkpoint_dir(spark)
    members = course_members(enrolments, courses).filter("user_id IS NOT NULL")
    ranked = ranked_courses(members, at_once).checkpoint()
    parts = partitions_for(spark, (ranked.agg(F.sum("weight")).first()[0] or 0) // 2)
    clashing = clashes(members, ranked, parts)
    above = spark.read.schema(clashing.schema).parquet(write_new(clashing, new_output_dir(spark, "exam_timetable"), ["batch"]))
    slots = spark.createDataFrame([], "place long, slot int")
    for (batch,) in ranked.select("batch").distinct().orderBy("batch").collect():
        seen = above.filter(F.col("batch") == batch).join(slots.withColumnRenamed("place", "above"), "above", "left")
        waits = seen.groupBy("place").agg(F.collect_set("slot").alias("taken"), F.collect_list(F.when(F.col("slot").isNull(), F.col("above"))).alias("above"))
        none = lambda name, kind: F.coalesce(name, F.array().cast(f"array<{kind}>")).alias(name)
        todo = ranked.filter(F.col("batch") == batch).select("place").join(waits, "place", "left").select("place", none("taken", "int"), none("above", "long"))
        new = todo.repartition(1).sortWithinPartitions("place").mapInPandas(_settle_in_order, "place long, slot int")
        slots = slots.unionByName(new).checkpoint()
    return ranked.join(slots, "place").select("course_id", "slot", "n_students")
