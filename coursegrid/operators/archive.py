"""Closing a term: ended courses move to an archive with all that belongs to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.functions.timefmt import ntz_literal


def term_split(tables: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """Distinct rows of courses, enrolments, channels and messages with `archived`.

    Courses that end before ``as_of`` are archived with their enrolments.  A channel
    and its messages are, if all its courses are.  So no row that is kept refers to an
    archived one."""
    ended = F.coalesce(F.col("duration") < ntz_literal(as_of), F.lit(False))
    courses = tables["courses"].distinct().withColumn("archived", ended)
    over = courses.groupBy("course_id").agg(F.bool_and("archived").alias("archived")).filter("archived")
    quiet = courses.filter("channel_id IS NOT NULL").groupBy("channel_id").agg(F.bool_and("archived").alias("archived")).filter("archived")
    marked = lambda name, gone, key: tables[name].distinct().join(gone, key, "left").select(*tables[name].columns, F.coalesce("archived", F.lit(False)).alias("archived"))
    return {
        "courses": courses,
        "enrolments": marked("enrolments", over, "course_id"),
        "channels": marked("channels", quiet, "channel_id"),
        "messages": marked("messages", quiet, "channel_id"),
    }
