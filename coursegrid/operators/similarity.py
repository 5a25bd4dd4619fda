"""Course pairs and user communities.

Co-enrolment counts come from a self-join of (user, course) pairs on the user:
each user contributes the pairs of courses they take.  The pairs are shuffled
once, by their first course, into partitions in proportion to their number, and
counted and ranked there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegrid.operators.graph import connected_components
from coursegrid.operators.spread import partitions_for


def course_members(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct (user_id, course_id) pairs of existing courses."""
    return (
        enrolments.select("user_id", "course_id")
        .dropDuplicates()
        .join(courses.select("course_id").dropDuplicates(), "course_id", "left_semi")
    )


def shared_students(members: DataFrame, min_shared: int = 1, both_ways: bool = False) -> DataFrame:
    """Unordered course pairs (course_a < course_b) with the number of shared
    users and their Jaccard index; with ``both_ways`` each pair in both orders.

    All pairs of a course_a share a partition."""
    taken = members.groupBy("user_id").agg(F.count("*").alias("n"))
    n_pairs = taken.agg(F.sum(F.col("n") * (F.col("n") - 1)).cast("long")).first()[0] or 0
    parts = partitions_for(members.sparkSession, n_pairs if both_ways else n_pairs // 2)
    sizes = members.groupBy("course_id").agg(F.count("*").alias("n"))
    sized = members.join(sizes, "course_id").repartition(parts, "user_id")
    a, b = (sized.select("user_id", F.col("course_id").alias(f"course_{x}"), F.col("n").alias(f"_n{x}")) for x in "ab")
    return (
        a.join(b, "user_id")
        .filter("course_a != course_b" if both_ways else "course_a < course_b")
        .repartition(parts, "course_a")
        .groupBy("course_a", "course_b", "_na", "_nb")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .select("course_a", "course_b", "shared", (F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))).alias("jaccard"))
    )


def course_co_enrolment(enrolments: DataFrame, courses: DataFrame, min_shared: int = 3) -> DataFrame:
    return shared_students(course_members(enrolments, courses), min_shared)


def course_similarity_ranking(enrolments: DataFrame, courses: DataFrame, k: int = 5) -> DataFrame:
    """For each course, the k neighbours with the highest Jaccard index
    (ties by neighbour id), ranked where the pairs were counted."""
    pairs = shared_students(course_members(enrolments, courses), both_ways=True).withColumnsRenamed({"course_a": "course_id", "course_b": "other_course_id"})
    w = Window.partitionBy("course_id").orderBy(F.desc("jaccard"), F.asc("other_course_id"))
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "course_id", "rank", "other_course_id", "shared", "jaccard"
    )


def user_channel_communities(messages: DataFrame, skip_channels=(1,)) -> DataFrame:
    """Connected components of users linked by posting in the same channel.

    Each user is linked to the channel's smallest user only, which connects the
    same users as all pairs would."""
    posted = messages.filter(~F.col("channel_id").isin(list(skip_channels))).select("user_id", "channel_id").dropDuplicates()
    smallest = posted.groupBy("channel_id").agg(F.min("user_id").alias("b"))
    found = connected_components(posted.join(smallest, "channel_id").select(F.col("user_id").alias("a"), "b"))
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("community"), "size")
