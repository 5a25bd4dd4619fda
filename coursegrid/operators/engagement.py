"""How people keep up with their channels: answers, unread messages, late posts.

Posts are never paired with all later answers, nor members with all messages.  Both
questions are about places in a channel's time order, so they are answered by one
ordered scan (see ``ordered``), cut into hours so that a busy channel is shared out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegrid.functions.timefmt import epoch_micros, seconds_between, to_hour
from coursegrid.operators.chat import distinct_messages, member_channels
from coursegrid.operators.ordered import last_non_null, running_total

HOUR = 3_600_000_000  # microseconds


def _middle_wait(waits: DataFrame) -> DataFrame:
    """The exact median per course_owner of `wait`: equal waits are counted first,
    then the middle ones are found by their running count."""
    counts = waits.groupBy("course_owner", "wait").agg(F.count("*").alias("n"))
    upto = running_total(counts, ["course_owner"], ["wait"], F.floor(F.col("wait") / HOUR), F.col("n"), "upto")
    total = counts.groupBy("course_owner").agg(F.sum("n").alias("total"))
    placed = upto.join(total, "course_owner")
    at_least = lambda place: F.min(F.when(F.col("upto") >= place, F.col("wait")))
    low, high = at_least(F.floor((F.col("total") + 1) / 2)), at_least(F.floor(F.col("total") / 2) + 1)
    return placed.groupBy("course_owner").agg(((low + high) / 2).alias("median"))


def owner_response_times(messages: DataFrame, courses: DataFrame, users: DataFrame) -> DataFrame:
    """Per course owner: students' posts in the owner's channels and how long they
    waited for the owner's next post there (NULL without any answer)."""
    channels = courses.filter("course_owner IS NOT NULL AND channel_id IS NOT NULL").select("course_owner", "channel_id").distinct()
    rows = distinct_messages(messages).select("channel_id", "user_id", epoch_micros("ts").alias("us")).join(channels, "channel_id")
    answers = F.col("user_id") == F.col("course_owner")
    students = users.filter("is_student").select("user_id", F.lit(True).alias("student")).distinct()
    rows = rows.join(students, "user_id", "left").filter(answers | F.col("student"))
    # Latest first, so that the last answer seen is the next one in time.  At the same
    # time posts come before answers, which are no answer to them.
    rows = rows.select("course_owner", "channel_id", "user_id", (-F.col("us")).alias("back"), answers.cast("int").alias("answers"))
    rows = rows.withColumn("answered", F.when(F.col("answers") == 1, -F.col("back")))
    seen = last_non_null(rows, ["course_owner", "channel_id"], ["back", "answers", "user_id"], F.floor(F.col("back") / HOUR), "answered", "next")
    waits = seen.filter("answers = 0").select("course_owner", (F.col("next") + F.col("back")).alias("wait"))
    totals = waits.groupBy("course_owner").agg(
        F.count("*").alias("n_posts"), F.count("wait").alias("n_answered"), F.avg("wait").alias("mean"), F.max("wait").alias("longest")
    )
    seconds = lambda column: F.col(column) / 1e6
    return totals.join(_middle_wait(waits.filter("wait IS NOT NULL")), "course_owner", "left").select(
        "course_owner", "n_posts", "n_answered", seconds("mean").alias("avg_wait_seconds"),
        seconds("median").alias("median_wait_seconds"), seconds("longest").alias("max_wait_seconds"),
    )


def unread_message_digest(courses: DataFrame, enrolments: DataFrame, messages: DataFrame, chat_events: DataFrame) -> DataFrame:
    """Per member and channel: when they last read or posted, and how many messages
    came after that.  The number is the channel's total less the messages up to then."""
    posts = distinct_messages(messages).select("channel_id", "user_id", "ts")
    seen = chat_events.filter(F.col("kind").isin("history", "post")).select("channel_id", "user_id", "ts")
    last = posts.unionByName(seen).groupBy("channel_id", "user_id").agg(F.max("ts").alias("last_read"))
    members = member_channels(enrolments, courses).join(last, ["channel_id", "user_id"], "left")

    # Marks stand behind all messages of their time.
    marks = members.filter("last_read IS NOT NULL").select("channel_id", "user_id", F.col("last_read").alias("ts"), F.lit(1).alias("kind"))
    line = posts.withColumn("kind", F.lit(0)).unionByName(marks)
    counted = running_total(line, ["channel_id"], ["ts", "kind", "user_id"], to_hour("ts"), F.when(F.col("kind") == 0, 1).otherwise(0), "place")
    read = counted.filter("kind = 1").select("channel_id", "user_id", F.col("place").alias("n_read"))
    numbered = counted.filter("kind = 0").select("channel_id", F.col("place").alias("_next"), F.col("ts").alias("first_unread_ts"))
    totals = posts.groupBy("channel_id").agg(F.count("*").alias("total"))
    n_read = F.coalesce("n_read", F.lit(0))
    behind = members.join(read, ["channel_id", "user_id"], "left").join(totals, "channel_id").withColumn("n_unread", F.col("total") - n_read)
    return behind.filter("n_unread > 0").withColumn("_next", n_read + 1).join(numbered, ["channel_id", "_next"]).select(
        "user_id", "channel_id", "last_read", "n_unread", "first_unread_ts"
    )


def stale_channel_report(messages: DataFrame, courses: DataFrame) -> DataFrame:
    """Posts per week after the last course of a channel has ended."""
    ends = courses.filter("channel_id IS NOT NULL").groupBy("channel_id").agg(F.max("duration").alias("end_date"), F.count_if(F.col("duration").isNull()).alias("open"))
    late = distinct_messages(messages).join(ends.filter("open = 0"), "channel_id").filter("ts > end_date")
    week = (F.floor(seconds_between("end_date", "ts") / (7 * 86_400)) + 1).cast("int")
    return late.groupBy("channel_id", week.alias("week_no"), "end_date").agg(F.count("*").alias("n_posts"), F.countDistinct("user_id").alias("n_authors"))


def weekly_retention(log: DataFrame) -> DataFrame:
    """Per week of first activity and number of weeks later: the week's new users and
    those of them who were active then, 0 included."""
    week = F.date_trunc("week", "ts").cast("date").alias("week")
    active = log.filter("user_id IS NOT NULL").select("user_id", week).distinct()
    first = Window.partitionBy("user_id")
    cohorts = active.withColumn("cohort_week", F.min("week").over(first))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = cohorts.groupBy("cohort_week", later).agg(F.count("*").alias("n_active"))
    sizes = counts.filter("weeks_later = 0").select("cohort_week", F.col("n_active").alias("n_users"))
    end = counts.agg(F.max(F.date_add("cohort_week", F.col("weeks_later") * 7)).alias("end"))
    span = F.sequence(F.lit(0), (F.datediff("end", "cohort_week") / 7).cast("int"))
    grid = sizes.join(F.broadcast(end)).select("cohort_week", F.explode(span).alias("weeks_later"), "n_users")
    return grid.join(counts, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", F.col("weeks_later").cast("long").alias("weeks_later"), "n_users", F.coalesce("n_active", F.lit(0)).alias("n_active")
    )
