"""Chat: channel histories, transcripts, activity and post validation.

Stored messages are keyed by (user_id, channel_id, ts); exact repeats from the
loader count once.  Channel history numbering and transcripts are sliced by
hour so that the busy lounge channel is not sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegrid.functions import payloads
from coursegrid.functions.timefmt import chat_date, to_hour, to_second
from coursegrid.operators.known import mark_known
from coursegrid.operators.ordered import number_rows

MESSAGE_KEY = ["user_id", "channel_id", "ts"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates()


def authored(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct messages whose author is a known user, with the author's name."""
    return distinct_messages(messages).join(users.select("user_id", "name"), "user_id", "inner")


def channel_history(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Every channel's messages oldest first (ties by user_id), numbered from 1."""
    rows = authored(messages, users)
    numbered = number_rows(rows, ["channel_id"], ["ts", "user_id"], to_hour("ts"), out="seq")
    return numbered.select("channel_id", "seq", "ts", "user_id", "name", "content")


def transcripts(messages: DataFrame, users: DataFrame) -> DataFrame:
    """One row per channel with messages: n_messages and aligned arrays of chat
    dates, author names and contents, ordered by ts then user_id.

    Each hour of a channel is sorted on its own; the channel row then joins
    its hours in order, so the per-channel step only concatenates."""
    rows = authored(messages, users).select(
        "channel_id",
        to_hour("ts").alias("hour"),
        F.struct(
            F.col("ts"), F.col("user_id"), chat_date("ts").alias("date"), F.col("name"), F.col("content")
        ).alias("m"),
    )
    hours = rows.groupBy("channel_id", "hour").agg(F.array_sort(F.collect_list("m")).alias("items"))
    chans = hours.groupBy("channel_id").agg(F.array_sort(F.collect_list(F.struct("hour", "items"))).alias("chunks"))
    items = F.flatten(F.transform("chunks", lambda c: c["items"]))
    return chans.select("channel_id", items.alias("items")).select(
        "channel_id",
        F.size("items").cast("long").alias("n_messages"),
        F.transform("items", lambda m: m["date"]).alias("dates"),
        F.transform("items", lambda m: m["name"]).alias("user_names"),
        F.transform("items", lambda m: m["content"]).alias("messages"),
    )


def _empty_strings():
    return F.array().cast("array<string>")


def channel_transcripts(chat_events: DataFrame, messages: DataFrame, users: DataFrame) -> DataFrame:
    """Answer every requested channel ('history' events) with its transcript;
    a channel without messages gets three empty arrays."""
    wanted = chat_events.filter(F.col("kind") == "history").select("channel_id").dropDuplicates()
    wanted = wanted.filter(F.col("channel_id").isNotNull())
    t = transcripts(messages.join(wanted, "channel_id", "left_semi"), users)
    return wanted.join(t, "channel_id", "left").select(
        "channel_id",
        F.coalesce("dates", _empty_strings()).alias("dates"),
        F.coalesce("user_names", _empty_strings()).alias("user_names"),
        F.coalesce("messages", _empty_strings()).alias("messages"),
    )


def channel_history_export(messages: DataFrame, users: DataFrame, channels: DataFrame) -> DataFrame:
    """One transcript row per channel of ``channels`` (0 and empty arrays when quiet)."""
    ids = channels.select("channel_id").dropDuplicates()
    t = transcripts(messages.join(ids, "channel_id", "left_semi"), users)
    return ids.join(t, "channel_id", "left").select(
        "channel_id",
        F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
        F.coalesce("dates", _empty_strings()).alias("dates"),
        F.coalesce("user_names", _empty_strings()).alias("user_names"),
        F.coalesce("messages", _empty_strings()).alias("messages"),
    )


def channel_daily_activity(messages: DataFrame) -> DataFrame:
    return (
        distinct_messages(messages)
        .groupBy("channel_id", F.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("n_messages"),
            F.countDistinct("user_id").alias("n_authors"),
            F.sum(F.coalesce(F.char_length("content"), F.lit(0))).cast("long").alias("n_chars"),
            F.count(F.when(F.col("content").isNull() | (F.col("content") == ""), 1)).alias("n_empty"),
        )
    )


def top_channels_by_messages(messages: DataFrame, channels: DataFrame, k: int = 20) -> DataFrame:
    """The k channels with most distinct messages (ties by channel_id)."""
    counts = distinct_messages(messages).groupBy("channel_id").agg(F.count("*").alias("n_messages"))
    top = counts.orderBy(F.desc("n_messages"), F.asc("channel_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_messages"), F.asc("channel_id"))).cast("int")
    )
    names = channels.select("channel_id", "channel_name").dropDuplicates(["channel_id"])
    return ranked.join(names, "channel_id", "left").select("rank", "channel_id", "channel_name", "n_messages")


def top_posters_per_channel(messages: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """The k most active authors of every channel (ties by user_id)."""
    counts = distinct_messages(messages).groupBy("channel_id", "user_id").agg(F.count("*").alias("n_messages"))
    w = Window.partitionBy("channel_id").orderBy(F.desc("n_messages"), F.asc("user_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.join(users.select("user_id", "name"), "user_id", "left").select(
        "channel_id", "rank", "user_id", "name", "n_messages"
    )


def member_channels(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """(user_id, channel_id) pairs where the user is enrolled in or owns a course
    whose channel it is."""
    linked = courses.filter(F.col("channel_id").isNotNull())
    enrolled = enrolments.select("user_id", "course_id").join(linked.select("course_id", "channel_id"), "course_id")
    owners = linked.filter(F.col("course_owner").isNotNull()).select(
        F.col("course_owner").alias("user_id"), "channel_id"
    )
    return enrolled.select("user_id", "channel_id").unionByName(owners).dropDuplicates()


def non_member_posts(messages: DataFrame, courses: DataFrame, enrolments: DataFrame) -> DataFrame:
    course_channels = courses.filter(F.col("channel_id").isNotNull()).select("channel_id").dropDuplicates()
    posts = distinct_messages(messages).join(course_channels, "channel_id", "left_semi")
    strangers = posts.join(member_channels(enrolments, courses), ["user_id", "channel_id"], "left_anti")
    return strangers.groupBy("channel_id").agg(
        F.count("*").alias("n_posts"), F.countDistinct("user_id").alias("n_authors")
    )


def post_outcomes(chat_events: DataFrame, users: DataFrame, channels: DataFrame, messages: DataFrame) -> DataFrame:
    """Every chat post (each event_id once) with its validation outcome.

    Outcome is the first of bad_json, no_message, too_long, unknown_user,
    unknown_channel, key_clash (the key is already stored, or a valid post with
    a smaller event_id has it) and stored.  The key is (user_id, channel_id, ts
    truncated to the second)."""
    posts = chat_events.filter(F.col("kind") == "post").dropDuplicates(["event_id"])
    parsed = posts.select(
        "event_id", "ts", "user_id", "channel_id", "payload",
        to_second("ts").alias("key_ts"), payloads.parsed("payload").alias("_parsed"),
    ).withColumn("message", F.col("_parsed.message"))
    checked = (
        mark_known(mark_known(parsed, users, "user_id", "_u"), channels, "channel_id", "_c")
        .withColumn(
            "problem",
            F.coalesce(
                payloads.post_problem(F.col("_parsed.valid"), F.col("message")),
                F.when(F.col("_u").isNull(), "unknown_user").when(F.col("_c").isNull(), "unknown_channel"),
            ),
        )
        .drop("_u", "_c", "_parsed")
    )
    stored_keys = distinct_messages(messages).select(
        "user_id", "channel_id", F.col("ts").alias("key_ts"), F.lit(True).alias("_stored"), F.lit(None).cast("long").alias("_eid")
    )
    valid_keys = checked.filter(F.col("problem").isNull()).select(
        "user_id", "channel_id", "key_ts", F.lit(False).alias("_stored"), F.col("event_id").alias("_eid")
    )
    key_info = stored_keys.unionByName(valid_keys).groupBy("user_id", "channel_id", "key_ts").agg(
        F.max("_stored").alias("_already"), F.min("_eid").alias("_winner")
    )
    out = checked.join(key_info, ["user_id", "channel_id", "key_ts"], "left")
    outcome = F.coalesce(
        F.col("problem"),
        F.when(F.col("_already") | (F.col("_winner") != F.col("event_id")), "key_clash").otherwise("stored"),
    )
    return out.withColumn("outcome", outcome).drop("_already", "_winner", "problem")


def post_rejections_daily(posts_checked: DataFrame) -> DataFrame:
    return posts_checked.groupBy(F.to_date("ts").alias("day"), "outcome").agg(F.count("*").alias("n"))
