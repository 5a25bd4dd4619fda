"""Session tokens over time: when each was issued, when and why it ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.functions.timefmt import epoch_micros, ntz_literal, seconds_between, to_hour, to_second
from coursegrid.functions.tokens import canonical_uuid_bytes, token_bytes
from coursegrid.operators.access import chat_joins
from coursegrid.operators.ordered import last_non_null, with_previous

BEFORE_LOGS = "0001-01-01 00:00:00"


def token_issues(access_log: DataFrame, sessions: DataFrame, idle_seconds: int = 300) -> DataFrame:
    """(uuid, user_id, ts, tie, end_ts, how) for every time a token was issued.

    Stored sessions were issued before the log begins, others by a login with a valid
    token.  A token ends at its user's next such login ('replaced'), logout
    ('logged_out') or request after more than ``idle_seconds`` without one ('expired').
    `tie` orders issues of one instant."""
    stored = sessions.select(
        "user_id", ntz_literal(BEFORE_LOGS).alias("ts"), F.col("user_id").alias("tie"), F.lit("stored").alias("action"), "uuid", F.col("ts").alias("seen")
    )
    logged = access_log.filter("user_id IS NOT NULL").select(
        "user_id", "ts", F.col("event_id").alias("tie"), "action", F.when(F.col("action") == "login", canonical_uuid_bytes("token")).alias("uuid"), F.col("ts").alias("seen")
    ).dropDuplicates(["tie"])
    rows = with_previous(stored.unionByName(logged), ["user_id"], ["ts", "tie"], to_hour("ts"), "seen", "seen_before")
    idle = seconds_between(to_second("seen_before"), to_second("ts")) > idle_seconds
    how = (
        F.when(F.col("action") == "stored", "stored")
        .when(F.col("uuid").isNotNull(), "replaced")
        .when(F.col("action") == "logout", "logged_out")
        .when(idle, "expired")
    )
    # What ends a token is the next of these rows: the previous one in falling order.
    turns = rows.withColumn("how", how).filter("how IS NOT NULL").select(
        "user_id", "uuid", "ts", "tie", F.struct(F.col("ts").alias("end_ts"), "how").alias("turn"), (-epoch_micros("ts")).alias("back"), (-F.col("tie")).alias("back_tie")
    )
    hour = F.floor(F.col("back") / F.lit(3_600_000_000))
    ended = with_previous(turns, ["user_id"], ["back", "back_tie"], hour, "turn", "next")
    return ended.filter("uuid IS NOT NULL").select("uuid", "user_id", "ts", "tie", "next.end_ts", "next.how")


def past_token_joins(chat_events: DataFrame, sessions: DataFrame, access_log: DataFrame, idle_seconds: int = 300) -> DataFrame:
    """Every chat join with the user to whom its token was last issued by then and whether
    the token still held: 'current', how it had ended, 'unknown' or 'malformed'."""
    issues = token_issues(access_log, sessions, idle_seconds).select(
        "uuid", "ts", F.lit(0).alias("side"), "tie", F.struct("user_id", "end_ts", "how").alias("issue")
    )
    joins = chat_joins(chat_events).select(token_bytes("token").alias("uuid"), "ts", F.lit(1).alias("side"), F.col("event_id").alias("tie"))
    merged = issues.unionByName(joins, allowMissingColumns=True)
    seen = last_non_null(merged, ["uuid"], ["ts", "side", "tie"], to_hour("ts"), "issue", "last").filter("side = 1")
    over = F.coalesce(F.col("last.end_ts") <= F.col("ts"), F.lit(False))
    status = (
        F.when(F.col("uuid").isNull(), "malformed").when(F.col("last").isNull(), "unknown").when(over, F.col("last.how")).otherwise("current")
    )
    return seen.select(F.col("tie").alias("event_id"), "last.user_id", status.alias("status"), F.when(over, F.col("last.end_ts")).alias("ended_ts"))
