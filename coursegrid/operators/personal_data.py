"""All records that the platform holds about each account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.operators.access import resolve_tokens, verify_credentials

# The column that names a record's account.
OWNER = {
    "users": "user_id", "courses": "course_owner", "enrolments": "user_id", "messages": "user_id", "sessions": "user_id",
    "access_log": "user_id", "course_forms": "course_owner", "enrol_requests": "user_id",
}


def owned_records(tables) -> dict[str, DataFrame]:
    """Each table's distinct records of known accounts, with the account's id in `account`.

    A login form belongs to the account that it signed in, a chat join to the one whose
    token it used, so what strangers typed belongs to nobody.  Passwords are left out."""
    rows = {name: tables[name].distinct().withColumn("account", F.col(owner)) for name, owner in OWNER.items()}
    rows["access_log"] = rows["access_log"].dropDuplicates(["event_id"])
    signed_in = verify_credentials(tables["auth_requests"], tables["users"]).select("request_id", F.col("user_id").alias("account"))
    rows["auth_requests"] = tables["auth_requests"].join(signed_in, "request_id")
    events = tables["chat_events"].dropDuplicates(["event_id"])
    joins = events.filter("kind = 'join'")
    tokens = resolve_tokens(joins, tables["sessions"]).select("event_id", F.col("user_id").alias("account"))
    rows["chat_events"] = joins.join(tokens, "event_id").unionByName(events.filter("kind != 'join'").withColumn("account", F.col("user_id")))
    known = tables["users"].select(F.col("user_id").alias("account")).distinct()
    return {name: found.join(known, "account", "left_semi").drop("password") for name, found in rows.items()}


def by_account(records: DataFrame) -> DataFrame:
    """Records sorted by account across files, so that Parquet's statistics let a reader of
    one account skip the rest.  An account with very many records spans several files."""
    spread = F.xxhash64(*[F.col(c) for c in records.columns])
    return records.repartitionByRange("account", spread).sortWithinPartitions("account")


def summarise(name: str, records: DataFrame) -> DataFrame:
    """Per account: the number of records and their first and last time, if they have one."""
    time = F.col("ts") if "ts" in records.columns else F.lit(None).cast("timestamp_ntz")
    return records.groupBy(F.col("account").alias("user_id"), F.lit(name).alias("table_name")).agg(
        F.count("*").alias("n_records"), F.min(time).alias("first_ts"), F.max(time).alias("last_ts")
    )
