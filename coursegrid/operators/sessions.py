"""The sessions table: one row per signed-in user with the token and login time.

Updates are computed as whole-table results (anti join + union), because
Parquet has no in-place update; the caller writes the result as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.functions.timefmt import seconds_between, ntz_literal, to_second
from coursegrid.functions.tokens import canonical_uuid_bytes
from coursegrid.operators.known import mark_known

SESSION_COLUMNS = ["user_id", "uuid", "ts"]


def _known(events: DataFrame, users: DataFrame) -> DataFrame:
    return mark_known(events, users, "user_id", "_known").filter("_known").drop("_known")


def _marks(access_log: DataFrame, users: DataFrame, *actions: str) -> DataFrame:
    """Events of known users with these actions and `uuid`, the token's bytes.

    A login without a valid token stores no session, so it is left out."""
    marks = access_log.filter(F.col("action").isin(*actions)).withColumn("uuid", canonical_uuid_bytes("token"))
    return _known(marks.filter((F.col("action") != "login") | F.col("uuid").isNotNull()), users)


def upsert_sessions(access_log: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Each known user's last login with a valid token (greatest ts, then event_id)
    replaces or inserts their session; other sessions stay as they are."""
    last = _marks(access_log, users, "login").groupBy("user_id").agg(F.max(F.struct("ts", "event_id", "uuid")).alias("_w")).select(
        "user_id", "_w.uuid", to_second(F.col("_w.ts")).alias("ts")
    )
    return sessions.select(*SESSION_COLUMNS).join(last, "user_id", "left_anti").unionByName(last)


def remove_sessions(access_log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions of users who never logged out; time order is ignored."""
    out = access_log.filter((F.col("action") == "logout") & F.col("user_id").isNotNull()).select("user_id").dropDuplicates()
    return sessions.join(out, "user_id", "left_anti")


def refresh_sessions(access_log: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """The last login with a valid token, or logout, of each known user decides: a
    login sets the session, a logout removes it; users without such events keep theirs."""
    last = _marks(access_log, users, "login", "logout").groupBy("user_id").agg(F.max(F.struct("ts", "event_id", "action", "uuid")).alias("_w"))
    set_rows = last.filter(F.col("_w.action") == "login").select("user_id", "_w.uuid", to_second(F.col("_w.ts")).alias("ts"))
    untouched = sessions.select(*SESSION_COLUMNS).join(last.select("user_id"), "user_id", "left_anti")
    return untouched.unionByName(set_rows)


def sweep_sessions(sessions: DataFrame, as_of, ttl_seconds: int = 300) -> DataFrame:
    """Keep sessions at most ``ttl_seconds`` old at ``as_of`` (whole seconds);
    future and NULL login times are kept."""
    age = seconds_between("ts", ntz_literal(as_of))
    return sessions.filter(F.col("ts").isNull() | (age <= F.lit(ttl_seconds)))
