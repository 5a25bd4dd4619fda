"""Bulk-change jobs: apply a log of requests to a table and write the result.

Each job computes the outcome of every request once, writes it, and derives
the appended table and the rejected rows from what was written, so both come
from one decision (one id assignment).  Tables are written as new folders
next to, never over, the folder that was read.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid.operators import archive, chat, rollforward
from coursegrid.operators import loads as ops
from coursegrid.operators import sessions as sess
from coursegrid.sources import sinks
from coursegrid.sources.tables import Tables

DEFAULT_SWEEP_AS_OF = dt.datetime(2026, 1, 5)
TERM_END = dt.datetime(2026, 7, 6)


def _out(spark, job, out_dir):
    return out_dir or sinks.new_output_dir(spark, job)


def enrolment_load(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Apply enrol button presses: append accepted pairs to enrolments and
    write rejected requests with their reason.  Returns every request's outcome."""
    t = Tables(spark, path)
    out = _out(spark, "enrolment_load", out_dir)
    decided = ops.enrol_outcomes(t.enrol_requests, t.enrolments, t.users, t.courses).select(
        "request_id", "ts", "user_id", "course_id", "accepted", "reason"
    )
    outcomes = sinks.write_and_read(spark, decided, os.path.join(out, "outcomes"))
    accepted = outcomes.filter(F.col("accepted")).select("user_id", "course_id")
    sinks.write_new(t.enrolments.unionByName(accepted), os.path.join(out, "enrolments"))
    sinks.write_new(outcomes.filter(~F.col("accepted")), os.path.join(out, "rejected"))
    return outcomes.select("request_id", "user_id", "course_id", "accepted", "reason")


def enrol_users_capped(spark: SparkSession, path: str) -> DataFrame:
    """Enrol requests in order, refusing seats beyond capacity ('full')."""
    t = Tables(spark, path)
    return ops.enrol_outcomes_capped(t.enrol_requests, t.enrolments, t.users, t.courses).select(
        "request_id", "user_id", "course_id", "accepted", "reason"
    )


def course_waitlist_pressure(spark: SparkSession, path: str) -> DataFrame:
    """Enrol requests per course and week that found no free seat."""
    t = Tables(spark, path)
    return ops.course_waitlist_pressure(ops.enrol_outcomes_capped(t.enrol_requests, t.enrolments, t.users, t.courses), t.courses)


def enrol_request_outcomes_daily(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.enrol_request_outcomes_daily(ops.enrol_outcomes(t.enrol_requests, t.enrolments, t.users, t.courses))


def requests_after_course_end(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.requests_after_course_end(
        ops.enrol_outcomes(t.enrol_requests, t.enrolments, t.users, t.courses), t.courses
    )


def enrolment_funnel_daily(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.enrolment_funnel_daily(
        t.access_log, ops.enrol_outcomes(t.enrol_requests, t.enrolments, t.users, t.courses)
    )


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    """New dense user ids for every registration post, in request_id order."""
    t = Tables(spark, path)
    regs = t.auth_requests.filter(F.col("kind") == "register").select("request_id")
    return ops.assign_ids(regs, ops.max_id(t.users, "user_id"))


def user_registration_load(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Register accounts: append accepted ones to users, write rejected posts."""
    t = Tables(spark, path)
    out = _out(spark, "user_registration_load", out_dir)
    outcomes = sinks.write_and_read(spark, ops.register_users(t.auth_requests, t.users), os.path.join(out, "outcomes"))
    accepted = outcomes.filter(F.col("reason").isNull()).select(*t.users.columns)
    sinks.write_new(t.users.unionByName(accepted), os.path.join(out, "users"))
    sinks.write_new(outcomes.filter(F.col("reason").isNotNull()), os.path.join(out, "rejected"))
    return outcomes


def conform_course_forms(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.conform_course_forms(t.course_forms)


def course_creation_load(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Create one channel and one linked course per accepted course form."""
    t = Tables(spark, path)
    out = _out(spark, "course_creation_load", out_dir)
    outcomes = sinks.write_and_read(
        spark, ops.create_courses(t.course_forms, t.courses, t.channels, t.users), os.path.join(out, "outcomes")
    )
    ok = outcomes.filter(F.col("reason").isNull())
    sinks.write_new(t.channels.unionByName(ok.select("channel_id", "channel_name")), os.path.join(out, "channels"))
    sinks.write_new(t.courses.unionByName(_new_courses(ok)), os.path.join(out, "courses"))
    sinks.write_new(outcomes.filter(F.col("reason").isNotNull()), os.path.join(out, "rejected"))
    return outcomes


def upsert_sessions(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return sess.upsert_sessions(t.access_log, t.sessions, t.users)


def remove_sessions(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return sess.remove_sessions(t.access_log, t.sessions)


def session_refresh(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Bring sessions up to date from logins and logouts; write the new table."""
    t = Tables(spark, path)
    out = _out(spark, "session_refresh", out_dir)
    return sinks.write_and_read(spark, sess.refresh_sessions(t.access_log, t.sessions, t.users), out)


def stale_session_sweep(
    spark: SparkSession, path: str, as_of=DEFAULT_SWEEP_AS_OF, ttl_seconds: int = 300, out_dir: str | None = None
) -> DataFrame:
    """Drop sessions older than the TTL at ``as_of``; write the rest."""
    t = Tables(spark, path)
    out = _out(spark, "stale_session_sweep", out_dir)
    return sinks.write_and_read(spark, sess.sweep_sessions(t.sessions, as_of, ttl_seconds), out)


def term_archive(spark: SparkSession, path: str, as_of=TERM_END, out_dir: str | None = None) -> DataFrame:
    """Split the tables into ``<out>/kept`` and ``<out>/archived`` and count the rows.

    Both are folders of tables like the one read."""
    t = Tables(spark, path)
    out = _out(spark, "term_archive", out_dir)
    counts = []
    for name, rows in archive.term_split({n: t[n] for n in ("courses", "enrolments", "channels", "messages")}, as_of).items():
        rows = rows.persist()
        for status, mine in (("archived", F.col("archived")), ("kept", ~F.col("archived"))):
            written = sinks.write_and_read(spark, rows.filter(mine).drop("archived"), os.path.join(out, status, f"{name}.parquet"))
            counts.append(written.agg(F.count("*").alias("n")).select(F.lit(name).alias("table_name"), F.lit(status).alias("status"), "n"))
        rows.unpersist()
    return reduce(DataFrame.unionByName, counts)


def _new_courses(made: DataFrame) -> DataFrame:
    """Rows of the courses table for accepted course forms."""
    return made.select("course_id", "course_name", "course_owner", "max_number_of_students", F.col("end_date").alias("duration"), "channel_id")


def term_rollforward(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Apply every log of the term to the six tables and count what changed.

    Writes the new tables to ``<out>/tables`` (a folder of tables like the one read) and
    each log's refused rows with their reason to ``<out>/rejected``.  What a log decides is
    written once, and the tables, the refused rows and the later logs all read that."""
    t = Tables(spark, path)
    out = _out(spark, "term_rollforward", out_dir)

    def decide(name: str, outcomes: DataFrame, refused) -> DataFrame:
        decided = sinks.write_and_read(spark, outcomes, os.path.join(out, "decided", name))
        sinks.write_new(decided.filter(refused), os.path.join(out, "rejected", name))
        return decided.filter(~refused)

    has_reason = F.col("reason").isNotNull()
    registered = decide(
        "registrations", ops.register_users(t.auth_requests, t.users).join(t.auth_requests.select("request_id", "ts"), "request_id"), has_reason
    )
    users = rollforward.with_new(t.users, registered, "user_id")
    made = decide(
        "course_forms",
        ops.create_courses(t.course_forms, t.courses, t.channels, users).join(t.course_forms.select("request_id", "ts"), "request_id"),
        has_reason,
    )
    courses, channels = rollforward.with_new(t.courses, made, "course_id"), rollforward.with_new(t.channels, made, "channel_id")
    enrolled = decide("enrol_requests", ops.enrol_outcomes(t.enrol_requests, t.enrolments, users, courses), has_reason)
    posted = decide("posts", chat.post_outcomes(t.chat_events, users, channels, t.messages), F.col("outcome") != "stored")

    added = {
        "users": registered.select(*t.users.columns),
        "channels": made.select("channel_id", "channel_name"),
        "courses": _new_courses(made),
        "enrolments": enrolled.select("user_id", "course_id"),
        "messages": posted.select("channel_id", "user_id", F.col("key_ts").alias("ts"), F.col("message").alias("content")),
    }
    largest = {key: ops.max_id(t[name], key) for name, key in (("users", "user_id"), ("courses", "course_id"), ("channels", "channel_id"))}
    links = {
        "courses": {"course_owner": largest["user_id"], "channel_id": largest["channel_id"]},
        "enrolments": {"user_id": largest["user_id"], "course_id": largest["course_id"]},
        "messages": {"user_id": largest["user_id"], "channel_id": largest["channel_id"]},
        "sessions": {"user_id": largest["user_id"]},
    }

    def save(name: str, rows: DataFrame) -> DataFrame:
        return sinks.write_and_read(spark, rows, os.path.join(out, "tables", f"{name}.parquet"))

    changes = [
        rollforward.table_changes(name, save(name, t[name].dropDuplicates().unionByName(new)), new, links.get(name, {}))
        for name, new in added.items()
    ]
    before = t.sessions.select(*sess.SESSION_COLUMNS).dropDuplicates()
    after = save("sessions", sess.refresh_sessions(t.access_log, before, users))
    changes.append(rollforward.table_changes("sessions", after, after.subtract(before), links["sessions"], before.subtract(after)))
    return reduce(DataFrame.unionByName, changes)


_ENROL = """
o AS (
  SELECT r.request_id, r.ts, r.user_id, r.course_id,
    CASE WHEN r.course_id IS NULL THEN 'missing'
         WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) THEN 'unknown_user'
         WHEN NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = r.course_id) THEN 'unknown_course'
         WHEN EXISTS (SELECT 1 FROM enrolments e WHERE e.user_id = r.user_id AND e.course_id = r.course_id)
           OR EXISTS (SELECT 1 FROM enrol_requests p WHERE p.user_id = r.user_id AND p.course_id = r.course_id
                      AND p.request_id < r.request_id) THEN 'duplicate' END AS reason
  FROM enrol_requests r)"""

ENROLMENT_LOAD_SQL = f"""
WITH {_ENROL}
SELECT request_id, user_id, course_id, reason IS NULL AS accepted, reason FROM o
"""

ENROL_REQUEST_OUTCOMES_DAILY_SQL = f"""
WITH {_ENROL}
SELECT CAST(ts AS DATE) AS day, coalesce(reason, 'accepted') AS outcome, count(*) AS n FROM o GROUP BY ALL
"""

REQUESTS_AFTER_COURSE_END_SQL = f"""
WITH {_ENROL}
SELECT o.course_id, c.duration AS end_date, count(*) AS n_late, max(o.ts) AS last_ts
FROM o JOIN courses c ON c.course_id = o.course_id
WHERE o.reason IS NULL AND o.ts > c.duration GROUP BY ALL
"""

ENROLMENT_FUNNEL_DAILY_SQL = f"""
WITH {_ENROL},
b AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS n_browsers FROM access_log
      WHERE path = '/browse' AND user_id IS NOT NULL GROUP BY 1),
q AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS n_requesters,
             count(DISTINCT user_id) FILTER (WHERE reason IS NULL) AS n_accepted_users,
             count(*) FILTER (WHERE reason IS NULL) AS n_accepted FROM o GROUP BY 1)
SELECT coalesce(b.day, q.day) AS day, coalesce(n_browsers, 0) AS n_browsers, coalesce(n_requesters, 0) AS n_requesters,
       coalesce(n_accepted_users, 0) AS n_accepted_users, coalesce(n_accepted, 0) AS n_accepted
FROM b FULL JOIN q ON b.day = q.day
"""

ASSIGN_IDS_SQL = """
SELECT request_id, (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY request_id) AS user_id
FROM auth_requests WHERE kind = 'register'
"""

CONFORM_COURSE_FORMS_SQL = r"""
WITH f AS (
  SELECT request_id, course_owner,
         regexp_replace(course_name, '^\s+|\s+$', '', 'g') AS course_name,
         regexp_replace(channel_name, '^\s+|\s+$', '', 'g') AS channel_name,
         regexp_replace(max_students, '^\s+|\s+$', '', 'g') AS cap,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS TIMESTAMP) END AS end_date
  FROM course_forms),
t AS (SELECT *, CASE WHEN regexp_full_match(cap, '-?[0-9]+') THEN TRY_CAST(cap AS INTEGER) END AS max_number_of_students FROM f)
SELECT request_id, course_name, course_owner, end_date, max_number_of_students, channel_name,
  CASE WHEN course_name IS NULL OR course_name = '' OR length(course_name) > 255
            OR channel_name IS NULL OR length(channel_name) > 255 THEN 'bad_name'
       WHEN end_date IS NULL THEN 'bad_date'
       WHEN max_number_of_students IS NULL THEN 'bad_capacity' END AS reason
FROM t
"""

# Logins that store a session: their token is UUID text.
_VALID = "coalesce(regexp_full_match(token, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'), false)"

UPSERT_SESSIONS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM access_log WHERE action = 'login' AND {_VALID} AND user_id IN (SELECT user_id FROM users)),
w AS (SELECT user_id, token, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn FROM l) WHERE rn = 1),
n AS (SELECT user_id, unhex(replace(token, '-', '')) AS uuid, date_trunc('second', ts) AS ts FROM w)
SELECT user_id, uuid, ts FROM sessions WHERE user_id NOT IN (SELECT user_id FROM n)
UNION ALL SELECT * FROM n
"""

REMOVE_SESSIONS_SQL = """
SELECT * FROM sessions
WHERE user_id NOT IN (SELECT user_id FROM access_log WHERE action = 'logout' AND user_id IS NOT NULL)
"""

SESSION_REFRESH_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM access_log
           WHERE (action = 'logout' OR action = 'login' AND {_VALID}) AND user_id IN (SELECT user_id FROM users)),
w AS (SELECT user_id, action, token, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn FROM l) WHERE rn = 1)
SELECT user_id, uuid, ts FROM sessions WHERE user_id NOT IN (SELECT user_id FROM w)
UNION ALL
SELECT user_id, unhex(replace(token, '-', '')), date_trunc('second', ts) FROM w WHERE action = 'login'
"""

STALE_SESSION_SWEEP_SQL = """
SELECT * FROM sessions
WHERE ts IS NULL OR floor((epoch_us(TIMESTAMP '2026-01-05 00:00:00') - epoch_us(ts)) / 1000000) <= 300
"""

TERM_ARCHIVE_SQL = """
WITH c AS (SELECT DISTINCT *, coalesce(duration < TIMESTAMP '2026-07-06', false) AS gone FROM courses),
q AS (SELECT channel_id FROM c WHERE channel_id IS NOT NULL GROUP BY 1 HAVING bool_and(gone)),
r AS (SELECT 'courses' AS table_name, gone FROM c
      UNION ALL SELECT 'enrolments', course_id IN (SELECT course_id FROM c WHERE gone) FROM (SELECT DISTINCT * FROM enrolments)
      UNION ALL SELECT 'channels', channel_id IN (SELECT channel_id FROM q) FROM (SELECT DISTINCT * FROM channels)
      UNION ALL SELECT 'messages', channel_id IN (SELECT channel_id FROM q) FROM (SELECT DISTINCT * FROM messages))
SELECT t.table_name, s.status, (SELECT count(*) FROM r WHERE r.table_name = t.table_name AND r.gone = (s.status = 'archived')) AS n
FROM (VALUES ('courses'), ('enrolments'), ('channels'), ('messages')) t(table_name), (VALUES ('archived'), ('kept')) s(status)
"""
