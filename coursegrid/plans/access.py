"""Login and chat-access jobs over the form posts, chat joins and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursegrid.operators import access as ops
from coursegrid.operators import token_history
from coursegrid.sources.tables import Tables


def verify_credentials(spark: SparkSession, path: str) -> DataFrame:
    """Match every login post against the accounts (username folded, password hash, role)."""
    t = Tables(spark, path)
    return ops.verify_credentials(t.auth_requests, t.users)


def login_outcomes(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.login_outcomes(t.auth_requests, t.users)


def failed_login_bursts(spark: SparkSession, path: str, window_seconds: int = 600, min_failures: int = 5) -> DataFrame:
    t = Tables(spark, path)
    return ops.failed_login_bursts(t.auth_requests, t.users, window_seconds, min_failures)


def login_success_rate_daily(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.login_success_rate_daily(t.auth_requests, t.users)


def duplicate_form_submits(spark: SparkSession, path: str, window_seconds: int = 60) -> DataFrame:
    t = Tables(spark, path)
    return ops.duplicate_form_submits(t.auth_requests, window_seconds)


def resolve_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The user behind the token typed into each chat join."""
    t = Tables(spark, path)
    return ops.resolve_tokens(ops.chat_joins(t.chat_events), t.sessions).select("event_id", "user_id", "token_hex")


def course_membership(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.course_membership(t.chat_events, t.sessions, t.enrolments, t.courses)


def chat_admission_audit(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.chat_admission_audit(t.chat_events, t.sessions, t.enrolments, t.courses, t.users)


def unentitled_admissions_by_course(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    audit = ops.chat_admission_audit(t.chat_events, t.sessions, t.enrolments, t.courses, t.users)
    return ops.unentitled_admissions_by_course(audit)


def token_format_audit(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.token_format_audit(t.chat_events, t.sessions)


def display_names(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.display_names(t.chat_events, t.users)


def past_token_joins(spark: SparkSession, path: str) -> DataFrame:
    """Whether each chat join's token was still its user's session at that moment."""
    t = Tables(spark, path)
    return token_history.past_token_joins(t.chat_events, t.sessions, t.access_log)


_ATTEMPTS = """
attempts AS (
  SELECT request_id, ts, service, username, lower(strip_accents(username)) AS folded,
         sha256(password) AS pw_hash, service = 'student' AS role
  FROM auth_requests WHERE kind = 'login'),
accounts AS (
  SELECT user_id, name, lower(strip_accents(username)) AS folded, password AS pw_hash, is_student AS role
  FROM users)"""

VERIFY_CREDENTIALS_SQL = f"""
WITH {_ATTEMPTS},
best AS (SELECT folded, pw_hash, role, min(user_id) AS user_id FROM accounts GROUP BY ALL)
SELECT a.request_id, b.user_id, u.name
FROM attempts a
LEFT JOIN best b ON b.folded = a.folded AND b.pw_hash = a.pw_hash AND b.role = a.role
LEFT JOIN users u ON u.user_id = b.user_id
"""

LOGIN_OUTCOMES_SQL = f"""
WITH {_ATTEMPTS}
SELECT request_id, ts, service,
  CASE WHEN username IS NULL OR pw_hash IS NULL THEN 'missing'
       WHEN NOT EXISTS (SELECT 1 FROM accounts c WHERE c.folded = a.folded) THEN 'unknown_user'
       WHEN EXISTS (SELECT 1 FROM accounts c WHERE c.folded = a.folded AND c.pw_hash = a.pw_hash
                    AND c.role = a.role) THEN 'ok'
       WHEN EXISTS (SELECT 1 FROM accounts c WHERE c.folded = a.folded AND c.pw_hash = a.pw_hash)
            THEN 'wrong_role'
       ELSE 'wrong_password' END AS outcome
FROM attempts a
"""

FAILED_LOGIN_BURSTS_SQL = f"""
WITH {_ATTEMPTS},
failed AS (
  SELECT a.* FROM attempts a
  WHERE a.username IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM accounts c WHERE c.folded = a.folded AND c.pw_hash = a.pw_hash AND c.role = a.role)),
scored AS (
  SELECT f.folded, f.ts,
         (SELECT count(*) FROM failed g WHERE g.folded = f.folded AND g.ts >= f.ts
            AND g.ts <= f.ts + INTERVAL 600 SECOND) AS n
  FROM failed f)
SELECT folded, max(n) AS max_failures, arg_min(ts, (-n, ts)) AS first_ts, count(*) AS n_failed_total
FROM scored GROUP BY folded HAVING max(n) >= 5
"""

LOGIN_SUCCESS_RATE_DAILY_SQL = f"""
WITH {_ATTEMPTS},
ok AS (
  SELECT a.*, EXISTS (SELECT 1 FROM accounts c WHERE c.folded = a.folded AND c.pw_hash = a.pw_hash
                      AND c.role = a.role) AS success
  FROM attempts a)
SELECT CAST(ts AS DATE) AS day, service, count(*) AS n_attempts,
       count(*) FILTER (WHERE success) AS n_success,
       count(*) FILTER (WHERE success) / count(*) AS success_rate
FROM ok GROUP BY ALL
"""

DUPLICATE_FORM_SUBMITS_SQL = """
SELECT r.request_id, min(e.request_id) AS first_request_id, r.kind
FROM auth_requests r JOIN auth_requests e
  ON e.request_id < r.request_id
 AND e.service IS NOT DISTINCT FROM r.service AND e.kind IS NOT DISTINCT FROM r.kind
 AND e.username IS NOT DISTINCT FROM r.username AND e.password IS NOT DISTINCT FROM r.password
 AND e.name IS NOT DISTINCT FROM r.name
 AND e.ts BETWEEN r.ts - INTERVAL 60 SECOND AND r.ts + INTERVAL 60 SECOND
GROUP BY r.request_id, r.kind
"""

_JOINS = """
joins AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn
                 FROM chat_events WHERE kind = 'join') WHERE rn = 1),
norm AS (
  SELECT *, replace(regexp_replace(replace(replace(token, 'urn:', ''), 'uuid:', ''),
                                   '^[{}]+|[{}]+$', '', 'g'), '-', '') AS t
  FROM joins),
hexed AS (
  SELECT *, CASE WHEN length(t) = 32 AND regexp_full_match(t, '[0-9a-fA-F]{32}') THEN lower(t) END AS token_hex
  FROM norm),
sess AS (SELECT lower(hex(uuid)) AS h, min(user_id) AS user_id FROM sessions WHERE uuid IS NOT NULL GROUP BY 1),
resolved AS (SELECT hexed.*, sess.user_id AS uid FROM hexed LEFT JOIN sess ON sess.h = hexed.token_hex)"""

RESOLVE_TOKENS_SQL = f"""
WITH {_JOINS}
SELECT event_id, uid AS user_id, token_hex FROM resolved
"""

COURSE_MEMBERSHIP_SQL = f"""
WITH {_JOINS}
SELECT event_id, uid AS user_id,
  CASE WHEN uid IS NOT NULL
        AND EXISTS (SELECT 1 FROM enrolments e WHERE e.user_id = uid AND e.course_id = r.course_id)
        AND EXISTS (SELECT 1 FROM courses c WHERE c.course_id = r.course_id AND c.channel_id = r.channel_id)
       THEN 1 ELSE 0 END::INTEGER AS n
FROM resolved r
"""

CHAT_ADMISSION_AUDIT_SQL = f"""
WITH {_JOINS},
flags AS (
  SELECT r.*, uid IS NOT NULL AS admitted,
    uid IS NOT NULL AND EXISTS (
      SELECT 1 FROM courses c WHERE c.course_id = r.course_id AND c.channel_id = r.channel_id
        AND (c.course_owner = uid OR EXISTS (
             SELECT 1 FROM enrolments e WHERE e.user_id = uid AND e.course_id = c.course_id))) AS entitled
  FROM resolved r)
SELECT f.event_id, f.uid AS user_id, f.course_id, f.channel_id, u.name, f.admitted, f.entitled,
  CASE WHEN f.token_hex IS NULL THEN 'bad_token' WHEN NOT f.admitted THEN 'unknown_token'
       WHEN NOT f.entitled THEN 'not_member' END AS reason
FROM flags f LEFT JOIN users u ON u.user_id = f.uid
"""

UNENTITLED_ADMISSIONS_BY_COURSE_SQL = f"""
WITH audit AS ({CHAT_ADMISSION_AUDIT_SQL})
SELECT course_id, count(*) AS n_joins, count(*) FILTER (WHERE admitted) AS n_admitted,
       count(*) FILTER (WHERE admitted AND NOT entitled) AS n_unentitled
FROM audit GROUP BY course_id
"""

TOKEN_FORMAT_AUDIT_SQL = f"""
WITH {_JOINS}
SELECT CASE WHEN token IS NULL THEN 'null'
            WHEN starts_with(token, 'urn:uuid:') THEN 'urn'
            WHEN starts_with(token, '{{') THEN 'braced'
            WHEN regexp_full_match(token, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}') THEN 'canonical'
            WHEN regexp_full_match(token, '[0-9A-F]{{8}}-[0-9A-F]{{4}}-[0-9A-F]{{4}}-[0-9A-F]{{4}}-[0-9A-F]{{12}}') THEN 'upper'
            WHEN regexp_full_match(token, '[0-9a-fA-F]{{32}}') THEN 'bare'
            ELSE 'other' END AS form,
       uid IS NOT NULL AS resolved, count(*) AS n
FROM resolved GROUP BY ALL
"""

DISPLAY_NAMES_SQL = """
SELECT p.event_id, p.user_id, p.channel_id, u.name
FROM (SELECT DISTINCT event_id, user_id, channel_id FROM chat_events WHERE kind = 'post') p
LEFT JOIN users u ON u.user_id = p.user_id
"""

PAST_TOKEN_JOINS_SQL = f"""
WITH log AS (
  SELECT DISTINCT event_id, ts, user_id, action,
         CASE WHEN action = 'login' AND regexp_full_match(lower(token), '[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}')
              THEN lower(replace(token, '-', '')) END AS uuid
  FROM access_log WHERE user_id IS NOT NULL),
timed AS (
  SELECT log.*, coalesce(lag(log.ts) OVER (PARTITION BY log.user_id ORDER BY log.ts, event_id), s.ts) AS before
  FROM log LEFT JOIN sessions s ON s.user_id = log.user_id),
ends AS (
  SELECT user_id, ts, event_id, CASE WHEN uuid IS NOT NULL THEN 'replaced' WHEN action = 'logout' THEN 'logged_out' ELSE 'expired' END AS how
  FROM timed WHERE uuid IS NOT NULL OR action = 'logout' OR date_diff('second', date_trunc('second', before), date_trunc('second', ts)) > 300),
issues AS (
  SELECT lower(hex(uuid)) AS uuid, user_id, TIMESTAMP '0001-01-01' AS ts, -1 AS event_id, user_id AS tie FROM sessions
  UNION ALL SELECT uuid, user_id, ts, event_id, event_id FROM log WHERE uuid IS NOT NULL),
ended AS (
  SELECT i.uuid, i.user_id, i.ts, i.tie, min((e.ts, e.event_id, e.how)) AS stop
  FROM issues i LEFT JOIN ends e ON e.user_id = i.user_id AND (e.ts, e.event_id) > (i.ts, i.event_id) GROUP BY ALL),
typed AS (SELECT DISTINCT event_id, ts, regexp_replace(replace(replace(token, 'urn:', ''), 'uuid:', ''), '^[{{}}]+|[{{}}]+$', '', 'g') AS typed
          FROM chat_events WHERE kind = 'join'),
joins AS (SELECT event_id, ts, CASE WHEN regexp_full_match(replace(typed, '-', ''), '[0-9a-fA-F]{{32}}') THEN lower(replace(typed, '-', '')) END AS uuid FROM typed),
found AS (
  SELECT j.event_id, j.ts, j.uuid, max_by({{'user_id': n.user_id, 'stop': n.stop}}, (n.ts, n.tie)) AS last
  FROM joins j LEFT JOIN ended n ON n.uuid = j.uuid AND n.ts <= j.ts GROUP BY ALL)
SELECT event_id, last.user_id,
       CASE WHEN uuid IS NULL THEN 'malformed' WHEN last.user_id IS NULL THEN 'unknown'
            WHEN last.stop[1] <= ts THEN last.stop[3] ELSE 'current' END AS status,
       CASE WHEN last.stop[1] <= ts THEN last.stop[1] END AS ended_ts
FROM found
"""
