"""Chat jobs: histories, transcripts, activity and post validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursegrid.operators import chat as ops
from coursegrid.operators import engagement, helpers, search, topics
from coursegrid.sources import sinks
from coursegrid.sources.tables import Tables


def channel_history(spark: SparkSession, path: str) -> DataFrame:
    """Every channel's stored messages, oldest first, numbered from 1."""
    t = Tables(spark, path)
    return ops.channel_history(t.messages, t.users)


def channel_transcripts(spark: SparkSession, path: str) -> DataFrame:
    """The transcript answering each requested channel history."""
    t = Tables(spark, path)
    return ops.channel_transcripts(t.chat_events, t.messages, t.users)


def channel_history_export(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write one transcript row per channel to a new folder and return it as read back."""
    t = Tables(spark, path)
    out = out_dir or sinks.new_output_dir(spark, "channel_history_export")
    return sinks.write_and_read(spark, ops.channel_history_export(t.messages, t.users, t.channels), out)


def channel_daily_activity(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.channel_daily_activity(t.messages)


def top_channels_by_messages(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    t = Tables(spark, path)
    return ops.top_channels_by_messages(t.messages, t.channels, k)


def top_posters_per_channel(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    t = Tables(spark, path)
    return ops.top_posters_per_channel(t.messages, t.users, k)


def non_member_posts(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.non_member_posts(t.messages, t.courses, t.enrolments)


def post_rejections_daily(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ops.post_rejections_daily(ops.post_outcomes(t.chat_events, t.users, t.channels, t.messages))


def owner_response_times(spark: SparkSession, path: str) -> DataFrame:
    """How long students' posts wait for the course owner's next post."""
    t = Tables(spark, path)
    return engagement.owner_response_times(t.messages, t.courses, t.users)


def unread_message_digest(spark: SparkSession, path: str) -> DataFrame:
    """The messages that every member has not seen yet, per channel."""
    t = Tables(spark, path)
    return engagement.unread_message_digest(t.courses, t.enrolments, t.messages, t.chat_events)


def stale_channel_report(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return engagement.stale_channel_report(t.messages, t.courses)


def channel_topics(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The words that set every channel apart from the others."""
    return topics.channel_topics(Tables(spark, path).messages, k)


def helper_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Chat members scored by the answers they give and to whom, to find tutors."""
    return helpers.helper_ranking(Tables(spark, path).messages)


def message_search_index(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write an index of all messages' words, sorted for `search.find_phrase`, and return it."""
    out = out_dir or sinks.new_output_dir(spark, "message_search_index")
    return sinks.write_and_read(spark, search.in_search_order(search.word_index(Tables(spark, path).messages)), out)


CHANNEL_HISTORY_SQL = """
SELECT m.channel_id, row_number() OVER (PARTITION BY m.channel_id ORDER BY m.ts, m.user_id) AS seq,
       m.ts, m.user_id, u.name, m.content
FROM (SELECT DISTINCT * FROM messages) m JOIN users u ON u.user_id = m.user_id
"""

_TRANSCRIPT = """
SELECT m.channel_id,
       list(strftime(m.ts, '%m/%d/%Y at %H:%M') ORDER BY m.ts, m.user_id) AS dates,
       list(u.name ORDER BY m.ts, m.user_id) AS user_names,
       list(m.content ORDER BY m.ts, m.user_id) AS messages,
       count(*) AS n
FROM (SELECT DISTINCT * FROM messages) m JOIN users u ON u.user_id = m.user_id
GROUP BY m.channel_id
"""

CHANNEL_TRANSCRIPTS_SQL = f"""
WITH t AS ({_TRANSCRIPT}),
wanted AS (SELECT DISTINCT channel_id FROM chat_events WHERE kind = 'history' AND channel_id IS NOT NULL)
SELECT w.channel_id, coalesce(t.dates, []::VARCHAR[]) AS dates,
       coalesce(t.user_names, []::VARCHAR[]) AS user_names, coalesce(t.messages, []::VARCHAR[]) AS messages
FROM wanted w LEFT JOIN t ON t.channel_id = w.channel_id
"""

CHANNEL_HISTORY_EXPORT_SQL = f"""
WITH t AS ({_TRANSCRIPT})
SELECT c.channel_id, coalesce(t.n, 0)::BIGINT AS n_messages, coalesce(t.dates, []::VARCHAR[]) AS dates,
       coalesce(t.user_names, []::VARCHAR[]) AS user_names, coalesce(t.messages, []::VARCHAR[]) AS messages
FROM (SELECT DISTINCT channel_id FROM channels) c LEFT JOIN t ON t.channel_id = c.channel_id
"""

CHANNEL_DAILY_ACTIVITY_SQL = """
SELECT channel_id, CAST(ts AS DATE) AS day, count(*) AS n_messages, count(DISTINCT user_id) AS n_authors,
       sum(coalesce(length(content), 0))::BIGINT AS n_chars,
       count(*) FILTER (WHERE content IS NULL OR content = '') AS n_empty
FROM (SELECT DISTINCT * FROM messages) GROUP BY ALL
"""

TOP_CHANNELS_BY_MESSAGES_SQL = """
WITH c AS (SELECT channel_id, count(*) AS n FROM (SELECT DISTINCT * FROM messages) GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, channel_id) AS rank FROM c)
SELECT r.rank::INTEGER AS rank, r.channel_id, ch.channel_name, r.n AS n_messages
FROM r LEFT JOIN channels ch ON ch.channel_id = r.channel_id WHERE r.rank <= 20
"""

TOP_POSTERS_PER_CHANNEL_SQL = """
WITH c AS (SELECT channel_id, user_id, count(*) AS n FROM (SELECT DISTINCT * FROM messages) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY n DESC, user_id) AS rank FROM c)
SELECT r.channel_id, r.rank::INTEGER AS rank, r.user_id, u.name, r.n AS n_messages
FROM r LEFT JOIN users u ON u.user_id = r.user_id WHERE r.rank <= 3
"""

NON_MEMBER_POSTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM messages
           WHERE channel_id IN (SELECT channel_id FROM courses WHERE channel_id IS NOT NULL)),
s AS (
  SELECT * FROM m WHERE NOT EXISTS (
    SELECT 1 FROM courses c WHERE c.channel_id = m.channel_id AND (c.course_owner = m.user_id OR EXISTS (
      SELECT 1 FROM enrolments e WHERE e.user_id = m.user_id AND e.course_id = c.course_id))))
SELECT channel_id, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors FROM s GROUP BY 1
"""

OWNER_RESPONSE_TIMES_SQL = """
WITH m AS (SELECT DISTINCT * FROM messages),
o AS (SELECT DISTINCT course_owner, channel_id FROM courses WHERE course_owner IS NOT NULL),
p AS (SELECT o.course_owner, m.channel_id, m.ts FROM m JOIN o ON o.channel_id = m.channel_id
      WHERE m.user_id <> o.course_owner AND m.user_id IN (SELECT user_id FROM users WHERE is_student)),
w AS (SELECT p.course_owner, (epoch_us(a.ts) - epoch_us(p.ts)) / 1e6 AS wait
      FROM p ASOF LEFT JOIN m a ON a.channel_id = p.channel_id AND a.user_id = p.course_owner AND p.ts < a.ts)
SELECT course_owner, count(*) AS n_posts, count(wait) AS n_answered, avg(wait), median(wait), max(wait) FROM w GROUP BY 1
"""

UNREAD_MESSAGE_DIGEST_SQL = """
WITH m AS (SELECT DISTINCT * FROM messages),
mem AS (SELECT e.user_id, c.channel_id FROM enrolments e JOIN courses c ON c.course_id = e.course_id WHERE c.channel_id IS NOT NULL
        UNION SELECT course_owner, channel_id FROM courses WHERE course_owner IS NOT NULL AND channel_id IS NOT NULL),
s AS (SELECT user_id, channel_id, max(ts) AS last_read FROM (
        SELECT user_id, channel_id, ts FROM m UNION ALL SELECT user_id, channel_id, ts FROM chat_events WHERE kind IN ('history', 'post'))
      GROUP BY ALL)
SELECT mem.user_id, mem.channel_id, s.last_read, count(*) AS n_unread, min(m.ts) AS first_unread_ts
FROM mem LEFT JOIN s ON s.user_id = mem.user_id AND s.channel_id = mem.channel_id
JOIN m ON m.channel_id = mem.channel_id AND (s.last_read IS NULL OR m.ts > s.last_read) GROUP BY ALL
"""

STALE_CHANNEL_REPORT_SQL = """
WITH e AS (SELECT channel_id, max(duration) AS end_date FROM courses WHERE channel_id IS NOT NULL
           GROUP BY 1 HAVING count(*) = count(duration))
SELECT m.channel_id, (floor((epoch_us(m.ts) - epoch_us(e.end_date)) / (7 * 86400e6)) + 1)::INTEGER AS week_no, e.end_date,
       count(*) AS n_posts, count(DISTINCT m.user_id) AS n_authors
FROM (SELECT DISTINCT * FROM messages) m JOIN e ON e.channel_id = m.channel_id WHERE m.ts > e.end_date GROUP BY ALL
"""
