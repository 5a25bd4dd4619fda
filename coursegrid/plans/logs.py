"""Access-log jobs: traffic, latency, arrival delay, visits and login states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursegrid.operators import logs as ops
from coursegrid.operators import engagement, idle_clock, visits
from coursegrid.sources import sinks
from coursegrid.sources.tables import Tables


def _log(spark, path):
    return Tables(spark, path).access_log


def daily_active_users(spark: SparkSession, path: str) -> DataFrame:
    return ops.daily_active_users(_log(spark, path))


def hourly_load_by_service(spark: SparkSession, path: str) -> DataFrame:
    return ops.hourly_load_by_service(_log(spark, path))


def slowest_paths(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return ops.slowest_paths(_log(spark, path), k)


def request_metrics(spark: SparkSession, path: str) -> DataFrame:
    return ops.request_metrics(_log(spark, path))


def approx_daily_distinct_users(spark: SparkSession, path: str) -> DataFrame:
    return ops.approx_daily_distinct_users(_log(spark, path))


def approx_latency_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return ops.approx_latency_quantiles(_log(spark, path))


def late_arrival_report(spark: SparkSession, path: str) -> DataFrame:
    return ops.late_arrival_report(_log(spark, path))


def dedupe_access_log(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write the log with one row per event_id to a new folder; return it as read back."""
    out = out_dir or sinks.new_output_dir(spark, "dedupe_access_log")
    return sinks.write_and_read(spark, ops.dedupe(_log(spark, path)), out)


def idle_sessions(spark: SparkSession, path: str, gap_seconds: int = 300) -> DataFrame:
    return visits.idle_sessions(_log(spark, path), gap_seconds)


def idle_sessions_wrapped(spark: SparkSession, path: str, gap_seconds: int = 300) -> DataFrame:
    return visits.idle_sessions(_log(spark, path), gap_seconds, wrap_days=True)


def visit_length_stats(spark: SparkSession, path: str, gap_seconds: int = 300) -> DataFrame:
    return visits.visit_length_stats(visits.idle_sessions(_log(spark, path), gap_seconds))


def peak_concurrent_visits(spark: SparkSession, path: str, gap_seconds: int = 300) -> DataFrame:
    return visits.peak_concurrent_visits(visits.idle_sessions(_log(spark, path), gap_seconds))


def session_states(spark: SparkSession, path: str, gap_seconds: int = 300) -> DataFrame:
    return visits.session_states(_log(spark, path), gap_seconds)


def logins_cut_by_idle_clock(spark: SparkSession, path: str, gap_seconds: int = 300) -> DataFrame:
    return idle_clock.logins_cut_by_idle_clock(_log(spark, path), gap_seconds)


def weekly_retention(spark: SparkSession, path: str) -> DataFrame:
    """How many of each week's new users come back in every later week."""
    return engagement.weekly_retention(_log(spark, path))


_LOG = "log AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM access_log) WHERE rn = 1)"

DAILY_ACTIVE_USERS_SQL = f"""
WITH {_LOG}
SELECT CAST(ts AS DATE) AS day, service, count(DISTINCT user_id) AS n_users, count(*) AS n_requests,
       count(*) FILTER (WHERE user_id IS NULL) AS n_anonymous, count(*) FILTER (WHERE action = 'login') AS n_logins
FROM log GROUP BY ALL
"""

HOURLY_LOAD_BY_SERVICE_SQL = f"""
WITH {_LOG}
SELECT date_trunc('hour', ts) AS hour, service, count(*) AS n,
       count(*) FILTER (WHERE status >= 500) AS n_server_errors,
       count(*) FILTER (WHERE status >= 500) / count(*) AS error_rate,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM log GROUP BY ALL
"""

SLOWEST_PATHS_SQL = f"""
WITH {_LOG},
g AS (SELECT service, method, split_part(path, '?', 1) AS path_base, count(*) AS n,
             sum(seconds) AS total_seconds, avg(seconds) AS mean_seconds FROM log GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY total_seconds DESC, service, method, path_base) AS rank FROM g)
SELECT rank::INTEGER AS rank, service, method, path_base, n, total_seconds, mean_seconds FROM r WHERE rank <= 10
"""

REQUEST_METRICS_SQL = f"""
WITH {_LOG},
b(le) AS (VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75), (1.0),
                 (2.5), (5.0), (7.5), (10.0), ('Infinity'::DOUBLE)),
g AS (SELECT service, method, split_part(path, '?', 1) AS path_base, status, seconds FROM log)
SELECT g.service, g.method, g.path_base, g.status, b.le::DOUBLE AS le,
       count(*) FILTER (WHERE g.seconds <= b.le) AS n,
       (SELECT sum(seconds) FROM g g2 WHERE g2.service = g.service AND g2.method = g.method
          AND g2.path_base = g.path_base AND g2.status = g.status) AS total_seconds
FROM g CROSS JOIN b GROUP BY g.service, g.method, g.path_base, g.status, b.le
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {_LOG},
d AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM log),
e AS (SELECT *, greatest(coalesce(floor((prior - epoch_us(ts)) / 1000000)::BIGINT, 0), 0) AS delay FROM d)
SELECT service, CAST(ts AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE delay > 60) AS n_late,
       max(delay)::BIGINT AS max_delay_seconds
FROM e GROUP BY ALL
"""

_VISITS = f"""
{_LOG},
ev AS (SELECT event_id, user_id, date_trunc('second', ts) AS ts FROM log WHERE user_id IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev FROM ev),
s AS (SELECT *, (prev IS NULL OR epoch(ts) - epoch(prev) > {{gap}}) AS start,
             (prev IS NOT NULL AND epoch(ts) - epoch(prev) > {{gap}}) AS long_gap,
             (prev IS NULL OR (epoch(ts) - epoch(prev))::BIGINT % 86400 > {{gap}}) AS wrapped_start FROM g),
n AS (SELECT *, sum(CASE WHEN {{start}} THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no FROM s)"""

IDLE_SESSIONS_SQL = f"""
WITH {_VISITS.format(gap=300, start="start")}
SELECT user_id, session_no::BIGINT AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_requests
FROM n GROUP BY user_id, session_no
"""

IDLE_SESSIONS_WRAPPED_SQL = f"""
WITH {_VISITS.format(gap=300, start="wrapped_start")}
SELECT user_id, session_no::BIGINT AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_requests,
       count(*) FILTER (WHERE long_gap AND NOT wrapped_start) AS hidden_gaps
FROM n GROUP BY user_id, session_no
"""

VISIT_LENGTH_STATS_SQL = f"""
WITH v AS ({IDLE_SESSIONS_SQL})
SELECT CAST(start_ts AS DATE) AS day, count(*) AS n_visits, count(DISTINCT user_id) AS n_users,
       avg(epoch(end_ts) - epoch(start_ts)) AS mean_duration,
       max(epoch(end_ts) - epoch(start_ts))::BIGINT AS max_duration, avg(n_requests) AS mean_requests
FROM v GROUP BY 1
"""

PEAK_CONCURRENT_VISITS_SQL = f"""
WITH v AS ({IDLE_SESSIONS_SQL}),
days AS (SELECT DISTINCT d::DATE AS day FROM v, range(CAST(start_ts AS DATE), CAST(end_ts AS DATE) + 1, INTERVAL 1 DAY) t(d)),
probe AS (
  SELECT DISTINCT days.day, greatest(v.start_ts, days.day::TIMESTAMP) AS t
  FROM v JOIN days ON days.day BETWEEN CAST(v.start_ts AS DATE) AND CAST(v.end_ts AS DATE)),
cnt AS (SELECT p.day, p.t, (SELECT count(*) FROM v WHERE v.start_ts <= p.t AND v.end_ts >= p.t) AS open FROM probe p)
SELECT day, max(open) AS peak, arg_min(t, (-open, t)) AS peak_at FROM cnt GROUP BY day
"""

SESSION_STATES_SQL = f"""
WITH {_LOG},
ev AS (SELECT event_id, user_id, date_trunc('second', ts) AS ts, action FROM log),
g AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev FROM ev WHERE user_id IS NOT NULL),
s AS (SELECT *, (prev IS NULL OR epoch(ts) - epoch(prev) > 300) AS split FROM g),
m AS (SELECT *, CASE WHEN action IN ('login', 'logout') THEN action WHEN split THEN 'none' END AS mark FROM s),
b AS (SELECT *, last_value(mark IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY ts, event_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m),
f AS (SELECT *, coalesce(before = 'login', false) AS was_in FROM b)
SELECT event_id, user_id, ts, action,
  CASE WHEN action = 'login' THEN CASE WHEN was_in AND NOT split THEN 'active' ELSE 'opened' END
       WHEN action = 'logout' THEN CASE WHEN was_in AND NOT split THEN 'closed' WHEN was_in THEN 'expired' ELSE 'anonymous' END
       ELSE CASE WHEN was_in AND NOT split THEN 'active' WHEN was_in THEN 'expired' ELSE 'anonymous' END END AS state
FROM f
UNION ALL
SELECT event_id, user_id, ts, action, 'anonymous' FROM ev WHERE user_id IS NULL
"""

WEEKLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM access_log WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS n_users FROM f GROUP BY 1),
g AS (SELECT cohort_week, n_users, unnest(range(0, date_diff('day', cohort_week, (SELECT max(week) FROM a)) // 7 + 1)) AS weeks_later FROM s)
SELECT g.cohort_week, g.weeks_later, g.n_users,
       (SELECT count(*) FROM a JOIN f ON a.user_id = f.user_id
        WHERE f.cohort_week = g.cohort_week AND date_diff('day', f.cohort_week, a.week) = 7 * g.weeks_later) AS n_active
FROM g
"""
