import os
import shutil
import tempfile

import duckdb
import pytest

from coursegrid.plans import logs, loads
from coursegrid.streaming import jobs
from tests.conftest import table_dir
from tests.oracle import assert_same, duck

REQUEST_METRICS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', ts) AS window_start, service, count(*) AS n,
       count(*) FILTER (WHERE status >= 500) AS n_errors, count(*) FILTER (WHERE status = 404) AS n_not_found,
       sum(seconds) AS total_seconds, max(seconds) AS max_seconds
FROM (SELECT DISTINCT ON (event_id) * FROM access_log) GROUP BY ALL
"""

CHANNEL_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, channel_id, count(*) AS n_posts,
       count(DISTINCT user_id) AS n_authors
FROM (SELECT DISTINCT ON (event_id) * FROM chat_events WHERE kind = 'post') GROUP BY ALL
"""

OCCUPANCY_SQL = f"""
WITH {loads._ENROL},
b AS (SELECT course_id, count(DISTINCT user_id) AS n FROM enrolments GROUP BY 1),
a AS (SELECT course_id, count(*) AS n FROM o WHERE reason IS NULL GROUP BY 1)
SELECT c.course_id, coalesce(b.n, 0) AS n_before, coalesce(b.n, 0) + coalesce(a.n, 0) AS n_after,
       c.max_number_of_students,
       CASE WHEN c.max_number_of_students = coalesce(b.n, 0) + coalesce(a.n, 0) THEN 'YES' ELSE 'NO' END AS full
FROM courses c LEFT JOIN b ON b.course_id = c.course_id LEFT JOIN a ON a.course_id = c.course_id
"""


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_windowed_streams_equal_batch(spark, data):
    path = table_dir(data)
    con = duck(path)
    assert_same(jobs.request_metrics_stream(spark, path), con, REQUEST_METRICS_PER_MINUTE_SQL)
    assert_same(jobs.live_channel_counts_stream(spark, path), con, CHANNEL_COUNTS_SQL)
    assert_same(jobs.live_occupancy_stream(spark, path), con, OCCUPANCY_SQL)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_chat_ingest_stream_equals_batch(spark, data):
    from pyspark.sql import functions as F

    from coursegrid.functions.timefmt import chat_date
    from coursegrid.operators import chat as chat_ops
    from coursegrid.sources.tables import Tables

    path = table_dir(data)
    t = Tables(spark, path)
    batch = chat_ops.post_outcomes(t.chat_events, t.users, t.channels, t.messages).filter(F.col("outcome") == "stored")
    want = sorted(
        (r.channel_id, r.user_id, r.key_ts, r.message, r.date)
        for r in batch.select("channel_id", "user_id", "key_ts", "message", chat_date("key_ts").alias("date")).collect()
    )
    got = sorted((r.channel_id, r.user_id, r.ts, r.content, r.date) for r in jobs.chat_post_ingest_stream(spark, path).collect())
    assert got == want


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_visit_streams_equal_batch(spark, data):
    path = table_dir(data)
    con = duck(path)
    assert_same(jobs.idle_sessions_stream(spark, path), con, logs.IDLE_SESSIONS_SQL)
    assert_same(jobs.session_states_stream(spark, path), con, logs.SESSION_STATES_SQL)


def test_visit_streams_survive_a_restart(spark):
    """The log arrives as three files; the job stops after two and resumes
    from its checkpoint when the third lands.  The result equals the batch job."""
    src = table_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-restart-")
    for name in ["users", "channels", "courses", "enrolments", "messages", "sessions"]:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(work, f"{name}.parquet"))
    folder = os.path.join(work, "access_log.parquet")
    os.makedirs(folder)
    con = duckdb.connect()
    bounds = con.execute(
        f"SELECT quantile_disc(event_id, [0.4, 0.8]) FROM '{os.path.join(src, 'access_log.parquet')}'"
    ).fetchone()[0]
    parts = [f"event_id <= {bounds[0]}", f"event_id > {bounds[0]} AND event_id <= {bounds[1]}", f"event_id > {bounds[1]}"]
    for i, cond in enumerate(parts):
        con.execute(
            f"COPY (SELECT * FROM '{os.path.join(src, 'access_log.parquet')}' WHERE {cond} ORDER BY event_id) "
            f"TO '{os.path.join(folder, f'part-{i}.parquet')}' (FORMAT PARQUET)"
        )
        if i == 1:
            break
    out_visits = os.path.join(work, "visits-job")
    out_states = os.path.join(work, "states-job")
    jobs.idle_sessions_stream(spark, work, out_dir=out_visits)
    jobs.session_states_stream(spark, work, out_dir=out_states)
    con.execute(
        f"COPY (SELECT * FROM '{os.path.join(src, 'access_log.parquet')}' WHERE {parts[2]} ORDER BY event_id) "
        f"TO '{os.path.join(folder, 'part-2.parquet')}' (FORMAT PARQUET)"
    )
    oracle = duck(src)
    assert_same(jobs.idle_sessions_stream(spark, work, out_dir=out_visits), oracle, logs.IDLE_SESSIONS_SQL)
    assert_same(jobs.session_states_stream(spark, work, out_dir=out_states), oracle, logs.SESSION_STATES_SQL)
