"""Streams against rows that arrive ten days late, after a stop."""

import datetime as dt

import pytest

from coursegrid.sources import schemas
from coursegrid.streaming import jobs
from coursegrid.streaming.incremental import read_batches

DAY = dt.datetime(2026, 3, 20, 12)
LATE = DAY - dt.timedelta(days=10)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.ALL[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _request(event_id, ts, user_id=5, action="request"):
    return (event_id, ts, "student", "GET", "/courses", 200, 0.5, user_id, action, None)


def _post(event_id, ts, text):
    return (event_id, ts, "post", None, 5, None, 7, text)


@pytest.fixture
def folder(spark, tmp_path):
    # Made-up log rows, posts and accounts.
    _write(spark, tmp_path, "users", [(5, "ann", "x", "Ann", True)])
    _write(spark, tmp_path, "channels", [(7, "room")])
    _write(spark, tmp_path, "courses", [(3, "Maths", 5, 9, DAY, 7)])
    _write(spark, tmp_path, "enrolments", [(6, 3)])
    _write(spark, tmp_path, "messages", [(7, 5, DAY - dt.timedelta(days=40), "old")])
    _write(spark, tmp_path, "access_log", [_request(1, DAY), _request(2, DAY + dt.timedelta(seconds=100))])
    _write(spark, tmp_path, "chat_events", [_post(1, DAY, '{"message": "hello"}')])
    _write(spark, tmp_path, "enrol_requests", [(1, DAY, 5, 3)])
    return tmp_path


LOG_JOBS = {
    "request_metrics_stream": lambda rows: {(r.window_start, r.n) for r in rows} == {(DAY, 1), (DAY + dt.timedelta(minutes=1), 1), (LATE, 2)},
    "idle_sessions_stream": lambda rows: {(r.session_no, r.start_ts, r.n_requests) for r in rows} == {(1, LATE, 2), (2, DAY, 2)},
    "session_states_stream": lambda rows: {(r.event_id, r.state) for r in rows} == {(1, "expired"), (2, "anonymous"), (3, "opened"), (4, "active")},
}


@pytest.mark.parametrize("job", LOG_JOBS)
def test_late_requests_count(spark, folder, job):
    run = lambda: getattr(jobs, job)(spark, str(folder), out_dir=str(folder / job))
    run()
    late = [_request(3, LATE, action="login"), _request(4, LATE + dt.timedelta(seconds=5)), _request(1, DAY), _request(3, LATE, action="login")]
    _write(spark, folder, "access_log", late)
    assert LOG_JOBS[job](run().collect())
    assert LOG_JOBS[job](run().collect())


def test_late_posts_are_stored_or_rejected(spark, folder):
    out = folder / "posts"
    ingest = lambda: jobs.chat_post_ingest_stream(spark, str(folder), out_dir=str(out))
    counts = lambda: jobs.live_channel_counts_stream(spark, str(folder), out_dir=str(folder / "counts"))
    assert ingest().count() == 1 and counts().count() == 1
    clash, late = _post(2, DAY, '{"message": "same second"}'), _post(3, LATE, '{"message": "late"}')
    _write(spark, folder, "chat_events", [clash, late, _post(4, LATE, '{"message": "late"} junk'), late])
    assert {(r.ts, r.content) for r in ingest().collect()} == {(DAY, "hello"), (LATE, "late")}
    rejected = lambda: sorted(map(tuple, jobs.rejected_posts(spark, str(out)).select("event_id", "outcome").collect()))
    assert rejected() == [(2, "key_clash"), (4, "bad_json")]
    assert {(r.window_start, r.n_posts, r.n_authors) for r in counts().collect()} == {(DAY, 2, 1), (LATE, 2, 1)}


def test_the_lowest_event_id_keeps_its_key_whenever_it_arrives(spark, folder):
    out = str(folder / "order")
    ingest = lambda: {(r.ts, r.content) for r in jobs.chat_post_ingest_stream(spark, str(folder), out_dir=out).collect()}
    rejected = lambda: sorted(map(tuple, jobs.rejected_posts(spark, out).select("event_id", "outcome").collect()))
    _write(spark, folder, "chat_events", [_post(9, LATE, '{"message": "nine"}'), _post(8, LATE, '{"message": "eight"}')])
    assert ingest() == {(DAY, "hello"), (LATE, "eight")} and rejected() == [(9, "key_clash")]
    _write(spark, folder, "chat_events", [_post(5, LATE, '{"message": "five"}'), _post(6, LATE, '{"message": "six"}')])
    assert ingest() == {(DAY, "hello"), (LATE, "five")} and rejected() == [(6, "key_clash"), (8, "key_clash"), (9, "key_clash")]
    _write(spark, folder, "chat_events", [_post(7, LATE, '{"message": "seven"}')])
    assert ingest() == {(DAY, "hello"), (LATE, "five")} and rejected()[1] == (7, "key_clash")


@pytest.mark.parametrize(("job", "table", "rows"), [("idle_sessions_stream", "visits", 1), ("session_states_stream", "states", 2)])
def test_a_batch_writes_only_the_users_it_concerns(spark, folder, job, table, rows):
    run = lambda: getattr(jobs, job)(spark, str(folder), out_dir=str(folder / job))
    _write(spark, folder, "access_log", [_request(10 + user, DAY, user) for user in range(20, 40)])
    before = run().count()
    # A login before the one stored request of user 21 changes that request's state.
    _write(spark, folder, "access_log", [_request(90, DAY - dt.timedelta(seconds=9), 21, "login")])
    assert run().count() == before + rows - 1
    written = read_batches(spark, str(folder / job / table), "user_id long").orderBy("batch_id").collect()
    last = [r.user_id for r in written if r.batch_id == written[-1].batch_id]
    assert last == [21] * rows


def test_occupancy_resumes(spark, folder):
    run = lambda: {(r.n_before, r.n_after) for r in jobs.live_occupancy_stream(spark, str(folder), out_dir=str(folder / "seats")).collect()}
    assert run() == {(1, 2)}
    _write(spark, folder, "enrol_requests", [(2, LATE, 5, 3), (3, LATE, 6, 3)])
    assert run() == {(1, 2)}
