"""The whole term applied at once, against a replay of one request at a time."""

import datetime as dt
import hashlib
import os
import uuid

import pytest
from pyspark.sql import functions as F

from coursegrid.functions.payloads import parse_payload
from coursegrid.functions.text import fold_text
from coursegrid.plans import loads
from coursegrid.sources.tables import Tables
from tests.conftest import table_dir

TABLES = ["users", "channels", "courses", "enrolments", "messages", "sessions"]


def rows_of(df):
    return {tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()}


def replay(spark, path):
    """The six tables as sets of rows, before and after the term."""
    t = Tables(spark, path)
    before = {name: rows_of(t[name]) for name in TABLES}
    after = {name: set(rows) for name, rows in before.items()}
    users = {r[0]: None for r in before["users"]}
    channels = {r[0]: None for r in before["channels"]}
    courses = {r[0]: None for r in before["courses"]}

    def known(ids, key, ts):
        return key in ids and (ids[key] is None or ids[key] <= ts)

    names, top = {fold_text(r.username) for r in t.users.collect() if r.username is not None}, max(users)
    for r in t.auth_requests.filter("kind = 'register'").orderBy("request_id").collect():
        if not r.username or len(r.username) > 255 or r.password is None or fold_text(r.username) in names:
            continue
        names.add(fold_text(r.username))
        top += 1
        users[top] = r.ts
        row = {"user_id": top, "username": r.username, "name": r.name, "is_student": r.service == "student"}
        row["password"] = hashlib.sha256(r.password.encode()).hexdigest()
        after["users"].add(tuple(row[c] for c in t.users.columns))

    titles = {fold_text(r.course_name) for r in t.courses.collect() if r.course_name is not None}
    channel, course = max(channels), max(courses)
    asked = {r.request_id: r.ts for r in t.course_forms.collect()}
    for r in loads.conform_course_forms(spark, path).orderBy("request_id").collect():
        ts = asked[r.request_id]
        if r.reason or not known(users, r.course_owner, ts) or fold_text(r.course_name) in titles:
            continue
        titles.add(fold_text(r.course_name))
        channel, course = channel + 1, course + 1
        channels[channel] = courses[course] = ts
        after["channels"].add((channel, r.channel_name))
        after["courses"].add((course, r.course_name, r.course_owner, r.max_number_of_students, r.end_date, channel))

    for r in t.enrol_requests.collect():
        if known(users, r.user_id, r.ts) and known(courses, r.course_id, r.ts):
            after["enrolments"].add((r.user_id, r.course_id))

    keys = {(r.channel_id, r.user_id, r.ts) for r in t.messages.collect()}
    for r in t.chat_events.filter("kind = 'post'").orderBy("event_id").collect():
        message, key = parse_payload(r.payload)[1], (r.channel_id, r.user_id, r.ts.replace(microsecond=0))
        if message is None or len(message) > 255 or key in keys or not known(users, r.user_id, r.ts) or not known(channels, r.channel_id, r.ts):
            continue
        keys.add(key)
        after["messages"].add((*key, message))

    sessions = {r[0]: r for r in before["sessions"]}
    for r in t.access_log.filter("action in ('login', 'logout')").orderBy("ts", "event_id").collect():
        if not known(users, r.user_id, r.ts):
            continue
        if r.action == "logout":
            sessions.pop(r.user_id, None)
        elif r.token is not None and len(r.token) == 36:
            sessions[r.user_id] = (r.user_id, uuid.UUID(r.token).bytes, r.ts.replace(microsecond=0))
    after["sessions"] = set(sessions.values())
    return before, after


def with_requests_of_new_accounts(spark, source, folder):
    """The tables, with log rows made up for the test: accounts, courses and channels of
    the term are used early in it, mostly before they exist, and again at its end."""
    t = Tables(spark, source)
    user, course, channel = (t[n].agg(F.max(c)).first()[0] for n, c in (("users", "user_id"), ("courses", "course_id"), ("channels", "channel_id")))
    more = {"enrol_requests": [], "course_forms": [], "chat_events": [], "access_log": []}
    for i, (k, day) in enumerate((k, day) for day in (dt.datetime(2026, 1, 20), dt.datetime(2026, 7, 4)) for k in range(1, 7)):
        n, ts, token = 10**9 + i, day + dt.timedelta(minutes=k), str(uuid.UUID(int=i + 1))
        more["enrol_requests"] += [(2 * n, ts, user + k, 1), (2 * n + 1, ts, 1, course + k)]
        more["course_forms"].append((n, ts, user + k, f"Made-up course {i}", "2026-12-01", "9", "made-up channel"))
        more["chat_events"] += [(2 * n, ts, "post", None, user + k, None, 1, '{"message": "hi"}'), (2 * n + 1, ts, "post", None, 1, None, channel + k, '{"message": ""}')]
        more["access_log"].append((n, ts, "student", "POST", "/check", 302, 0.1, user + k, "login", token))
    os.makedirs(folder)
    for name in [*TABLES, "auth_requests", *more]:
        target = os.path.join(folder, f"{name}.parquet")
        if name in more:
            t[name].unionByName(spark.createDataFrame(more[name], t[name].schema)).write.parquet(target)
        else:
            os.symlink(os.path.join(source, f"{name}.parquet"), target)
    return folder


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_term_equals_a_replay_of_single_requests(spark, tmp_path, data):
    path, out = table_dir(data), str(tmp_path / "term")
    if data == "sf0.001":
        path = with_requests_of_new_accounts(spark, path, str(tmp_path / "tables"))
    got = {r.table_name: r for r in loads.term_rollforward(spark, path, out_dir=out).collect()}
    before, after = replay(spark, path)
    assert set(got) == set(TABLES)
    for name in TABLES:
        assert rows_of(spark.read.parquet(os.path.join(out, "tables", f"{name}.parquet"))) == after[name], name
        r = got[name]
        assert (r.n_before, r.n_after) == (len(before[name]), len(after[name])), name
        assert (r.n_added, r.n_removed) == (len(after[name] - before[name]), len(before[name] - after[name])), name
    # New accounts and courses are used by the other logs.
    new_users = {r[0] for r in after["users"] - before["users"]}
    assert got["sessions"].n_linked == sum(r[0] in new_users for r in after["sessions"] - before["sessions"])
    assert got["courses"].n_linked == got["courses"].n_added == got["channels"].n_added
    if data == "sf0.001":
        assert all(got[name].n_linked >= 6 for name in ("enrolments", "messages", "sessions"))
    for log in ("registrations", "course_forms", "enrol_requests"):
        assert spark.read.parquet(os.path.join(out, "rejected", log)).filter(F.col("reason").isNull()).isEmpty()
