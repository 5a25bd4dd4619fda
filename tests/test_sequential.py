"""Bulk loads compared with a one-request-at-a-time model written in Python."""

import datetime as dt
import json
import re
import unicodedata

import pytest

from coursegrid.functions.text import fold_text
from coursegrid.plans import chat, integrity, loads
from tests.conftest import table_dir
from tests.oracle import duck


def fetch(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_capped_enrolment_matches_sequential_model(spark, data):
    path = table_dir(data)
    con = duck(path)
    users = {r["user_id"] for r in fetch(con, "SELECT user_id FROM users")}
    caps = {r["course_id"]: r["max_number_of_students"] for r in fetch(con, "SELECT * FROM courses")}
    members = {}
    pairs = set()
    for r in fetch(con, "SELECT DISTINCT user_id, course_id FROM enrolments"):
        pairs.add((r["user_id"], r["course_id"]))
        members.setdefault(r["course_id"], set()).add(r["user_id"])
    want = {}
    for r in fetch(con, "SELECT * FROM enrol_requests ORDER BY request_id"):
        u, c = r["user_id"], r["course_id"]
        if c is None:
            reason = "missing"
        elif u not in users:
            reason = "unknown_user"
        elif c not in caps:
            reason = "unknown_course"
        elif (u, c) in pairs:
            reason = "duplicate"
        elif caps[c] is not None and len(members.get(c, ())) >= caps[c]:
            reason = "full"
        else:
            reason = None
            pairs.add((u, c))
            members.setdefault(c, set()).add(u)
        want[r["request_id"]] = reason
    got = {r.request_id: r.reason for r in loads.enrol_users_capped(spark, path).collect()}
    assert got == want
    assert "full" in set(want.values())


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_registration_matches_sequential_model(spark, data):
    import hashlib

    path = table_dir(data)
    con = duck(path)
    taken = {fold_text(r["username"]) for r in fetch(con, "SELECT username FROM users") if r["username"] is not None}
    next_id = fetch(con, "SELECT max(user_id) AS m FROM users")[0]["m"]
    want = {}
    for r in fetch(con, "SELECT * FROM auth_requests WHERE kind = 'register' ORDER BY request_id"):
        name = r["username"]
        if name is None or name == "" or len(name) > 255 or r["password"] is None:
            want[r["request_id"]] = (None, None, "invalid")
        elif fold_text(name) in taken:
            want[r["request_id"]] = (None, None, "taken")
        else:
            taken.add(fold_text(name))
            next_id += 1
            want[r["request_id"]] = (next_id, hashlib.sha256(r["password"].encode()).hexdigest(), None)
    got = {
        r.request_id: (r.user_id, r.password, r.reason)
        for r in loads.user_registration_load(spark, path).collect()
    }
    assert got == want


def _strip(s):
    return None if s is None else s.strip()


def _conform(r):
    name, channel, cap = _strip(r["course_name"]), _strip(r["channel_name"]), _strip(r["max_students"])
    end = None
    if r["date"] is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", r["date"]):
        try:
            end = dt.datetime.strptime(r["date"], "%Y-%m-%d")
        except ValueError:
            end = None
    number = None
    if cap is not None and re.fullmatch(r"-?[0-9]+", cap) and -(2**31) <= int(cap) < 2**31:
        number = int(cap)
    if name is None or name == "" or len(name) > 255 or channel is None or len(channel) > 255:
        reason = "bad_name"
    elif end is None:
        reason = "bad_date"
    elif number is None:
        reason = "bad_capacity"
    else:
        reason = None
    return name, channel, end, number, reason


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_course_creation_matches_sequential_model(spark, data):
    path = table_dir(data)
    con = duck(path)
    owners = {r["user_id"] for r in fetch(con, "SELECT user_id FROM users")}
    taken = {fold_text(r["course_name"]) for r in fetch(con, "SELECT course_name FROM courses") if r["course_name"] is not None}
    ch = fetch(con, "SELECT max(channel_id) AS m FROM channels")[0]["m"]
    co = fetch(con, "SELECT max(course_id) AS m FROM courses")[0]["m"]
    want = {}
    for r in fetch(con, "SELECT * FROM course_forms ORDER BY request_id"):
        name, channel, end, number, reason = _conform(r)
        if reason is None and r["course_owner"] not in owners:
            reason = "unknown_owner"
        if reason is None and fold_text(name) in taken:
            reason = "taken"
        ids = (None, None)
        if reason is None:
            taken.add(fold_text(name))
            ch += 1
            co += 1
            ids = (co, ch)
        want[r["request_id"]] = (*ids, name, number, end, channel, reason)
    got = {
        r.request_id: (r.course_id, r.channel_id, r.course_name, r.max_number_of_students, r.end_date, r.channel_name, r.reason)
        for r in loads.course_creation_load(spark, path).collect()
    }
    assert got == want


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_post_outcomes_match_model(spark, data):
    path = table_dir(data)
    con = duck(path)
    users = {r["user_id"] for r in fetch(con, "SELECT user_id FROM users")}
    channels = {r["channel_id"] for r in fetch(con, "SELECT channel_id FROM channels")}
    stored = {(r["user_id"], r["channel_id"], r["ts"]) for r in fetch(con, "SELECT * FROM messages")}
    posts = fetch(con, "SELECT DISTINCT * FROM chat_events WHERE kind = 'post' ORDER BY event_id")
    outcome = {}
    for p in posts:
        try:
            body = json.loads(p["payload"]) if p["payload"] is not None else None
            ok_json = p["payload"] is not None
        except ValueError:
            ok_json = False
        msg = body.get("message") if ok_json and isinstance(body, dict) else None
        key = (p["user_id"], p["channel_id"], p["ts"].replace(microsecond=0))
        if not ok_json:
            o = "bad_json"
        elif not isinstance(msg, str):
            o = "no_message"
        elif len(msg) > 255:
            o = "too_long"
        elif p["user_id"] not in users:
            o = "unknown_user"
        elif p["channel_id"] not in channels:
            o = "unknown_channel"
        elif key in stored:
            o = "key_clash"
        else:
            o = "stored"
            stored.add(key)
        d = p["ts"].date()
        outcome[(d, o)] = outcome.get((d, o), 0) + 1
    got = {(r.day, r.outcome): r.n for r in chat.post_rejections_daily(spark, path).collect()}
    assert got == outcome


def test_key_violations_on_planted_rows(spark, tmp_path):
    """Repeated rows, NULL keys, clashing keys and folded-name clashes are found."""
    from coursegrid.operators import integrity as ops
    from coursegrid.sources import schemas

    def df(name, rows):
        return spark.createDataFrame(rows, schemas.ALL[name])

    ts = dt.datetime(2026, 1, 5, 9, 0, 1)
    # Made-up rows for the test: invented accounts, hashes and keys with planted clashes.
    tables = {
        "users": df("users", [(1, "Ána", "h", "A", True), (2, "ana", "h", "B", True), (3, "ana ", "h", "C", False),
                              (3, "x", "h", "D", False), (None, "y", "h", "E", True)]),
        "channels": df("channels", [(1, "a"), (1, "a")]),
        "courses": df("courses", [(1, "Intro", 1, 5, None, 1), (2, "intro", 1, 5, None, 1)]),
        "enrolments": df("enrolments", [(1, 1), (1, 1), (1, 1)]),
        "messages": df("messages", [(1, 1, ts, "x"), (1, 1, ts, "y")]),
        "sessions": df("sessions", [(1, None, None)]),
    }
    got = {(r.table_name, r.rule, r.key): r.n for r in ops.key_violations(tables).collect()}
    assert got == {
        ("users", "null_key", "user_id"): 1,
        ("users", "duplicate_key", "3"): 2,
        ("users", "duplicate_name", "ana"): 2,
        ("channels", "repeated_row", "1"): 2,
        ("courses", "duplicate_name", "intro"): 2,
        ("enrolments", "repeated_row", "1|1"): 3,
        ("messages", "duplicate_key", "1|1|2026-01-05 09:00:01"): 2,
        ("sessions", "null_key", "uuid"): 1,
    }
    judged = ops.validate_snapshot(tables)
    reasons = {r.user_id: r.reason for r in judged["users"].collect()}
    assert reasons == {1: None, 2: None, 3: "duplicate_key", None: "null_key"}
    assert judged["channels"].count() == 1


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_snapshot_counts_add_up(spark, data):
    path = table_dir(data)
    con = duck(path)
    got = {(r.table_name, r.status): r.n for r in integrity.snapshot_load_validate(spark, path).collect()}
    for t in ["users", "channels", "courses", "enrolments", "messages", "sessions"]:
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {t})").fetchone()[0]
        assert got[(t, "clean")] + got[(t, "quarantined")] == distinct
    orphans = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM enrolments) e WHERE e.course_id NOT IN (SELECT course_id FROM courses)"
        " OR e.user_id NOT IN (SELECT user_id FROM users)"
    ).fetchone()[0]
    assert got[("enrolments", "quarantined")] == orphans
