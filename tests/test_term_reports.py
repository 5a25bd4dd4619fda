"""Reports on chat, retention and the end of term."""

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from coursegrid.plans import chat, loads, logs
from coursegrid.sources.tables import Tables
from tests.conftest import table_dir
from tests.oracle import assert_same, duck

CASES = [
    (chat, "owner_response_times"), (chat, "unread_message_digest"), (chat, "stale_channel_report"),
    (logs, "weekly_retention"), (loads, "term_archive"),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data, module, name):
    path = table_dir(data)
    assert_same(getattr(module, name)(spark, path), duck(path), getattr(module, name.upper() + "_SQL"))


def test_kept_tables_have_nothing_to_archive(spark, tmp_path):
    path = table_dir("odd")
    assert any(r.n for r in loads.term_archive(spark, path, out_dir=str(tmp_path)).filter("status = 'archived'").collect())
    kept = Tables(spark, str(tmp_path / "kept"))
    again = loads.archive.term_split({n: kept[n] for n in ("courses", "enrolments", "channels", "messages")}, loads.TERM_END)
    assert not any(rows.filter("archived").count() for rows in again.values())


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_waitlist_equals_one_request_at_a_time(spark, data):
    path, con = table_dir(data), duck(table_dir(data))
    users = {r[0] for r in con.execute("SELECT user_id FROM users").fetchall()}
    seats = dict(con.execute("SELECT course_id, max_number_of_students FROM courses").fetchall())
    taken = defaultdict(set)
    for user, course in con.execute("SELECT user_id, course_id FROM enrolments").fetchall():
        taken[course].add(user)
    refused = defaultdict(list)
    for ts, user, course in con.execute("SELECT ts, user_id, course_id FROM enrol_requests ORDER BY request_id").fetchall():
        if course not in seats or user not in users or user in taken[course]:
            continue
        if seats[course] is not None and len(taken[course]) >= seats[course]:
            refused[course, ts.date() - dt.timedelta(days=ts.weekday())].append(user)
        else:
            taken[course].add(user)
    waiting = lambda course, week: len({u for (c, w), us in refused.items() if c == course and w <= week for u in us})
    expected = {(c, w, seats[c], len(us), len(set(us)), waiting(c, w)) for (c, w), us in refused.items()}
    assert {tuple(r) for r in loads.course_waitlist_pressure(spark, path).collect()} == expected and expected


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_topics_equal_a_plain_count(spark, data):
    path, counts = table_dir(data), defaultdict(Counter)
    for channel, content in duck(path).execute("SELECT channel_id, content FROM (SELECT DISTINCT * FROM messages) WHERE content IS NOT NULL").fetchall():
        bare = "".join(c for c in unicodedata.normalize("NFD", content) if unicodedata.category(c)[0] != "M").lower()
        text = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in bare)
        counts[channel].update(set(text.split(" ")) - {""})
    counts = {channel: words for channel, words in counts.items() if words}
    known = Counter(word for words in counts.values() for word in words)
    expected = set()
    for channel, words in counts.items():
        scored = [(-round(n * math.log(len(counts) / known[w]), 6), w, n) for w, n in words.items()]
        expected |= {(channel, i + 1, w, n, -s) for i, (s, w, n) in enumerate(sorted(x for x in scored if x[0] < 0)[:10])}
    found = {(r.channel_id, r.rank, r.word, r.n_messages, r.score) for r in chat.channel_topics(spark, path).collect()}
    assert found == expected


def test_topics_ignore_case_accents_and_marks(spark):
    # Messages made up for the test.
    t, rows = dt.datetime(2026, 3, 1), ["Ána, ANA!", None, "", "\U0001f600 1️⃣", "ána ana"]
    messages = spark.createDataFrame([(1, i, t, text) for i, text in enumerate(rows)] + [(2, 9, t, "zoo"), (2, 9, t, "zoo")], "channel_id long, user_id long, ts timestamp_ntz, content string")
    found = {(r.channel_id, r.word, r.n_messages, r["rank"]) for r in chat.topics.channel_topics(messages).collect()}
    assert found == {(1, "ana", 2, 1), (1, "1", 1, 2), (2, "zoo", 1, 1)}
