"""Logins cut by the idle clock against a replay of one row at a time."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from coursegrid.operators import idle_clock
from coursegrid.plans import logs
from coursegrid.sources import schemas
from tests.conftest import table_dir
from tests.oracle import duck


def replay(rows):
    """rows: service, user_id, ts, event_id, action, path, in order."""
    found, at = {}, None
    for service, user_id, ts, _, action, path in rows:
        if (service, user_id) != at:
            at, inside, clock, opened = (service, user_id), False, None, None
        if inside:
            seconds = (ts - clock) // dt.timedelta(seconds=1) if clock else 0
            if clock and seconds % 86_400 > 300:
                inside = False
                if opened and (ts - opened) // dt.timedelta(seconds=1) <= 300:
                    day = found[service, opened.date()]
                    day[1] += 1
                    day[2].add(user_id)
            clock = ts
        opened = None
        if action == "login":
            if not inside:
                inside, opened = True, ts
                found.setdefault((service, ts.date()), [0, 0, set()])[0] += 1
        elif action == "logout" or path in ("/login", "/register"):
            inside = False
    return {(*key, n, cut, len(users)) for key, (n, cut, users) in found.items()}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_tables(spark, data):
    path = table_dir(data)
    rows = duck(path).execute(
        "SELECT DISTINCT service, user_id, ts, event_id, action, path FROM access_log "
        "WHERE service IN ('student', 'professor') AND user_id IS NOT NULL ORDER BY service, user_id, ts, event_id"
    ).fetchall()
    expected = replay(rows)
    assert {tuple(r) for r in logs.logins_cut_by_idle_clock(spark, path).collect()} == expected and any(r[3] for r in expected)


def test_random_requests(spark):
    # Requests made up for the test: gaps around the limit, whole days, ties and full hours.
    draw, rows = random.Random(3), []
    for user_id in range(60):
        ts = dt.datetime(2026, 3, 1, 23, 50)
        for _ in range(draw.randrange(1, 60)):
            ts += dt.timedelta(seconds=draw.choice((0, 1, 40, 299, 300, 301, 3_000, 86_400, 86_700, 86_701)), microseconds=draw.choice((0, 0, 999_999)))
            action, path = draw.choice((("login", "/check"), ("login", "/check"), ("request", "/courses"), ("request", "/courses"), ("request", "/login"), ("logout", "/logout")))
            rows.append((len(rows), ts, draw.choice(("student", "professor")), "GET", path, 200, 0.1, user_id, action, None))
    log = spark.createDataFrame(rows + rows[:50], schemas.ACCESS_LOG).orderBy(F.rand(1))
    expected = replay(sorted((r[2], r[7], r[1], r[0], r[8], r[4]) for r in rows))
    assert {tuple(r) for r in idle_clock.logins_cut_by_idle_clock(log).collect()} == expected
    assert idle_clock.logins_cut_by_idle_clock(log.limit(0)).count() == 0
