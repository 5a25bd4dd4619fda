import datetime as dt

import numpy as np
import pandas as pd
import pytest

from coursegrid.operators import similarity


def _components(edges):
    """Brute-force union-find over (user, channel) edges."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_channel = {}
    for u, c in edges:
        find(u)
        by_channel.setdefault(c, []).append(u)
    for users in by_channel.values():
        for u in users[1:]:
            ra, rb = find(users[0]), find(u)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_communities_on_a_chain(spark):
    # Made-up messages for the test: a path graph needs several rounds: 1-2 in ch 10, 2-3 in ch 11, 3-4 in ch 12; 7 alone in ch 13
    ts = dt.datetime(2026, 1, 5)
    rows = [(10, 1, ts, "a"), (10, 2, ts, "b"), (11, 2, ts, "c"), (11, 3, ts, "d"), (12, 3, ts, "e"),
            (12, 4, ts, "f"), (13, 7, ts, "g"), (1, 9, ts, "lounge only")]
    msgs = spark.createDataFrame(rows, "channel_id long, user_id long, ts timestamp_ntz, content string")
    got = {r.user_id: (r.community, r.size) for r in similarity.user_channel_communities(msgs).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 7: (7, 1)}


def test_communities_on_a_long_chain(spark):
    # Made-up messages: user i and user i + 1 meet in channel 100 + i.
    ts = dt.datetime(2026, 1, 5)
    rows = [(100 + i, user, ts, "x") for i in range(300) for user in (i, i + 1)]
    msgs = spark.createDataFrame(rows, "channel_id long, user_id long, ts timestamp_ntz, content string")
    assert {(r.community, r.size) for r in similarity.user_channel_communities(msgs).collect()} == {(0, 301)}


def test_pairs_get_partitions_in_proportion(spark):
    """A task counts about a million pairs, however many there are."""
    # Made-up enrolments: one student in 4,000 courses.
    members = spark.range(4_000).selectExpr("1L AS user_id", "id AS course_id")
    assert similarity.shared_students(members, both_ways=True).rdd.getNumPartitions() >= 16
