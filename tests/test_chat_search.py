"""The word index of messages, phrase search and the ranking of helpers."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from coursegrid.operators import helpers, search
from coursegrid.plans import chat
from coursegrid.sources.schemas import MESSAGES
from tests.conftest import table_dir
from tests.oracle import duck


def folded_words(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c)[0] != "M").lower()
    kept = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain)
    return kept.split()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_index_holds_every_place_of_every_word(spark, data):
    expected = {}
    for channel, user, ts, content in duck(table_dir(data)).execute("SELECT DISTINCT channel_id, user_id, ts, content FROM messages").fetchall():
        for place, word in enumerate(folded_words(content), 1):
            expected.setdefault((channel, word, ts, user), []).append(place)
    rows = chat.message_search_index(spark, table_dir(data)).collect()
    assert {tuple(r[:4]): r.positions for r in rows} == expected and len(rows) == len(expected)


def made_up(spark, posts):
    """Messages of one channel, a minute apart; users and texts are made up for the test."""
    start = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(1, user, start + dt.timedelta(minutes=i), text) for i, (user, text) in enumerate(posts)], MESSAGES)


def test_phrases_need_their_words_side_by_side(spark):
    texts = ["Is the Café open?", "the open cafe", "to be, or not to be", "be to", None, "🎉", "THE CAFE; open", "to  be to be"]
    index = search.word_index(made_up(spark, enumerate(texts))).cache()
    found = lambda phrase, channel=1: sorted(r.user_id for r in search.find_phrase(index, channel, phrase).collect())
    assert found("the cafe open") == [0, 6] and found("TO BE") == [2, 7] and found("to be to") == [7]
    assert found("cafés") == found("🎉") == found("cafe", 2) == [] and found("café") == [0, 1, 6]


def exact_scores(rows):
    """Scores from the linear equations themselves."""
    channels, gave = defaultdict(list), Counter()
    for channel, user, ts in rows:
        channels[channel].append((ts, user))
    for posts in channels.values():
        posts.sort()
        gave.update((a, b) for (_, a), (_, b) in zip(posts, posts[1:]) if a != b)
    users = sorted({user for _, user, _ in rows})
    at, n = {user: i for i, user in enumerate(users)}, len(users)
    flow = np.zeros((n, n))
    for (a, b), count in gave.items():
        flow[at[b], at[a]] = count
    total = flow.sum(axis=0)
    flow = np.where(total > 0, flow / np.where(total > 0, total, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    return {u: (sum(c for (_, b), c in gave.items() if b == u), sum(b == u for _, b in gave), scores[at[u]]) for u in users}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_scores_solve_the_equations(spark, data):
    exact = exact_scores(duck(table_dir(data)).execute("SELECT DISTINCT channel_id, user_id, ts FROM messages").fetchall())
    rows = chat.helper_ranking(spark, table_dir(data)).collect()
    assert len(rows) == len(exact)
    for row in rows:
        assert (row.n_answers, row.n_helped) == exact[row.user_id][:2] and row.score == pytest.approx(exact[row.user_id][2], rel=0.01)


def test_lonely_and_missing_authors(spark):
    assert [tuple(r) for r in helpers.helper_ranking(made_up(spark, [(7, "a"), (7, "b")])).collect()] == [(7, 0, 0, pytest.approx(1.0))]
    assert helpers.helper_ranking(made_up(spark, [(7, "a")]).limit(0)).count() == 0
