"""Periodic runs against trying every period at every place."""

import random
import re

import numpy as np
import pytest

from coursegrid.llm import periodic_runs


def every_run(words, min_length, min_periods):
    """Stretches by period, then those kept whose period is the smallest."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length = i - start
                if length >= max(min_length, min_periods * period):
                    found.setdefault((start, length), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize(("min_length", "min_periods"), [(24, 3), (6, 3), (5, 2), (1, 4)])
def test_runs_equal_those_of_trying_every_period(min_length, min_periods):
    draw = random.Random(11)
    for case in range(400):
        words = [draw.randrange(draw.choice((1, 2, 3, 30))) for _ in range(draw.randrange(90))]
        for _ in range(draw.randrange(3)):
            unit = [draw.randrange(3) for _ in range(draw.randrange(1, 9))]
            at = draw.randrange(len(words) + 1)
            words[at:at] = (unit * 12)[: draw.randrange(1, 70)]
        assert periodic_runs.find_runs(np.array(words, np.int64), min_length, min_periods) == every_run(words, min_length, min_periods), case


def test_one_word_repeated_very_often():
    assert periodic_runs.find_runs(np.zeros(60_000, np.int64)) == [(0, 60_000, 1)]
    assert periodic_runs.find_runs(np.arange(60_000) % 7) == [(0, 60_000, 7)]


def test_documents(spark, odd_documents, no_documents):
    # Texts made up for the test, after the common odd rows.
    extra = [(100, "a b c " * 9 + "d"), (100, "a b c " * 9 + "d"), (101, "é x " * 24), (102, "x  " * 23), (103, " ".join(["go on"] * 12 + ["and stop"] * 30))]
    documents = odd_documents.select("doc_id", "text", "size").unionByName(spark.createDataFrame([(*row, 1) for row in extra], "doc_id long, text string, size int"))
    found = periodic_runs.periodic_runs(documents).withColumn("top", periodic_runs.strongest("runs")).collect()
    texts = sorted((str(r.doc_id), r.text or "") for r in documents.collect())
    assert len(found) == len(texts)
    for (doc_id, text), row in zip(texts, sorted(found, key=lambda r: (str(r.doc_id), r.n_words))):
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        if sum(t[0] == doc_id for t in texts) > 1 and doc_id != "100":
            continue
        expected = every_run(words, 24, 3)
        assert (str(row.doc_id), row.n_words, [tuple(r) for r in row.runs]) == (doc_id, len(words), expected)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (row.top is None) == (not expected)
    by_id = {r.doc_id: r for r in found}
    assert by_id[100].collapsed == "a b c d" and by_id[101].collapsed == "é x" and not by_id[102].runs
    assert tuple(by_id[103].top) == (24, 60, 2)
    assert periodic_runs.periodic_runs(no_documents).count() == 0
