"""Exact and near duplicates against brute force."""

import hashlib
import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursegrid.llm.exact_dedup import drop_duplicates, mark_duplicates
from coursegrid.llm.ngram_join import divide_skip, keep_one_of_each, near_duplicates, search_block

SPACE = re.compile("[ \t-\r]+")


def expected_marks(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return sorted(
        (str(doc_id), str(min(group)[3]), len(group), hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items()
        for *_, doc_id in group
    )


@pytest.mark.parametrize("digest", [None, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
@pytest.mark.parametrize("table", ["corpus", "odd_documents", "no_documents"])
def test_exact_duplicates(request, table, digest):
    documents = request.getfixturevalue(table)
    options = {"digest": digest} if digest else {}
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    expected, found = expected_marks(rows), mark_duplicates(documents, **options).collect()
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_digest) for r in found)
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    if not digest:
        assert got == expected
    texts = {SPACE.sub("", text or "") for _, text in rows}
    assert sum(r.kept for r in found) == len(texts)
    kept = drop_duplicates(documents, **options)
    assert kept.columns == documents.columns
    stayed = kept.collect()
    assert sorted(str(r.doc_id) for r in stayed) == sorted(str(r.doc_id) for r in found if r.kept)
    assert {SPACE.sub("", r.text or "") for r in stayed} == texts


def brute_force(rows, size, threshold):
    """doc_id, set size and smallest linked doc_id, by comparing all pairs."""
    sets = []
    for doc_id, text in rows:
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets.append((doc_id, runs))
    label = {doc_id: doc_id for doc_id, _ in sets}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and t and a is not None and b is not None and len(s & t) >= threshold * len(s | t):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return sorted((str(doc_id), len(runs), str(root(doc_id))) for doc_id, runs in sets)


def near_copies():
    """Made-up texts: a group whose members are edited in more and more places,
    a chain of small edits, and texts that share one long passage."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(900)]
    base, rows = draw.choices(words, k=120), []
    for copy in range(60):
        text = list(base)
        for _ in range(copy % 7):
            text[draw.randrange(120)] = draw.choice(words)
        rows.append(text)
    for _ in range(25):
        text = list(rows[-1])
        text[draw.randrange(120)] = draw.choice(words)
        rows.append(text)
    passage = draw.choices(words, k=60)
    rows += [passage + draw.choices(words, k=draw.randrange(4, 90)) for _ in range(60)]
    ids = draw.sample(range(1000), len(rows))
    return list(zip(ids, map(" ".join, rows)))


@pytest.mark.parametrize(("size", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
@pytest.mark.parametrize("table", ["corpus", "odd_documents", "no_documents", "edited"])
def test_near_duplicates(spark, request, table, size, threshold):
    documents = spark.createDataFrame(near_copies(), "doc_id long, text string") if table == "edited" else request.getfixturevalue(table)
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    found = near_duplicates(documents, size, threshold).collect()
    assert sorted((str(r.doc_id), r.n_ngrams, str(r.component_id)) for r in found) == brute_force(rows, size, threshold)


def test_one_document_of_each_group_stays(odd_documents):
    kept = keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "3", "4", "5", "6", "7", "9", "10", "None", "11", "13"])


def test_no_text_goes_with_another_of_its_doc_id(spark):
    # Texts made up for the test: document 5 stands for a near copy of 1 and for a text of its own.
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (5, text + " more"), (5, "a text that has no copy anywhere at all"), (6, text + " end"), (6, text + " end")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted(rows[:3])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12)), max_size=10), st.integers(1, 10))
def test_divide_skip_counts_every_list(lists, needed):
    counts = {m: sum(m in entries for entries in lists) for m in set().union(*lists)}
    found = divide_skip([sorted(entries) for entries in lists], needed)
    assert found == {m: n for m, n in counts.items() if n >= needed}


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 12)), st.lists(st.sets(st.integers(0, 12)), max_size=8))
def test_blocks_are_searched_by_their_lists(query, members):
    arrays = [np.array(sorted(s), np.uint64) for s in (query, *members)]
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(np, "intersect1d")  # the lists alone find the overlaps
        found = search_block(arrays[0], arrays[1:], Fraction(1, 2))
    assert sorted(found) == [i for i, m in enumerate(members) if query & m and 2 * len(query & m) >= len(query | m)]
