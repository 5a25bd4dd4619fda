"""Spelling variants against comparing every word with every other."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from coursegrid.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    """Two words are one edit apart if they are equal with a gap in one place."""
    gaps = lambda w: {w[:i] + "*" + w[i + 1 :] for i in range(len(w))} | {w[:i] + "*" + w[i:] for i in range(len(w) + 1)}
    alike = defaultdict(set)
    for word in counts:
        for gap in gaps(word):
            alike[gap].add(word)
    near = {w: sorted(set().union(*(alike[gap] for gap in gaps(w))) - {w}, key=lambda v: (-counts[v], v)) for w in counts}
    forms = {w: vs[0] if vs and counts[vs[0]] >= 2 * counts[w] else None for w, vs in near.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), counts[w], len(near[w]), counts[forms[w]] if forms[w] else None) for w in counts}


@pytest.mark.parametrize("task_words", [6, 10_000])
def test_near_words_equal_those_of_all_pairs(spark, task_words):
    draw = random.Random(12)
    words = {"".join(draw.choice("aabé") for _ in range(draw.randrange(1, 9))) for _ in range(500)} | {"ßa", "日本語", "日本"}
    table = spark.createDataFrame([(w, len(w)) for w in sorted(words)], "word string, n long").repartition(3)
    found = [tuple(r) for r in spelling.near_words(table, task_words).collect()]
    assert sorted(found) == sorted((a, b, len(b)) for a in words for b in words if one_edit(a, b))


def test_documents(spark, corpus, odd_documents, no_documents):
    # Texts made up for the test: chains of forms, ties, and words at the limits.
    texts = ["colour " * 40 + "color " * 12 + "colr " * 3 + "Colór " * 3, "abcde " * 3 + "abcdf " * 6 + "abcdg " * 6, "wörd5wörd wörds wörds WÖRDS", "abcd " * 9 + "thrice " * 2]
    made_up = spark.createDataFrame([(t,) for t in texts], "text string")
    documents = corpus.limit(60).select("text").unionByName(odd_documents.select("text")).unionByName(made_up)
    rows = [r.text or "" for r in documents.collect()]
    ascii_lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    counts = Counter(w for text in rows for w in re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text)))
    expected = plain_variants({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    found = spelling.spelling_variants(documents).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    by_word = {r.word: r for r in found}
    assert by_word["color"].form == by_word["color"].root == "colour" and by_word["abcde"].form == "abcdf"
    assert spelling.spelling_variants(no_documents).count() == 0


def test_tasks_keep_few_counts():
    # Made-up texts, each of 20,000 words of its own.
    letters = str.maketrans("0123456789", "abcdefghij")
    texts = [" ".join(str(i).translate(letters) for i in range(k, k + 20_000)) for k in range(10**6, 10**6 + 300_000, 20_000)]
    sizes = [b.num_rows for b in spelling._count([pa.RecordBatch.from_pydict({"text": texts})])]
    assert sum(sizes) == 300_000 and max(sizes) <= 100_000
