"""Spelling variants: words of a corpus that differ by one inserted, deleted or
replaced character, and the commoner spelling that each belongs to.

Two such words agree in the first half of the shorter one's length, or else in the
rest at their end.  So words are compared only with those that share one of these
parts, in blocks of equal length and of one character more.  A block is a matrix of
letter counts.  The product of two blocks gives the squared distances of all their
words at once; one edit makes it two at most, and only pairs that near are compared
letter by letter."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.common import small_batches, stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Columns of the letter counts.  Letters that share one can only seem nearer.
LETTERS = 64
#: Words of a group that are compared in one product, and in one task.
BLOCK_WORDS = 1_000
TASK_WORDS = 16_000
#: Words that a task counts before it hands them on, which bounds its memory.
COUNTED_WORDS = 30_000


def lower_ascii(text: str) -> str:
    """Lower-case A to Z only."""
    return text.encode("utf-8", "replace").lower().decode()


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) of the texts.  A word may come again with more places."""
    counts: Counter[str] = Counter()
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    for batch in small_batches(batches, chars=500_000):
        for text in batch.column("text").to_pylist():
            counts.update(WORD.findall(lower_ascii(text or "")))
        if len(counts) > COUNTED_WORDS:
            yield pack()
            counts.clear()
    yield pack()


def word_counts(documents: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): how often the texts (column `text`) hold each word.

    Words are runs of Latin letters with A to Z lower-cased.  Those with fewer than
    `min_length` characters or `min_count` places are left out.  A NULL text has
    none."""
    counted = documents.select("text").mapInArrow(_count, "word string, n long").filter(F.char_length("word") >= min_length)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class _Block:
    """Words as rows of code points, padded with zeros, and of letter counts."""

    def __init__(self, words: list[str], places: np.ndarray):
        self.places, self.length = places, len(words[0]) if words else 0
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), self.length)
        columns = self.codes % LETTERS + LETTERS * np.arange(len(words), dtype=np.int64)[:, None]
        self.counts = np.bincount(columns.ravel(), minlength=LETTERS * len(words)).reshape(len(words), LETTERS).astype(np.float32)
        self.squares = (self.counts**2).sum(axis=1)


def _close(a: _Block, b: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Rows of pairs whose letter counts have a squared distance of two at most."""
    return np.nonzero(a.squares[:, None] + b.squares[None, :] - 2 * (a.counts @ b.counts.T) <= 2)


def _one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each row of code points is one edit from the same row of `longer`,
    which has as many columns or one more."""
    length = shorter.shape[1]
    if longer.shape[1] == length:
        return (shorter != longer).sum(axis=1) == 1
    from_start = np.logical_and.accumulate(shorter == longer[:, :length], axis=1).sum(axis=1)
    from_end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return from_start + from_end >= length


def near_in_group(words: list[str], length: int, at_end: bool, parts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in `words` that are one edit apart, each once.

    All words have `length` characters or one more, and share their first
    `length // 2` characters, or with `at_end` the rest of `length` at their end; then
    pairs that share the start too are left out, as they are found there.  Pairs of two
    longer words belong to another group.  With `parts` (0 or 1 a word), only pairs of
    different parts count."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    blocks = {}
    for size in (length, length + 1):
        places = np.flatnonzero(sizes == size)
        blocks[size] = [_Block([words[i] for i in cut], cut) for cut in np.split(places, range(BLOCK_WORDS, len(places), BLOCK_WORDS)) if len(cut)]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for i, a in enumerate(blocks[length]):
        for b in blocks[length][i:] + blocks[length + 1]:
            rows, others = _close(a, b)
            if a is b:
                once = rows < others
                rows, others = rows[once], others[once]
            if parts is not None:
                apart = parts[a.places[rows]] != parts[b.places[others]]
                rows, others = rows[apart], others[apart]
            if at_end:
                new = (a.codes[rows, : length // 2] != b.codes[others, : length // 2]).any(axis=1)
                rows, others = rows[new], others[new]
            near = _one_edit(a.codes[rows], b.codes[others])
            found.append((a.places[rows[near]], b.places[others[near]]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _search_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each group; rows arrive group by group, also over batch ends."""
    names = ["length", "at_end", "shared", "low", "high"]
    rest: pa.Table | None = None

    def search(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        words, counts, part = table["word"].to_pylist(), table["n"].to_numpy(), table["part"].to_numpy()
        keys = [table[name].to_numpy() for name in ("length", "at_end", "low", "high")]
        out: list[tuple[np.ndarray, np.ndarray]] = []
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if end - start > 1:
                length, at_end, low, high = (key[start] for key in keys)
                parts = (part[start:end] == high).astype(np.int8) if low != high else None
                a, b = near_in_group(words[start:end], int(length), bool(at_end), parts)
                if len(a):
                    out.append((a + start, b + start))
        if out:
            a, b = (np.concatenate(side) for side in zip(*out))
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            column = table["word"].combine_chunks()
            yield pa.RecordBatch.from_arrays([column.take(pa.array(source)), column.take(pa.array(target)), pa.array(counts[target])], ["word", "near", "near_n"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        changes = np.zeros(table.num_rows - 1, bool)
        for name in names:
            values = table[name].combine_chunks().dictionary_encode().indices.to_numpy() if name == "shared" else table[name].to_numpy()
            changes |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
        yield from search(table, starts)
        rest = table.slice(int(starts[-1]))
    if rest is not None and rest.num_rows:
        yield from search(rest.combine_chunks(), np.array([0, rest.num_rows]))


def near_words(words: DataFrame, task_words: int = TASK_WORDS) -> DataFrame:
    """(word, near, near_n) for every pair of `words` (word, n) one edit apart, both
    ways round.

    A group of more than `task_words` words is dealt into parts by hash, and every two
    parts meet in a task of their own, so that no task holds a whole large group."""
    size = F.char_length("word")
    keys = []
    for length in (size, size - 1):
        half = F.floor(length / 2).cast("int")
        for at_end, shared in ((0, F.substring("word", F.lit(1), half)), (1, F.right("word", length - half))):
            keys.append(F.struct(length.alias("length"), F.lit(at_end).alias("at_end"), shared.alias("shared")))
    rows = words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("key.*", "word", "n").filter("length > 0")
    group = ["length", "at_end", "shared"]
    large = rows.groupBy(*group).count().filter(F.col("count") > task_words).select(*group, F.ceil(2 * F.col("count") / task_words).cast("int").alias("parts"))
    dealt = rows.join(large, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.hash("word"), F.col("parts")))
    # Within one part, pairs are found where the part meets itself.
    meets = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = meets.select(*group, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "word", "n")
    at = [*group, "low", "high"]
    return placed.repartition(*at).sortWithinPartitions(*at).mapInArrow(_search_groups, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the links (word, form) of each word end.

    Every round doubles the steps taken.  Links lead to ever commoner words, so they
    have no loops."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = stored(reached.select("word", "root").join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if reached.filter("moved").isEmpty():
            return reached.select("word", "root")


def spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3, min_ratio: int = 2) -> DataFrame:
    """One row per word of the texts (column `text`): word, form, root, n, n_near and
    form_n.

    `n_near` counts the words one edit away.  `form` is the commonest of them, of
    equals the first in code-point order, if it is at least `min_ratio` times as common
    as the word; else it is NULL.  `root` is where the forms lead to in the end, or the
    word itself.  `min_ratio` must be over 1.  Words are those of `word_counts`, with
    the same limits; repeated rows count again, and other columns are ignored."""
    if min_ratio <= 1:
        raise ValueError("min_ratio must be over 1")
    words = stored(word_counts(documents, min_length, min_count), "spelling-words")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first)
    common = -F.col("best.order") >= min_ratio * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.order")).alias("form_n")
    )
    judged = stored(judged, "spelling-forms")
    roots = follow_forms(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
