"""Periodic runs: stretches of a text that repeat the same words again and again.

A run is a stretch of words with a smallest period q (words q apart are equal)
that is long enough and that no neighbouring word continues.  Runs are read off
maximal pairs: two places from which the same words follow, which differ in the
word before and in the word after the match.  If the places are at most as far
apart as the match is long, the stretch from the first place to the end of the
second match is periodic, and no word on either side continues it.

The pairs come from the tree of LCP intervals of the text's suffixes, visited from
the longest matches to the shortest.  Each interval lists its places in order, and
each place has its left word as its class.  When two intervals join, a place of one
is paired with its neighbours of the other, if their classes differ.  Places further
apart need no look: with another place between them, their distance is a multiple of
a smaller period.  The shorter list is always put into the longer one."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.common import small_batches

#: Words in the shortest run, and how often its period must fit in.
MIN_LENGTH = 24
MIN_PERIODS = 3

Run = tuple[int, int, int]  # start, length, period


def shortest_match(min_length: int, min_periods: int) -> int:
    """The fewest words that the two places of a run have in common."""
    return -(-min_length * (min_periods - 1) // min_periods)


def _has_long_match(words: np.ndarray, length: int) -> np.ndarray:
    """The places from which some `length` words, rounded down to a power of two,
    follow that also follow elsewhere."""
    rank, places, step = words.astype(np.int64), np.arange(len(words)), 1
    while True:
        _, rank_of, times = np.unique(rank[places], return_inverse=True, return_counts=True)
        again = times[rank_of] > 1
        places, rank_of = places[again], rank_of[again]
        if 2 * step > length or not len(places):
            return places
        rank = np.full(len(words) + step, -1, np.int64)
        rank[places] = rank_of
        follows = rank[places + step]
        places, first, follows = places[follows >= 0], rank_of[follows >= 0], follows[follows >= 0]
        rank[places] = first * len(words) + follows
        step *= 2


def _suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words: the rank of every place by the words that follow.

    In the last array no two places are equal."""
    ranks, step = [np.unique(words, return_inverse=True)[1].astype(np.int32)], 1
    while ranks[-1].max() < len(words) - 1:
        behind = np.zeros(len(words), np.int64)
        behind[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(len(words) + 1) + behind, return_inverse=True)[1].astype(np.int32))
        step *= 2
    return ranks


def _matches(ranks: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many words are equal from two places on."""
    size, length = len(ranks[0]), np.zeros(len(first), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        inside = np.maximum(first, second) + length < size
        at = np.where(inside, length, 0)
        length += (inside & (ranks[level][first + at] == ranks[level][second + at])) * np.int64(1 << level)
    return length


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> list[Run]:
    """All runs of a sequence of word numbers, by start and period."""
    if min_periods < 2:
        raise ValueError("a run must hold its period twice at least")
    least = max(1, shortest_match(min_length, min_periods))
    if len(words) <= least:
        return []
    ranks = _suffix_ranks(words)
    order = np.argsort(ranks[-1])
    common = np.append(_matches(ranks, order[:-1], order[1:]), 0).tolist()
    left = [-1, *words[:-1].tolist()]
    pairs: dict[tuple[int, int], int] = {}

    def look(first: int, second: int, match: int) -> None:
        period = second - first
        if (min_periods - 1) * period <= match and match + period >= min_length and left[first] != left[second]:
            pairs.setdefault((first, second), match)

    def join(a: list[int], b: list[int], match: int) -> list[int]:
        if len(a) < len(b):
            a, b = b, a
        for place in b:
            at = bisect(a, place)
            if at:
                look(a[at - 1], place, match)
            if at < len(a):
                look(place, a[at], match)
            a.insert(at, place)
        return a

    open_intervals: list[tuple[int, list[int]]] = []  # match length and places, the longest match last
    for place, match in zip(order.tolist(), common):
        places = [place]
        while open_intervals and open_intervals[-1][0] >= max(match, least):
            closing, earlier = open_intervals.pop()
            places = join(earlier, places, closing)
        if match >= least:
            open_intervals.append((match, places))
    periods: dict[tuple[int, int], int] = {}
    for (first, second), match in pairs.items():
        stretch = first, match + second - first
        periods[stretch] = min(second - first, periods.get(stretch, second))
    return sorted((start, length, period) for (start, length), period in periods.items())


def _search_batch(texts: list[str], min_length: int, min_periods: int) -> tuple[list[list[bytes]], dict[int, list[Run]]]:
    """The words of each text, and the runs of the texts that have any."""
    split = [text.encode().split() for text in texts]  # of bytes, only the six ASCII white-space characters part words
    sizes = np.array([len(words) for words in split])
    numbers: dict[bytes, int] = {}
    flat = np.fromiter((numbers.setdefault(word, len(numbers)) for words in split for word in words), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(texts)), sizes)
    # Equal words of different texts count as different, so that only repeats within a text are found.
    least = max(1, shortest_match(min_length, min_periods))
    repeating = np.unique(owner[_has_long_match(owner * max(1, len(numbers)) + flat, least)]) if len(flat) else []
    starts = np.cumsum(sizes) - sizes
    found = {int(i): find_runs(flat[starts[i] : starts[i] + sizes[i]], min_length, min_periods) for i in repeating}
    return split, {i: runs for i, runs in found.items() if runs}


def _collapsed(words: list[bytes], runs: list[Run]) -> str:
    """The text with only the first period of each run, words joined by one space."""
    drop = bytearray(len(words))
    for start, length, period in runs:
        drop[start + period : start + length] = b"\1" * (length - period)
    return b" ".join(word for word, dropped in zip(words, drop) if not dropped).decode()


def periodic_runs(documents: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """One row per row of `documents` (doc_id, text): doc_id, n_words, runs and
    collapsed.

    `runs` lists start (word number from 0), length and period, by start and then
    period.  `collapsed` is the text without the words that repeat a run's first
    period, its words joined by one space.  A NULL or empty text has no words and no
    runs, and `collapsed` is empty.  Repeated rows give repeated results; other
    columns are ignored."""
    triple = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            split, found = _search_batch([text or "" for text in batch.column("text").to_pylist()], min_length, min_periods)
            runs = [[dict(zip(("start", "length", "period"), run)) for run in found.get(i, [])] for i in range(len(split))]
            collapsed = [_collapsed(words, found.get(i, [])) for i, words in enumerate(split)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(words) for words in split], pa.int64()), pa.array(runs, pa.list_(triple)), pa.array(collapsed, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(search, schema)


def strongest(runs: Column) -> Column:
    """The run that holds its period most often; of equals the first, then the one
    with the smallest period.  NULL without runs."""
    ranked = F.transform(runs, lambda r: F.struct((r.length / r.period).alias("exponent"), (-r.start).alias("a"), (-r.period).alias("b"), r.alias("run")))
    return F.array_max(ranked).run
