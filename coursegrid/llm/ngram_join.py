"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Two documents link when their sets of n-grams reach the threshold.  The join is
a T-occurrence search: a partner must stand in at least T of the inverted lists
of a document's n-grams.

1. Each set is ordered by how common its n-grams are in the corpus, rarest
   first.  All but T - 1 of them are its short lists, and a partner must stand
   in one of those.  Only these postings are shuffled, and only lists with two
   different sets go on.
2. In each list, every set is first paired with the one that is nearest to the
   others.  Groups of near copies so become one component with few pairs.
3. Then all pairs that share a short list, but not yet a component, follow,
   unless their sizes and positions rule a link out.
4. Pairs are searched with DivideSkip: a heap merges the short lists, and those
   candidates are looked up in the long lists by binary search.

Equal sets are joined once.  No list, group or number of partners is capped."""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.common import small_batches, stored
from coursegrid.operators.graph import connected_components

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Counters that estimate how often an n-gram occurs; their number is fixed.
SKETCH_BITS = 22
SKETCH_PARTS = 64


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 200_000 and len(word) <= 32:
            self[word] = value
        return value


_word_hashes = _WordHashes()


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of `size` words.

    Words are separated by ASCII white space and compared in ASCII lower case.
    With fewer words the whole sequence is one n-gram; without words the set is
    empty."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - size + 1)
    mixed = np.full(runs, min(len(words), size), np.uint64)
    for i in range(min(len(words), size)):
        mixed = (mixed ^ hashes[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _cells(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _head(key: bytes) -> int:
    return int.from_bytes(key[:8], "little", signed=True)


def needed_overlap(a: int, b: int, threshold: Fraction) -> int:
    """Smallest overlap with which sets of sizes a and b reach the threshold."""
    return ceil(threshold * (a + b) / (1 + threshold))


# ---------------------------------------------------------------- search


def divide_skip(lists: Sequence[Sequence[int]], needed: int) -> dict[int, int]:
    """Members that stand in at least `needed` of the sorted lists, with their
    number of lists.

    The longest lists are set aside.  A heap merges the others; a member with
    too few occurrences there to reach the threshold is skipped, the rest are
    looked up in the long lists by binary search."""
    by_length = sorted(lists, key=len)
    aside = min(needed - 1, len(lists))
    short, long = by_length[: len(lists) - aside], by_length[len(lists) - aside :]
    found = {}
    for member, places in groupby(heapq.merge(*short)):
        count = sum(1 for _ in places)
        for i, entries in enumerate(long):
            if count + len(long) - i < needed:
                break
            at = bisect_left(entries, member)
            count += at < len(entries) and entries[at] == member
        if count >= needed:
            found[member] = count
    return found


def search_block(query: np.ndarray, members: Sequence[np.ndarray], threshold: Fraction) -> list[int]:
    """The members whose Jaccard index with the query reaches the threshold."""
    if not len(query) or not members:
        return []
    ngrams, numbers = np.concatenate(members), np.repeat(np.arange(len(members)), [len(member) for member in members])
    order = np.argsort(ngrams, kind="stable")  # keeps the members of each list ascending
    ngrams, numbers = ngrams[order], numbers[order].tolist()
    starts, ends = (np.searchsorted(ngrams, query, side).tolist() for side in ("left", "right"))
    lists = [numbers[start:end] for start, end in zip(starts, ends)]
    least = min(needed_overlap(len(query), len(member), threshold) for member in members)
    found = divide_skip(lists, max(1, least))
    return [number for number, overlap in found.items() if overlap >= needed_overlap(len(query), len(members[number]), threshold)]


# ---------------------------------------------------------------- steps


def _profiles(documents: DataFrame, size: int) -> DataFrame:
    """One row per document (doc_id, n, key, head) with the digest of its set, and
    one per task and part of the sketch (part, counts)."""

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "n", "key", "head", "part", "counts"]
        sketch = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in small_batches(batches):
            sets = [ngram_set(text, size) for text in batch.column("text").to_pylist()]
            if sets:
                np.add.at(sketch, _cells(np.concatenate(sets)), 1)
            keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            heads = pa.array([key and _head(key) for key in keys], pa.int64())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(keys, pa.binary()), heads, pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())],
                names=names,
            )
        parts = [(i, part) for i, part in enumerate(np.split(sketch, SKETCH_PARTS)) if part.any()]
        packed = [pa.compress(part.tobytes(), codec="zstd", asbytes=True) for _, part in parts]
        blank = [pa.nulls(len(parts), kind) for kind in (pa.int64(), pa.int64(), pa.binary(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*blank, pa.array([i for i, _ in parts], pa.int32()), pa.array(packed, pa.binary())], names=names)

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(profile, "doc_id long, n long, key binary, head long, part int, counts binary")


def _sketch(profiles: DataFrame) -> np.ndarray:
    """How often the n-grams of each cell occur in the corpus.  Parts are summed
    on the executors; the driver gets the fixed number of counters."""
    cells = (1 << SKETCH_BITS) // SKETCH_PARTS

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                total = sums.setdefault(part, np.zeros(cells, np.int64))
                total += np.frombuffer(pa.decompress(counts, decompressed_size=4 * cells, codec="zstd", asbytes=True), np.uint32)
        packed = [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(packed, pa.binary())], names=["part", "counts"])

    sketch = np.zeros((SKETCH_PARTS, cells), np.uint32)
    parts = profiles.filter("part IS NOT NULL").select("part", "counts").repartition("part")
    for row in parts.mapInArrow(add, "part int, counts binary").toLocalIterator():
        sketch[row["part"]] = np.frombuffer(row["counts"], np.uint32)
    return sketch.ravel()


def _postings(documents: DataFrame, size: int, threshold: Fraction, sketch: np.ndarray) -> DataFrame:
    """(ngram, head, n, place) for the short lists of each distinct set.

    `head` is the first half of the set's digest; it keeps the rows narrow."""
    shared = documents.sparkSession.sparkContext.broadcast(sketch)

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        posted: set[bytes] = set()
        for batch in small_batches(batches):
            ngrams, heads, sizes, places = [], [], [], []
            for text in batch.column("text").to_pylist():
                members = ngram_set(text, size)
                key = xxhash.xxh3_128_digest(members.tobytes())
                if not len(members) or key in posted:
                    continue
                posted.add(key)
                short = len(members) - ceil(threshold * len(members)) + 1
                order = np.lexsort((members, shared.value[_cells(members)]))[:short]
                ngrams.append(members[order])
                heads.append(np.full(short, _head(key), np.int64))
                sizes.append(np.full(short, len(members), np.int32))
                places.append(np.arange(short, dtype=np.int32))
            if heads:
                columns = [np.concatenate(ngrams).view(np.int64), *map(np.concatenate, (heads, sizes, places))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["ngram", "head", "n", "place"])

    return documents.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(post, "ngram long, head long, n int, place int")


def _can_link(a: str, b: str, threshold: Fraction) -> Column:
    """Whether two entries of one list can still reach the threshold if this is
    the first n-gram that both have: enough must follow in either set."""
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    p, q = threshold.numerator, threshold.denominator
    return rest * (p + q) >= p * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _links(pairs: DataFrame, texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """The pairs (a, b) whose texts reach the threshold."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(small_batches(batches, "text_b"), "text_a"):
            left, right = [], []
            rows = zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "b", "text_b")))
            for (a, text), block in groupby(rows, key=lambda row: row[:2]):
                others = list(block)
                found = search_block(ngram_set(text, size), [ngram_set(row[3], size) for row in others], threshold)
                left += [a] * len(found)
                right += [others[i][2] for i in found]
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    with_b = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "text_a", "b", "text_b").mapInArrow(search, "a long, b long")


def _grouped(documents: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """doc_id, n_ngrams, component_id and the set's digest (`key`) of each row."""
    profiles = stored(_profiles(documents, size), "ngram-profiles")
    sets = profiles.filter("part IS NULL").select("doc_id", "n", "key", "head")
    classes = sets.filter("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("id"), F.first("head").alias("head")).filter("id IS NOT NULL")

    postings = stored(_postings(documents, size, threshold, _sketch(profiles)), "ngram-postings")
    spread = postings.groupBy("ngram").agg(F.min("head").alias("low"), F.max("head").alias("high"))
    several = postings.join(spread.filter("low != high").select("ngram"), "ngram")
    listed = stored(several.join(classes, "head").select("ngram", "id", "n", "place").dropDuplicates(), "ngram-lists")
    partner = (F.col("x.ngram") == F.col("y.ngram")) & (F.col("x.id") != F.col("y.id")) & _can_link("x", "y", threshold)
    entries = stored(listed.alias("x").join(listed.alias("y"), partner, "left_semi"), "ngram-entries")

    ids = entries.select("id").dropDuplicates()
    texts = documents.select(F.col("doc_id").alias("id"), "text").filter("text IS NOT NULL").join(ids, "id", "left_semi")
    texts = stored(texts, "ngram-texts")

    nearest = entries.groupBy("ngram").agg(F.min(F.struct("place", "n", "id")).alias("p")).select("ngram", "p.*")
    first = entries.alias("x").join(nearest.alias("y"), "ngram").filter(F.col("x.id") != F.col("y.id")).filter(_can_link("x", "y", threshold))
    pairs = first.select(F.col("y.id").alias("a"), F.col("x.id").alias("b")).dropDuplicates()
    links = stored(_links(pairs, texts, size, threshold), "ngram-links")

    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    labelled = entries.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("ngram")
    open_lists = stored(labelled.join(mixed, "ngram"), "ngram-open-lists")
    apart = open_lists.alias("x").join(open_lists.alias("y"), "ngram").filter("x.id < y.id AND x.component != y.component").filter(_can_link("x", "y", threshold))
    rest = apart.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).dropDuplicates()
    more = stored(_links(rest, texts, size, threshold), "ngram-links")

    components = connected_components(links.unionByName(more)).select(F.col("node").alias("id"), "component")
    return sets.drop("head").join(classes, "key", "left").join(components, "id", "left").select(
        "doc_id", F.col("n").alias("n_ngrams"), F.coalesce("component", "id", "doc_id").alias("component_id"), "key"
    )


def near_duplicates(documents: DataFrame, size: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """doc_id, n_ngrams and component_id of each row of `documents` (doc_id, text).

    component_id is the smallest doc_id that links lead to, itself included.  A
    text without words, or NULL, has an empty set and links with nothing.  Of rows
    that share a doc_id but not their text, one may be found equal to another
    document's text and then has that one's component.  Rows with a NULL doc_id link
    with nothing.  Other columns are ignored."""
    return _grouped(documents, size, threshold).drop("key")


def keep_one_of_each(documents: DataFrame, size: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """`documents` with one document of each component: that of the smallest
    doc_id.  Rows with a NULL doc_id all stay, and so do all rows of a doc_id that
    stands for several texts, since one of them may have no copy."""
    by_id = _grouped(documents, size, threshold).groupBy("doc_id").agg(
        F.every(F.col("doc_id") != F.col("component_id")).alias("copy"), F.min("key").alias("low"), F.max("key").alias("high")
    )
    dropped = by_id.filter("copy AND low = high").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
