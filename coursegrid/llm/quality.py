"""A quality classifier: logistic regression on hashed word n-grams.

Single words and pairs of neighbouring words are hashed into a fixed number of
weights.  A word that stands again within a few words also counts as one n-gram, the
same for all words, so that endless repetition is learned as such.  Follow-the-regularised-leader updates learn them one document at a time,
each weight with a learning rate of its own, and hold the weights of rare n-grams at
zero.  A text's score is one sparse dot product."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.common import small_batches

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Number of weights; the last one is the bias.
SIZE = 1 << 18
#: How many words apart a word counts as repeated.
REPEATS = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _TokenHashes(dict):
    """Remembers the hashes of tokens, at most about a million at a time."""

    def __missing__(self, token: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[token] = value = crc32(token.encode("utf-8", "replace"))
        return value


class Features:
    """Turns a text into the indexes of its n-grams, repeats included."""

    def __init__(self):
        self._hashes = _TokenHashes()

    def of(self, text: str | None) -> np.ndarray:
        tokens = TOKEN.findall((text or "").lower())
        single = np.fromiter(map(self._hashes.__getitem__, tokens), np.uint64, len(tokens))
        pairs = single[:-1] * np.uint64(31) + single[1:] + np.uint64(1)
        hashed = (np.concatenate([single, pairs]) * _MIX >> np.uint64(40)).astype(np.int64) % (SIZE - 1 - REPEATS)
        again = [np.count_nonzero(single[apart:] == single[:-apart]) for apart in range(1, REPEATS + 1)]
        return np.concatenate([hashed, np.repeat(np.arange(SIZE - 1 - REPEATS, SIZE - 1), again)])


def _probability(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


class QualityModel:
    """Weights of hashed n-grams and of the bias."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def score(self, grams: np.ndarray) -> float:
        """The probability of label 1; without n-grams only the bias counts."""
        total = self.weights[grams].sum() / np.sqrt(len(grams)) if len(grams) else 0.0
        return _probability(total + self.weights[-1])


class FtrlLearner:
    """Follow-the-regularised-leader updates of a logistic regression.

    `rate` and `smooth` set the learning rates, `l1` and `l2` the regularisation."""

    def __init__(self, rate: float = 0.3, smooth: float = 1.0, l1: float = 0.02, l2: float = 1.0):
        self._rate, self._smooth, self._l1, self._l2 = rate, smooth, l1, l2
        self._lead, self._squares = np.zeros(SIZE), np.zeros(SIZE)

    def weights(self, at=slice(None)) -> np.ndarray:
        lead, squares = self._lead[at], self._squares[at]
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - self._l1, 0)
        return -shrunk / ((self._smooth + np.sqrt(squares)) / self._rate + self._l2)

    def learn(self, grams: np.ndarray, label: int) -> None:
        at, times = np.unique(grams, return_counts=True)
        at, values = np.append(at, SIZE - 1), np.append(times / np.sqrt(max(1, len(grams))), 1.0)
        weights = self.weights(at)
        gradient = (_probability(weights @ values) - label) * values
        squares = self._squares[at]
        self._lead[at] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / self._rate * weights
        self._squares[at] = squares + gradient**2


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000, learners: int = 4) -> QualityModel:
    """Fit a model on the texts of `documents` (doc_id, text) that `labels` (doc_id and
    a label of 0 or 1) marks.

    At most `sample_rows` labels count, drawn by a hash of doc_id, so that only their
    texts are moved.  They are dealt by doc_id to `learners`, each of which reads its
    texts one by one, in an order drawn by hash.  The model is the mean of the learners'
    weights, so only sums of SIZE weights reach the driver.  NULL labels are left out, a
    NULL text counts as empty, and without any labelled text every score is 0.5."""
    order = F.xxhash64(F.lit(13), "doc_id")
    drawn = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label IN (0, 1)").orderBy(order, "doc_id", "label").limit(sample_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, features, seen = FtrlLearner(), Features(), 0
        for batch in small_batches(batches):
            for text, value in zip(batch.column("text"), batch.column("label").to_pylist()):
                learner.learn(features.of(text.as_py()), value)
                seen += 1
        if seen:
            weights = learner.weights()
            used = np.append(np.flatnonzero(weights[:-1]), SIZE - 1)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["at", "weight"])

    dealt = rows.repartition(learners, "doc_id").sortWithinPartitions(order, "doc_id", "label", "text")
    sums = dealt.mapInArrow(learn, "at long, weight double").groupBy("at").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).toPandas()
    weights = np.zeros(SIZE)
    if len(sums):
        weights[sums["at"]] = sums["weight"] / sums["n"].max()
    return QualityModel(weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_score(documents: DataFrame, model: QualityModel) -> Column:
    """The score (0 to 1, higher for label 1 likelier) of the column `text`.

    Only the text is looked at; a NULL text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = Features()
        for texts in batches:
            yield pd.Series([shared.value.score(features.of(text)) for text in texts], dtype="float64")

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    # Spark may copy a deterministic function into several columns, and so would score twice.
    return F.pandas_udf(score, "double").asNondeterministic()(documents["text"])
