"""Language identification by known words, with shorter and shorter character
n-grams for the others.

A word that the model knows adds its log frequency in each language.  A word it
does not know adds the mean log frequency of its longest n-grams that are known:
of four characters, else three, two or one."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
GRAM_LENGTHS = (4, 3, 2, 1)
#: In place of a language for texts without a letter.
UNKNOWN = "und"


def _grams(word: str, length: int) -> list[str]:
    edged = f"<{word}>" if length > 1 else word
    return [edged[i : i + length] for i in range(max(1, len(edged) - length + 1))]


class LanguageModel:
    """Log frequencies by language of words (length 0) and n-grams.

    `counts` has rows (lang, length, gram, n).  A gram unseen in one language
    counts as rare as half an occurrence in the language with the most text."""

    def __init__(self, counts: Iterable[tuple[str, int, str, int]]):
        table: dict[int, dict[str, dict[str, int]]] = defaultdict(lambda: defaultdict(dict))
        for lang, length, gram, n in counts:
            table[length][gram][lang] = n
        self.languages = sorted({lang for grams in table.values() for by_lang in grams.values() for lang in by_lang})
        self._row: dict[int, dict[str, int]] = {}
        rows = []
        for length, grams in table.items():
            totals = Counter()
            for by_lang in grams.values():
                totals.update(by_lang)
            unseen = 0.5 / max(totals.values())
            self._row[length] = {gram: len(rows) + i for i, gram in enumerate(grams)}
            rows += [[max(by_lang.get(lang, 0) / (totals[lang] or 1), unseen) for lang in self.languages] for by_lang in grams.values()]
        self._scores = np.log(np.array(rows).reshape(len(rows), len(self.languages)))

    def _rows_of(self, word: str) -> list[int]:
        """The rows whose mean is the word's score."""
        row = self._row.get(0, {}).get(word)
        if row is not None:
            return [row]
        for length in GRAM_LENGTHS:
            known = self._row.get(length, {})
            if found := [known[gram] for gram in _grams(word, length) if gram in known]:
                return found
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability, or `und` and 0."""
        words = WORD.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        rows, weights = [], []
        for word, times in Counter(words).items():
            found = self._rows_of(word)
            rows += found
            weights += [times / len(found)] * len(found) if found else []
        total = np.array(weights, float) @ self._scores[np.array(rows, np.int64)]
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())


def _count_grams(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        counts: Counter[tuple[str, int, str]] = Counter()
        for lang, text in zip(frame["lang"], frame["text"]):
            for word, times in Counter(WORD.findall(text.lower())).items():
                counts[lang, 0, word] += times
                for length in GRAM_LENGTHS:
                    for gram in _grams(word, length):
                        counts[lang, length, gram] += times
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "length", "gram", "n"])


def train(labelled: DataFrame, sample_rows: int = 1000, max_words: int = 20_000, max_grams: int = 5_000) -> LanguageModel:
    """Fit a model on rows (doc_id, text, lang).

    Per language it reads whole texts of about `sample_rows` rows, drawn by a
    hash of doc_id, or of all if there are fewer.  It keeps the `max_words`
    words and, per length, the `max_grams` n-grams that are the most frequent,
    which bounds what reaches the driver.  Rows without a text or language are
    left out."""
    usable = labelled.filter("lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = usable.groupBy("lang").count().select("lang", F.least(F.lit(1.0), sample_rows / F.col("count")).alias("share"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(8), "doc_id"), 11) / F.lit(float(1 << 53))
    sample = usable.join(F.broadcast(sizes), "lang").filter((draw < F.col("share")) & F.col("text").isNotNull()).select("lang", "text")
    counts = sample.mapInPandas(_count_grams, "lang string, length int, gram string, n long").groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", "length").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= F.when(F.col("length") == 0, max_words).otherwise(max_grams))
    return LanguageModel(top.select("lang", "length", "gram", "n").toPandas().itertuples(index=False, name=None))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`documents` with `predicted`, a struct of lang and score (0 to 1).

    Only the text is looked at.  A text without a letter, or NULL, gets `und`
    and 0, and so does every text if the model has learned no language.  A column
    of `documents` that is itself named `predicted` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(text) for text in batch], columns=["lang", "score"])

    predict.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    # Spark copies a deterministic function into a filter on its result, and so would predict twice.
    predicted = F.pandas_udf(predict, "lang string, score double").asNondeterministic()
    return documents.withColumn("predicted", predicted("text"))
