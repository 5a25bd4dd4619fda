"""What several corpus jobs share: stored steps, text batches and word ids."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coursegrid.sources.sinks import new_output_dir, write_and_read

#: A space between two characters that are not white space.  Byte-level BPE
#: never merges across it, and the space belongs to the word behind it.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")

#: Two white-space characters in a row.  Without them, every space is a word gap.
WIDE_GAP = re.compile(r"\s\s")
#: The tokenizer splits a word of these characters where letters, digits, marks and
#: line breaks meet, and none of its tokens reaches over such a place.  So these words
#: have the same ids if they are not split.  Apostrophes may bind letters and are left out.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
PLAIN_WORD = re.compile(rf"[{LETTERS}0-9{MARKS}]+(?:\n[{LETTERS}0-9{MARKS}]+)*")
#: How byte-level BPE writes a space.
SPACE = "\u0120"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a step to a new folder in the shared checkpoint folder and reread it.

    A lost executor then repeats only what follows, and branches that read the
    step twice do not compute it twice."""
    spark = df.sparkSession
    return write_and_read(spark, df, new_output_dir(spark, job))


def small_batches(batches: Iterable[pa.RecordBatch], text: str = "text", chars: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about `chars` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        bins = np.cumsum(sizes, dtype=np.int64) // chars
        cuts = [0, *(np.flatnonzero(np.diff(bins)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


class WordCachingEncoder:
    """Encodes texts to the ids of a byte-level BPE tokenizer file.

    The ids equal those of encoding the whole text.  Tokens added to the
    vocabulary, such as <|endoftext|>, have one id wherever a text holds them.
    Between them, texts are cut at word gaps and the ids of short words are
    remembered, which makes long corpora several times faster.  At most
    `max_words` words are kept.  Texts are encoded whole if the tokenizer changes
    them first or splits words in another way."""

    def __init__(self, tokenizer_file: str, max_words: int = 400_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        added = self._tokenizer.get_added_tokens_decoder()
        self._added = {t.content: np.uint32(i).tobytes() for i, t in added.items()}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")
        #: Whether what stands around an added token decides if it counts, or belongs to it.
        self._look_around = any(t.lstrip or t.rstrip or t.single_word for t in added.values())
        splits = self._tokenizer.pre_tokenizer
        plain = isinstance(splits, ByteLevel) and splits.use_regex and not splits.add_prefix_space
        self._whole = not plain or any((self._tokenizer.normalizer, self._tokenizer.truncation, self._tokenizer.padding))
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = self._tokenizer.get_vocab()
        self._after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self._max_words = max_words
        self._ids: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of words that follow a space.  Plain words are encoded many
        at a time; a token that begins with a space begins the next word."""
        plain = [word for word in words if PLAIN_WORD.fullmatch(word)]
        lines = [" " + " ".join(plain[i : i + 100]) for i in range(0, len(plain), 100)]
        if lines:
            ids = np.concatenate([np.asarray(e.ids, "<u4") for e in self._unsplit.encode_batch_fast(lines, add_special_tokens=False)])
            cuts, joined = [*(4 * np.flatnonzero(self._after_space[ids])).tolist(), 4 * len(ids)], ids.tobytes()
            self._ids.update((word, joined[a:b]) for word, (a, b) in zip(plain, pairwise(cuts), strict=True))
        others = list(set(words).difference(plain)) if len(plain) < len(words) else []
        self._ids.update(zip(others, self._encode([f" {word}" for word in others])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if self._whole:
            return self._encode(texts)
        if not any(token in text for token in self._added for text in texts):
            return self._encode_between(texts)
        if self._look_around:
            return self._encode(texts)
        parts = [self._added_token.split(text) for text in texts]  # every second part is an added token
        between = iter(self._encode_between([part for split in parts for part in split[::2]]))
        return [b"".join(self._added[part] if i % 2 else next(between) for i, part in enumerate(split)) for split in parts]

    def _encode_between(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without added tokens."""
        heads, tails = [], []
        for text in texts:
            head, *tail = WORD_GAP.split(text) if WIDE_GAP.search(text) else text.split(" ")
            heads.append(head)
            tails.append(tail)
        known = self._ids
        new = list(set().union(*tails).difference(known))
        self._learn(new)
        encoded = [head + b"".join(map(known.__getitem__, tail)) for head, tail in zip(self._encode(heads), tails)]
        if len(known) > self._max_words:
            known.clear()
        else:
            for word in new:
                if len(word) > 32:
                    del known[word]
        return encoded


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, max_words: int = 400_000) -> WordCachingEncoder:
    """One encoder per Python worker, so that its words serve all its tasks."""
    return WordCachingEncoder(tokenizer_file, max_words)
