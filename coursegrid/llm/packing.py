"""Packing of examples into training sequences as vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples) and
loss-bearing tokens.  The open sequence takes, again and again, the example
with the largest dot product between what it needs and what is still free,
both as shares of the limits; an example that fills a dimension with much room
left is preferred.  When none fits whole, one is cut to fill the sequence.

Groups of examples are packed independently inside the tasks that read them,
so nothing is shuffled and memory does not grow with the table."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.common import encoder, small_batches


@dataclass(frozen=True)
class SequenceLimits:
    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("a sequence must have room for one token, one segment and one loss-bearing token")


def pack(tokens: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits) -> np.ndarray:
    """Pack examples of the given lengths; returns rows (example, start, length,
    sequence, offset).

    An example's loss-bearing tokens are its last ones, as in a prompt with its
    answer.  Every token lies in exactly one piece.  What is left for the last
    sequences is cut to powers of two, lengths that need no padding.  Examples
    without tokens yield no piece."""
    size, at = tokens.astype(np.int64).copy(), np.zeros(len(tokens), np.int64)
    answer_at = size - np.minimum(loss_tokens, tokens)
    total = size.copy()
    loss = total - np.maximum(at, answer_at)
    pieces, sequence, left = [], 0, int(size.sum())

    def place(example: int, length: int, offset: int) -> int:
        """Take `length` tokens off an example; returns the loss-bearing ones."""
        before = loss[example]
        pieces.append((example, at[example], length, sequence, offset))
        at[example] += length
        size[example] -= length
        loss[example] = total[example] - max(at[example], answer_at[example])
        return before - loss[example]

    while left:
        room = min(limits.tokens, 1 << (left.bit_length() - 1))
        offset, segments, free_loss = 0, limits.segments, limits.loss_tokens
        while offset < room and segments:
            free = room - offset
            fits = (size > 0) & (size <= free) & (loss <= free_loss)
            if fits.any():
                score = size * (free / limits.tokens**2) + loss * (free_loss / limits.loss_tokens**2)
                example = int(np.argmax(np.where(fits, score, -1.0)))
                length = int(size[example])
            else:
                prompt = np.maximum(answer_at - at, 0)
                cut = np.minimum(np.minimum(size, free), prompt + free_loss)
                example = int(np.argmax(cut))
                length = int(cut[example])
                if not length:
                    break
            free_loss -= place(example, length, offset)
            offset += length
            segments -= 1
        sequence += 1
        left -= offset
    return np.array(pieces, np.int64).reshape(-1, 5)


PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    group_rows: int = 1500,
    max_words: int = 400_000,
    prompt: str | None = None,
) -> DataFrame:
    """Encode documents (doc_id, text), end each with `end_id`, and pack them.

    Returns one row per piece: where it starts in its document, its length and
    checksum, and its place in a sequence.  Every token of a document bears
    loss, unless `prompt` names a column with the prompt that the text answers:
    its tokens come first and bear none.  A NULL prompt or text counts as empty;
    without both, the end id stands alone.  Repeated
    rows and NULL ids are packed like any other row; other columns are ignored.
    `sequence_id` is unique but has gaps.  A worker remembers the ids of up to
    `max_words` words, which changes speed and memory only."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, next_sequence = np.uint32(end_id).tobytes(), TaskContext.get().partitionId() << 40
        group: list[tuple[int | None, bytes, int]] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = np.array([len(ids) // 4 for _, ids, _ in group], np.int64)
            rows = pack(lengths, np.array([loss for *_, loss in group], np.int64), limits)
            sums = [zlib.crc32(memoryview(group[e][1])[4 * s : 4 * (s + n)]) for e, s, n in rows[:, :3].tolist()]
            columns = [
                pa.array([group[e][0] for e in rows[:, 0].tolist()], pa.int64()),
                pa.array(rows[:, 1]),
                pa.array(rows[:, 2]),
                pa.array(sums, pa.int64()),
                pa.array(lengths[rows[:, 0]]),
                pa.array(rows[:, 3] + next_sequence),
                pa.array(rows[:, 4]),
            ]
            next_sequence += int(rows[-1, 3]) + 1
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in small_batches(small_batches(batches, "prompt") if prompt else batches):
            encode = encoder(tokenizer_file, max_words).encode
            prompts = encode(batch.column("prompt").to_pylist()) if prompt else repeat(b"")
            for doc_id, asked, ids in zip(batch.column("doc_id").to_pylist(), prompts, encode(batch.column("text").to_pylist())):
                group.append((doc_id, asked + ids + end, len(ids + end) // 4))
                held += len(asked) + len(ids)
                if len(group) >= group_rows or held >= 32 << 20:
                    yield packed()
                    group, held = [], 0
        if group:
            yield packed()

    texts = {"text": "text"} | ({"prompt": prompt} if prompt else {})
    return documents.select("doc_id", *[F.coalesce(column, F.lit("")).alias(name) for name, column in texts.items()]).mapInArrow(run, PIECE_SCHEMA)
