"""Token-id files: Parquet with one list of ids per document.

Ids are dictionary-encoded, since a vocabulary is small against a corpus;
document ids and positions are delta-encoded, since they ascend.  Row groups
and pages have a set size and pages carry an index, so readers can take a few
documents, or the columns beside the ids alone, without reading the rest."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursegrid.llm.common import encoder, small_batches

FILE_SCHEMA = "file_no int, file_start long, doc_id long, n_tokens long, ids array<int>"


def _encode_sorted(tokenizer_file: str, end_id: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, file_no, start = np.uint32(end_id).tobytes(), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches):
            texts = [ids + end for ids in encoder(tokenizer_file).encode(batch.column("text").to_pylist())]
            lengths = np.fromiter((len(ids) // 4 for ids in texts), np.int64, len(texts))
            ends = np.cumsum(lengths)
            ids = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(np.frombuffer(b"".join(texts), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(texts), file_no, np.int32)), pa.array(start + ends - lengths), batch.column("doc_id"), pa.array(lengths), ids],
                names=["file_no", "file_start", "doc_id", "n_tokens", "ids"],
            )
            start += int(ends[-1])

    return encode


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int, row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10
) -> str:
    """Encode every document (doc_id, text) and write the ids in ascending doc_id.

    `end_id` follows each document.  Files follow one another by `file_no`, and
    `file_start` counts the ids before a document in its file.  A NULL text
    counts as empty and yields the end id alone; rows that repeat a doc_id stand
    side by side, ordered by text; a NULL doc_id comes first.  Other columns are
    ignored.  The folder must not exist yet."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    writer = ordered.mapInArrow(_encode_sorted(tokenizer_file, end_id), FILE_SCHEMA).write.mode("errorifexists")
    writer.options(
        **{
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.block.size": str(row_group_bytes),
            "parquet.page.size": str(page_bytes),
            "parquet.enable.dictionary": "true",
            "parquet.enable.dictionary#doc_id": "false",
            "parquet.enable.dictionary#file_start": "false",
        }
    ).parquet(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids.

    Selecting the columns beside `ids` reads only those.  The offsets of files
    come from one small row per file."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.groupBy("file_no").agg(F.sum("n_tokens").alias("total")).select(
        "file_no", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")
    )
    return files.join(F.broadcast(offsets), "file_no").select("doc_id", (F.col("offset") + F.col("file_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("ids")
        values, cuts = column.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), column.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
