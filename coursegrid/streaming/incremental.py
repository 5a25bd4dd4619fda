"""Building blocks for exactly-once micro-batch jobs with Parquet outputs.

Every micro-batch appends one folder per output and then a commit row that names it.
Readers open committed folders only, so half-written ones are never seen, nothing is
renamed, and a batch that is replayed after a failure keeps what it had completed.
Rows count however late they are: repeats are found among the stored events of
the same dates, not within a time limit.

A table whose rows change is kept as versions by key: a batch appends the new rows
of the keys concerned, and readers take each key's latest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "batch_id long, attempt string, committed timestamp"


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of every completed batch; of several attempts the first counts."""
    if not _exists(spark, f"{root}/commits"):
        return {}
    rows = spark.read.schema(COMMITS).parquet(f"{root}/commits").collect()
    first = sorted(rows, key=lambda r: (r.committed, r.attempt), reverse=True)
    return {r.batch_id: f"{root}/rows/batch_id={r.batch_id}/attempt={r.attempt}" for r in first}


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch's rows, unless an earlier attempt completed them."""
    spark = df.sparkSession
    if batch_id in committed(spark, root):
        return
    attempt = uuid.uuid4().hex
    df.write.partitionBy(*partition_by).parquet(f"{root}/rows/batch_id={batch_id}/attempt={attempt}")
    row = spark.range(1, numPartitions=1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed"))
    row.write.mode("append").parquet(f"{root}/commits")


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """All rows written by completed batches (with batch_id < ``before``)."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    full = T.StructType(fields + [T.StructField("batch_id", T.LongType())])
    folders = [folder for batch_id, folder in sorted(committed(spark, root).items()) if before is None or batch_id < before]
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", f"{root}/rows").parquet(*folders).select(*full.names)


def latest(versions: DataFrame, key: str) -> DataFrame:
    """The rows that the last batch wrote for each ``key``, without batch_id."""
    last = F.max("batch_id").over(Window.partitionBy(key))
    return versions.withColumn("_last", last).filter("batch_id = _last").drop("_last", "batch_id")


def bucket_of(key: Column, buckets: int) -> Column:
    """The folder in which a key's versions lie."""
    return F.pmod(F.hash(key), F.lit(buckets)).alias("bucket")


def versions_of(spark: SparkSession, root: str, schema: str, keys: DataFrame, key: str, buckets: int, before: int) -> DataFrame:
    """What earlier batches wrote for the ``keys`` (distinct rows of ``key``).

    Only the buckets that hold one of the keys are read."""
    near = [row.bucket for row in keys.select(bucket_of(F.col(key), buckets)).distinct().collect()]
    return read_batches(spark, root, schema, before).filter(F.col("bucket").isin(near)).join(keys, key, "left_semi")


def events_once(stream: DataFrame, events_root: str, columns: list[str], handle: Callable[[DataFrame, int], None]):
    """A stream writer that hands ``handle`` each event_id's first row only.

    ``columns`` of these rows are stored under ``events_root`` by date.  A batch
    reads back the dates that it has rows of, since repeats are exact copies."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.to_date("ts"), F.lit("0001-01-01").cast("date"))
        rows = batch.dropDuplicates(["event_id"]).withColumn("day", day).persist()
        days = [row["day"] for row in rows.select("day").distinct().collect()]
        seen = read_batches(spark, events_root, stored_events(stream, columns), before=batch_id).filter(F.col("day").isin(days))
        fresh = rows.join(seen.select("event_id"), "event_id", "left_anti").persist()
        write_batch(fresh.select(*columns, "day"), events_root, batch_id, ("day",))
        handle(fresh.drop("day"), batch_id)
        fresh.unpersist()
        rows.unpersist()

    return stream.writeStream.foreachBatch(apply)


def stored_events(stream: DataFrame, columns: list[str]) -> T.StructType:
    """The schema of the events that :func:`events_once` stores."""
    return T.StructType([stream.schema[c] for c in columns] + [T.StructField("day", T.DateType())])


def run_available(query_builder, checkpoint: str):
    """Run a stream over everything available now and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
