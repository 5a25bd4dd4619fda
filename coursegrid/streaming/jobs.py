"""Structured Streaming jobs over the raw logs.

Each job reads its log as a stream of Parquet files, keeps its progress in a
checkpoint, and writes per-batch output folders (see ``incremental``).  The
job functions run the stream over everything available and return the final
result as read back from the outputs; passing the same ``out_dir`` again
resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursegrid.functions.timefmt import chat_date, event_time, to_second, wall_clock
from coursegrid.operators import chat as chat_ops
from coursegrid.operators import loads as load_ops
from coursegrid.operators import visits as visit_ops
from coursegrid.sources import sinks
from coursegrid.sources.tables import Tables, read_stream
from coursegrid.streaming.incremental import bucket_of, events_once, latest, read_batches, run_available, versions_of, write_batch


def _dirs(spark, job, out_dir):
    out = out_dir or sinks.new_output_dir(spark, job)
    return out, os.path.join(out, "checkpoint")


def request_metrics_stream(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Per-minute request, error and not-found counts and latency per service.

    Each batch appends its own sums; the result adds them up."""
    out, cp = _dirs(spark, "request_metrics_stream", out_dir)
    sums = os.path.join(out, "sums")
    keys = ["window_start", "service"]
    schema = T.StructType.fromDDL(
        "window_start timestamp_ntz, service string, n long, n_errors long, n_not_found long, total_seconds double, max_seconds double"
    )

    def add(log: DataFrame, batch_id: int) -> None:
        minute = F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("window_start")
        write_batch(
            log.groupBy(minute, "service").agg(
                F.count("*").alias("n"),
                F.count(F.when(F.col("status") >= 500, 1)).alias("n_errors"),
                F.count(F.when(F.col("status") == 404, 1)).alias("n_not_found"),
                F.sum("seconds").alias("total_seconds"),
                F.max("seconds").alias("max_seconds"),
            ), sums, batch_id,
        )

    run_available(events_once(read_stream(spark, path, "access_log"), os.path.join(out, "events"), ["event_id"], add), cp)
    added = [F.sum(c).alias(c) for c in ("n", "n_errors", "n_not_found", "total_seconds")]
    return read_batches(spark, sums, schema).groupBy(*keys).agg(*added, F.max("max_seconds").alias("max_seconds"))


def live_channel_counts_stream(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Chat posts and distinct authors per channel in five-minute windows.

    Each batch appends one count per window, channel and author; the result adds
    them up, so authors are counted exactly."""
    out, cp = _dirs(spark, "live_channel_counts_stream", out_dir)
    counts = os.path.join(out, "counts")
    schema = T.StructType.fromDDL("window_start timestamp_ntz, channel_id long, user_id long, n_posts long")

    def add(posts: DataFrame, batch_id: int) -> None:
        start = wall_clock(F.window(event_time("ts"), "5 minutes").start).alias("window_start")
        write_batch(posts.groupBy(start, "channel_id", "user_id").agg(F.count("*").alias("n_posts")), counts, batch_id)

    posts = read_stream(spark, path, "chat_events").filter(F.col("kind") == "post")
    run_available(events_once(posts, os.path.join(out, "events"), ["event_id"], add), cp)
    by_author = read_batches(spark, counts, schema).groupBy("window_start", "channel_id", "user_id").agg(F.sum("n_posts").alias("n_posts"))
    return by_author.groupBy("window_start", "channel_id").agg(
        F.sum("n_posts").cast("long").alias("n_posts"), F.count("user_id").alias("n_authors")
    )


def live_occupancy_stream(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Course seat counts kept current as enrol requests stream in.

    Each batch applies the normal acceptance rules against the exported
    enrolments plus the pairs accepted by earlier batches."""
    t = Tables(spark, path)
    out, cp = _dirs(spark, "live_occupancy_stream", out_dir)
    accepted_root = os.path.join(out, "accepted")
    pair_schema = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("user_id", T.LongType()), T.StructField("course_id", T.LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, accepted_root, pair_schema, before=batch_id).select("user_id", "course_id")
        held = t.enrolments.unionByName(earlier).join(batch.select("user_id").distinct(), "user_id", "left_semi")
        decided = load_ops.enrol_outcomes(batch, held, t.users, t.courses)
        write_batch(decided.filter(F.col("accepted")).select("request_id", "user_id", "course_id"), accepted_root, batch_id)

    run_available(read_stream(spark, path, "enrol_requests").writeStream.foreachBatch(apply), cp)
    added = read_batches(spark, accepted_root, pair_schema).groupBy("course_id").agg(F.count("*").alias("_added"))
    before = t.enrolments.groupBy("course_id").agg(F.countDistinct("user_id").alias("n_before"))
    cap = F.col("max_number_of_students")
    return (
        t.courses.select("course_id", "max_number_of_students")
        .join(before, "course_id", "left")
        .join(added, "course_id", "left")
        .select(
            "course_id",
            F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"),
            (F.coalesce("n_before", F.lit(0)) + F.coalesce("_added", F.lit(0))).cast("long").alias("n_after"),
            "max_number_of_students",
        )
        .withColumn("full", F.when(cap.isNotNull() & (F.col("n_after") == cap), "YES").otherwise("NO"))
    )


POST = "event_id long, ts timestamp_ntz, user_id long, channel_id long, payload string, key_ts timestamp_ntz"
STORED_POST = f"{POST}, message string, day date"
POST_KEY = ["user_id", "channel_id", "key_ts"]


def _first_posts(stored: DataFrame) -> DataFrame:
    """Of the posts stored under one key, the one with the lowest event_id."""
    rest = [c for c in stored.columns if c not in POST_KEY]
    return stored.groupBy(*POST_KEY).agg(F.min_by(F.struct(*rest), "event_id").alias("_post")).select(*POST_KEY, "_post.*")


def chat_post_ingest_stream(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Validate streamed chat posts, store the valid ones whose key is free,
    write rejected posts with a reason, and return the live feed rows.

    A batch looks keys up among the messages of its own dates only.  Of valid posts
    with one key the lowest event_id is stored, also if it arrives last: it is then
    stored too, and the post that held the key is written as rejected.  Readers of the
    stored posts take the lowest event_id of each key."""
    t = Tables(spark, path)
    out, cp = _dirs(spark, "chat_post_ingest_stream", out_dir)
    stored_root, rejected_root = os.path.join(out, "messages"), os.path.join(out, "rejected")

    def ingest(posts: DataFrame, batch_id: int) -> None:
        span = posts.agg(F.min(to_second("ts")).alias("low"), F.max("ts").alias("high"), F.collect_set(F.to_date("ts")).alias("days")).first()
        near = t.messages.filter(F.col("ts").between(F.lit(span.low), F.lit(span.high)) if span.low else F.lit(False))
        checked = chat_ops.post_outcomes(posts, t.users, t.channels, near).withColumn("day", F.to_date("ts")).persist()
        valid = checked.filter(F.col("outcome") == "stored").drop("outcome")
        earlier = read_batches(spark, stored_root, STORED_POST, before=batch_id).filter(F.col("day").isin(span.days)).drop("batch_id")
        holders = _first_posts(earlier).join(valid.select(*POST_KEY), POST_KEY, "left_semi")
        first = _first_posts(valid.unionByName(holders)).select("event_id").persist()
        write_batch(valid.join(first, "event_id", "left_semi"), stored_root, batch_id, ("day",))
        beaten = valid.unionByName(holders).join(first, "event_id", "left_anti").withColumn("outcome", F.lit("key_clash"))
        # A holder that an earlier batch stored is rejected only now; posts of this batch never were stored.
        rejected = checked.filter(F.col("outcome") != "stored").unionByName(beaten)
        write_batch(rejected.drop("message", "day"), rejected_root, batch_id)
        first.unpersist()
        checked.unpersist()

    posts = read_stream(spark, path, "chat_events").filter(F.col("kind") == "post")
    run_available(events_once(posts, os.path.join(out, "events"), ["event_id"], ingest), cp)
    stored = _first_posts(read_batches(spark, stored_root, STORED_POST).drop("batch_id"))
    return stored.join(t.users.select("user_id", F.col("name").alias("user_name")), "user_id", "left").select(
        "channel_id", "user_id", F.col("key_ts").alias("ts"), F.col("message").alias("content"), "user_name", chat_date("key_ts").alias("date")
    )


def rejected_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The posts that :func:`chat_post_ingest_stream` rejected, with their outcome."""
    return read_batches(spark, os.path.join(out_dir, "rejected"), f"{POST}, outcome string").drop("batch_id")


EVENT = ["event_id", "user_id", "ts", "action"]
VISIT = "user_id long, session_no long, start_ts timestamp_ntz, end_ts timestamp_ntz, n_requests long, bucket int"
STATE = "event_id long, user_id long, ts timestamp_ntz, action string, state string, bucket int"


def idle_sessions_stream(
    spark: SparkSession, path: str, out_dir: str | None = None, gap_seconds: int = 300, buckets: int = 64
) -> DataFrame:
    """Users' visits, kept up to date from the streamed access log.

    A batch reads and writes the visits of its own users only: the visits that its
    requests make are joined with those stored, wherever they fall in time.  Users
    are stored in ``buckets`` folders; a resumed job must keep their number."""
    out, cp = _dirs(spark, "idle_sessions_stream", out_dir)
    root = os.path.join(out, "visits")

    def update(fresh: DataFrame, batch_id: int) -> None:
        users = fresh.filter("user_id IS NOT NULL").select("user_id").distinct()
        stored = latest(versions_of(spark, root, VISIT, users, "user_id", buckets, batch_id), "user_id")
        parts = visit_ops.visits_in_slices(fresh, gap_seconds).drop(visit_ops.SLICE, "_part")
        visits = visit_ops.merge_visits(stored.select(*parts.columns).unionByName(parts), gap_seconds)
        write_batch(visits.withColumn("bucket", bucket_of(F.col("user_id"), buckets)).repartition("bucket"), root, batch_id, ("bucket",))

    run_available(events_once(read_stream(spark, path, "access_log"), os.path.join(out, "events"), ["event_id"], update), cp)
    return latest(read_batches(spark, root, VISIT), "user_id").drop("bucket")


def session_states_stream(
    spark: SparkSession, path: str, out_dir: str | None = None, gap_seconds: int = 300, buckets: int = 64
) -> DataFrame:
    """Login states of the streamed access log, with late rows in time order.

    A batch replays the events of its own users only, and writes the new events and
    those whose state a late row has changed.  Users are stored in ``buckets``
    folders; a resumed job must keep their number."""
    out, cp = _dirs(spark, "session_states_stream", out_dir)
    root = os.path.join(out, "states")

    def update(fresh: DataFrame, batch_id: int) -> None:
        users = fresh.filter("user_id IS NOT NULL").select("user_id").distinct()
        stored = latest(versions_of(spark, root, STATE, users, "user_id", buckets, batch_id), "event_id")
        states = visit_ops.session_states(stored.select(*EVENT).unionByName(fresh.select(*EVENT)), gap_seconds)
        changed = states.join(stored.select("event_id", "state"), ["event_id", "state"], "left_anti")
        write_batch(changed.withColumn("bucket", bucket_of(F.col("user_id"), buckets)).repartition("bucket"), root, batch_id, ("bucket",))

    run_available(events_once(read_stream(spark, path, "access_log"), os.path.join(out, "events"), ["event_id"], update), cp)
    return latest(read_batches(spark, root, STATE), "event_id").drop("bucket")
