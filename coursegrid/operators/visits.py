"""Visits and login states rebuilt from the access log.

The services end a login when the idle time since the last request exceeds a
timeout (300 s): a gap of exactly 300 s continues the visit, 301 s splits it.
Every per-user scan here is sliced by hour (see ``ordered``), so one very
active account does not serialise the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegrid.functions.timefmt import seconds_between, to_hour, to_second
from coursegrid.sources.sinks import ensure_checkpoint_dir
from coursegrid.operators.ordered import last_non_null, running_total, with_previous
from coursegrid.operators.spread import partitions_for

ORDER = ["ts", "event_id"]
DAY_SECONDS = 86_400


SLICE = "_hour"


def by_user_hour(events: DataFrame) -> DataFrame:
    """Hash-partition events by (user_id, hour) and drop repeated event_ids.

    Repeats are exact copies, so they share user and hour: de-duplicating
    inside this partitioning costs no extra shuffle.  The rows are checkpointed
    to the shared folder, so that the scans that follow don't repeat this.  A
    checkpoint forgets how its rows were partitioned; they are dealt out again,
    into partitions whose number follows the number of events."""
    ensure_checkpoint_dir(events.sparkSession)
    parts = partitions_for(events.sparkSession, events.count())
    sliced = events.withColumn(SLICE, to_hour("ts")).repartition(parts, "user_id", SLICE)
    return sliced.dropDuplicates(["user_id", SLICE, "event_id"]).checkpoint().repartition(parts, "user_id", SLICE)


def _slice(events: DataFrame):
    return SLICE if SLICE in events.columns else to_hour("ts")


def gaps(events: DataFrame) -> DataFrame:
    """Adds prev_ts and gap (whole seconds since the user's previous request)."""
    e = with_previous(events, ["user_id"], ORDER, _slice(events), "ts", "prev_ts")
    return e.withColumn("gap", seconds_between("prev_ts", "ts"))


def visits_in_slices(log: DataFrame, gap_seconds: int) -> DataFrame:
    """Each user's visits as they look within single hours: user_id, start_ts,
    end_ts and n_requests.  The log is shuffled once, by user and hour."""
    events = log.filter(F.col("user_id").isNotNull()).select("event_id", "user_id", to_second("ts").alias("ts")).withColumn(SLICE, to_hour("ts"))
    once = events.repartition("user_id", SLICE).dropDuplicates(["user_id", SLICE, "event_id"])
    in_order = Window.partitionBy("user_id", SLICE).orderBy(*ORDER)
    gap = seconds_between(F.lag("ts").over(in_order), F.col("ts"))
    parted = once.withColumn("_start", (gap > F.lit(gap_seconds)).cast("long")).withColumn("_part", F.coalesce(F.sum("_start").over(in_order), F.lit(0)))
    return parted.groupBy("user_id", SLICE, "_part").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_requests")
    )


def idle_sessions(log: DataFrame, gap_seconds: int = 300, wrap_days: bool = False) -> DataFrame:
    """One row per visit: user_id, session_no, start_ts, end_ts, n_requests.

    A visit starts at a user's first request and after every gap above
    ``gap_seconds``.  With ``wrap_days`` gaps are measured modulo one day, as the
    services' idle check did, and hidden_gaps counts those it failed to see.
    Visits are first built within hours, then joined where an hour's last visit
    goes on in a later one; that table has a row per visit and hour at most."""
    in_order = Window.partitionBy("user_id").orderBy("start_ts")
    parts = visits_in_slices(log, gap_seconds).withColumn("_gap", seconds_between(F.lag("end_ts").over(in_order), F.col("start_ts")))
    measured = F.col("_gap") % F.lit(DAY_SECONDS) if wrap_days else F.col("_gap")
    starts = F.col("_gap").isNull() | (measured > F.lit(gap_seconds))
    joined = parts.withColumn("_start", starts).withColumn("session_no", F.sum(F.col("_start").cast("long")).over(in_order))
    aggs = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_requests").alias("n_requests")]
    if wrap_days:
        aggs.append(F.count(F.when(~F.col("_start") & (F.col("_gap") > F.lit(gap_seconds)), 1)).alias("hidden_gaps"))
    return joined.groupBy("user_id", "session_no").agg(*aggs)


def merge_visits(parts: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Join each user's visits that overlap or lie at most ``gap_seconds`` apart.

    The parts (user_id, start_ts, end_ts, n_requests) may come from different
    requests of the same time; together they give the visits of all requests."""
    in_order = Window.partitionBy("user_id").orderBy("start_ts", "end_ts")
    reached = F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(seconds_between(reached, F.col("start_ts")) > F.lit(gap_seconds), F.lit(True))
    numbered = parts.withColumn("_start", starts.cast("long")).withColumn("session_no", F.sum("_start").over(in_order))
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_requests").alias("n_requests")
    )


def visit_length_stats(visits: DataFrame) -> DataFrame:
    d = visits.withColumn("duration", seconds_between("start_ts", "end_ts"))
    return d.groupBy(F.to_date("start_ts").alias("day")).agg(
        F.count("*").alias("n_visits"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("duration").alias("mean_duration"),
        F.max("duration").alias("max_duration"),
        F.avg("n_requests").alias("mean_requests"),
    )


def peak_concurrent_visits(visits: DataFrame) -> DataFrame:
    """For every date, the most visits open at one instant and the earliest such
    instant.  Visits are closed intervals [start_ts, end_ts] on whole seconds,
    cut into one piece per date they cover; each date is a sweep of +1 at a
    piece start and -1 one second after its end, run as hour-sliced totals."""
    day_start = F.col("day").cast("timestamp_ntz")
    pieces = visits.select(
        "start_ts", "end_ts", F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("day")
    ).select(
        "day",
        F.greatest("start_ts", day_start).alias("s"),
        F.least("end_ts", F.timestamp_add("SECOND", F.lit(DAY_SECONDS - 1), day_start)).alias("e"),
    )
    after = F.timestamp_add("SECOND", F.lit(1), "e")
    ends = F.array(F.struct(F.col("s").alias("t"), F.lit(1).alias("d")), F.struct(after.alias("t"), F.lit(-1).alias("d")))
    points = (
        pieces.select("day", F.inline(ends))
        .groupBy("day", "t")
        .agg(F.sum("d").cast("long").alias("d"))
    )
    swept = running_total(points, ["day"], ["t"], to_hour("t"), F.col("d"), "open")
    inside = swept.filter(F.to_date("t") == F.col("day"))
    return inside.groupBy("day").agg(
        F.max("open").alias("peak"),
        F.min_by("t", F.struct((-F.col("open")).alias("a"), F.col("t").alias("b"))).alias("peak_at"),
    )


def session_states(log: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Label every event with the login state it leaves or finds.

    Being logged in after an event depends only on the last login or logout
    since the last idle split (gap above the timeout): a login there means
    logged in.  So the replay is a last-non-NULL scan over marks, with a
    reset mark at each split, plus the gap to the previous event.
    """
    events = log.select("event_id", "user_id", to_second("ts").alias("ts"), "action")
    users = gaps(by_user_hour(events.filter(F.col("user_id").isNotNull())))
    split = F.col("prev_ts").isNull() | (F.col("gap") > F.lit(gap_seconds))
    mark = F.when(F.col("action").isin("login", "logout"), F.col("action")).when(split, F.lit("none"))
    users = users.withColumn("_split", split).withColumn("_mark", mark)
    users = last_non_null(users, ["user_id"], ORDER, SLICE, "_mark", "_before", include_current=False)
    was_in = F.coalesce(F.col("_before") == "login", F.lit(False))
    still_in = was_in & ~F.col("_split")
    expired = was_in & F.col("_split")
    action = F.col("action")
    state = (
        F.when(action == "login", F.when(still_in, "active").otherwise("opened"))
        .when(action == "logout", F.when(still_in, "closed").when(expired, "expired").otherwise("anonymous"))
        .otherwise(F.when(still_in, "active").when(expired, "expired").otherwise("anonymous"))
    )
    labelled = users.select("event_id", "user_id", "ts", "action", state.alias("state"))
    unknown = events.filter(F.col("user_id").isNull())
    parts = partitions_for(log.sparkSession, unknown.count())
    anonymous = unknown.repartition(parts, "event_id").dropDuplicates(["event_id"]).withColumn("state", F.lit("anonymous"))
    return labelled.unionByName(anonymous)
