"""Access-log analytics: traffic, latency, errors and arrival delay.

The log shipper delivers at least once, so rows repeat under one event_id;
counts are taken over one row per event_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegrid.functions.timefmt import epoch_micros, to_hour
from coursegrid.operators.ordered import id_bucket

# Upper bounds (seconds) of the services' default request-latency histogram.
LATENCY_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]


def dedupe(access_log: DataFrame) -> DataFrame:
    """One row per event_id (repeats are exact copies)."""
    return access_log.dropDuplicates(["event_id"])


def path_base(col="path"):
    """The path without its query string."""
    return F.substring_index(F.col(col), "?", 1)


def daily_active_users(log: DataFrame) -> DataFrame:
    return (
        dedupe(log)
        .groupBy(F.to_date("ts").alias("day"), "service")
        .agg(
            F.countDistinct("user_id").alias("n_users"),
            F.count("*").alias("n_requests"),
            F.count(F.when(F.col("user_id").isNull(), 1)).alias("n_anonymous"),
            F.count(F.when(F.col("action") == "login", 1)).alias("n_logins"),
        )
    )


def hourly_load_by_service(log: DataFrame) -> DataFrame:
    return (
        dedupe(log)
        .groupBy(to_hour("ts").alias("hour"), "service")
        .agg(
            F.count("*").alias("n"),
            F.count(F.when(F.col("status") >= 500, 1)).alias("n_server_errors"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
        .select("hour", "service", "n", "n_server_errors", (F.col("n_server_errors") / F.col("n")).alias("error_rate"), "mean_seconds", "max_seconds")
    )


def slowest_paths(log: DataFrame, k: int = 10) -> DataFrame:
    """The k endpoints with the largest total request time."""
    per = dedupe(log).groupBy("service", "method", path_base().alias("path_base")).agg(
        F.count("*").alias("n"), F.sum("seconds").alias("total_seconds"), F.avg("seconds").alias("mean_seconds")
    )
    order = [F.desc("total_seconds"), F.asc("service"), F.asc("method"), F.asc("path_base")]
    top = per.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "service", "method", "path_base", "n", "total_seconds", "mean_seconds"
    )


def request_metrics(log: DataFrame, buckets=LATENCY_BUCKETS) -> DataFrame:
    """Cumulative latency histogram and request time per service, method, path and status."""
    groups = ["service", "method", "path_base", "status"]
    counts = [F.count(F.when(F.col("seconds") <= F.lit(b), 1)).alias(f"n{i}") for i, b in enumerate(buckets)]
    per = dedupe(log).withColumn("path_base", path_base()).groupBy(*groups).agg(
        F.sum("seconds").alias("total_seconds"), *counts
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"n{i}").alias("n")) for i, b in enumerate(buckets)])
    )
    return per.select(*groups, "total_seconds", rows.alias("r")).select(
        *groups, F.col("r.le").alias("le"), F.col("r.n").alias("n"), "total_seconds"
    )


def approx_daily_distinct_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct signed-in users per day and service, and per service
    over the whole term (day NULL).  HyperLogLog++ sketches merge map-side, so
    neither the shuffle nor any task grows with the number of users."""
    signed = log.filter(F.col("user_id").isNotNull()).select(F.to_date("ts").alias("day"), "service", "user_id")
    return signed.groupingSets([["day", "service"], ["service"]], "day", "service").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users")
    )


def approx_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of latency per service and path, from mergeable
    quantile summaries (rank error at most n / accuracy)."""
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        dedupe(log)
        .groupBy("service", path_base().alias("path_base"))
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("service", "path_base", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def arrival_delays(log: DataFrame, ids_per_bucket: int = 1_000_000) -> DataFrame:
    """Each row's delay: the latest ts among rows that arrived before it (smaller
    event_id) minus its own ts, in whole seconds, at least 0.

    The running maximum is split by event_id ranges: each range's maximum is
    carried forward over the small table of ranges, so no task sees the whole log."""
    rows = dedupe(log).withColumn("_t", epoch_micros("ts")).withColumn("_b", id_bucket("event_id", ids_per_bucket))
    per_bucket = rows.groupBy("_b").agg(F.max("_t").alias("_bmax"))
    carry = per_bucket.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    inside = Window.partitionBy("_b").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("_carry"), F.max("_t").over(inside))
    delay = F.floor((prior - F.col("_t")) / F.lit(1_000_000)).cast("long")
    return (
        rows.join(carry, "_b")
        .withColumn("delay_seconds", F.greatest(F.coalesce(delay, F.lit(0)), F.lit(0)).cast("long"))
        .drop("_t", "_b", "_carry")
    )


def late_arrival_report(log: DataFrame, late_seconds: int = 60) -> DataFrame:
    return (
        arrival_delays(log)
        .groupBy("service", F.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.count(F.when(F.col("delay_seconds") > late_seconds, 1)).alias("n_late"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
    )
