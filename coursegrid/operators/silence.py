"""Students' risk of staying away, learned from how earlier weeks went on.

Activity is counted once per user and day.  A student is described as of some date by
the days before it alone: how long ago they were last active, and on how many days, with
how many requests and posts, in the last weeks.  The model learns from several earlier
dates, each of which lies so far back that its following weeks are over by the cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOWS = (7, 14, 28, 56)  # days
SNAPSHOTS = 4
STEP_DAYS = 14
FEATURES = ["idle", "age", *(f"{name}_{days}" for name in ("days", "requests", "posts") for days in WINDOWS)]


def daily_activity(log: DataFrame, messages: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Requests and posts per user and day before the cutoff, repeated rows once.

    `back` counts days back from the cutoff, from 0 for the 24 hours before it."""
    end = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    back = F.floor((F.timestamp_diff("MICROSECOND", "ts", end) - 1) / (86_400 * 1_000_000)).cast("int").alias("back")
    old = F.col("ts") < end
    requests = log.filter(old & F.col("user_id").isNotNull()).dropDuplicates(["event_id"]).select("user_id", back, F.lit(1).alias("requests"), F.lit(0).alias("posts"))
    posts = messages.filter(old).distinct().select("user_id", back, F.lit(0).alias("requests"), F.lit(1).alias("posts"))
    return requests.unionByName(posts).groupBy("user_id", "back").agg(F.sum("requests").alias("requests"), F.sum("posts").alias("posts"))


def snapshots(activity: DataFrame, dates: list[int], horizon_days: int) -> DataFrame:
    """Features and `silent` of every user as of each date (days before the cutoff)
    by which they had made a request."""
    asked = F.col("requests") > 0
    at = activity.withColumn("date", F.explode(F.array(*map(F.lit, dates)))).withColumn("ago", F.col("back") - F.col("date"))
    past = F.col("ago") >= 0
    within = lambda days: past & (F.col("ago") < days)
    total = lambda value, days: F.log1p(F.sum(F.when(within(days), F.col(value)).otherwise(0)).cast("double"))
    return at.groupBy("user_id", "date").agg(
        F.count_if(past & asked).alias("known"),
        (F.count_if(asked & ~past & (F.col("ago") >= -horizon_days)) == 0).cast("int").alias("silent"),
        F.log1p(F.min(F.when(past & asked, F.col("ago"))).cast("double")).alias("idle"),
        F.log1p(F.max(F.when(past & asked, F.col("ago"))).cast("double")).alias("age"),
        *(F.count_if(within(days) & asked).cast("double").alias(f"days_{days}") for days in WINDOWS),
        *(total("requests", days).alias(f"requests_{days}") for days in WINDOWS),
        *(total("posts", days).alias(f"posts_{days}") for days in WINDOWS),
    ).filter("known > 0")


def student_silence_risk(users: DataFrame, log: DataFrame, messages: DataFrame, cutoff: dt.datetime, horizon_days: int = 28) -> DataFrame:
    """(user_id, risk) of every student with a request before the cutoff.

    Without earlier students of both kinds to learn from, the risk grows with the days
    since the last request."""
    students = users.filter("is_student").select("user_id").distinct()
    activity = daily_activity(log, messages, cutoff).join(students, "user_id", "left_semi").persist()
    now = snapshots(activity, [0], horizon_days)
    past = snapshots(activity, [horizon_days + STEP_DAYS * i for i in range(SNAPSHOTS)], horizon_days).persist()
    if past.select("silent").distinct().count() < 2:
        return now.select("user_id", (1 - 1 / (1 + F.col("idle"))).alias("risk"))
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True)]
    model = Pipeline(stages=[*stages, LogisticRegression(labelCol="silent", regParam=0.01)]).fit(past)
    past.unpersist()
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("risk"))
