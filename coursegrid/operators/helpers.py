"""Who answers whom in the chat, and whose answers help the most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.functions.timefmt import to_hour
from coursegrid.operators.chat import MESSAGE_KEY
from coursegrid.operators.ordered import with_previous
from coursegrid.sources.sinks import ensure_checkpoint_dir


def answers(messages: DataFrame) -> DataFrame:
    """(asker, helper, n): how often a message of `helper` directly followed one of
    `asker`, another user, in the same channel."""
    posts = messages.select(*MESSAGE_KEY).distinct()
    follows = with_previous(posts, ["channel_id"], ["ts", "user_id"], to_hour("ts"), "user_id", "asker")
    return follows.filter("asker != user_id").groupBy("asker", F.col("user_id").alias("helper")).agg(F.count("*").alias("n"))


def helper_ranking(messages: DataFrame, follow: float = 0.85, error: float = 0.01) -> DataFrame:
    """Every author with the answers given, the users helped and a score.

    Each user passes the share ``follow`` of their score to those who answered them, by
    number of answers; users whom nobody answered pass it to all.  The rest is shared
    equally.  Scores add up to 1.

    Rounds go on until no score changes by more than ``error`` of the equal share
    (1 - follow) / users.  The exact scores are what all equal shares add up to when passed
    on for ever, and the changes still to come add up the same way, so no score is then
    further than ``error`` of itself from the exact one.

    Answers stay partitioned by asker, so that a round only shuffles scores.  Each round
    is written to the shared checkpoint folder."""
    ensure_checkpoint_dir(messages.sparkSession)
    parts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    given = answers(messages).checkpoint()
    asked = given.groupBy("asker").agg(F.sum("n").alias("total"))
    shares = given.join(asked, "asker").select("asker", "helper", (F.col("n") / F.col("total")).alias("share")).repartition(parts, "asker").persist()
    helped = given.groupBy(F.col("helper").alias("user_id")).agg(F.sum("n").alias("n_answers"), F.count("*").alias("n_helped"))
    people = (
        messages.select("user_id").distinct()
        .join(helped, "user_id", "left")
        .join(asked.select(F.col("asker").alias("user_id"), F.lit(True).alias("answered")), "user_id", "left")
        .select("user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_answers", "n_helped")], F.coalesce("answered", F.lit(False)).alias("answered"))
        .checkpoint()
    )
    n = people.count()
    if not n:
        return people.select("user_id", "n_answers", "n_helped", F.lit(0.0).alias("score"))
    scores = people.select("user_id", "answered", F.lit(1.0 / n).alias("score"))
    change, unanswered = 1.0, people.filter("NOT answered").count() / n
    while change > error * (1 - follow) / n:
        passed = shares.join(scores.select(F.col("user_id").alias("asker"), "score"), "asker").groupBy(F.col("helper").alias("user_id")).agg(
            F.sum(F.col("share") * F.col("score")).alias("passed")
        )
        score = F.lit((1 - follow + follow * unanswered) / n) + follow * F.coalesce("passed", F.lit(0.0))
        scores = scores.withColumnRenamed("score", "before").join(passed, "user_id", "left").withColumn("score", score).drop("passed").checkpoint()
        change, unanswered = scores.agg(
            F.max(F.abs(F.col("score") - F.col("before"))), F.coalesce(F.sum(F.when(~F.col("answered"), F.col("score"))), F.lit(0.0))
        ).first()
        scores = scores.drop("before")
    shares.unpersist()
    return people.join(scores.select("user_id", "score"), "user_id").select("user_id", "n_answers", "n_helped", "score")
