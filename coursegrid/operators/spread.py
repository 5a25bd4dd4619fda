"""How many partitions a shuffle needs so that no task's memory grows with the tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS_A_TASK = 1_000_000


def partitions_for(spark: SparkSession, rows: int, rows_a_task: int = ROWS_A_TASK) -> int:
    """At least the session's number of shuffle partitions, more for many rows.

    A number given to ``repartition`` is kept, while partitions without one are merged
    until hardly more than one per core is left."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + rows // rows_a_task)
