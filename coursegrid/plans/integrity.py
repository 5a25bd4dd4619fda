"""Integrity jobs over the six exported tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid.operators import integrity as ops
from coursegrid.operators import personal_data, restore
from coursegrid.plans.access import RESOLVE_TOKENS_SQL, VERIFY_CREDENTIALS_SQL
from coursegrid.sources import schemas, sinks
from coursegrid.sources.tables import load_tables as read_exported
from coursegrid.sources.tables import Tables


def load_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read the six tables with their fixed schemas (a mismatch raises) and
    count all rows and distinct rows of each."""
    tables = read_exported(spark, path)
    parts = [
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .agg(F.sum("_copies").cast("long").alias("n_rows"), F.count("*").alias("n_distinct"))
        .select(F.lit(name).alias("table_name"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "n_distinct")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def database_restore(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows that the services' database accepts, with new 32-bit ids, and the
    refused rows with their reason.  Returns the new id or reason of every user, channel and course."""
    out = out_dir or sinks.new_output_dir(spark, "database_restore")
    tables, new_ids, report = read_exported(spark, path), {}, []
    for name in [*restore.NUMBERED, *(n for n in schemas.EXPORTED if n not in restore.NUMBERED)]:
        judged = sinks.write_and_read(spark, restore.judge_rows(name, tables[name], new_ids), os.path.join(out, "judged", name))
        if name in restore.NUMBERED:
            new_ids[name] = sinks.write_and_read(spark, restore.number_accepted(name, judged), os.path.join(out, "ids", name))
            old = judged.select(F.lit(name).alias("table_name"), F.col(restore.NUMBERED[name]).alias("old_id"), "reason")
            report.append(old.join(new_ids[name], "old_id", "left").select("table_name", "old_id", "new_id", "reason"))
        sinks.write_new(restore.with_new_ids(name, judged, new_ids), os.path.join(out, "accepted", f"{name}.parquet"))
        sinks.write_new(judged.filter("reason IS NOT NULL").select(*tables[name].columns, "reason"), os.path.join(out, "refused", f"{name}.parquet"))
    return reduce(DataFrame.unionByName, report)


def personal_data_export(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write every account's records, one folder a table, sorted so that one account's can
    be read alone.  Returns their number and first and last time per account and table."""
    out = out_dir or sinks.new_output_dir(spark, "personal_data_export")
    found = personal_data.owned_records(Tables(spark, path))
    written = {
        name: sinks.write_and_read(spark, personal_data.by_account(rows), os.path.join(out, f"{name}.parquet")) for name, rows in found.items()
    }
    return reduce(DataFrame.unionByName, [personal_data.summarise(name, rows) for name, rows in written.items()])


def key_violations(spark: SparkSession, path: str) -> DataFrame:
    return ops.key_violations(read_exported(spark, path))


def orphan_rows(spark: SparkSession, path: str) -> DataFrame:
    return ops.orphan_rows(read_exported(spark, path))


def username_clashes(spark: SparkSession, path: str) -> DataFrame:
    return ops.name_clashes(Tables(spark, path).users, "user_id", "username", "user_ids")


def course_name_clashes(spark: SparkSession, path: str) -> DataFrame:
    return ops.name_clashes(Tables(spark, path).courses, "course_id", "course_name", "course_ids")


def snapshot_load_validate(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean rows of each table and the quarantined rows with their
    reason; return distinct-row counts per table and status."""
    out = out_dir or sinks.new_output_dir(spark, "snapshot_load_validate")
    judged = ops.validate_snapshot(read_exported(spark, path))
    counts = []
    for name, df in judged.items():
        written = sinks.write_and_read(spark, df, os.path.join(out, "judged", name))
        sinks.write_new(written.filter(F.col("reason").isNull()).drop("reason"), os.path.join(out, "clean", name))
        sinks.write_new(written.filter(F.col("reason").isNotNull()), os.path.join(out, "quarantine", name))
        statuses = spark.createDataFrame([(name, "clean"), (name, "quarantined")], "table_name string, status string")
        per = written.groupBy(
            F.lit(name).alias("table_name"),
            F.when(F.col("reason").isNull(), "clean").otherwise("quarantined").alias("status"),
        ).agg(F.count("*").alias("n"))
        counts.append(
            statuses.join(per, ["table_name", "status"], "left").select(
                "table_name", "status", F.coalesce("n", F.lit(0)).cast("long").alias("n")
            )
        )
    return reduce(DataFrame.unionByName, counts)


def write_messages_by_date(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct messages partitioned by message date; count rows per
    date as read back from the written folder."""
    out = out_dir or sinks.new_output_dir(spark, "write_messages_by_date")
    rows = Tables(spark, path).messages.dropDuplicates().withColumn("msg_date", F.to_date("ts"))
    # Rows of a date go to few tasks, so that it gets few files.
    dealt = rows.repartition("msg_date", F.pmod(F.xxhash64("channel_id", "user_id", "ts"), F.lit(4)))
    sinks.write_new(dealt, out, partition_by=["msg_date"])
    back = spark.read.schema(rows.schema).parquet(out)
    return back.groupBy("msg_date").agg(F.count("*").alias("n"))


def _distinct_rows(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {table})"


LOAD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM {_distinct_rows(t)}) AS n_distinct"
    for t in schemas.EXPORTED
)

ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, {col} AS key, count(*) AS n "
    f"FROM {_distinct_rows(c)} WHERE {col} IS NOT NULL AND {col} NOT IN "
    f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pc in schemas.FOREIGN_KEYS
)

USERNAME_CLASHES_SQL = """
SELECT folded, count(*) AS n, list(user_id ORDER BY user_id) AS user_ids
FROM (SELECT DISTINCT user_id, lower(strip_accents(username)) AS folded FROM users WHERE username IS NOT NULL)
GROUP BY folded HAVING count(*) >= 2
"""

COURSE_NAME_CLASHES_SQL = """
SELECT folded, count(*) AS n, list(course_id ORDER BY course_id) AS course_ids
FROM (SELECT DISTINCT course_id, lower(strip_accents(course_name)) AS folded FROM courses WHERE course_name IS NOT NULL)
GROUP BY folded HAVING count(*) >= 2
"""

WRITE_MESSAGES_BY_DATE_SQL = """
SELECT CAST(ts AS DATE) AS msg_date, count(*) AS n FROM (SELECT DISTINCT * FROM messages) GROUP BY 1
"""

PERSONAL_DATA_EXPORT_SQL = f"""
WITH signed_in AS ({VERIFY_CREDENTIALS_SQL}), tokens AS ({RESOLVE_TOKENS_SQL}),
records AS (
  SELECT user_id, 'users' AS table_name, NULL::TIMESTAMP AS ts FROM (SELECT DISTINCT * FROM users)
  UNION ALL SELECT course_owner, 'courses', NULL FROM (SELECT DISTINCT * FROM courses)
  UNION ALL SELECT user_id, 'enrolments', NULL FROM (SELECT DISTINCT * FROM enrolments)
  UNION ALL SELECT user_id, 'messages', ts FROM (SELECT DISTINCT * FROM messages)
  UNION ALL SELECT user_id, 'sessions', ts FROM (SELECT DISTINCT * FROM sessions)
  UNION ALL SELECT user_id, 'access_log', ts FROM (SELECT DISTINCT * FROM access_log)
  UNION ALL SELECT s.user_id, 'auth_requests', a.ts FROM auth_requests a JOIN signed_in s ON s.request_id = a.request_id
  UNION ALL SELECT course_owner, 'course_forms', ts FROM (SELECT DISTINCT * FROM course_forms)
  UNION ALL SELECT user_id, 'enrol_requests', ts FROM (SELECT DISTINCT * FROM enrol_requests)
  UNION ALL SELECT CASE WHEN e.kind = 'join' THEN t.user_id ELSE e.user_id END, 'chat_events', e.ts
            FROM (SELECT DISTINCT * FROM chat_events) e LEFT JOIN tokens t ON t.event_id = e.event_id)
SELECT user_id, table_name, count(*) AS n_records, min(ts) AS first_ts, max(ts) AS last_ts
FROM records WHERE user_id IN (SELECT user_id FROM users) GROUP BY 1, 2
"""
