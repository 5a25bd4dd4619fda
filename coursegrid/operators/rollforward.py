"""Carry the exported tables through a term: what each log adds to them.

Accounts, courses and channels made during the term are known to the other logs from
the moment of their request on, so the logs are applied in the order in which they can
refer to each other: registrations, course forms, then enrolments, posts and logins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_new(table: DataFrame, accepted: DataFrame, key: str) -> DataFrame:
    """The keys of a table with ``known_from``: NULL for its own rows, the request's
    ``ts`` for accepted ones."""
    old = table.select(key, F.lit(None).cast("timestamp_ntz").alias("known_from"))
    return old.unionByName(accepted.select(key, F.col("ts").alias("known_from")))


def refers_to_new(columns: dict[str, int]) -> Column:
    """Whether one of these id columns lies above the largest id at the start.

    New ids are given out above it, and added rows refer to known ones only."""
    linked = F.lit(False)
    for name, largest in columns.items():
        linked = linked | F.coalesce(F.col(name) > F.lit(largest), F.lit(False))
    return linked


def table_changes(name: str, after: DataFrame, added: DataFrame, links: dict[str, int], removed: DataFrame | None = None) -> DataFrame:
    """One row that counts a table's rows before and after, added, removed and linked."""
    parts = [after.agg(F.count("*").alias("n_after")), added.agg(F.count("*").alias("n_added"), F.count_if(refers_to_new(links)).alias("n_linked"))]
    if removed is not None:
        parts.append(removed.agg(F.count("*").alias("n_removed")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    n = {c: F.coalesce(F.sum(c) if c in rows.columns else F.lit(None), F.lit(0)).cast("long") for c in ("n_after", "n_added", "n_removed", "n_linked")}
    return rows.agg(*[v.alias(c) for c, v in n.items()]).select(
        F.lit(name).alias("table_name"),
        (F.col("n_after") - F.col("n_added") + F.col("n_removed")).alias("n_before"),
        "n_added", "n_removed", "n_after", "n_linked",
    )
