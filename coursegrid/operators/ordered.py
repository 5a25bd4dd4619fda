"""Ordered scans that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` puts each key in one task; a
hot key (the shared kiosk account, the all-cohort course, the lounge channel)
would then run in a single task.  These helpers split each key's ordered rows
into slices by a *bucket* column that never decreases along the order (an hour
of a timestamp, a range of ids).  Per-slice totals are small: one row per
(key, bucket).  They are carried across slices with a window over that small
table, and each slice finishes its own rows in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _sliced(df: DataFrame, bucket) -> tuple[DataFrame, str, bool]:
    """Use ``bucket`` as the slice column: an existing column name is used as
    it is (so a partitioning on it is kept), an expression becomes ``_bkt``."""
    if isinstance(bucket, str):
        return df, bucket, False
    return df.withColumn("_bkt", bucket), "_bkt", True


def _join_slices(rows: DataFrame, slices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach each slice's values to its rows.

    Plain equality keeps rows where they are if they are partitioned by the keys.
    Rows with a NULL key have no slice before them; they stay, each slice alone."""
    renamed = slices.select(*[F.col(k).alias(f"_slice_{k}") if k in keys else F.col(k) for k in slices.columns])
    same = [F.col(k) == F.col(f"_slice_{k}") for k in keys]
    return rows.join(renamed, same, "left").drop(*[f"_slice_{k}" for k in keys])


def id_bucket(col: str, width: int = 1_000_000) -> Column:
    """Range bucket of a numeric id: ids [k*width, (k+1)*width) share bucket k."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: Column | None = None,
    out: str = "running",
    include_current: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same key up to this
    row in ``order`` (which must be total within a key).  ``value`` defaults to 1,
    which numbers the rows 1, 2, ... in order."""
    keys = list(keys)
    value = F.lit(1).cast("long") if value is None else value
    base, b, made = _sliced(df, bucket)
    base = base.withColumn("_val", value)
    per_bucket = base.groupBy(*keys, b).agg(F.sum("_val").alias("_bsum"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, b, F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_off"))
    upto = 0 if include_current else -1
    inside = Window.partitionBy(*keys, b).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, upto)
    result = _join_slices(base, offsets, [*keys, b]).withColumn(
        out, F.coalesce("_off", F.lit(0)) + F.coalesce(F.sum("_val").over(inside), F.lit(0))
    ).drop("_val", "_off")
    return result.drop("_bkt") if made else result


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, out: str = "seq"
) -> DataFrame:
    """Number rows 1, 2, ... within each key in ``order`` (total within a key)."""
    return running_total(df, keys, order, bucket, None, out)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    col: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the value of ``col`` on the previous row of the same key in
    ``order`` (NULL on the first row)."""
    keys = list(keys)
    base, b, made = _sliced(df, bucket)
    last_of_bucket = base.groupBy(*keys, b).agg(F.max_by(F.col(col), F.struct(*_cols(order))).alias("_last"))
    prev_bucket = Window.partitionBy(*keys).orderBy(b)
    carry = last_of_bucket.select(*keys, b, F.lag("_last").over(prev_bucket).alias("_carry"))
    inside = Window.partitionBy(*keys, b).orderBy(*_cols(order))
    result = (
        _join_slices(base, carry, [*keys, b])
        .withColumn(out, F.when(F.row_number().over(inside) == 1, F.col("_carry")).otherwise(F.lag(col).over(inside)))
        .drop("_carry")
    )
    return result.drop("_bkt") if made else result


def last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    col: str,
    out: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``out``: the last non-NULL value of ``col`` among the key's rows up to
    this row in ``order`` (or up to the previous row)."""
    keys = list(keys)
    base, b, made = _sliced(df, bucket)
    # Every slice needs a carry, also those without any non-NULL value.
    per_bucket = base.groupBy(*keys, b).agg(
        F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(*_cols(order)))).alias("_blast")
    )
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, b, F.last("_blast", ignorenulls=True).over(before).alias("_carry"))
    upto = 0 if include_current else -1
    inside = Window.partitionBy(*keys, b).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, upto)
    result = (
        _join_slices(base, carry, [*keys, b])
        .withColumn(out, F.coalesce(F.last(col, ignorenulls=True).over(inside), F.col("_carry")))
        .drop("_carry")
    )
    return result.drop("_bkt") if made else result
