"""Mixing of sources to target weights by repeating and dropping documents.

Each source's tokens and target give its repetition rate.  A document is taken
as often as the whole part of the rate says, and once more with a probability
equal to the rest, drawn from a seeded hash of the row, so reruns agree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

WORD = "[^ \t-\r]+"


def by_code_point(sources: Sequence[str | None]) -> list[str | None]:
    """Sorted by code point, None last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def cyclic_weights(sources: Sequence[str | None], weights: Sequence[float] = (5, 2, 1)) -> dict[str | None, float]:
    """Give the sources, in order, the weights again and again."""
    return {source: weights[i % len(weights)] for i, source in enumerate(by_code_point(sources))}


def share_out(total: float, sizes: Mapping[str | None, int], weights: Mapping[str | None, float], max_repeats: float) -> dict[str | None, float]:
    """Split `total` by weight; no source gets more than `max_repeats` times its
    size, and what it can't take goes to the others by weight."""
    targets, open_sources, left = {}, set(sizes), float(total)
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] > max_repeats * sizes[s] * weight}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: max_repeats * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def _planned(documents: DataFrame, total_share: float = 1.5, max_repeats: float = 2.0, seed: int = 20) -> DataFrame:
    """Each row as a struct `_row`, and its `mix` (see `mix_plan`)."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    totals = {r["source"]: r["size"] for r in documents.select("source", size.alias("size")).groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = share_out(total_share * sum(totals.values()), totals, cyclic_weights(list(totals)), max_repeats)
    schema = StructType(
        [StructField("_source", StringType()), StructField("_size", LongType()), StructField("_target", DoubleType()), StructField("_rate", DoubleType())]
    )
    rates = documents.sparkSession.createDataFrame([(s, n, float(targets[s]), targets[s] / n if n else 0.0) for s, n in totals.items()], schema)
    rows = documents.select(F.struct("*").alias("_row"), size.alias("_words"))
    joined = rows.join(F.broadcast(rates), F.col("_row.source").eqNullSafe(F.col("_source")), "left")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_row.doc_id", "_row.text"), 11) / F.lit(float(1 << 53))
    whole = F.floor("_rate")
    copies = (whole + (draw < F.col("_rate") - whole).cast("long")).cast("int")
    return joined.select(
        "_row",
        F.struct(F.col("_words").alias("size"), F.col("_size").alias("source_size"), F.col("_target").alias("target"), F.col("_rate").alias("rate"), copies.alias("copies")).alias("mix"),
    )


def mix_plan(documents: DataFrame, **options) -> DataFrame:
    """`documents` with a struct column `mix`: size (words), source_size, target
    (its source's), rate and copies (how often the mix takes the row).

    Only one row per source reaches the driver: sources are the named parts of a
    mixture, each with a weight.  A NULL text has no words and a NULL source is
    a source of its own.  A source without words gets rate 0.  Rows that repeat
    exactly get the same number of copies.  A column of `documents` that is itself
    named `mix` is left out."""
    return _planned(documents, **options).select(*[F.col("_row")[c].alias(c) for c in documents.columns if c.lower() != "mix"], "mix")


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of `documents`, with all its columns, as often as
    the plan takes it."""
    plan = _planned(documents, **options)
    return plan.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))).select("_row.*")
