"""Integrity of the exported tables: repeats, keys, references and names.

Exports are taken table by table and loaded at least once, so repeated rows,
clashing keys and dangling references occur; these operators find them and
split each table into clean and quarantined rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.functions.text import fold
from coursegrid.sources import schemas

UNIQUE_NAMES = {"users": "username", "courses": "course_name"}


def key_text(cols) -> F.Column:
    """Key values joined by '|', timestamps as yyyy-MM-dd HH:mm:ss."""
    parts = []
    for c in cols:
        col = F.col(c)
        if c == "ts":
            parts.append(F.date_format(col, "yyyy-MM-dd HH:mm:ss"))
        else:
            parts.append(col.cast("string"))
    return F.concat_ws("|", *parts)


def _rows(table: str, rule: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "key", F.col("n").cast("long"))


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    out = []
    for name, pk in schemas.PRIMARY_KEYS.items():
        df = tables[name]
        cols = df.columns
        copies = df.groupBy(*cols).agg(F.count("*").alias("_copies"))
        repeated = copies.filter(F.col("_copies") > 1).groupBy(key_text(pk).alias("key")).agg(
            F.sum("_copies").alias("n")
        )
        out.append(_rows(name, "repeated_row", repeated))
        required = schemas.REQUIRED[name]
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        by_column = F.explode(F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).alias("n")) for c in required]))
        out.append(_rows(name, "null_key", nulls.select(by_column.alias("_n")).select("_n.*").filter("n > 0")))
        distinct_rows = copies.drop("_copies")
        keyed = distinct_rows.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in pk]))
        dup = keyed.groupBy(*pk).agg(F.count("*").alias("n")).filter(F.col("n") > 1).select(key_text(pk).alias("key"), "n")
        out.append(_rows(name, "duplicate_key", dup))
        if name in UNIQUE_NAMES:
            folded = distinct_rows.select(fold(UNIQUE_NAMES[name]).alias("key")).filter(F.col("key").isNotNull())
            clash = folded.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
            out.append(_rows(name, "duplicate_name", clash))
    return reduce(DataFrame.unionByName, out)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """References to missing parents, with the number of distinct rows holding each.

    Only the parents' ids are held in memory; rows with their texts are never sorted."""
    out = []
    for child, col, parent, pcol in schemas.FOREIGN_KEYS:
        parents = tables[parent].select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull()).dropDuplicates()
        rows = tables[child].filter(F.col(col).isNotNull())
        missing = rows.join(parents.hint("shuffle_hash"), col, "left_anti").dropDuplicates().groupBy(col).agg(F.count("*").alias("n"))
        out.append(
            missing.select(
                F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).alias("key"), F.col("n").cast("long")
            )
        )
    return reduce(DataFrame.unionByName, out)


def name_clashes(df: DataFrame, id_col: str, name_col: str, ids_out: str) -> DataFrame:
    """Folded names held by two or more distinct ids, with those ids sorted."""
    folded = df.select(id_col, fold(name_col).alias("folded")).filter(F.col("folded").isNotNull()).dropDuplicates()
    return (
        folded.groupBy("folded")
        .agg(F.count("*").alias("n"), F.array_sort(F.collect_list(id_col)).alias(ids_out))
        .filter(F.col("n") >= 2)
    )


def validate_snapshot(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct rows of each table with ``reason``: NULL for clean rows, else
    null_key, duplicate_key or orphan:<column> (the first that applies).
    Parents are looked up among all rows of the parent table."""
    result = {}
    for name, pk in schemas.PRIMARY_KEYS.items():
        rows = tables[name].dropDuplicates()
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in schemas.REQUIRED[name]])
        clash = rows.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in pk])).groupBy(*pk).agg(
            F.count("*").alias("_n")
        ).filter(F.col("_n") > 1).withColumn("_dup", F.lit(True)).drop("_n")
        judged = rows.join(clash, pk, "left").withColumn(
            "reason", F.when(any_null, "null_key").when(F.col("_dup").isNotNull(), "duplicate_key")
        ).drop("_dup")
        for child, col, parent, pcol in schemas.FOREIGN_KEYS:
            if child != name:
                continue
            flag = f"_has_{col}"
            parents = tables[parent].select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull()).dropDuplicates().withColumn(
                flag, F.lit(True)
            )
            judged = judged.join(parents, col, "left").withColumn(
                "reason",
                F.coalesce(F.col("reason"), F.when(F.col(col).isNotNull() & F.col(flag).isNull(), f"orphan:{col}")),
            ).drop(flag)
        result[name] = judged.select(*tables[name].columns, "reason")
    return result
