"""Document fingerprints by winnowing.

Every run of GRAM words is hashed, from the hashes of its halves.  Of each
window of WINDOW neighbouring runs the smallest hash is kept, the rightmost on a
tie, with its position.  Two texts that share GRAM + WINDOW - 1 words in a row
therefore share a fingerprint, and nothing shorter than GRAM words matches.

In scripts that put no spaces between words, each character counts as a word."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a run, and runs in a window; powers of two.
GRAM = 4
WINDOW = 4
_LAST = (1 << 32) - 1
#: Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Name a value inside an expression, so that it is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _with_neighbour(values: Column, distance: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element with the one `distance` behind it, or with NULL."""
    return _let(values, lambda v: F.zip_with(v, F.slice(v, distance + 1, F.greatest(F.size(v), F.lit(1))), combine))


def _doubled(values: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element with the length - 1 behind it, in log2(length) steps."""
    step = 1
    while step < length:
        values = _with_neighbour(values, step, combine)
        step *= 2
    return values


def fingerprint(text: Column) -> Column:
    """Fingerprints of a text in order, each hash * 2^32 + (2^32 - 1 - position).

    Positions count words from 0.  A text with fewer than GRAM words is one run.
    A NULL or empty text has none."""

    def of(words: Column) -> Column:
        runs = _doubled(F.transform(words, lambda w: F.xxhash64(w)), GRAM, lambda a, b: F.xxhash64(a, b))
        runs = F.slice(runs, 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(1)))
        placed = F.transform(runs, lambda run, at: F.shiftleft(F.shiftrightunsigned(run, 33), 32) + (F.lit(_LAST) - at))
        smallest = _doubled(placed, WINDOW, lambda a, b: F.least(a, b))
        return F.array_distinct(F.slice(smallest, 1, F.greatest(F.size(words) - (GRAM + WINDOW - 2), F.lit(1))))

    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), UNSPACED, " $0 ")
    return _let(F.array_remove(F.split(spaced, "[ \t-\r]+"), ""), of)


def positions(fingerprints: Column) -> Column:
    """The word at which each fingerprint's run starts."""
    return F.transform(fingerprints, lambda f: F.lit(_LAST) - f.bitwiseAND(F.lit(_LAST)))


def places(fingerprints: Column) -> Column:
    """Each kept run as its hash and the word at which it starts."""
    return F.transform(
        fingerprints,
        lambda f: F.struct(F.shiftright(f, 32).alias("hash"), (F.lit(_LAST) - f.bitwiseAND(F.lit(_LAST))).alias("position")),
    )


def hashes(fingerprints: Column) -> Column:
    """The distinct hashes, in order of their first position."""
    return F.array_distinct(F.transform(fingerprints, lambda f: F.shiftright(f, 32)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of either text that both have; 1 if neither has any."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either == 0, 1.0).otherwise(shared / either)


def with_next(documents: DataFrame, columns: list[str], derive: dict[str, Column] | None = None) -> DataFrame:
    """`columns` and `derive` of each row, and a struct `next` with those of the
    row with the next smaller doc_id; the last row is followed by the first.

    Rows are dealt into slices of neighbouring ids by sampled quantiles.  The
    first row of each slice is also sent to the slice before it, so each slice
    is finished alone and texts are shuffled once.  Rows that repeat a doc_id
    are ordered by their columns; NULL ids come last."""
    spark = documents.sparkSession
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.select(F.col("doc_id").cast("double").alias("id")).approxQuantile("id", [i / slices for i in range(1, slices)], 0.25 / slices)
    bounds = sorted({float("-inf"), 0.0, float("inf"), *(cuts or [])})
    rows = documents.select("doc_id", *columns, F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("_id"))
    sliced = Bucketizer(splits=bounds, inputCol="_id", outputCol="_slice").transform(rows).drop("_id").withColumn("_slice", F.col("_slice").cast("int"))
    firsts = sliced.groupBy("_slice").agg(F.max("doc_id").alias("first")).orderBy("_slice").collect()
    follows = [(row["_slice"], row["first"], firsts[(i + 1) % len(firsts)]["_slice"]) for i, row in enumerate(firsts)]
    leads = spark.createDataFrame(follows, "_slice int, _first long, _before int")
    own = F.array(F.struct(F.col("_slice").alias("slice"), F.lit(False).alias("borrowed")))
    lent = F.array(F.struct(F.col("_before").alias("slice"), F.lit(True).alias("borrowed")))
    placed = sliced.join(F.broadcast(leads), "_slice").select(
        "doc_id", *columns, F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("_first")), F.concat(own, lent)).otherwise(own)).alias("_at")
    )
    dealt = placed.withColumn("_slice", F.col("_at.slice")).repartition("_slice").withColumns(derive or {})
    wanted = [*columns, *(derive or {})]
    order = Window.partitionBy("_slice").orderBy("_at.borrowed", F.desc_nulls_last("doc_id"), *columns)
    followed = dealt.select("doc_id", *wanted, "_at", F.lead(F.struct(*wanted)).over(order).alias("next"))
    return followed.filter("NOT _at.borrowed").drop("_at")


def compare_with_edit(documents: DataFrame) -> DataFrame:
    """Fingerprint each text (doc_id, text) and an edited copy of it, whose last
    third is replaced by as many first characters of the next document.

    doc_id, n_chars, the edited text's SHA-256, both fingerprints as hex strings,
    the likeness to the edited text and to the next document, and `places`, the
    text's kept runs with their positions.  A NULL text
    counts as empty.  Other columns are ignored."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts, ["text"], {"found": fingerprint(F.col("text"))})
    length = F.char_length("text")
    cut = F.floor(length / 3).cast("int")
    edited = pairs.select(
        "doc_id", length.cast("long").alias("n_chars"), "found", hashes("found").alias("prints"), hashes("next.found").alias("next_prints"),
        F.concat(F.substring("text", F.lit(1), length - cut), F.substring("next.text", F.lit(1), cut)).alias("edited"),
    )
    printed = edited.withColumns({"edited_sha256": F.sha2("edited", 256), "edited_prints": hashes(fingerprint(F.col("edited")))}).drop("edited")
    hexed = lambda prints: F.array_join(F.transform(prints, lambda h: F.lower(F.hex(h))), " ")
    return printed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hexed("prints").alias("fingerprint"),
        hexed("edited_prints").alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
        places(F.col("found")).alias("places"),
    )
