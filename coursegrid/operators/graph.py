"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.sources.sinks import ensure_checkpoint_dir


def _hook_to_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to the smallest
    node that it sees, itself included."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.filter("b < a")
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    seen = both.join(smallest, "a")
    if larger:
        hooked = seen.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        hooked = seen.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b"))
        )
    return hooked.filter("a != b").dropDuplicates()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), where component is
    the smallest node that can be reached.

    Nodes hook to the smallest node they see, alternately their larger and
    their smaller neighbours, until only stars around the smallest nodes are
    left.  The number of rounds grows with the logarithm of the graph, so long
    chains need no limit.  Each round is written to the shared checkpoint
    folder.  Edges with a NULL end are ignored; a loop (a = b) yields its node."""
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL").dropDuplicates().checkpoint()
    stars, before = given.filter("a != b"), None
    while True:
        stars = _hook_to_minimum(_hook_to_minimum(stars, larger=True), larger=False).checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).dropDuplicates()
    return nodes.join(stars.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
