"""Connected components by rounds of joins, for graphs of any diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.staging import staged


def _hang(pairs: DataFrame, only_smaller: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them (the node included).

    With ``only_smaller``, neighbours are those with smaller ids and the node moves
    along; otherwise those with larger ids.
    """
    both = pairs if only_smaller else pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = both.join(least, "a")
    if only_smaller:
        hung = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b")))
    else:
        hung = moved.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return hung.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Node and component (its smallest node) for every node that ``links`` (a, b) name.

    Alternates between hanging larger neighbours and smaller ones on the smallest
    until every node hangs on its component's root. Links of a node to itself are
    allowed; nodes must not be null.
    """
    nodes = staged(links.select("a", "b"), "links")
    pairs = staged(nodes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    while True:
        hung = staged(_hang(_hang(pairs, only_smaller=False), only_smaller=True), "links")
        # Done when it is a forest of stars: one root a node, and no root hangs on another.
        state = hung.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("a").alias("nodes")).first()
        if state["n"] == state["nodes"] and hung.join(hung.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
        pairs = hung
    roots = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return (roots.join(hung.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
