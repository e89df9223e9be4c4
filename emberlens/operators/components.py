"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n)
rounds.  Each round is a pair of min-aggregations and joins; the edge set is
checkpointed between rounds so the lineage stays short and a lost executor only
recomputes the current round.  The joins deal both sides over the tasks: the edges of
large components compress so well that Spark would take them for small and send all
of them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.session import settled


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    sym = _symmetric(edges)
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        sym.join(mins.hint("merge"), "u").where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    mins = edges.groupBy("a").agg(F.min("b").alias("m"))
    j = edges.join(mins.hint("merge"), "a")
    linked = j.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = mins.select("a", F.col("m").alias("b"))
    return linked.unionByName(own).distinct()


def _is_star(edges: DataFrame) -> bool:
    """True when every node points at exactly one node, and that node points nowhere."""
    targets_pointing = edges.select(F.col("b").alias("a")).distinct().join(edges.select("a").distinct().hint("merge"), "a")
    if targets_pointing.limit(1).count() > 0:
        return False
    counts = edges.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("a").alias("k")).first()
    return counts.n == counts.k


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of `edges` (columns a, b; undirected) to the smallest node of its component.

    Returns (node, component).  Nodes that appear in no edge are not listed.
    """
    e = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where(F.col("a") != F.col("b")).distinct()
    e = e.transform(settled)
    while not _is_star(e):
        e = _small_star(_large_star(e)).transform(settled)
    roots = e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
