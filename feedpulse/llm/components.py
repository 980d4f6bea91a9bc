"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import materialised


#: Rows of intermediate tables that one task takes.
TASK_ROWS = 100_000


def settled(df: DataFrame) -> DataFrame:
    """`df` computed once, in no more partitions than its rows need.

    A join that leaves few rows leaves them in as many partitions as it had. Every
    later shuffle would then write a file for each of these, however little it moves.
    """
    df = materialised(df)
    return df.coalesce(df.count() // TASK_ROWS + 1)


def _to_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with m, the least of u and all its v; the least is aggregated before it is joined, so a hub may have any number of edges."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node of links (u, v) has one link to a node that links no further."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into"))
    ends = ends.unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.agg(F.count_if(F.col("out") + F.col("into") > 1)).first()[0] == 0


def connected(edges: DataFrame) -> DataFrame:
    """Components of the graph with edges (a, b): one row (node, component) per node that is not its component's least.

    Alternates two steps until only stars are left: every node links its greater
    neighbours to its least one, then its smaller neighbours and itself. The
    rounds grow with the logarithm of the longest path, and all links stay in Spark.
    """
    links = settled(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_least(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        links = settled(small.where("u != v").distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
