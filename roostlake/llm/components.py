"""Connected components of a graph that lies in a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostlake.session import stage


def _rewire(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect the larger (or else the smaller) neighbours of each node to the smallest of them all."""
    around = edges.union(edges.select("b", "a")) if larger else edges
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = around.join(lowest, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a != b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node that links lead to), for nodes with a link.

    ``edges`` has two columns of ids.  Stars are rewired until every node hangs on its component's
    smallest one, which takes a logarithmic number of rounds.  Each round is written to the shared
    checkpoint folder, so a lost executor costs one round at most.  Links of a node to itself and
    to null are passed over.
    """
    first, second = edges.columns
    edges = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges = stage(edges.where("a != b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        edges = stage(_rewire(_rewire(edges, larger=True), larger=False), "links")
