"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); the root is the component's smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node it knows, which about halves the depth. Rounds are
    written to the checkpoint folder, and the graph stays in Spark.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        edges = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
                 .distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        linked = edges.join(lowest, "a")
        edges = stored(linked.select("a", F.col("low").alias("b")).union(linked.where("b != low").select("b", "low")).distinct(),
                       "components")
