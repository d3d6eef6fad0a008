"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import materialize, recorded_tables, remove_recorded


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its least node.

    Each step hangs a node's greater neighbours on its least neighbour, then its smaller ones. The steps needed grow
    with the logarithm of the graph's size, not with the length of its chains. Every step's links are
    written, and removed after the next step.
    """
    spark = links.sparkSession
    now = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct()
    before, state, written = [], None, []
    while True:
        with recorded_tables(written):
            now = materialize(_hang_smaller(_hang_greater(now)), "components")
        remove_recorded(spark, before)
        before, written = written, []
        last, state = state, now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == last:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _hang_greater(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node with the least of the node and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link a node and every neighbour below it with the least of those neighbours."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    below = links.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return below.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
