"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.selection import join_counted
from tickwise.sinks.tables import materialize


def _regroup(pairs: DataFrame, keep_larger: bool, total: int) -> DataFrame:
    """Point neighbours of each node at the smallest of them; ``pairs`` holds ``node, near``."""
    lowest = pairs.groupBy("node").agg(F.min("near").alias("lowest"), F.count(F.lit(1)).alias("degree")).withColumn("lowest", F.least("node", "lowest"))
    joined = join_counted(pairs, lowest, ["node"], "degree", total)  # the centre of a large group has a good part of all links
    if keep_larger:
        moved = joined.where("near > node").select(F.col("near").alias("node"), F.col("lowest").alias("near"))
    else:
        moved = joined.select(F.col("near").alias("node"), F.col("lowest").alias("near")).unionByName(
            lowest.select("node", F.col("lowest").alias("near")))
    return moved.where("node > near").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for each node of ``edges`` (``node, near``) but the smallest ones.

    Alternates the large-star and small-star steps until the edges stay the
    same; each round is written to the shared checkpoint folder.  The number of
    rounds grows with the logarithm of the longest path.
    """
    ends = F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")
    current, seen = materialize(edges.select(*ends).where("node > near").distinct(), "components"), None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if mark == seen:
            return current.withColumnRenamed("near", "component")
        seen = mark
        both = current.unionByName(current.select(F.col("near").alias("node"), F.col("node").alias("near")))
        current = materialize(_regroup(_regroup(both, True, 2 * mark[0]), False, mark[0]), "components")
