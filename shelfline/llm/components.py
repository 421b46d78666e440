"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.workspace import Workspace


def components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of an edge.

    ``edges`` has ``a`` and ``b``, of one type and in any order. Every round hangs
    the neighbours of a node on their smallest one, from above and then from
    below, until each component is a star. Equal ends and repeated edges do no
    harm; a null end is no node.
    """
    def hang(links: DataFrame, from_above: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if from_above else links
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        moved = both.join(low, "a")
        if from_above:
            moved = moved.where("b > a")
            return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return (moved.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                .select("e.a", "e.b").where("a != b").distinct())

    links = work.keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                      f"{name}0")
    mark, turn = None, 0
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == mark:
            break
        mark, turn = tuple(seen), turn + 1
        links = work.keep(hang(hang(links, True), False), f"{name}{turn}")
        work.drop(f"{name}{turn - 1}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
