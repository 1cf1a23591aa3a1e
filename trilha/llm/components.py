"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.storage import stored


def _to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """One contraction: neighbours of each node ``a`` are linked to the least of them.

    With ``both_ways`` the larger neighbours move, else the smaller ones and the
    node itself. Each link yields at most one link, so a node with very many
    neighbours costs no more than its links do.
    """
    sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = sides.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the least node it reaches.

    Alternates large-star and small-star contractions until every node hangs on
    its root directly. Every round is stored, so it depends on no earlier one.
    Links with a null end and links of a node to itself are ignored; a table
    without links gives no rows.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
        links = stored(_to_least(_to_least(links, True), False), "links")
