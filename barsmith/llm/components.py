"""Connected components of a graph whose links live in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of node ids. Returns ``node``, ``component`` for
    every node that has a link to another node and is not itself the smallest
    of its component.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then each node hands its smaller
    neighbours to the smallest. Every round is a few joins and aggregates on
    links, and the number of rounds grows with the logarithm of the longest
    path. Nothing is collected but one checksum a round.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where("node > near")
    links, before = stored(links.distinct(), "links"), None
    while before != (state := _checksum(links)):
        before = state
        links = stored(_small_star(_large_star(links)), "links")
    return links.withColumnRenamed("near", "component")


def _checksum(links: DataFrame) -> tuple:
    parts = F.xxhash64("node", "near")
    return tuple(links.agg(F.count("*"), F.sum(parts % 1_000_003), F.bit_xor(parts)).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    # Written first, so that the join can split a node with very many neighbours.
    least = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("least")), "smallest-neighbours")
    larger = both.where("near > node").join(least, "node")
    return larger.select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    moved = links.join(least, "node").where("near > least").select(F.col("near").alias("node"), F.col("least").alias("near"))
    return moved.union(least.withColumnRenamed("least", "near")).distinct()
