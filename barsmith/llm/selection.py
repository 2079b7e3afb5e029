"""Pick the first rows of each group until their sizes reach a goal.

Rows are ordered by a hash or a score, and the point where each group reaches
its goal is found by counting: first over bins of the order, then over the
rows of the one bin in which the goal falls. No group is ever sorted whole or
gathered in one place, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 4096


def cut_points(rows: DataFrame, goals: DataFrame, group: str) -> DataFrame:
    """Find the last ``place`` to take in each group.

    ``rows`` has the group column, ``place`` (double in [0, 1), small first)
    and ``size``; ``goals`` has the group column and ``goal``. Returns the
    group column and ``cut``: rows with ``place <= cut`` have a total size
    within half a row of the goal (rows with equal places count as one).
    Groups without a row to take have a null cut.
    """
    binned = rows.withColumn("bin", F.floor(F.col("place") * BINS).cast("int"))
    totals = binned.groupBy(group, "bin").agg(F.sum("size").alias("size"), F.max("place").alias("place"))
    edge = _first_over(totals, goals, group, "bin")
    inner = binned.join(edge.select(group, "bin", "before"), [group, "bin"])
    places = inner.groupBy(group, "place").agg(F.sum("size").alias("size"), F.first("before").alias("before"))
    running = F.col("before") + F.sum("size").over(Window.partitionBy(group).orderBy("place"))
    taken = places.withColumn("middle", running - F.col("size") / 2).join(goals, group).where("middle <= goal")
    inside = taken.groupBy(group).agg(F.max("place").alias("inside"))
    return edge.join(inside, group, "left").select(group, F.greatest("inside", "last_whole").alias("cut"))


def _first_over(totals: DataFrame, goals: DataFrame, group: str, order: str) -> DataFrame:
    """For each group, the bin in which the running total passes the goal, and what lies before it."""
    ordered = Window.partitionBy(group).orderBy(order)
    running = totals.withColumns({"after": F.sum("size").over(ordered), "last_whole": F.lag("place").over(ordered)})
    passed = running.join(goals, group).where("after >= goal")
    first = passed.groupBy(group).agg(F.min(F.struct(order, "after", "size", "last_whole")).alias("first"))
    return first.select(
        group, F.col(f"first.{order}").alias(order), F.expr("first.after - first.size").alias("before"), "first.last_whole"
    )
