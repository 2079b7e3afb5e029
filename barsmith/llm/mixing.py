"""Mix sources to target weights by capped water-filling.

Every source should supply its weight's share of the mix, but none is repeated
more than ``max_epochs`` times. Sources that would have to be are clamped
there, and what they lack is shared among the others by weight, until no
source is above its cap. A source's target then means so many whole
repetitions of all its rows and a fraction of one more, for which rows are
drawn in a seeded random order until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.selection import cut_points
from barsmith.llm.tables import stored

MAX_EPOCHS = 3
#: Most sources whose figures are sent to every task; beyond it they are joined by shuffle.
BROADCAST_SOURCES = 10_000


def water_level(sources: DataFrame, total: float) -> float:
    """Units for each unit of weight once sources at their ``cap`` are clamped.

    Every pass is one aggregate over the sources; the level only rises, and it
    stops when no further source reaches its cap.
    """
    level, before = 0.0, -1.0
    while level > before:
        before = level
        clamped = F.col("cap") <= F.col("weight") * level
        held, free = sources.agg(F.sum(F.when(clamped, F.col("cap"))), F.sum(F.when(~clamped, F.col("weight")))).first()
        if not free:
            break
        level = max(level, (total - (held or 0)) / free)
    return level


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: Column | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 17
) -> DataFrame:
    """Say how often each row of ``docs`` enters the mix.

    ``docs`` has ``doc_id`` and ``source``; ``size`` is an expression on it, 0 or
    more, by default its column of that name. ``weights`` has one row per source: ``source`` and ``weight`` (above 0). A null source
    is a source of its own; sources without a weight are left out. Returns the
    columns of ``docs`` packed as ``row``, and ``source_size``, ``target`` and
    ``repeats``. The mix as a whole is as large as ``docs``. Rows of size 0
    come along with the whole repetitions. Equal rows are drawn together.
    """
    size = F.coalesce(size if size is not None else F.col("size"), F.lit(0)).cast("long")
    place = F.pmod(F.xxhash64("doc_id", size, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sizes = stored(docs.select(key.alias("key"), size.alias("size"), place.alias("place")), "sizes")
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights.select(key.alias("key"), "weight"), "key").withColumn("cap", F.col("source_size") * max_epochs)
    sources = stored(sources, "sources")
    count, total = sources.agg(F.count("*"), F.sum("source_size")).first()
    target = F.least(F.col("cap").cast("double"), F.col("weight") * water_level(sources, float(total or 0)))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = sources.withColumn("target", target).withColumn("whole", F.floor(epochs + 1e-9))
    plan = plan.withColumn("goal", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    cuts = cut_points(sizes, plan.where("goal > 0").select("key", "goal"), "key")
    plan = stored(plan.join(cuts, "key", "left").select("key", "source_size", "target", "whole", "cut"), "mix")
    if count <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), place.alias("place"))
    drawn = F.coalesce((F.col("place") <= F.col("cut")).cast("int"), F.lit(0))
    return rows.join(plan, "key").select("row", "source_size", "target", (F.col("whole") + drawn).cast("int").alias("repeats"))
