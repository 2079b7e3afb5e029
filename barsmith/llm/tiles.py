"""Connect similar texts that meet under keys, however many meet under one.

Similar texts agree on some key. All texts that share a key with the same
smallest text form a tile. Two rounds find every link that matters:

1. Each text goes to one tile only, and a tile too large for a task is split
   into blocks. The tile's smallest text joins every block, so that the copies
   of one text end up in one group although most never meet.
2. Only tiles whose texts are still in several groups are looked at again.
   There, texts outside the tile's main group meet all others of the tile.
   Pairs within a group are never compared.

A text is sent once in the first round. In the second it is sent once for each
tile that is not settled, times the blocks of texts outside the main group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.tables import stored, text_slices

#: Shingles of a block: 8 bytes each.
BLOCK_SHINGLES = 100_000


class Groups:
    """Disjoint groups of a tile's texts; ``of`` holds each text's group."""

    def __init__(self, labels: np.ndarray) -> None:
        _, self.of = np.unique(labels, return_inverse=True)

    def join(self, a: int, b: int) -> None:
        self.of[self.of == self.of[b]] = self.of[a]


#: Takes a tile's texts and their groups so far, and joins the groups of similar texts.
Connect = Callable[[list[bytes | None], Groups], list[tuple[int, int]]]


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small):
        return 0
    place = np.searchsorted(large, small)
    place[place == len(large)] = 0
    return int(np.count_nonzero(large[place] == small))


def _members(classes: DataFrame) -> DataFrame:
    """Texts of each tile, named by its smallest text ``first``."""
    postings = classes.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # Written first, so that a join on a key that many texts share can be split.
    shared = stored(shared.select("key", "first"), "shared-keys")
    return stored(postings.join(shared, "key").select("first", "doc_id", "n_shingles").distinct(), "tiles")


def _blocks(size: str) -> Column:
    return F.greatest(F.ceil(F.col(size) / BLOCK_SHINGLES), F.lit(1)).cast("int")


def _own(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def _first_round(members: DataFrame) -> DataFrame:
    """One tile for each text, and a block for it there; a tile's smallest text is in all blocks."""
    leads = F.max(F.col("first") == F.col("doc_id"))
    chosen = members.groupBy("doc_id").agg(F.min("first").alias("near"), leads.alias("leads"), F.first("n_shingles").alias("n_shingles"))
    tiles = F.when(F.col("leads"), F.array_distinct(F.array("near", "doc_id"))).otherwise(F.array("near"))
    placed = stored(chosen.select("doc_id", "n_shingles", F.explode(tiles).alias("first")), "placed")
    large = placed.groupBy("first").agg(F.sum("n_shingles").alias("size")).where(F.col("size") > BLOCK_SHINGLES)
    large = stored(large.select("first", _blocks("size").alias("blocks")), "large-tiles")
    placed = placed.join(large, "first", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.explode(F.when(F.col("first") == F.col("doc_id"), everywhere).otherwise(F.array(_own("blocks"))))
    return placed.select("doc_id", "first", block.alias("block")).select("doc_id", F.xxhash64("first", "block").alias("tile"), F.col("doc_id").alias("label"))


def _second_round(members: DataFrame, components: DataFrame) -> DataFrame:
    """Texts of tiles that hold several groups, so placed that every two groups meet."""
    labels = components.withColumnRenamed("node", "doc_id")
    members = members.join(labels, "doc_id", "left").select("first", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("label"))
    groups = members.groupBy("first", "label").agg(F.sum("n_shingles").alias("size"))
    open_tiles = groups.groupBy("first").agg(
        F.max(F.struct("size", "label")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("groups")
    ).where("groups > 1")
    sizes = open_tiles.select("first", F.col("main.label").alias("main"), F.col("main.size").alias("main_size"), (F.col("size") - F.col("main.size")).alias("rest_size"))
    sizes = stored(sizes.select("first", "main", _blocks("main_size").alias("blocks"), _blocks("rest_size").alias("rests")), "open-tiles")
    placed = members.join(sizes, "first")
    # A pair (i, j) joins block i of the texts outside the main group with its block j; (i, -1 - j) joins two of the former.
    rests, mains = F.sequence(F.lit(0), F.col("rests") - 1), F.sequence(F.lit(0), F.col("blocks") - 1)
    own, own_rest = _own("blocks"), _own("rests")
    with_main = F.transform(mains, lambda j: F.struct(own_rest.alias("i"), j.alias("j")))
    others = F.filter(rests, lambda k: k != own_rest)
    with_rest = F.transform(others, lambda k: F.struct(F.least(k, own_rest).alias("i"), (-1 - F.greatest(k, own_rest)).alias("j")))
    of_main = F.transform(rests, lambda i: F.struct(i.alias("i"), own.alias("j")))
    places = F.when(F.col("label") == F.col("main"), of_main).otherwise(F.concat(with_main, with_rest))
    placed = placed.select("doc_id", "label", "first", F.explode(places).alias("place"))
    return placed.select("doc_id", F.xxhash64("first", "place.i", "place.j").alias("tile"), "label")


def _links(placed: DataFrame, docs: DataFrame, connect: Connect) -> DataFrame:
    """Links that join groups of the texts in each tile."""

    def tile_links(ids: list[int], labels: list[int], texts: list[bytes | None]) -> list[tuple[int, int]]:
        return [(ids[a], ids[b]) for a, b in connect(texts, Groups(np.array(labels)))] if len(set(labels)) > 1 else []

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A tile's rows follow one another, possibly over several batches."""
        tile, held = None, ([], [], [])
        for rows, texts in text_slices(batches, "text"):
            found = []
            columns = (rows.column(c).to_pylist() for c in ("tile", "doc_id", "label"))
            for key, *row in zip(*columns, texts, strict=True):
                if key != tile:
                    found += tile_links(*held)
                    tile, held = key, ([], [], [])
                for column, value in zip(held, row, strict=True):
                    column.append(value)
            yield pairs(found)
        yield pairs(tile_links(*held))

    def pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(2)], ["a", "b"])

    # Both sides grow with the texts, so the join is never a broadcast.
    texts = placed.hint("merge").join(docs, "doc_id").repartition("tile").sortWithinPartitions("tile")
    return texts.select("tile", "doc_id", "label", "text").mapInArrow(find, "a long, b long")


def connect_texts(classes: DataFrame, docs: DataFrame, connect: Connect) -> DataFrame:
    """Connected components of the texts of ``classes`` under the links that ``connect`` finds.

    ``classes`` has ``doc_id``, ``n_shingles`` and ``keys`` (array of longs),
    ``docs`` has ``doc_id`` and ``text``. Returns ``node``, ``component`` for
    texts that are not the smallest of their component.
    """
    members = _members(classes)
    components = connected_components(_links(_first_round(members), docs, connect))
    more = stored(_links(_second_round(members, components), docs, connect), "more-links")
    if more.isEmpty():
        return components
    return connected_components(more.union(components.select("node", "component")))
