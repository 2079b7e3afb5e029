"""Find texts whose word shingles overlap, and group them.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold (0.8). The work has four steps:

1. Each text becomes a sorted array of distinct 64-bit shingle hashes. Texts
   with equal sets form one class, and only one member goes on.
2. The hash range is cut into parts. The three smallest hashes of a part are a
   key; texts that are similar agree on some key, while texts that merely
   share a passage rarely do. All texts that meet the same smallest text
   under any key form a tile.
3. Inside a tile, ordered by set size, only texts in the same size band are
   compared. A bitmap of each set bounds the overlap from above; pairs that
   pass get an exact intersection of the sorted arrays. Pairs that are
   already connected are skipped, so a large group of near copies costs few
   exact checks. ``tiles`` says how a tile too large for a task is split.
4. The links that connect each tile are joined into components.

Two texts at exactly the threshold miss each other with a chance below
1e-11; more similar ones with less. Texts of up to 12 shingles never do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import stored, text_slices
from barsmith.llm.tiles import Groups, connect_texts, overlap
from barsmith.llm.words import hash_words, mix, shingle_sets

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
PARTS = 36
PART_HASHES = 3
SMALL_SET = 12

_PART_STARTS = np.array([(i << 64) // PARTS for i in range(PARTS)], dtype=np.uint64)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_id binary, keys array<long>"


def _keys(shingles: np.ndarray) -> np.ndarray:
    """Keys under which a set meets similar sets."""
    at = np.append(np.searchsorted(shingles, _PART_STARTS), len(shingles))
    part = np.flatnonzero(np.diff(at))
    keys = part.astype(np.uint64) + np.uint64(1)
    for i in range(PART_HASHES):
        place = at[part] + i
        inside = place < at[part + 1]
        keys = mix(keys + np.where(inside, shingles[np.where(inside, place, 0)], np.uint64(0)))
    if len(shingles) <= SMALL_SET:
        # Similar sets differ in under a fifth of their shingles, so they agree on one of the smallest.
        keys = np.append(keys, shingles[: len(shingles) * (100 - SIMILAR_PERCENT) // 100 + 1])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches, "text"):
        sets = shingle_sets(hash_words(texts), SHINGLE_WORDS)
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([_keys(s) for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_id", "keys"],
        )


def _bitmaps(sets: list[np.ndarray], widest: int) -> np.ndarray:
    """One row of bits per set, about eight bits for each shingle of the widest set."""
    bits = 1 << max(6, int(widest * 8 - 1).bit_length())
    bits = min(bits, 1 << 15)
    maps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for row, s in enumerate(sets):
        place = (s & np.uint64(bits - 1)).astype(np.int64)
        flags = np.zeros(bits, dtype=np.uint8)
        flags[place] = 1
        maps[row] = np.packbits(flags)
    return maps.view(np.uint64)


def connect_sets(sets: list[np.ndarray], labels: np.ndarray | None = None) -> np.ndarray:
    """Group sets connected by links; returns each set's group, named by one of its members.

    Sets with equal ``labels`` are known to be connected. Every other pair that ends up in different groups has been ruled out by its
    sizes, by its bitmaps or by an exact intersection.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ordered = [sets[i] for i in order]
    sizes = np.array([len(s) for s in ordered])
    groups = Groups(order if labels is None else labels[order])
    start = 0
    while start < len(ordered):
        # A band: sets up to twice the smallest one left share a bitmap width with all that may link to them.
        stop = int(np.searchsorted(sizes, 2 * sizes[start], side="right"))
        reach = int(np.searchsorted(sizes, sizes[stop - 1] * 100 // SIMILAR_PERCENT, side="right"))
        maps = _bitmaps(ordered[start:reach], int(sizes[reach - 1]))
        for i in range(start, stop):
            end = int(np.searchsorted(sizes, sizes[i] * 100 // SIMILAR_PERCENT, side="right"))
            _link_one(ordered, sizes, maps, groups, i, end, start)
        start = stop
    found = np.empty(len(sets), dtype=np.int64)
    _, first, group = np.unique(groups.of, return_index=True, return_inverse=True)
    found[order] = order[first[group]]
    return found


def _link_one(sets, sizes, maps, groups: Groups, i: int, end: int, base: int) -> None:
    """Link set ``i`` to the larger sets before ``end`` that are not in its group yet."""
    rest = np.arange(i + 1, end)
    rest = rest[groups.of[rest] != groups.of[i]]
    if not len(rest):
        return
    # A link needs (sizes - overlap) * SIMILAR <= 100 * overlap.
    needed = -(-(sizes[i] + sizes[rest]) * SIMILAR_PERCENT // (100 + SIMILAR_PERCENT))
    missing = np.bitwise_count(maps[i - base] & ~maps[rest - base]).sum(axis=1, dtype=np.int64)
    bound = sizes[i] - missing
    passed = bound >= needed
    rest, needed, bound = rest[passed], needed[passed], bound[passed]
    for at in np.argsort(-bound, kind="stable"):
        j = int(rest[at])
        if groups.of[i] != groups.of[j] and overlap(sets[i], sets[j]) >= needed[at]:
            groups.join(i, j)


def _connect(texts: list[bytes | None], groups: Groups) -> list[tuple[int, int]]:
    """Links between groups of a tile's texts."""
    sets = []
    for start in range(0, len(texts), 64):
        sets += shingle_sets(hash_words(texts[start : start + 64]), SHINGLE_WORDS)
    return [(i, int(g)) for i, g in enumerate(connect_sets(sets, groups.of)) if groups.of[i] != groups.of[g]]


def group_similar_texts(docs: DataFrame) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id`` long, ``text`` string).

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable over links. Null texts and
    texts without words have no shingles and stay alone. Rows that repeat a
    doc_id come back as often as they went in. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(docs.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
    )
    classes = stored(classes, "classes")
    components = connect_texts(classes, docs, _connect)
    classes = classes.select("set_id", F.col("doc_id").alias("node")).join(components, "node", "left")
    classes = classes.select("set_id", F.coalesce("component", "node").alias("component_id"))
    return sketches.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep of each group of similar texts the row with the smallest doc_id, once.

    Rows without a doc_id cannot be told apart and all stay.
    """
    kept = group_similar_texts(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where(F.col("doc_id").isNull()))
