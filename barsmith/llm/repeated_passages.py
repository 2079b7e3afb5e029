"""Remove byte passages that already occur earlier in a corpus.

A byte goes when it lies in a 100-byte string that also starts earlier: in a
text with a smaller doc_id, or further ahead in the same text. All strings are
judged on the corpus as it came in.

1. Each string is filed under its anchor, the 20-byte gram in it with the
   smallest hash. Neighbouring strings with one anchor form a block. Equal
   strings have equal anchors, so they meet.
2. Blocks with equal bytes are repeats of the first one. Every batch settles
   its own repeats before the shuffle, so a passage that fills the corpus is
   sent once a batch.
3. Different blocks under one anchor may still share strings, at the edges of
   a copied passage. Their bytes are gathered in shards, and a suffix array of
   each shard, refined by prefix doubling to depth 100, shows which strings are
   equal and which is first.
4. An anchor with more blocks than a shard holds is spread over several;
   their distinct strings are merged by one aggregate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import batch, row_schema, stored, text_slices
from barsmith.llm.words import BYTE_VALUES, mix, power_tables

LENGTH = 100
GRAM = 20
GRAMS = LENGTH - GRAM + 1
PIECE_BYTES = 1 << 20
SHARD_BYTES = 1 << 20

BLOCKS = "anchor long, block long, doc_id long, start long, strings int"
REPEATS = "doc_id long, start long, strings int"


def _rows(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c.astype(types[t].to_pandas_dtype()), types[t]) for c, (_, t) in zip(columns, fields, strict=True)],
        [name for name, _ in fields],
    )


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def find_blocks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, block hash, start and number of strings of every block of one piece of text."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    powers, inverse = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1])
    place_bits = np.uint64((1 << 21) - 1)
    ranked = (grams & ~place_bits) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_sliding_least(ranked, GRAMS) & place_bits).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    strings = np.diff(starts, append=len(anchors))
    ends = starts + strings + LENGTH - 1
    blocks = mix((sums[ends] - sums[starts]) * inverse[starts] + strings.astype(np.uint64))
    return grams[anchors[starts]], blocks, starts, strings


def _file_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each batch. Those that repeat within it come without an anchor."""
    held, size = [], 0
    for rows, texts in text_slices(batches, "text"):
        for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts, strict=True):
            for at in range(0, max(len(text or b"") - LENGTH + 1, 0), PIECE_BYTES):
                piece = np.frombuffer(text, np.uint8, min(PIECE_BYTES + LENGTH - 1, len(text) - at), at)
                anchor, block, start, strings = find_blocks(piece)
                held.append((anchor, block, np.full(len(start), doc_id), start + at, strings))
                size += len(start)
        if size > 500_000:
            yield _settle(held)
            held, size = [], 0
    if held:
        yield _settle(held)


def _settle(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    anchor, block, doc_id, start, strings = (np.concatenate(c) for c in zip(*held, strict=True))
    order = np.lexsort((start, doc_id, block))
    anchor, block, doc_id, start, strings = (c[order] for c in (anchor, block, doc_id, start, strings))
    new = np.diff(block, prepend=~block[:1]) != 0
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    same_place = (doc_id == doc_id[first]) & (start == start[first])
    rows = _rows(BLOCKS, anchor.view(np.int64), block.view(np.int64), doc_id, start, strings)
    keep = new | ~same_place
    anchors = pa.array(anchor.view(np.int64), pa.int64(), mask=~new)
    return rows.set_column(0, "anchor", anchors).filter(pa.array(keep))


def _split_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk blocks sorted by anchor, bytes and place.

    Yields repeats of a first block (without an anchor), and the first blocks
    of every anchor that has different ones. Only one row is remembered from
    batch to batch.
    """
    last, last_sent = None, False
    for rows in batches:
        columns = [c.to_numpy() for c in rows.columns]
        if last is not None:
            columns = [np.concatenate([[x], c]) for x, c in zip(last, columns, strict=True)]
        anchor, block, doc_id, start, strings = columns
        if not len(anchor):
            continue
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new = new_anchor | np.append(True, block[1:] != block[:-1])
        firsts = np.flatnonzero(new)
        first = firsts[np.cumsum(new) - 1]
        repeat = (doc_id != doc_id[first]) | (start != start[first])
        follows = ~new_anchor[firsts]
        shared = follows | np.append(follows[1:], False)
        if last is not None:
            if firsts.size == 1:
                shared[0] = last_sent
            sent_before = last_sent
            last_sent = bool(shared[-1])
            if sent_before:
                shared[0] = False
        else:
            last_sent = bool(shared[-1])
        last = [c[firsts[-1]] for c in columns]
        out = np.concatenate([np.flatnonzero(repeat), firsts[shared]])
        no_anchor = np.arange(len(out)) < int(repeat.sum())
        found = _rows(BLOCKS, *(c[out] for c in columns))
        yield found.set_column(0, "anchor", pa.array(anchor[out], pa.int64(), mask=no_anchor))


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted blocks of each text."""
    for rows, texts in text_slices(batches, "text"):
        found = {"anchor": [], "doc_id": [], "start": [], "bytes": []}
        for doc_id, text, wanted in zip(rows.column("doc_id").to_pylist(), texts, rows.column("wanted").to_pylist(), strict=True):
            for w in wanted:
                found["anchor"].append(w["anchor"])
                found["doc_id"].append(doc_id)
                found["start"].append(w["start"])
                found["bytes"].append(text[w["start"] : w["start"] + w["strings"] + LENGTH - 1])
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(found.values(), types, strict=True)], list(found))


def string_ranks(data: np.ndarray) -> np.ndarray:
    """Rank every position by the 100 bytes from there; equal strings have equal ranks.

    Positions are sorted by their first eight bytes. Then each group of equal
    positions is refined by the ranks of what follows, which doubles the depth
    at each pass; positions that are already alone are left as they are.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + n]
    ranks = np.zeros(n + LENGTH, dtype=np.int64)
    order = np.argsort(key)
    ranks[order] = _first_places(key[order])
    depth, bits = 8, np.int64(n.bit_length())
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        open_places = np.flatnonzero(np.bincount(ranks[:n], minlength=n)[ranks[:n]] > 1)
        if not len(open_places):
            break
        group = ranks[open_places]
        both = (group << bits) | ranks[open_places + step]
        order = np.argsort(both)
        group = group[order]
        ranks[open_places[order]] = group + _first_places(both[order]) - _first_places(group)
        depth += step
    return ranks[:n]


def _first_places(values: np.ndarray) -> np.ndarray:
    """For sorted values, the place where each one's run of equals begins."""
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def _repeated_strings(blocks: list[tuple[int, int, int, bytes]], spread: set[int]) -> Iterator[pa.RecordBatch]:
    """Strings of a shard that occur earlier in it.

    For anchors in ``spread``, which other shards hold too, the first of each
    distinct string follows, to be merged with theirs.
    """
    lengths = np.array([len(b[3]) for b in blocks])
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    owner = np.repeat(np.arange(len(blocks)), lengths)
    place = np.arange(bounds[-1]) - bounds[owner]
    is_string = place <= lengths[owner] - LENGTH
    data = np.frombuffer(b"".join(b[3] for b in blocks), np.uint8)
    ranks, owner, place = string_ranks(data)[is_string], owner[is_string], place[is_string]
    anchor, doc_id, start = (np.array([b[i] for b in blocks], dtype=np.int64)[owner] for i in range(3))
    start = start + place
    # Blocks are numbered by place, so that one number stands for doc_id and start.
    by_place = np.empty(len(blocks), dtype=np.int64)
    by_place[sorted(range(len(blocks)), key=lambda i: blocks[i][1:3])] = np.arange(len(blocks))
    order = np.argsort((ranks << np.int64(31)) | (by_place[owner] << np.int64(8)) | place)
    new = np.diff(ranks[order], prepend=-1) != 0
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = order[(doc_id[order] != doc_id[first]) | (start[order] != start[first])]
    later = later[np.lexsort((start[later], doc_id[later]))]
    run = np.flatnonzero(np.append(True, (np.diff(start[later]) != 1) | (np.diff(doc_id[later]) != 0))[: len(later)])
    yield _string_rows(doc_id[later[run]], start[later[run]], np.diff(run, append=len(later)), [None] * len(run))
    if spread:
        shared = order[new & np.isin(anchor[order], list(spread))]
        at = bounds[owner[shared]] + place[shared]
        digests = [hashlib.blake2b(data[i : i + LENGTH].tobytes(), digest_size=16).digest() for i in at.tolist()]
        yield _string_rows(doc_id[shared], start[shared], np.ones(len(shared)), digests)


def _string_rows(doc_id: np.ndarray, start: np.ndarray, strings: np.ndarray, digests: list[bytes | None]) -> pa.RecordBatch:
    runs = _rows(REPEATS, doc_id, start, strings)
    return runs.append_column("string", pa.array(digests, pa.binary()))


def _compare_blocks(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Gather blocks, which come sorted by anchor, into shards and compare their strings."""
    shard, size, spread = [], 0, set()
    for rows in batches:
        for row in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            if size > shard_bytes:
                goes_on = {row[0]} & {shard[-1][0]}
                yield from _repeated_strings(shard, spread | goes_on)
                shard, size, spread = [], 0, goes_on
            shard.append(row)
            size += len(row[3])
    if shard:
        yield from _repeated_strings(shard, spread)


def _later_strings(found: DataFrame) -> DataFrame:
    """Of equal strings from different shards, all but the first."""
    first = found.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    joined = found.join(first, "string").where(F.struct("doc_id", "start") != F.col("first"))
    return joined.select("doc_id", "start", "strings")


def find_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Starts of repeated strings as runs: ``doc_id``, ``start`` and ``strings``, the length of the run."""
    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    filed = named.mapInArrow(_file_blocks, BLOCKS)
    key = F.coalesce("anchor", F.xxhash64("doc_id", "start"))
    filed = filed.withColumn("file", key).repartition("file")
    # Settled repeats pass through; they have no anchor and sort first.
    order = ["anchor", "block", "doc_id", "start"]
    sorted_blocks = filed.drop("file").sortWithinPartitions(*order)
    split = stored(sorted_blocks.mapInArrow(_pass_settled, BLOCKS), "blocks")
    repeats = split.where("anchor is null").select("doc_id", "start", "strings")
    wanted = split.where("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("wanted"))
    cut = wanted.hint("merge").join(named.dropDuplicates(["doc_id"]), "doc_id").select("doc_id", "text", "wanted")
    cut = cut.mapInArrow(_cut_blocks, "anchor long, doc_id long, start long, bytes binary")
    cut = cut.repartition("anchor").sortWithinPartitions("anchor")
    strings = stored(cut.mapInArrow(partial(_compare_blocks, shard_bytes=shard_bytes), f"{REPEATS}, string binary"), "strings")
    settled = strings.where("string is null").drop("string")
    return repeats.union(settled).union(_later_strings(strings.where("string is not null")))


def _pass_settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def unsettled() -> Iterator[pa.RecordBatch]:
        for rows in batches:
            settled.append(rows.filter(rows.column("anchor").is_null()))
            yield rows.filter(rows.column("anchor").is_valid())

    settled: list[pa.RecordBatch] = []
    for found in _split_repeats(unsettled()):
        yield from settled
        settled.clear()
        yield found
    yield from settled


def remove_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Cut every repeated 100-byte passage out of the texts.

    ``docs`` has ``doc_id`` and ``text``. Returns ``row`` (a struct of the input
    columns), ``n_bytes``, ``spans`` (``start`` and ``end`` of each removed run
    of bytes) and ``kept``, the remaining bytes. Null texts count as empty. Rows
    without a doc_id are left as they are. Rows that repeat a doc_id should
    repeat its text; they are one document and all get its result.
    """
    runs = find_repeats(docs, shard_bytes).groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    rows = docs.select(F.col("doc_id").cast("long").alias("_id"), F.struct("*").alias("row"), F.col("text").alias("text"))
    rows = rows.join(runs.withColumnRenamed("doc_id", "_id").hint("merge"), "_id", "left").drop("_id")
    return rows.mapInArrow(_cut_out, row_schema(rows, "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches, "text"):
        spans, kept = [], []
        for text, runs in zip(texts, rows.column("runs").to_pylist(), strict=True):
            text = text or b""
            own = merge_runs([(r["start"], r["start"] + r["strings"] + LENGTH - 1) for r in runs or ()], len(text))
            spans.append([{"start": a, "end": b} for a, b in own])
            edges = [0, *(x for span in own for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        yield batch(
            rows.column("row"),
            n_bytes=pa.array([len(t or b"") for t in texts], pa.int64()),
            spans=pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            kept=pa.array(kept, pa.binary()),
        )


def merge_runs(runs: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Join runs that overlap or touch, within a text of ``length`` bytes."""
    merged: list[list[int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        elif start < length:
            merged.append([start, end])
    return [(start, min(end, length)) for start, end in merged]
