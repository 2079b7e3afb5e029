"""Find near duplicates with HyperMinHash sketches.

A text's distinct four-word shingles are hashed into ``BUCKETS`` buckets. Each
bucket keeps its smallest hash in 16 bits: the number of leading zeros and the
next ``MANTISSA_BITS`` bits. A bucket without shingles borrows from another one
in an order that is the same for all texts, so two texts agree on a bucket with
a chance equal to their Jaccard similarity.

Bands of registers are the keys under which texts meet. Where they meet, the
share of equal registers, less the share that agrees by chance, estimates their
similarity. Pairs whose estimate is far too low are dropped; the others are
compared on their full sets.

Two texts at exactly the threshold miss each other with a chance below 1e-8,
and more similar ones with less.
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

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
BUCKETS = 160
BAND_BUCKETS = 4
MANTISSA_BITS = 11
#: How many standard deviations an estimate may lie below the threshold.
DEVIATIONS = 6.0

#: For each bucket, the order in which it looks for a bucket to borrow from.
_LENDERS = np.argsort(mix(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=1)
_BAND_SEEDS = mix(np.arange(1, BUCKETS // BAND_BUCKETS + 1, dtype=np.uint64))


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each sorted set of 64-bit hashes; empty sets have zeros."""
    found = np.zeros((len(sets), BUCKETS), dtype=np.uint16)
    filled = np.zeros((len(sets), BUCKETS), dtype=bool)
    if not sets:
        return found
    values = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    scaled = (values >> np.uint64(32)) * np.uint64(BUCKETS)
    bucket = (scaled >> np.uint64(32)).astype(np.int64)
    # The sets are sorted, so the first value of a bucket is its smallest.
    first = np.flatnonzero(np.diff(row * BUCKETS + bucket, prepend=-1))
    smallest = np.maximum(scaled[first] & np.uint64(0xFFFFFFFF), np.uint64(1))
    fraction, exponent = np.frexp(smallest.astype(np.float64))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    found[row[first], bucket[first]] = (32 - exponent) * (1 << MANTISSA_BITS) + mantissa
    filled[row[first], bucket[first]] = True

    todo = np.flatnonzero(~filled.all(axis=1) & filled.any(axis=1))
    kept, full = found[todo], filled[todo]
    own, missing = kept.copy(), ~full
    for lender in _LENDERS.T:
        if not missing.any():
            break
        lent = missing & full[:, lender]
        own[lent] = kept[:, lender][lent]
        missing &= ~lent
    found[todo] = own
    return found


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A key for every band of each sketch."""
    packed = np.ascontiguousarray(sketches).view(np.uint64)
    return mix(packed ^ _BAND_SEEDS)


def chance_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of registers in which sets of ``a`` and ``b`` shingles with nothing in common agree.

    Smallest hashes of a bucket fall off exponentially at the rates a and b;
    registers agree when both fall into a cell, which is as wide as its place
    over 2**MANTISSA_BITS (0.72 of it on average).
    """
    return 0.72 / (1 << MANTISSA_BITS) * a * b / (a + b) ** 2


def estimated_similarity(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of a sketch to others, corrected for registers that agree by chance."""
    chance = chance_agreement(float(size), sizes.astype(np.float64))
    return ((others == one).mean(axis=1) - chance) / (1 - chance)


def least_estimate() -> float:
    threshold = SIMILAR_PERCENT / 100
    return threshold - DEVIATIONS * (threshold * (1 - threshold) / BUCKETS) ** 0.5


def connect_similar(texts: list[bytes | None], groups: Groups) -> list[tuple[int, int]]:
    """Join the groups of texts that are similar; returns a link for each two groups joined."""
    sets = [s for at in range(0, len(texts), 64) for s in shingle_sets(hash_words(texts[at : at + 64]), SHINGLE_WORDS)]
    sketches = registers(sets)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ends = np.searchsorted(sizes[order], sizes[order] * 100 // SIMILAR_PERCENT, side="right")
    links = []
    for at, end in enumerate(ends):
        i = order[at]
        rest = order[at + 1 : end]
        rest = rest[groups.of[rest] != groups.of[i]]
        if not len(rest):
            continue
        similar = estimated_similarity(sketches[i], sketches[rest], sizes[i], sizes[rest])
        for place in np.argsort(-similar, kind="stable"):
            j = rest[place]
            if similar[place] < least_estimate():
                break
            if groups.of[i] == groups.of[j]:
                continue
            common = overlap(sets[i], sets[j])
            if 100 * common >= SIMILAR_PERCENT * (sizes[i] + sizes[j] - common):
                groups.join(i, j)
                links.append((int(i), int(j)))
    return links


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches, "text"):
        sets = shingle_sets(hash_words(texts), SHINGLE_WORDS)
        keys = band_keys(registers(sets)).view(np.int64)
        columns = {
            "doc_id": rows.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            "keys": pa.array(list(keys), pa.list_(pa.int64())),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts whose four-word shingles have a Jaccard similarity of 0.8 or more.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable over links. Null texts and
    texts without words have no shingles and stay alone. Texts with fewer words
    have their whole sequence as one shingle. Rows that repeat a doc_id come back
    as often as they went in.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_id binary, keys array<long>"), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
    )
    classes = stored(classes, "classes")
    components = connect_texts(classes, docs, connect_similar).withColumnRenamed("node", "doc_id")
    found = classes.join(components, "doc_id", "left").select("set_id", F.coalesce("component", "doc_id").alias("component_id"))
    return sketches.join(found, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
