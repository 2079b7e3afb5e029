"""Find benchmark passages inside training texts by winnowed fingerprints.

A passage is shared when ten consecutive words of a benchmark item occur in a
text; an item of fewer words must occur whole. Words are letters and digits
with A-Z lower-cased.

Both sides keep, from every six consecutive 5-word grams, the gram with the
smallest hash. Ten shared words span the same six grams on both sides, so both
keep the same one and no passage is missed. Texts and benchmark are joined on
the kept grams. Each hit is extended to the ten-word windows around it, which
are looked up among the distinct windows of the benchmark and compared word by
word. The work therefore grows with the texts, not with how often a phrase is
repeated on either side.

The benchmark is indexed in blocks of at most ``BLOCK_WORDS`` words (or one
longer item), each sent to the executors in its turn, so a benchmark of any
size fits. All texts are read once a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import batch, row_schema, rows_with_text, stored, text_slices
from barsmith.llm.words import NOT_ALPHANUMERIC, hash_words, word_grams

WINDOW_WORDS = 10
GRAM_WORDS = 5
WINDOW_GRAMS = WINDOW_WORDS - GRAM_WORDS + 1
BLOCK_WORDS = 4_000_000

FOUND = "n_words long, hits array<int>, items array<string>"


def winnow(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of the grams that are smallest in some window of their own text.

    ``bounds`` delimits the texts by words. Equal smallest grams are all kept.
    """
    n = len(grams) - WINDOW_GRAMS + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    least = grams[:n].copy()
    for i in range(1, WINDOW_GRAMS):
        np.minimum(least, grams[i : i + n], out=least)
    inside = np.zeros(n + 1, dtype=np.int64)
    lengths = np.diff(bounds)
    first = bounds[:-1][lengths >= WINDOW_WORDS]
    last = bounds[1:][lengths >= WINDOW_WORDS] - WINDOW_WORDS + 1
    np.add.at(inside, first, 1)
    np.add.at(inside, last, -1)
    least[np.cumsum(inside[:n]) == 0] = 0
    padded = np.zeros(n + 2 * (WINDOW_GRAMS - 1), dtype=np.uint64)
    padded[WINDOW_GRAMS - 1 : WINDOW_GRAMS - 1 + n] = least
    most = padded[: len(grams)].copy()
    for i in range(1, WINDOW_GRAMS):
        np.maximum(most, padded[i : i + len(grams)], out=most)
    return np.flatnonzero(most == grams)


@dataclass
class Windows:
    """The distinct windows of one length in a block of benchmark items.

    ``hashes`` is sorted, ``places`` holds the start of one occurrence of each.
    Window ``i`` occurs in the items ``items[bounds[i]:bounds[i + 1]]``.
    """

    hashes: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


@dataclass
class BenchmarkIndex:
    """One block of benchmark items: its kept grams, and its windows by length."""

    names: list[str | None]
    words: np.ndarray
    fingerprints: np.ndarray
    windows: dict[int, Windows]


def _distinct_windows(words: np.ndarray, places: np.ndarray, items: np.ndarray, n: int) -> Windows:
    hashes = word_grams(words, n)[places]
    order = np.lexsort((items, hashes))
    hashes, places, items = hashes[order], places[order], items[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    listed = new.copy()
    listed[1:] |= items[1:] != items[:-1]
    bounds = np.append((np.cumsum(listed) - 1)[new], listed.sum())
    return Windows(hashes[new], places[new], bounds, items[listed].astype(np.int32))


def index_benchmark(items: list[tuple[str | None, str | None]]) -> BenchmarkIndex:
    found = hash_words([t.encode() if t else None for _, t in items], NOT_ALPHANUMERIC)
    lengths = np.diff(found.bounds)
    item_of = np.repeat(np.arange(len(items)), lengths)
    grams = word_grams(found.hashes, GRAM_WORDS)
    inside = np.flatnonzero(item_of[: max(len(item_of) - WINDOW_WORDS + 1, 0)] == item_of[WINDOW_WORDS - 1 :])
    windows = {WINDOW_WORDS: _distinct_windows(found.hashes, inside, item_of[inside], WINDOW_WORDS)}
    for n in range(1, WINDOW_WORDS):
        own = np.flatnonzero(lengths == n)
        if len(own):
            windows[n] = _distinct_windows(found.hashes, found.bounds[own], own, n)
    return BenchmarkIndex([name for name, _ in items], found.hashes, np.unique(grams[winnow(grams, found.bounds)]), windows)


def _places_in(sought: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``sought`` the sorted, distinct ``table`` has, and where."""
    at = np.searchsorted(table, sought)
    has = at < len(table)
    has[has] = table[at[has]] == sought[has]
    return np.flatnonzero(has), at[has]


def _around(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of all ten-word windows that hold one of the grams and lie in its text."""
    text = np.searchsorted(bounds, grams, side="right") - 1
    first = np.maximum(grams - WINDOW_GRAMS + 1, bounds[text])
    last = np.minimum(grams, bounds[text + 1] - WINDOW_WORDS)
    edges = np.zeros(bounds[-1] + 2, dtype=np.int64)
    np.add.at(edges, first[first <= last], 1)
    np.add.at(edges, last[first <= last] + 1, -1)
    return np.flatnonzero(np.cumsum(edges) > 0)


def shared_windows(hashes: np.ndarray, bounds: np.ndarray, index: BenchmarkIndex) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window length, the starts of the benchmark's windows in the texts, and which windows they are.

    Every start is found once, however often the benchmark repeats the window.
    """
    grams = word_grams(hashes, GRAM_WORDS)
    kept = winnow(grams, bounds)
    shared, _ = _places_in(grams[kept], index.fingerprints)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for n, windows in index.windows.items():
        if n == WINDOW_WORDS:
            starts = _around(kept[shared], bounds)
        else:
            starts = np.flatnonzero(text_of[: max(len(text_of) - n + 1, 0)] == text_of[n - 1 :])
        found, window = _places_in(word_grams(hashes, n)[starts], windows.hashes)
        starts = starts[found]
        same = np.ones(len(starts), dtype=bool)
        for i in range(n):
            same &= hashes[starts + i] == index.words[windows.places[window] + i]
        yield n, starts[same], window[same]


def _add_names(names: list[set[str]], texts: np.ndarray, windows: np.ndarray, index: BenchmarkIndex, n: int) -> None:
    """Add the items that hold the windows found in each text; ``texts`` is sorted."""
    known = index.windows[n]
    cuts = np.flatnonzero(np.diff(texts)) + 1
    for text, own in zip(texts[np.append(0, cuts)] if len(texts) else [], np.split(windows, cuts), strict=False):
        found = np.zeros(len(index.names), dtype=bool)
        for window in np.unique(own):
            found[known.items[known.bounds[window] : known.bounds[window + 1]]] = True
        names[text].update(index.names[i] for i in np.flatnonzero(found) if index.names[i] is not None)


def _scan(index, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add one block's findings to those of the blocks before it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = index.value
        for rows, texts in text_slices(batches, "text"):
            words = hash_words(texts, NOT_ALPHANUMERIC)
            edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            names: list[set[str]] = [set(old or ()) for old in rows.column("items").to_pylist()]
            for n, start, window in shared_windows(words.hashes, words.bounds, block):
                np.add.at(edges, start, 1)
                np.add.at(edges, start + n, -1)
                _add_names(names, np.searchsorted(words.bounds, start, side="right") - 1, window, block, n)
            hit = np.cumsum(edges[:-1]) > 0
            hits = []
            for text, old in enumerate(rows.column("hits").to_pylist()):
                own = np.flatnonzero(hit[words.bounds[text] : words.bounds[text + 1]])
                hits.append(np.union1d(own, old) if old else own)
            yield batch(
                rows.column("row"),
                **({} if last else {"text": rows.column("text")}),
                n_words=pa.array(np.diff(words.bounds), pa.int64()),
                hits=pa.array([h.astype(np.int32) for h in hits], pa.list_(pa.int32())),
                items=pa.array([sorted(n) for n in names], pa.list_(pa.string())),
            )

    return scan


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, carry: list[str] | None = None, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Mark the words of each text that belong to a benchmark passage.

    ``docs`` needs a ``text`` column, ``benchmark`` needs ``item_id`` and
    ``text``. Returns one row per input row: ``row`` (a struct of the input
    columns, or of those in ``carry``), ``n_words``, ``hits`` (positions of the
    marked words) and ``items`` (ids of the items found, as sorted strings).
    Null texts have no words. An item without an id marks words but is not
    listed; repeated items are listed once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(F.length("text") > 0).distinct()
    # A word takes two characters with its separator, so this bounds the words from above.
    most_words = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    blocks = max(1, -int(-most_words // block_words))
    rows = rows_with_text(docs, carry)
    rows = rows.withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": F.lit(None).cast("array<int>"), "items": F.lit(None).cast("array<string>")}
    )
    for block in range(blocks):
        if block:
            rows = stored(rows, "passages")
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(index_benchmark([tuple(r) for r in own]))
        last = block == blocks - 1
        rows = rows.mapInArrow(_scan(index, last), row_schema(rows, FOUND if last else f"text string, {FOUND}"))
    return rows
