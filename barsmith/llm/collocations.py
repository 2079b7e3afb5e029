"""Mine phrases whose words occur together more often than apart.

Words and phrases are known by 64-bit keys. A text is a row of word keys. A
two-word phrase is a pair of neighbours in that row; the frequent pairs form a
row of their own, in which neighbours overlap in one word, so pairs of them are
phrases of three words, and so on. Every length is counted by the same step:

* The most frequent items of the row get ranks. Pairs of ranked items fall into
  square tiles of a table addressed by both ranks. A tile with many pairs is
  counted with one ``bincount``.
* Pairs of thinly filled tiles and of items without a rank are sorted and
  counted as coordinates.

Tasks count what they read and Spark adds up the counts, which are exact. A
phrase can only be frequent if both phrases it overlaps are. A bit table of
frequent items, of bounded size, drops most others before they are counted;
what it lets through by chance is dropped by its count.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import stored, text_slices
from barsmith.llm.words import BYTE_VALUES, mix, power_tables

PHRASE_WORDS = 4
LEAST_COUNT = 30
#: A phrase goes when a longer one around it is at least so many percent as frequent.
CONTAINED_PERCENT = 80
PHRASES_PER_LANG = 2000
SCORE_UNITS = 2_000_000

#: Ranks on each side of a tile, and tiles on each side of the table.
TILE = 512
TILES = 4
#: Pairs counted at once in a task, and words whose counts a task holds.
CHUNK_ITEMS = 1 << 21
HELD_WORDS = 1 << 18
#: Bytes of a text from which on it is worked through in parts.
PART_BYTES = 1 << 20
#: Bits for each frequent item in the bit table, and the most bits it may have (8 MB).
BITS_PER_ITEM = 16
MOST_BITS = 1 << 26
#: Groups in which phrases of a language are ranked before they meet.
RANK_GROUPS = 64

PIECE_ENDS = b".,;:!?\n\v\f\r"
WORD_ENDS = b" \t" + PIECE_ENDS
NO_LANG = "und"

_ANY_PIECE_END = re.compile(b"[" + PIECE_ENDS + b"]")
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_IS_WORD = np.ones(256, dtype=np.int8)
_IS_WORD[list(WORD_ENDS)] = 0
_IS_PIECE_END = np.zeros(256, dtype=np.int32)
_IS_PIECE_END[list(PIECE_ENDS)] = 1


class Frequent:
    """Frequent items of one length: ranks for the most frequent, a bit for each."""

    def __init__(self, top: np.ndarray, bits: np.ndarray) -> None:
        order = np.argsort(top)
        self.keys, self.ranks, self.bits = top[order], order.astype(np.int32), bits

    def known(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be frequent; every frequent one is."""
        place = keys & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """Each key's rank, from 0; -1 for keys without one."""
        if not len(self.keys):
            return np.full(len(keys), -1, dtype=np.int32)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.ranks[place], -1)


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _PAIR + right)


def _tokens(texts: list[bytes | None], langs: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of some texts: all bytes, each word's start and end, its key, and the number of its piece.

    Keys of equal words differ between languages.
    """
    joined = b"\n".join([(t or b"").lower() for t in texts]) + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    keys = (sums[ends] - sums[starts]) * inverse[starts]
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t or b"") + 1 for t in texts)]))))
    return joined, starts, ends, mix(keys + langs[text]), np.cumsum(_IS_PIECE_END[data], dtype=np.int32)[starts]


def _parts(text: bytes | None) -> Iterator[bytes]:
    """Cut a long text at ends of pieces, which no phrase crosses."""
    text, start = text or b"", 0
    while len(text) - start > PART_BYTES:
        found = _ANY_PIECE_END.search(text, start + PART_BYTES)
        end = found.end() if found else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes | None], list[str], np.ndarray]]:
    """Slices of texts with their languages, and a number for each language's name."""
    for rows, texts in text_slices(batches, "text"):
        langs = rows.column("lang").to_pylist()
        names = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in set(langs)}
        numbers = np.array([names[name] for name in langs], dtype=np.uint64)
        if len(texts) == 1:
            yield from (([part], langs, numbers) for part in _parts(texts[0]))
        else:
            yield texts, langs, numbers


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, list] = {}
    for texts, langs, numbers in _texts(batches):
        joined, starts, ends, keys, _ = _tokens(texts, numbers)
        found, first, n = np.unique(keys, return_index=True, return_counts=True)
        text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
        lang = np.searchsorted(text_ends, starts[first], side="right")
        for key, at, end, text, count in zip(found.tolist(), starts[first].tolist(), ends[first].tolist(), lang.tolist(), n.tolist(), strict=True):
            if key in counts:
                counts[key][2] += count
            else:
                counts[key] = [langs[text], joined[at:end].decode(), count]
        if len(counts) > HELD_WORDS:
            yield _word_rows(counts)
            counts = {}
    yield _word_rows(counts)


def _word_rows(counts: dict[int, list]) -> pa.RecordBatch:
    keys = pa.array(np.array(list(counts), dtype=np.uint64).view(np.int64))
    columns = list(zip(*counts.values(), strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [keys, pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
        ["key", "lang", "word", "count"],
    )


def _coordinates(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and their counts, by sorting."""
    _, first, counts = np.unique(pair_keys(left, right), return_index=True, return_counts=True)
    return left[first], right[first], counts


def count_pairs(left: np.ndarray, right: np.ndarray, frequent: Frequent) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Count pairs of items; parts of distinct pairs with their counts, no pair in two parts."""
    a, b = frequent.rank(left), frequent.rank(right)
    tile = np.where((a >= 0) & (b >= 0), a // TILE * TILES + b // TILE, TILES * TILES).astype(np.int16)
    by_rank = np.empty(len(frequent.keys), dtype=np.uint64)
    by_rank[frequent.ranks] = frequent.keys
    parts = []
    for t in range(TILES * TILES):
        if np.count_nonzero(inside := tile == t) < TILE * TILE // 8:
            continue
        cells = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE)
        filled = np.flatnonzero(cells)
        parts.append((by_rank[t // TILES * TILE + filled // TILE], by_rank[t % TILES * TILE + filled % TILE], cells[filled]))
        tile[inside] = -1
    rest = tile >= 0
    return [*parts, _coordinates(left[rest], right[rest])]


def _phrase_items(keys: np.ndarray, pieces: np.ndarray, levels: list[Frequent]) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring frequent items of the last level, as pairs."""
    at = np.arange(len(keys))
    for n, frequent in enumerate(levels):
        if n:
            near = np.flatnonzero((np.diff(at) == 1) & (pieces[:-1] == pieces[1:]))
            at, keys, pieces = at[near], pair_keys(keys[near], keys[near + 1]), pieces[near]
        known = frequent.known(keys)
        at, keys, pieces = at[known], keys[known], pieces[known]
    near = np.flatnonzero((np.diff(at) == 1) & (pieces[:-1] == pieces[1:]))
    return keys[near], keys[near + 1]


def _count_phrases(docs: DataFrame, levels: list[Frequent]) -> DataFrame:
    """Counts of the phrases that join two neighbours of the last level."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for texts, _, numbers in _texts(batches):
            _, _, _, keys, pieces = _tokens(texts, numbers)
            held.append(_phrase_items(keys, pieces, levels))
            if sum(len(left) for left, _ in held) > CHUNK_ITEMS:
                yield from rows(held)
        if held:
            yield from rows(held)

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        left, right = (np.concatenate(side) for side in zip(*held, strict=True))
        held.clear()
        for a, b, n in count_pairs(left, right, levels[-1]):
            for start in range(0, len(a), 1 << 17):
                part = slice(start, start + (1 << 17))
                columns = [pa.array(a[part].view(np.int64)), pa.array(b[part].view(np.int64)), pa.array(n[part])]
                yield pa.RecordBatch.from_arrays(columns, ["left", "right", "count"])

    return docs.mapInArrow(count, "left long, right long, count long")


def _frequent(items: DataFrame) -> Frequent:
    """Ranks and bits of a table of frequent items (``key``, ``f``)."""
    size = min(1 << max(items.count() * BITS_PER_ITEM, 64).bit_length(), MOST_BITS)
    place = F.col("key").bitwiseAND(F.lit(size - 1).cast("long"))
    words = items.groupBy(F.shiftright(place, 6).alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits"))
    found = words.toArrow()
    bits = np.zeros(size // 64, dtype=np.uint64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    top = items.orderBy(F.desc("f"), "key").select("key").limit(TILE * TILES).toArrow()
    return Frequent(top["key"].to_numpy().view(np.uint64), bits)


def _add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        left, right = (rows.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
        yield pa.RecordBatch.from_arrays([pa.array(pair_keys(left, right).view(np.int64)), *rows.columns], ["key", *rows.schema.names])


def _longer(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases with their words, joined from the two shorter ones they overlap.

    ``heads`` holds the counts of a phrase's first one, two, ... words and
    ``tails`` those of its last ones; the phrase itself is the last of both.
    """
    start = shorter.select(F.col("key").alias("left"), "lang", "words", "heads")
    end = shorter.select(F.col("key").alias("right"), F.element_at("words", -1).alias("word"), "tails")
    joined = counted.join(start, "left").join(end, "right")
    grown = {"words": "word", "heads": "f", "tails": "f"}
    longer = [F.concat(c, F.array(last)).alias(c) for c, last in grown.items()]
    return joined.select("key", "left", "right", "lang", "f", *longer)


def _scored(phrases: DataFrame) -> DataFrame:
    """Score phrases by the cut that tells most against them."""
    cut = """struct(
        cast(f as decimal(20, 0)) * {units} div cast(heads[k - 1] + tails[size(words) - k - 1] as decimal(20, 0)) as score,
        k, heads[k - 1] as l, tails[size(words) - k - 1] as r)"""
    cuts = f"array_min(transform(sequence(1, size(words) - 1), k -> {cut.format(units=SCORE_UNITS)}))"
    return phrases.withColumn("cut", F.expr(cuts)).select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")


def _without_contained(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase.

    Only phrases longer by one word are looked at: one that is longer still
    contains such a phrase, which is no rarer.
    """
    inside = longer.select(F.col("left").alias("key"), "f").union(longer.select("right", "f"))
    around = inside.groupBy("key").agg(F.max("f").alias("around"))
    rare = F.coalesce(100 * F.col("around") < CONTAINED_PERCENT * F.col("f"), F.lit(True))
    return phrases.join(around, "key", "left").where(rare).select(phrases.columns)


def mine_collocations(docs: DataFrame, per_lang: int = PHRASES_PER_LANG) -> DataFrame:
    """The ``per_lang`` best phrases of two to four words in each language.

    ``docs`` has string columns ``text`` and ``lang``; others are ignored. Words are
    compared with A-Z in lower case and end at spaces, tabs and punctuation;
    phrases do not cross punctuation or line ends. A phrase must occur
    ``LEAST_COUNT`` times. It is cut in two where that makes it look weakest,
    and scored by its count over those of both parts.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (counts of the parts), ``n`` (words of the language) and ``score``. Null and empty texts have no words; rows
    without a language belong to ``und``; repeated rows count as often as they
    occur; a text of any length is counted whole, in parts that end with a piece.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(NO_LANG)).alias("lang"))
    counted = docs.mapInArrow(_count_words, "key long, lang string, word string, count long")
    words = stored(counted.groupBy("lang", "word").agg(F.min("key").alias("key"), F.sum("count").alias("f")), "words")
    one = F.array("f")
    frequent = words.where(F.col("f") >= LEAST_COUNT).select("key", "lang", "f", F.array("word").alias("words"), one.alias("heads"), one.alias("tails"))
    lengths, levels = [frequent], []
    for _ in range(2, PHRASE_WORDS + 1):
        levels.append(_frequent(lengths[-1]))
        pairs = _count_phrases(docs, levels).groupBy("left", "right").agg(F.sum("count").alias("f"))
        keyed = pairs.where(F.col("f") >= LEAST_COUNT).mapInArrow(_add_keys, "key long, left long, right long, f long")
        lengths.append(stored(_longer(keyed, lengths[-1]), "phrases"))
    phrases = lengths[-1]
    for shorter, longer in zip(lengths[1:-1], lengths[2:], strict=True):
        phrases = phrases.union(_without_contained(shorter, longer))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    ranked = _scored(phrases).withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
    best = ranked.where(F.col("rank") <= per_lang).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    columns = ["lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"]
    return best.where(F.col("rank") <= per_lang).join(sizes, "lang").select(*columns)
