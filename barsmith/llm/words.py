"""Words of many texts as 64-bit hashes, computed on whole arrays of bytes.

A batch of texts becomes one byte array with a separator between texts, so no
word spans two of them. Every word gets a polynomial hash of its bytes, with
A-Z folded to a-z. Equal words have equal hashes everywhere, in every task.
Two different words share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLICE_BYTES = 1 << 20

#: Bytes that separate words: tab to carriage return, and the space.
BLANKS = bytes([*range(0x09, 0x0E), 0x20])
#: Bytes that are not letters, digits or part of a non-ASCII character.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking value for every byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _folded_values() -> np.ndarray:
    values = BYTE_VALUES.copy()
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_FOLDED_VALUES = _folded_values()


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_TABLES = {"powers": _powers(_BASE, 0), "inverse": _powers(_BASE_INVERSE, 0)}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse."""
    if len(_TABLES["powers"]) < n:
        size = max(n, SLICE_BYTES + 1)
        _TABLES.update(powers=_powers(_BASE, size), inverse=_powers(_BASE_INVERSE, size))
    return _TABLES["powers"], _TABLES["inverse"]


@dataclass
class Words:
    """Words of a batch, in order. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``heads`` has a row for each requested length: hashes of the first bytes of
    longer words; shorter words keep their own hash.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    heads: np.ndarray


def _slice_words(data: np.ndarray, is_word: np.ndarray, heads: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_FOLDED_VALUES[data] * powers[: len(data)], out=sums[1:])
    stops = np.stack([ends, *(np.minimum(starts + n, ends) for n in heads)])
    cut = (stops < ends).astype(np.uint64)
    return starts, mix((sums[stops] - sums[starts]) * inverse[starts] + cut)


def hash_words(texts: list[bytes | None], separators: bytes = BLANKS, heads: tuple[int, ...] = ()) -> Words:
    """Hash the words of every text, and their first ``heads`` bytes; null and blank texts have none.

    Works through the bytes in slices cut at a separator, so that temporary
    arrays stay small however long a text is.
    """
    is_word = np.ones(256, dtype=np.int8)
    is_word[list(separators)] = 0
    if separators == NOT_ALPHANUMERIC:
        is_word[ord("A") : ord("Z") + 1] = 1
    texts = [t or b"" for t in texts]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        if end < len(data):
            breaks = np.flatnonzero(is_word[data[at:end]] == 0)
            while not len(breaks):  # one word longer than a slice
                end = min(end + SLICE_BYTES, len(data))
                breaks = np.flatnonzero(is_word[data[at:end]] == 0)
            end = at + int(breaks[-1]) + 1
        found, values = _slice_words(data[at:end], is_word, heads)
        starts.append(found + at)
        hashes.append(values)
        at = end
    hashed = np.concatenate([np.zeros((len(heads) + 1, 0), np.uint64), *hashes], axis=1)
    places = np.searchsorted(np.concatenate([np.zeros(0, np.int64), *starts]), offsets)
    return Words(hashed[0], places, hashed[1:])


def word_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` words; element ``i`` covers words ``i`` to ``i + n - 1``."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    grams = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        grams *= _BASE
        grams += hashes[i : i + count]
    return mix(grams + np.uint64(n))


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """The sorted distinct ``n``-word shingles of every text.

    A text with fewer words has its whole sequence as the only shingle; a text
    without words has none.
    """
    grams = word_grams(words.hashes, n)
    sets = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - start >= n:
            sets.append(np.unique(grams[start : end - n + 1]))
        else:
            sets.append(word_grams(words.hashes[start:end], max(int(end - start), 1)))
    return sets
