"""Whiten embeddings with components computed from exact integers.

Vector entries are rounded down to a grid of 1/64. The scatter matrix of the
distinct grid vectors is then a matrix of integers, and its eigenvalues are the
roots of an integer polynomial:

1. Each task adds up products of entries without rounding; Spark adds up the
   tasks' sums.
2. The characteristic polynomial is computed modulo many primes, each by a
   reduction to Hessenberg form, and put together by Chinese remaindering. The
   primes are dealt out to tasks.
3. All roots of the polynomial are real, so the signs of its shifted
   coefficients count the roots above any number (Descartes). Bisection
   isolates the largest roots and narrows them to ``ROOT_BITS`` binary places.
4. Inverse iteration in fixed-point arithmetic finds each root's null space.

Only sums whose number depends on the vectors' length reach the driver, never
vectors. The driver's work does not grow with the number of rows.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import batch, row_schema, stored

GRID = 64
COMPONENTS = 16
ROOT_BITS = 128
#: Binary places of the fixed-point numbers of the inverse iteration, beyond those of the roots.
GUARD_BITS = 128
#: Entries are cut into limbs of so many bits, whose products a double adds up exactly over ``SUM_ROWS`` rows.
LIMB_BITS = 20
SUM_ROWS = 1 << 12
PART_BITS = 60
#: Grid entries from here on cannot be told apart from their neighbours by a double.
LARGEST = 1 << 53


@dataclass(frozen=True)
class Whitening:
    """Fitted components: one row of ``vectors`` for each, by falling eigenvalue."""

    n: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray


def grid_vector(vector: str) -> Column:
    """Entries of an array column as whole steps of 1/64; null for arrays that cannot be used.

    Those are null, empty, or hold an entry that is null, not finite, or 2**47 or more from zero.
    """
    usable = lambda e: F.coalesce(F.abs(e.cast("double")) < LARGEST // GRID, F.lit(False))
    steps = F.transform(vector, lambda e: F.floor(e.cast("double") * GRID).cast("long"))
    return F.when(F.forall(vector, usable) & (F.size(vector) > 0), steps)


def _matrix(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` as Python integers."""
    limbs = []
    while not limbs or np.any(rows):
        low = np.where(np.abs(rows) < 1 << LIMB_BITS, rows, rows & ((1 << LIMB_BITS) - 1))
        limbs.append(low.astype(np.float64))
        rows = (rows - low) >> LIMB_BITS
    total = 0
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total = total + (a.T @ b).astype(np.int64).astype(object) * (1 << LIMB_BITS * (i + j))
    return total


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of entries, with a constant 1 put before each vector."""
    total = None
    for rows in batches:
        x = _matrix(rows.column("x")) if len(rows) else np.zeros((0, 0), np.int64)
        x = np.column_stack([np.ones(len(x), np.int64), x])
        for start in range(0, len(x), SUM_ROWS):
            part = _exact_products(x[start : start + SUM_ROWS])
            total = part if total is None else total + part
    if total is None:
        return
    values = total[np.tril_indices(len(total))]
    place, power = np.arange(len(values)), 0
    while len(values):
        digits = np.array([abs(v) % (1 << PART_BITS) * (1 if v > 0 else -1) for v in values], dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array([power] * len(place), pa.int64()), pa.array(digits)], ["place", "power", "digits"])
        values = np.array([(abs(v) >> PART_BITS) * (1 if v > 0 else -1) for v in values], dtype=object)
        left = values.astype(bool)
        place, values, power = place[left], values[left], power + PART_BITS


def _scatter(fit: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums, and the scatter matrix times their number."""
    parts = fit.mapInArrow(_sum_products, "place long, power long, digits long")
    totals: dict[int, int] = {}
    for r in parts.groupBy("place", "power").agg(F.sum(F.col("digits").cast("decimal(38,0)")).alias("digits")).toLocalIterator():
        totals[r.place] = totals.get(r.place, 0) + (int(r.digits) << r.power)
    if not totals:
        return 0, [], np.zeros((0, 0), object)
    size = isqrt(2 * len(totals))
    products = np.zeros((size, size), dtype=object)
    for place, (i, j) in enumerate(zip(*np.tril_indices(size), strict=True)):
        products[i, j] = products[j, i] = totals[place]
    n, sums = products[0, 0], products[0, 1:]
    return n, list(sums), n * products[1:, 1:] - np.outer(sums, sums)


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, constant first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), dtype=np.int64)
    found[0, 0] = 1
    for k in range(size):
        # Expand the leading minor of size k + 1 along its last column.
        weights, run = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * run % p
            run = run * int(h[i, i - 1]) % p if i else run
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (found[: k + 1] * weights[:, None] % p).sum(axis=0)) % p
    return found[size]


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 2**31."""
    twos = ((n - 1) & -(n - 1)).bit_length() - 1
    return all(
        pow(base, (n - 1) >> twos, n) == 1 or any(pow(base, (n - 1) >> s, n) == n - 1 for s in range(1, twos + 1))
        for base in (2, 3, 5, 7)
    )


def _primes(bits: int) -> list[int]:
    """Primes below 2**31 whose product exceeds 2**bits."""
    found, candidate = [], (1 << 31) - 1
    while 30 * len(found) <= bits:
        if _is_prime(candidate):
            found.append(candidate)
        candidate -= 2
    return found


def _characteristic_polynomial(fit: DataFrame, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of the characteristic polynomial, constant first."""
    size, trace = len(matrix), int(np.trace(matrix))
    # No coefficient exceeds that of a matrix with all eigenvalues equal (Maclaurin).
    largest = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = _primes(largest.bit_length() + 1)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column("id").to_pylist()
            found = [polynomial_modulo(matrix, primes[i]) for i in ids]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "residues"])

    spark = fit.sparkSession
    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(primes), 1, tasks).mapInArrow(residues, "id long, residues array<long>").collect()
    product, total = 1, [0] * (size + 1)
    for p in primes:
        product *= p
    for r in rows:
        rest = product // primes[r.id]
        unit = rest * pow(rest, -1, primes[r.id])
        total = [t + c * unit for t, c in zip(total, r.residues, strict=True)]
    centred = [t % product for t in total]
    return [t - product if 2 * t > product else t for t in centred]


def _roots_above(polynomial: list[int], x: int) -> int:
    """Number of roots above ``x``, each as often as it occurs, where all roots are real."""
    shifted = list(polynomial)
    for start in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, start - 1, -1):
            shifted[i] += x * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _is_negative(polynomial: list[int], x: int) -> bool:
    value = 0
    for c in reversed(polynomial):
        value = value * x + c
    return value < 0


def largest_roots(polynomial: list[int], most: int) -> list[tuple[int, int]]:
    """The largest positive roots in units of 2**-ROOT_BITS, with how often each occurs.

    Roots that agree in all those places count as one.
    """
    size = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (size - i) for i, c in enumerate(polynomial)]
    top = (2 + max(abs(c) for c in polynomial[-2:])) << ROOT_BITS
    found, wanted = [], min(most, _roots_above(scaled, 0))
    spans = [(0, top, _roots_above(scaled, 0), 0)]  # from, to, roots above each end
    while wanted > 0:
        low, high, above_low, above_high = spans.pop()
        count = above_low - above_high
        if count == 0:
            continue
        if count > 1 and high - low > 1:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
            continue
        while high - low > 1:  # a single root: the polynomial is negative wherever an odd number of roots lies above
            middle = (low + high) // 2
            low, high = (low, middle) if _is_negative(scaled, middle) == (above_high % 2 == 1) else (middle, high)
        found.append((high, count))
        wanted -= count
    return found


def null_vectors(matrix: np.ndarray, root: int, count: int) -> list[np.ndarray]:
    """Unit vectors that span the null space of ``matrix - root``, in double precision."""
    bits = ROOT_BITS + GUARD_BITS
    size = len(matrix)
    m = matrix * (1 << bits)
    m[np.diag_indices(size)] -= root << GUARD_BITS
    order = np.arange(size)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(m[k:, k])))
        m[[k, pivot]], order[[k, pivot]] = m[[pivot, k]], order[[pivot, k]]
        m[k, k] = m[k, k] or 1
        m[k + 1 :, k] = (m[k + 1 :, k] << bits) // m[k, k]
        m[k + 1 :, k + 1 :] -= np.outer(m[k + 1 :, k], m[k, k + 1 :]) >> bits
    draw, found = random.Random(size), []
    while len(found) < count:
        v = np.array([draw.getrandbits(bits) - (1 << bits - 1) for _ in range(size)], dtype=object)
        for _ in range(3):
            v = v[order]
            for k in range(size):
                v[k] -= int(m[k, :k] @ v[:k]) >> bits if k else 0
            for k in range(size - 1, -1, -1):
                v[k] = ((v[k] - (int(m[k, k + 1 :] @ v[k + 1 :]) >> bits if k + 1 < size else 0)) << bits) // m[k, k]
            for other in found:
                v = v - (other * (int(other @ v) >> bits) >> bits)
            v = (v << bits) // isqrt(int(v @ v))
        found.append(v)
    return [np.array([int(x) / (1 << bits) for x in v]) for v in found]


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit components to the vectors of ``fit`` (``x`` array of longs, all of one length).

    Directions without variance cannot be whitened and give no component.
    Returns None without vectors.
    """
    n, sums, scatter = _scatter(fit)
    if not n:
        return None
    trace = int(np.trace(scatter))
    values, vectors = [], []
    if trace:
        for root, count in largest_roots(_characteristic_polynomial(fit, scatter), components):
            values += [root] * count
            vectors += null_vectors(scatter, root, count)
    scale = 1 << ROOT_BITS
    return Whitening(
        n,
        tuple(sums),
        np.array([v / (scale * n * n) for v in values[:components]]),
        np.array(vectors[:components]).reshape(-1, len(sums)),
        np.array([v / (scale * trace) for v in values[:components]]),
    )


def _centred(x: np.ndarray, model: Whitening) -> np.ndarray:
    """``n * x - sums``, as 64-bit integers where their squares add up within 63 bits, else as Python integers."""
    widest = model.n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
    kind = np.int64 if widest * widest * len(model.sums) < 1 << 63 else object
    return x.astype(kind) * model.n - np.array(model.sums, dtype=kind)


def _whitened(centred: np.ndarray, model: Whitening) -> np.ndarray:
    return (centred / model.n).astype(np.float64) @ model.vectors.T / np.sqrt(model.eigenvalues)


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest distance of the whitened vectors' covariance from the identity, measured over all of ``fit``."""
    size = len(model.eigenvalues)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for rows in batches:
            if len(rows):
                w = _whitened(_centred(_matrix(rows.column("x")), model), model)
                w = np.column_stack([np.ones(len(w)), w])
                total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = fit.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros((size + 1) ** 2)
    for r in sums.collect():
        total[r.place] = r.total / model.n
    total = total.reshape(size + 1, size + 1)
    covariance = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(rows: DataFrame, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Whiten the array column ``vector``.

    Returns a row for each input row with a usable vector (see
    ``grid_vector``): the input's columns as ``row``, ``n`` (distinct vectors
    in the fit), ``deviation`` (squared distance of n times the vector from the
    sums, exact; null beyond the range of a long), ``whitened`` and
    ``explained`` (a value for each component) and ``identity_error``.

    Equal vectors count once in the fit and are whitened as often as they
    occur. Where lengths differ, the most frequent length among distinct
    vectors is used (the longer one of two) and others are left out. A table
    without usable vectors gives no rows; one distinct vector gives rows
    without components.
    """
    gridded = rows.select(F.struct(*rows.columns).alias("row"), grid_vector(vector).alias("x")).where("x is not null")
    fit = stored(gridded.select("x").distinct(), "distinct-vectors")
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    length = lengths[0]["length"] if lengths else 0
    fit, gridded = fit.where(F.size("x") == length), gridded.where(F.size("x") == length)
    model = fit_whitening(fit, components)
    error = identity_error(fit, model) if model else 0.0
    schema = row_schema(gridded, "n long, deviation long, whitened array<double>, explained array<double>, identity_error double")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            if not len(found):
                continue
            centred = _centred(_matrix(found.column("x")), model)
            squares = (centred**2).sum(axis=1)
            yield batch(
                found.column("row"),
                n=pa.array([model.n] * len(found), pa.int64()),
                deviation=pa.array([int(s) if s < 1 << 63 else None for s in squares], pa.int64()),
                whitened=pa.array(list(_whitened(centred, model)), pa.list_(pa.float64())),
                explained=pa.array([model.explained] * len(found), pa.list_(pa.float64())),
                identity_error=pa.array([error] * len(found), pa.float64()),
            )

    return gridded.mapInArrow(apply, schema)
