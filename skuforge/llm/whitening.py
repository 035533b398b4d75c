"""Whiten embeddings along their main components, found from an exact characteristic polynomial.

Vectors are put on a grid of whole numbers, so their scatter matrix has no rounding error:

1. Spark adds up the products of all entries over the distinct vectors, as whole numbers.
2. For each of many primes a task reduces the scatter matrix to Hessenberg form and reads off its
   characteristic polynomial. Chinese remaindering joins the residues to the exact coefficients.
3. All roots are real, so the signs of the polynomial moved to a point tell how many roots lie
   above it. Bisection isolates the largest roots to ``ROOT_BITS`` bits.
4. Inverse iteration in long decimals finds the null space of the matrix less each root.

What reaches the driver depends on the number of dimensions only, not on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import accumulate
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 4
GRID = 256
ROOT_BITS = 110
DIGITS = 120
LARGEST_PRIME = 2**31 - 1
LIMB = 1 << 50
LONGEST = 2**63 - 1


@dataclass
class Whitening:
    """Count and sums of the fitted vectors, and per component its scaled direction, its share of
    the variance; ``identity_error`` tells how far the whitened covariance is from the identity."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]
    identity_error: float


def grid_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``, the vector on the grid. Drops rows whose vector is null, empty or has an entry
    that is null or not finite, and those of another length than most vectors (the longest of
    equally frequent lengths stays)."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = table.where(F.coalesce(finite, F.lit(False)) & (F.size(column) > 0))
    lengths = usable.groupBy(F.size(column).alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    on_grid = F.transform(column, lambda c: F.floor(c.cast("double") * GRID).cast("long"))
    return usable.where(F.size(column) == (usual["size"] if usual else 0)).withColumn("x", on_grid)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of entries, with a 1 put before each vector.

    A float product is exact below 2**53, so larger entries are multiplied as Python integers.
    """
    total = None
    for batch in batches:
        if not len(batch):
            continue
        x = _matrix(batch.column(0))
        rows = np.concatenate((np.ones((len(x), 1), np.int64), x), axis=1)
        largest = max(abs(int(rows.min())), abs(int(rows.max())))
        exact = rows.astype(np.float64 if largest**2 * len(rows) < 2**53 else object)
        product = exact.T @ exact
        product = (product.astype(np.int64) if product.dtype != object else product).astype(object)
        total = product if total is None else total + product
    if total is None:
        return
    i, j = np.triu_indices(len(total))
    limbs = [divmod(int(value), LIMB) for value in total[i, j]]
    whole = pa.decimal128(38, 0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array([Decimal(v[k]) for v in limbs], whole) for k in (0, 1))],
        ["i", "j", "high", "low"],
    )


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and ``n * n`` times the covariance of the vectors ``x``, all exact integers."""
    parts = vectors.select("x").mapInArrow(_products, "i int, j int, high decimal(38,0), low decimal(38,0)")
    sums = parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    if not sums:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    total = np.zeros([max(row.i for row in sums) + 1] * 2, object)
    for row in sums:
        total[row.i, row.j] = total[row.j, row.i] = int(row.high) * LIMB + int(row.low)
    n, s = total[0, 0], total[0, 1:]
    return n, s, n * total[1:, 1:] - np.outer(s, s)


def primes_below(top: int, bits: int) -> list[int]:
    """The largest primes up to ``top`` whose product has more than ``bits`` bits."""
    sieve = np.ones(isqrt(top) + 1, bool)
    sieve[:2] = False
    for i in range(2, isqrt(len(sieve)) + 1):
        sieve[i * i :: i] &= not sieve[i]
    small, found, candidate = np.flatnonzero(sieve), [], top - 1 + top % 2
    while bits > 0:
        if (candidate % small).all():
            found.append(candidate)
            bits -= candidate.bit_length() - 1
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo a prime below 2**31, from the constant term up."""
    h = np.array(matrix % p, np.int64)
    d = len(h)
    for k in range(d - 2):
        filled = np.flatnonzero(h[k + 1 :, k])
        if not len(filled):
            continue
        pivot = k + 1 + int(filled[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % p) % p
        # The inverse step on the columns keeps the matrix similar to the first one.
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(axis=1)) % p
    minors = np.zeros((d + 1, d + 1), np.int64)
    minors[0, 0] = 1
    for k in range(d):
        minors[k + 1, 1:] = minors[k, :-1]
        below = 1
        for i in range(k, -1, -1):
            minors[k + 1] = (minors[k + 1] - int(h[i, k]) * below % p * minors[i]) % p
            below = below * int(h[i, i - 1]) % p
    return minors[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t - matrix) of a positive semidefinite matrix of integers."""
    d = len(matrix)
    # No coefficient exceeds the product of (1 + root), which is largest for equal roots.
    bits = d * (int(sum(matrix.diagonal())) // d + 2).bit_length() + 2

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "residues": [polynomial_modulo(matrix, int(p)) for p in batch["p"]]})

    primes = spark.createDataFrame([(p,) for p in primes_below(LARGEST_PRIME, bits)], "p long")
    value, product = np.zeros(d + 1, object), 1
    for row in primes.mapInPandas(residues, "p long, residues array<long>").collect():
        step = (np.array(row.residues, object) - value) * pow(product, -1, row.p) % row.p
        value, product = value + product * step, product * row.p
    return [int(v) - product if 2 * v > product else int(v) for v in value]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots, all real, exceed ``x`` >= 0: sign changes of the polynomial moved there."""
    moved = list(polynomial)
    if x:
        power = 1
        for k in range(len(moved)):
            moved[k] *= power
            power *= x
        moved.reverse()
        # Adding up moves the polynomial by one, which is x in the old scale.
        for k in range(len(moved) - 1, 0, -1):
            moved[: k + 1] = accumulate(moved[: k + 1])
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest positive roots, repeated ones as often as they occur."""
    degree, roots = len(polynomial) - 1, []
    with localcontext() as context:
        context.prec = DIGITS
        for k in range(1, min(count, roots_above(polynomial, 0)) + 1):
            low, high, scaled, shift = 0, -polynomial[-2] + 1, polynomial, 0
            while True:
                while high - low > 1:
                    middle = (low + high) // 2
                    if roots_above(scaled, middle) >= k:
                        low = middle
                    else:
                        high = middle
                if low.bit_length() >= ROOT_BITS:
                    break
                finer = ROOT_BITS - low.bit_length() + 1
                scaled = [c << finer * (degree - i) for i, c in enumerate(scaled)]
                low, high, shift = low << finer, high << finer, shift + finer
            roots.append((Decimal(2 * low + 1)) / (Decimal(2) ** (shift + 1)))
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a nearly singular system by elimination with row pivots."""
    a = np.concatenate((matrix, right[:, None]), axis=1)
    tiny = max(abs(v) for v in matrix.flat) * Decimal(10) ** (20 - DIGITS)
    for k in range(len(a)):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] if abs(a[k, k]) > tiny else tiny
        a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    x = a[:, -1]
    for k in range(len(a) - 1, -1, -1):
        x[k] = (x[k] - a[k, k + 1 : -1] @ x[k + 1 :] if k + 1 < len(a) else x[k]) / a[k, k]
    return x


def null_vectors(matrix: np.ndarray, roots: list[Decimal]) -> list[np.ndarray]:
    """A unit eigenvector for each root, at right angles to those before it."""
    exact = np.vectorize(Decimal, otypes=[object])(matrix)
    found: list[np.ndarray] = []
    start = np.random.default_rng(0).integers(1, 1000, (len(roots), len(matrix)))
    for root, first in zip(roots, start):
        vector = np.array([Decimal(int(v)) for v in first], object)
        shifted = exact - np.diag([root] * len(exact))
        for _ in range(2):
            vector = _solve(shifted, vector)
            for _ in range(2):
                for other in found:
                    vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
        found.append(vector)
    return found


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on each distinct vector ``x`` once. Directions without variance give no component."""
    n, sums, matrix = scatter(vectors.select("x").distinct())
    if not n or not any(matrix.diagonal()):
        return Whitening(n, list(sums), np.zeros((len(sums), 0)), [], 0.0)
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components)
    with localcontext() as context:
        context.prec = DIGITS
        found = null_vectors(matrix, roots)
        # The matrix is n * n times the covariance.
        scaled = np.array([[float(c * n / root.sqrt()) for c in v] for v, root in zip(found, roots)])
        used = np.vectorize(Decimal, otypes=[object])(scaled)
        covariance = used @ matrix @ used.T / Decimal(n) ** 2
        error = max(abs(v) for v in (covariance - np.diag([Decimal(1)] * len(roots))).flat)
        explained = [float(root / int(sum(matrix.diagonal()))) for root in roots]
    return Whitening(n, list(sums), scaled.T, explained, float(error))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of squares of ``n * x - sums`` per row; null where it does not fit a long."""
    largest = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums))
    if largest**2 * x.shape[1] <= LONGEST:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [int(v) if v <= LONGEST else None for v in exact]


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """One row per vector ``x`` and component: its whitened value and its distance from the mean."""
    count = len(model.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array([s / model.n for s in model.sums])
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = _matrix(batch.column(1))
            rows = np.repeat(np.arange(len(x)), count)
            deviation = pa.array(_deviations(x, model.n, model.sums), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), model.n, np.int64)),
                    deviation.take(pa.array(rows)),
                    pa.array(((x - mean) @ model.directions).ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(len(rows), model.identity_error)),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, "x").mapInArrow(
        project,
        f"{key} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
