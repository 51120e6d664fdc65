"""Whitening of vectors along their principal directions, from a bidiagonal form.

The centred rows are never multiplied with themselves, which would square their rounding
errors. Instead each task reduces its rows, block after block, to the small triangle R of a
QR factorisation, and triangles are joined in the same way until one is left. Householder
reflections turn it into a bidiagonal matrix. Its singular values come from the
differential qd algorithm with shifts, and the directions from twisted factorisations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.nearest import matrix

#: Tasks that join the triangles of all others; each sends one to the driver.
JOINING_TASKS = 16

EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """Centre and directions of a table of vectors.

    ``sums`` has the sum of the ``count`` vectors, ``directions`` one unit column for each
    component, ``variances`` the variance along each, and ``share`` that of the total.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    share: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows, one column for each component."""
        centred = (self.count * rows - self.sums) / self.count
        return centred @ self.directions / np.sqrt(self.variances)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B in r = U B V', and V, by Householder reflections."""
    a, size = r.copy(), len(r)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        return u / (np.linalg.norm(u) or 1.0)

    for k in range(size):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k + 2 < size:
            u = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix without zeros, largest first, each to high relative accuracy.

    Each pass takes a shift off all values. A shift above the smallest value shows as a
    negative entry, and the pass is done again with a smaller one.
    """
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    found, shifted, least = [], 0.0, 0.0
    while q:
        n = len(q)
        if n == 1 or e[-1] <= EPS**2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[:-1]
            least = 0.0
            continue
        shift = least
        while True:
            d, new_q, new_e = q[0] - shift, [], []
            least = d
            for k in range(n - 1):
                new_q.append(d + e[k])
                ratio = q[k + 1] / new_q[-1] if new_q[-1] > 0 else -1.0
                new_e.append(e[k] * ratio)
                d = d * ratio - shift
                least = min(least, d)
                if least < 0:
                    break
            if least >= 0:
                break
            shift = shift / 4 if shift > EPS * (shifted + q[-1]) else 0.0
        q, e, shifted = [*new_q, d], new_e, shifted + shift
        # The last entry exceeds the smallest value by no more than its coupling to the one above.
        least = max(0.0, least - np.sqrt(e[-1] * q[-1])) if e[-1] < q[-1] else 0.0
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Unit right singular vector of a bidiagonal matrix for a squared singular value.

    Factorisations from the top and from the bottom meet where they leave the smallest
    remainder; from there the vector follows in both directions by products alone.
    """
    n, pivot, step = len(diagonal), diagonal**2, upper / diagonal[:-1]
    tiny = EPS**2 * pivot.max()
    down, up = np.empty(n), np.empty(n)
    lower, higher = np.empty(n - 1), np.empty(n - 1)
    down[0], up[-1] = -value, pivot[-1] - value
    for k in range(n - 1):
        d = down[k] + pivot[k] or tiny
        lower[k] = pivot[k] * step[k] / d
        down[k + 1] = lower[k] * step[k] * down[k] - value
    rest = np.empty(n)
    rest[-1] = down[-1] + pivot[-1]
    for k in range(n - 2, -1, -1):
        ratio = pivot[k] / (pivot[k] * step[k] ** 2 + up[k + 1] or tiny)
        higher[k] = step[k] * ratio
        rest[k] = down[k] + ratio * up[k + 1]
        up[k] = ratio * up[k + 1] - value
    twist = int(np.abs(rest).argmin())
    z = np.zeros(n)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -lower[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -higher[k] * z[k]
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of r and their right singular vectors as columns; zero values are left out."""
    diagonal, upper, v = bidiagonal(r)
    norm = np.linalg.norm(r)
    diagonal = np.where(np.abs(diagonal) < EPS * norm, EPS * norm, diagonal)
    # Where the upper diagonal vanishes, the matrix falls into parts; equal values lie in different ones.
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= 64 * EPS * norm) + 1).tolist(), len(diagonal)]
    found = []
    for a, b in zip(cuts, cuts[1:]):
        for value in squared_singular_values(diagonal[a:b], upper[a : b - 1])[:components]:
            if value > (64 * EPS * norm) ** 2:
                found.append((value, a, b))
    found = sorted(found, key=lambda f: (-f[0], f[1]))[:components]
    vectors = np.zeros((len(r), len(found)))
    for k, (value, a, b) in enumerate(found):
        vectors[a:b, k] = twisted_vector(diagonal[a:b], upper[a : b - 1], value)
        for other in vectors[:, :k].T:  # neighbours with nearly the same value aren't quite orthogonal
            vectors[:, k] -= (other @ vectors[:, k]) * other
        vectors[:, k] /= np.linalg.norm(vectors[:, k])
    return np.array([f[0] for f in found]), v @ vectors


def _reduce(column: str, prepare):
    """One triangle for each task: the rows' QR factor, block after block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            if batch.num_rows:
                rows = prepare(matrix(batch[column]))
                r = np.linalg.qr(rows if r is None else np.concatenate([r, rows]), mode="r")
        if r is not None:
            yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], names=["r"])

    return run


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 8) -> Whitening | None:
    """The ``components`` directions of largest variance of a column of vectors (array of double), or None without rows.

    The vectors must have one length and no nulls; repeated ones count each time. Directions without
    variance are left out, so there can be fewer. Sums are exact for whole numbers whose sum
    stays below 2^53.
    """
    first = vectors.select(F.size(column).alias("size")).first()
    if first is None:
        return None
    each = [F.sum(F.col(column)[k]).alias(f"s{k}") for k in range(first["size"])]
    count, *sums = vectors.agg(F.count("*"), *each).first()
    sums = np.array(sums, float)
    triangles = vectors.select(column).mapInArrow(_reduce(column, lambda x: (count * x - sums) / count), "r array<double>")
    triangles = triangles.repartition(JOINING_TASKS).mapInArrow(_reduce("r", lambda x: x), "r array<double>")
    rows = np.array([r.r for r in triangles.collect()])
    r = np.zeros((len(sums), len(sums)))
    joined = np.linalg.qr(rows, mode="r")
    r[: len(joined)] = joined
    values, directions = principal_directions(r, components)
    total = (r**2).sum()
    return Whitening(count, sums, directions, values / count, values / (total or 1.0))


def whiten(spark: SparkSession, fitted: Whitening, vector: Column) -> Column:
    """The whitened components of each vector (array of double)."""
    sent = spark.sparkContext.broadcast(fitted)

    @F.arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.float64()))
        return pa.array(list(sent.value.apply(matrix(vectors))), pa.list_(pa.float64()))

    return apply(vector)


def identity_error(whitened: DataFrame, column: str, components: int) -> float:
    """Largest absolute entry of the covariance of whitened vectors minus the identity, measured on all rows."""
    x = F.col(column)
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    means = whitened.agg(*[F.avg(x[i]) for i in range(components)]).first()
    off = whitened.agg(*[F.avg((x[i] - means[i]) * (x[j] - means[j])) for i, j in pairs]).first()
    return max((abs(c - (i == j)) for c, (i, j) in zip(off, pairs)), default=0.0)
