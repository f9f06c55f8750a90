"""Whitening of embedding vectors with eigenvectors refined beyond double precision.

Vectors count as integers, so means and covariances are exact: tasks add up products of
entries centred at the rounded mean, and the rest of the mean is taken off in integers.
The eigenvectors of the covariance start as cheap 32-bit ones. Each refinement step measures
how far they are from orthogonal and from diagonalising the covariance, and corrects both
with matrix products in extended precision, which doubles the number of right digits.
Eigenvalues too close to tell apart form a cluster; the small problem inside it is solved by
itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors multiplied at once.
ROWS = 4096
#: Refinement steps at most; five or six are usual.
STEPS = 30
#: Components with a smaller share of the variance have none but rounding.
LEAST_SHARE = 1e-15

_TOTAL = pa.decimal128(38, 0)


def whiten(vectors: DataFrame, components: int = 16, scale: float = 64.0, offset: int = 1_000_000) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error, a row for each vector and component.

    vectors needs vec_id (long) and embedding. An entry c counts as x = floor(scale * c) + offset.
    Mean and covariance (divisor n) are those of the n distinct vectors. Components are numbered from 1
    by falling variance; one without variance is left out, so equal vectors alone give no rows.

    deviation: n squared times the squared distance from the mean, a decimal without fraction
    whitened: the vector less the mean, along the component, in units of its standard deviation
    explained: the component's share of the variance
    identity_error: the largest difference between the covariance of all whitened components and the identity

    Vectors that are null or hold a null or non-finite entry, or one whose x needs more than 62
    bits, take no part. A shorter vector counts as padded with zeros. Repeated rows are all
    returned; other columns are ignored. The driver holds matrices of the vectors' width.
    """
    limit = 2.0**62 / max(scale, 1.0) - abs(offset)
    usable = f"embedding is not null and forall(embedding, c -> c is not null and not isnan(c) and abs(double(c)) < {limit!r})"
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), "embedding")
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    entries = F.expr(f"transform(embedding, c -> floor(double({scale!r}) * double(c)) + {offset}L)")
    padding = F.array_repeat(F.lit(offset).cast("long"), F.lit(width) - F.size("embedding"))
    rows = rows.select("vec_id", F.concat(entries, padding).alias("x"))
    fit = rows.select("x").distinct().checkpoint()
    n, centre, rest, products = _moments(fit, width)
    axes, shares, error = _axes(n, rest, products, components)
    found = rows.sparkSession.sparkContext.broadcast((n, centre, rest, axes, shares, error))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, centre, rest, axes, shares, error = found.value
        k = len(shares)
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                y = _matrix(part, width) - centre
                whitened = (y - rest.astype(float) / n) @ axes if k else np.zeros((len(y), 0))
                columns = [
                    part.column("vec_id").take(pa.array(np.repeat(np.arange(len(y)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(y))),
                    pa.array(np.full(len(y) * k, n)),
                    _decimals(np.repeat(_deviation(y, n, rest), k)),
                    pa.array(whitened.ravel()),
                    pa.array(np.tile(shares, len(y))),
                    pa.array(np.full(len(y) * k, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return rows.mapInArrow(project, schema)


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, width)


def _decimals(totals: np.ndarray) -> pa.Array:
    return pa.array(totals, _TOTAL) if totals.dtype == object else pa.array(totals, pa.int64()).cast(_TOTAL)


def _moments(fit: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """n, the rounded mean, and exact sums over all rows of what is left of each entry and of all products of two."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, object)
        for batch in batches:
            total += _exact(_matrix(batch, width), batch.num_rows).sum(0).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), _decimals(total)], ["i", "total"])

    n = fit.count()
    sums = np.zeros(width, object)
    for i, total in fit.mapInArrow(add, "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total")).collect():
        sums[i] = int(total)
    centre = np.array([(2 * int(s) + n) // (2 * n) for s in sums], np.int64) if n else np.zeros(width, np.int64)
    i, j = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object)
        for batch in batches:
            x = _matrix(batch, width)
            for y in (x[k : k + ROWS] - centre for k in range(0, len(x), ROWS)):
                largest = int(np.abs(y).max(initial=0))
                y = y.astype(float if largest**2 * ROWS < 2**53 else object)
                product = y.T @ y
                total += product if y.dtype == object else product.astype(np.int64).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), _decimals(total[i, j])], ["i", "j", "total"])

    products = np.zeros((width, width), object)
    for a, b, total in fit.mapInArrow(multiply, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total")).collect():
        products[a, b] = products[b, a] = int(total)
    return n, centre, sums - n * centre.astype(object), products


def _exact(x: np.ndarray, terms: int) -> np.ndarray:
    """`x` as a type that holds any sum of `terms` entries."""
    return x if int(np.abs(x).max(initial=0)) * terms < 2**62 else x.astype(object)


def _deviation(y: np.ndarray, n: int, rest: np.ndarray) -> np.ndarray:
    """Sum over the entries of (n * y - rest) squared, for each row."""
    largest, most = int(np.abs(y).max(initial=0)), max((abs(int(r)) for r in rest), default=0)
    if len(rest) * (n * largest + most) ** 2 < 2**62:
        return ((n * y - rest.astype(np.int64)) ** 2).sum(1)
    if len(rest) * largest * max(largest, most) >= 2**62:
        y = y.astype(object)
    squares, mixed = (y * y).sum(1), (y * rest.astype(y.dtype)).sum(1)
    return n * n * squares.astype(object) - 2 * n * mixed.astype(object) + sum(int(r) ** 2 for r in rest)


def _axes(n: int, rest: np.ndarray, products: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvectors over the root of their eigenvalues, shares of the variance, and the error of the whitened covariance."""
    if not n or not len(rest):
        return np.zeros((len(rest), 0)), np.zeros(0), 0.0
    covariance = (n * products - np.outer(rest, rest)).astype(np.longdouble) / np.longdouble(n) ** 2
    variance, vectors = eigenvectors(covariance)
    total = np.trace(covariance)
    kept = np.flatnonzero(variance > LEAST_SHARE * total)[:components]
    axes = (vectors[:, kept] / np.sqrt(variance[kept])).astype(float)
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(kept))).max(initial=0)
    return axes, (variance[kept] / total).astype(float) if len(kept) else np.zeros(0), float(error)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix in extended precision; largest entries are positive."""
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(len(matrix), np.longdouble), np.eye(len(matrix), dtype=np.longdouble)
    matrix = (matrix / size).astype(np.longdouble)
    norm = np.linalg.norm(matrix.astype(float))
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    before = np.inf
    for _ in range(STEPS):
        values, change, close = _correction(matrix, vectors, norm)
        vectors = vectors + vectors @ change
        moved = _solve_clusters(matrix, vectors, values, close)
        step = float(np.abs(change).max()) + moved
        if step < 1e-17 or before <= step < 1e-7:
            break
        before = step
    vectors = vectors + vectors @ (np.eye(len(matrix), dtype=np.longdouble) - vectors.T @ vectors) / 2
    values = (vectors * (matrix @ vectors)).sum(0)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(vectors))])
    return values[order] * size, vectors * signs


def _correction(matrix: np.ndarray, vectors: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues, the change that mends `vectors` to first order, and which pairs of eigenvalues are too close to tell apart."""
    skew = np.eye(len(matrix), dtype=np.longdouble) - vectors.T @ vectors
    seen = vectors.T @ (matrix @ vectors)
    # Rounding must not tell the halves apart, as small gaps would magnify it.
    skew, seen = (skew + skew.T) / 2, (seen + seen.T) / 2
    values = np.diag(seen) / (1 - np.diag(skew))
    off = np.linalg.norm((seen - np.diag(values)).astype(float)) + norm * np.linalg.norm(skew.astype(float))
    gap = values[None, :] - values[:, None]
    close = np.abs(gap) <= 2 * off
    return values, np.where(close, skew / 2, (seen + values[None, :] * skew) / np.where(close, 1, gap)), close


def _solve_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, close: np.ndarray) -> float:
    """Turn the vectors of each cluster, in place, to the eigenvectors of the problem inside it; returns the largest turn."""
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(~close[order[1:], order[:-1]]) + 1
    largest = 0.0
    for cluster in np.split(order, cuts):
        if len(cluster) == 1:
            continue
        basis = vectors[:, cluster]
        inner = basis.T @ (matrix @ basis) - values[cluster].mean() * (basis.T @ basis)
        spread = np.abs(inner).max()
        if spread > 1e-18:
            turn = np.linalg.eigh(((inner + inner.T) / (2 * spread)).astype(float))[1]
            vectors[:, cluster] = basis @ turn.astype(np.longdouble)
            off = np.abs(inner - np.diag(np.diag(inner))).max()
            largest = max(largest, float(off))
    return largest
