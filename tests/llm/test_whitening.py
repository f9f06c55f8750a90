"""Whitened vectors against exact fractions and double-precision solvers, on small made-up vectors with odd ones among them."""

from __future__ import annotations

from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from plaudit.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def integers(vector, width):
    return [floor(64 * float(c)) + 1_000_000 for c in vector] + [1_000_000] * (width - len(vector))


def test_whitened_vectors(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(60, 5)) * [3, 2, 1, 1, 0.5] + 7).astype(np.float32).tolist()
    vectors += vectors[:20] + [None, [1.0, None, 2.0, 3.0, 4.0], [nan] * 5, [inf] * 5, [1e30] * 5, [], [7.5, 7.25]]
    rows = [(i // 2 if i < 4 else None if i == 9 else i, v, "clash") for i, v in enumerate(vectors)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components=4).collect()

    used = [(r[0], integers(r[1], 5)) for r in rows if r[1] is not None and all(c is not None and abs(c) < 1e29 for c in r[1])]
    fit = sorted({tuple(x) for _, x in used})
    n, sums = len(fit), [sum(x) for x in zip(*fit, strict=True)]
    exact = [[sum((x[i] - Fraction(sums[i], n)) * (x[j] - Fraction(sums[j], n)) for x in fit) / n for j in range(5)] for i in range(5)]
    covariance = np.array([[float(c) for c in row] for row in exact])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]

    assert len(got) == 4 * len(used) and {r.n for r in got} == {n}
    expected = {}
    for vec_id, x in used:
        deviation = sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True))
        whitened = (np.array([float(a - Fraction(s, n)) for a, s in zip(x, sums, strict=True)]) @ axes)[:4] / np.sqrt(values[:4])
        for k in range(4):
            expected.setdefault((vec_id, k + 1), []).append((deviation, abs(whitened[k])))
    found = {}
    for r in got:
        found.setdefault((r.vec_id, r.component), []).append((int(r.deviation), abs(r.whitened)))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-12)
        assert r.identity_error < 1e-12
    assert found.keys() == expected.keys()
    for key, pairs in expected.items():
        assert [p[0] for p in sorted(found[key])] == [p[0] for p in sorted(pairs)]
        assert [p[1] for p in sorted(found[key])] == pytest.approx([p[1] for p in sorted(pairs)], abs=1e-10)
    # The same axis for all rows: whitened components of the distinct vectors have unit covariance, signs included.
    signed = {}
    for r in got:
        signed.setdefault(r.vec_id, {})[r.component] = r.whitened
    once = {tuple(x): vec_id for vec_id, x in used if [v for v, _ in used].count(vec_id) == 1}
    assert len(once) >= n - 2
    table = np.array([[signed[i][k] for k in range(1, 5)] for i in once.values()])
    assert np.abs(table.T @ table / n - np.eye(4)).max() < 0.2


def test_exact_far_from_zero(spark):
    """Entries of many bits, whose squares no 64-bit number holds."""
    rows = [(1, [2.0**40, 0.0]), (2, [0.0, 1.0]), (3, [-(2.0**40), 2.0])]
    got = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert int(got[1, 1].deviation) == (3 * 2**46) ** 2 + (3 * 64) ** 2
    assert abs(got[1, 1].whitened) == pytest.approx(1.5**0.5, rel=1e-12)


def test_without_variance(spark):
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(equal).count() == 0 and whiten(equal.limit(0)).count() == 0


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0], [1, 1, 1, 0.5, 0.5, 0.1], [1, 1 + 1e-9, 1 + 2e-9, 0.5, 0.3, 0], np.linspace(1, 2, 40)])
def test_clustered_eigenvalues(values):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):
        axes = axes + axes @ (np.eye(len(values)) - axes.T @ axes) / 2
    matrix = axes @ np.diag(np.array(values, np.longdouble)) @ axes.T
    found, vectors = eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - np.sort(np.array(values, np.longdouble))[::-1]).max() < 1e-17
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-17
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-17
