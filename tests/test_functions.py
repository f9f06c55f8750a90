"""Exact rounding, weights and severity on small vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plaudit.functions import round1, round1_ratio, round2_decimal, round2_ratio, severity, weight


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_round2_of_ratios_ties_go_up(spark):
    # 201/200 = 1.005 exactly, a tie, which goes up; -25/200 = -0.125 goes up to -0.12.
    rows = [(201, 200), (-25, 200), (1, 3), (2, 3), (-1, 3), (0, 5), (7, 0), (10**15, 7)]
    got = _one(spark, round2_ratio(F.col("a"), F.col("b")), "a long, b long", rows)
    assert got == [1.01, -0.12, 0.33, 0.67, -0.33, 0.0, None, 14285714285714286 / 100]


def test_round2_of_decimal_values(spark):
    rows = [("1.005",), ("-0.125",), ("19.994",), ("19.995",), ("2.675",)]
    got = _one(spark, round2_decimal(F.col("x").cast("decimal(20,6)")), "x string", rows)
    assert got == [1.01, -0.12, 19.99, 20.0, 2.68]


def test_round1_half_away_from_zero(spark):
    got = _one(spark, round1(F.col("x")), "x double", [(2.55,), (-2.55,), (0.05,), (20.0,), (None,)])
    assert got == [2.6, -2.6, 0.1, 20.0, None]
    got = _one(spark, round1_ratio(F.col("a"), F.col("b")), "a long, b long", [(5, 100), (-5, 100), (1, 3), (3, 0)])
    assert got == [0.1, -0.1, 0.3, None]


@pytest.mark.parametrize(
    "verified,reputation,expected",
    [(True, 0, 1.5), (True, 7, 2.55), (True, 10, 3.0), (False, 0, 0.5), (False, 7, 0.85), (False, 10, 1.0),
     (False, -3, 0.35), (True, -20, -1.5), (True, 250, 39.0)],
)
def test_weight(spark, verified, reputation, expected):
    got = _one(spark, weight(F.col("v"), F.col("r")), "v boolean, r int", [(verified, reputation)])
    assert got == [expected]


def test_severity_cutoffs(spark):
    rows = [(50.0,), (49.99,), (40.0,), (39.99,), (20.0,), (19.99,), (None,)]
    got = _one(spark, severity(F.col("d")), "d double", rows)
    assert got == ["CRITICAL", "HIGH", "HIGH", "MEDIUM", "MEDIUM", "LOW", None]
