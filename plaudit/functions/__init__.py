"""Column expressions shared by the operators and reports."""

from plaudit.functions.rounding import (
    cents,
    floor_div,
    round1,
    round1_ratio,
    round2_decimal,
    round2_half_up,
    round2_ratio,
    utc_day,
)
from plaudit.functions.weights import severity, severity_of, weight, weight_cents

__all__ = [
    "cents",
    "floor_div",
    "round1",
    "round1_ratio",
    "round2_decimal",
    "round2_half_up",
    "round2_ratio",
    "utc_day",
    "severity",
    "severity_of",
    "weight",
    "weight_cents",
]
