"""Reviewer-credibility weight and severity grading as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.settings import DetectorSettings, WeightSettings


def _dec(text: str) -> Column:
    return F.lit(text).cast("decimal(20,10)")


def weight_cents(verified: Column, reputation: Column, settings: WeightSettings = WeightSettings()) -> Column:
    """The weight in exact hundredths (a long).

    ``round2(f * (1 + per_point * reputation))`` computed in decimals, where
    ``f`` is the verified or unverified factor. Reputations outside 0-10 are
    used as given, so weights can be zero or negative.
    """
    factor = F.when(verified, _dec(settings.verified_factor)).otherwise(_dec(settings.unverified_factor))
    raw = factor * (F.lit(1).cast("decimal(20,10)") + _dec(settings.per_point) * reputation.cast("decimal(20,0)"))
    return F.floor(raw * 100 + F.lit(0.5).cast("decimal(2,1)")).cast("long")


def weight(verified: Column, reputation: Column, settings: WeightSettings = WeightSettings()) -> Column:
    """The weight as the double nearest to its exact 2-decimal value."""
    return weight_cents(verified, reputation, settings).cast("double") / 100.0


def severity(drop: Column, settings: DetectorSettings = DetectorSettings()) -> Column:
    """Grade a drop percentage; a null drop gives null."""
    return (
        F.when(drop.isNull(), F.lit(None).cast("string"))
        .when(drop >= float(settings.critical), "CRITICAL")
        .when(drop >= float(settings.high), "HIGH")
        .when(drop >= float(settings.medium), "MEDIUM")
        .otherwise("LOW")
    )


def severity_of(drop: float | None, settings: DetectorSettings = DetectorSettings()) -> str | None:
    """The same grading for a plain number, used inside the detector fold."""
    if drop is None:
        return None
    if drop >= float(settings.critical):
        return "CRITICAL"
    if drop >= float(settings.high):
        return "HIGH"
    if drop >= float(settings.medium):
        return "MEDIUM"
    return "LOW"
