"""Parameters that change results, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WeightSettings:
    """Reviewer-credibility weight: ``round2(factor * (1 + per_point * reputation))``."""

    verified_factor: str = "1.5"
    unverified_factor: str = "0.5"
    per_point: str = "0.1"


@dataclass(frozen=True)
class ScoringSettings:
    """Batching of reviews into model requests."""

    window_seconds: int = 30
    max_rows_per_request: int = 40


@dataclass(frozen=True)
class DetectorSettings:
    """Drop detector parameters.

    ``baseline`` reviews form the initial baseline, ``window`` is the size of the
    recent window and also the cooldown length after an alert, ``threshold`` is
    the drop percentage that raises an alert, ``idle_timeout_ms`` the silence
    after which a product is re-checked, and the cut-offs grade severity.
    """

    baseline: int = 60
    window: int = 15
    threshold: str = "20"
    idle_timeout_ms: int = 10_000
    critical: str = "50"
    high: str = "40"
    medium: str = "20"

    def __post_init__(self) -> None:
        if self.baseline < 0 or self.window < 1:
            raise ValueError("baseline must be >= 0 and window >= 1")
        for name in ("threshold", "critical", "high", "medium"):
            value = getattr(self, name)
            if round(float(value) * 100) != float(value) * 100:
                raise ValueError(f"{name} must have at most two decimals: {value}")

    @property
    def threshold_hundredths(self) -> int:
        return round(float(self.threshold) * 100)


# The three declared sentiments a review message may carry.
SENTIMENTS = ("POSITIVE", "NEUTRAL", "NEGATIVE")

# The message keys of a review on the topic (camelCase, as sent).
MESSAGE_KEYS = (
    "id",
    "product",
    "sentiment",
    "body",
    "reviewerReputation",
    "verifiedPurchase",
    "timestamp",
)

# Severity labels, most severe first.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

# Text stored when the complaint summary call fails.
SUMMARY_FAILED = "LLM summary failed"
