"""Scoring rules that define baseline grouping and thresholds for anomaly detection."""

from dataclasses import dataclass

from taxotrend.schemas import HOUSE_SERIES_KEY


@dataclass(frozen=True)
class ScoringRule:
    """Configuration for the anomaly detector.

    If ``per_house`` is true, each house has its own baselines, computed from active days only.
    Otherwise, all houses share one baseline per code, computed from all counts.
    """

    per_house: bool
    min_observations: int
    z_threshold: float = 2.0

    def __post_init__(self) -> None:
        if self.min_observations < 1:
            raise ValueError(
                f"min_observations must be at least 1, not {self.min_observations}"
            )
        if not self.z_threshold >= 0:
            raise ValueError(f"z_threshold must be 0 or more, not {self.z_threshold}")

    @property
    def variant(self) -> str:
        """The name under which this rule's output is stored."""
        return "by_house" if self.per_house else "pooled"

    @property
    def series(self) -> list[str]:
        """The grouping key columns used to compute baselines."""
        return list(HOUSE_SERIES_KEY) if self.per_house else ["level", "tid"]


BY_HOUSE = ScoringRule(per_house=True, min_observations=10)
POOLED = ScoringRule(per_house=False, min_observations=2)
