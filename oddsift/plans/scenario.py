"""Per-domain configuration for the detection job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from oddsift.operators.forest import ForestSettings
from oddsift.operators.neighbors import EXACT, NeighborSearch
from oddsift.operators.rules import Rule
from oddsift.operators.thresholds import CONTAMINATION
from oddsift.operators.zscore import Z_THRESHOLD


class Detector(NamedTuple):
    title: str
    flag: str
    score: str
    weight: float


# Each detector's display name, flag and score columns, and default ensemble weight.
DETECTORS = {
    "zscore": Detector("Z-score", "zscore_flag", "zscore_score", 0.30),
    "isolation_forest": Detector("Isolation Forest", "iso_flag", "iso_score", 0.30),
    "lof": Detector("Local Outlier Factor", "lof_flag", "lof_score", 0.25),
    "rule_based": Detector("Rule-based", "rule_flag", "rule_score", 0.15),
}


@dataclass(frozen=True)
class Scenario:
    """Detection settings for one domain.

    The keys of ``weights`` select which detectors run. Evaluation is skipped if ``label_col`` is not set.
    ``label_type`` marks the label as ground truth (``true``) or a ``proxy``, so the two are not compared by accident.
    """

    name: str
    id_col: str
    amount_col: str
    group_col: str
    forest_features: Sequence[str] = ()
    lof_features: Sequence[str] = ()
    rules: Sequence[Rule] = ()
    shortlist_cols: Sequence[str] = ()
    label_col: str | None = None
    label_type: str = "true"
    shortlist_size: int = 50
    z_threshold: float = Z_THRESHOLD
    contamination: float = CONTAMINATION
    weights: Mapping[str, float] = field(
        default_factory=lambda: {name: d.weight for name, d in DETECTORS.items()}
    )
    forest: ForestSettings = ForestSettings()
    search: NeighborSearch = EXACT

    def __post_init__(self):
        unknown = set(self.weights) - set(DETECTORS)
        if unknown:
            raise ValueError(
                f"unknown detectors {sorted(unknown)}: choose from {list(DETECTORS)}"
            )
        if sum(self.weights.values()) <= 0 or min(self.weights.values()) < 0:
            raise ValueError(
                "at least one detector needs a positive weight, and none may be negative"
            )
        for name, features in (
            ("isolation_forest", self.forest_features),
            ("lof", self.lof_features),
        ):
            if name in self.weights and not features:
                raise ValueError(f"the detector {name} needs features")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Scenario:
        """Build a scenario from a mapping keyed by field name, such as parsed JSON."""
        nested = {
            "rules": tuple(Rule(**rule) for rule in settings.get("rules", ())),
            "forest": ForestSettings(**settings.get("forest", {})),
            "search": NeighborSearch(**settings.get("search", {})),
        }
        return cls(**{**settings, **nested})

    @property
    def detectors(self) -> dict[str, Detector]:
        return {
            name: detector
            for name, detector in DETECTORS.items()
            if name in self.weights
        }

    def using(self, *detectors: str) -> Scenario:
        """Return a copy of this scenario with only the given detectors enabled."""
        return replace(
            self, weights={name: self.weights.get(name, 0.0) for name in detectors}
        )
