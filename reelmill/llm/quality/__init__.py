"""Quality filtering by weak supervision, with rule votes weighted by inter-rule agreement."""

from reelmill.llm.quality.rules import RULES, Rule
from reelmill.llm.quality.scoring import drop_low_quality, score_quality

__all__ = ["RULES", "Rule", "drop_low_quality", "score_quality"]
