"""PII detection using validated regex matches and a conditional random field over word shapes."""

from reelmill.llm.pii.examples import seed_examples
from reelmill.llm.pii.patterns import PATTERN_KINDS
from reelmill.llm.pii.tagging import Tagger, find_personal_data, fit_tagger

__all__ = [
    "PATTERN_KINDS",
    "Tagger",
    "find_personal_data",
    "fit_tagger",
    "seed_examples",
]
