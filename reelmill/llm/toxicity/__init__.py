"""Toxicity classification that flags texts compressing unusually well with a toxic dictionary."""

from reelmill.llm.toxicity.classifier import ToxicityModel, fit_toxicity, score_toxicity

__all__ = ["ToxicityModel", "fit_toxicity", "score_toxicity"]
