"""Heuristic rules that label a text as good or bad, or abstain."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Rule:
    """A labelling function based on the ratio of two counts from ``signals.compute_signals``.

    The rule votes good within ``typical`` and bad outside ``tolerable``. It abstains in between
    and when the ratio is undefined.
    """

    count: str
    per: str
    typical: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for each row."""
        ratio = F.try_divide(self.count, self.per)
        return (
            F.when(ratio.between(*self.typical), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("n_symbols", "n_words", typical=(0, 0.02), tolerable=(0, 0.1)),
    Rule("n_non_letters", "word_chars", typical=(0, 0.08), tolerable=(0, 0.12)),
    Rule("n_capitals", "word_chars", typical=(0, 0.1), tolerable=(0, 0.4)),
    Rule("word_chars", "n_words", typical=(3.5, 7), tolerable=(3, 10)),
    Rule("n_function_words", "n_words", typical=(0.1, 0.7), tolerable=(0.04, 0.9)),
    Rule("n_repeat_words", "n_words", typical=(0, 0.15), tolerable=(0, 0.35)),
    Rule("n_dup_lines", "n_lines", typical=(0, 0.1), tolerable=(0, 0.3)),
    Rule("n_sentence_lines", "n_lines", typical=(0.7, 1), tolerable=(0.2, 1)),
)
