"""Per-document counts used by the quality rules, computed without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.frames import carried
from reelmill.llm.text import (
    WHITESPACE,
    WORD_PATTERN,
    indices,
    let,
    extract_matches,
    text_or_empty,
)

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by at this from are have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par au sur
    el y los del se las por con no una su para es al
""".split()
SENTENCE_TERMINATORS = tuple(".!?\"'”…。")


def compute_signals(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return the ``carried`` struct and one bigint column per signal for each row."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_characters(text, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_trigrams(words),
        "n_lines": F.size(lines),
        "n_sentence_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
        "n_function_words": F.size(
            F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_non_letters": _count_characters(text, r"[^a-z\s\p{L}\p{M}]"),
    }
    tokenized_df = docs.select(
        carried(carry),
        text_or_empty().alias("text"),
        extract_matches(text_or_empty(), WORD_PATTERN).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: _strip_whitespace(line) != ""
        ).alias("lines"),
    )
    return tokenized_df.select(
        "carried", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def _strip_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))


def _has_terminal_punctuation(line: Column) -> Column:
    return F.substring(_strip_whitespace(line), -1, 1).isin(*SENTENCE_TERMINATORS)


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(
        F.concat_ws("", extract_matches(text, f"{character_class}{character_class}*"))
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words that belong to a trigram occurring more than once in the text.

    Sorting makes duplicate trigrams adjacent, so their words can be compared directly.
    """
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    fields = ("first", "second", "third")
    trigrams = F.arrays_zip(
        *(
            F.slice(words, offset + 1, n_trigrams).alias(name)
            for offset, name in enumerate(fields)
        ),
        indices(n_trigrams).alias("start"),
    )

    def count_repeated_words(sorted_trigrams: Column) -> Column:
        def equals_next(i: Column) -> Column:
            matches = [
                sorted_trigrams[i][name] == sorted_trigrams[i + 1][name]
                for name in fields
            ]
            return matches[2] & matches[1] & matches[0]

        def get_word_positions(i: Column) -> Column:
            starts = (sorted_trigrams[i]["start"], sorted_trigrams[i + 1]["start"])
            return F.array(*(start + offset for start in starts for offset in range(3)))

        duplicate_indices = F.filter(indices(F.size(sorted_trigrams) - 1), equals_next)
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return let(F.sort_array(trigrams), count_repeated_words)
