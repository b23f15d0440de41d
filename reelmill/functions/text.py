"""Column functions for titles, genre lists, numeric strings and review tokenization."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_TITLE = "Unknown Title"

_NAME_AND_YEAR = r"(?s)\A(.*) \(([0-9]{4})\)\z"
_TRAILING_ARTICLE = r"(?s)\A(.*), (The|A|An)\z"


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional fraction as a double; ``NaN`` and ``1e3`` become null."""
    return F.when(text.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse up to ``max_digits`` ASCII digits as a bigint; anything else becomes null."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def split_distinct(text: Column | str, separator: str) -> Column:
    """Split a string into distinct, non-empty, untrimmed values. Null becomes an empty array."""
    values = F.split(F.coalesce(text, F.lit("")), re.escape(separator))
    return F.array_distinct(F.array_remove(values, ""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_title_year(title: Column | str) -> Column:
    """The ``1998`` of ``Kiln, The (1998)``, as text; null for a title without a year."""
    return F.nullif(F.regexp_extract(F.trim(title), _NAME_AND_YEAR, 2), F.lit(""))


def extract_title_name(title: Column | str) -> Column:
    """The ``The Kiln`` of ``Kiln, The (1998)``: no year, and the article back in front."""
    name = F.regexp_extract(F.trim(title), _NAME_AND_YEAR, 1)
    return F.regexp_replace(name, _TRAILING_ARTICLE, "$2 $1")


def placeholder_title(movie_id: Column) -> Column:
    """Build a placeholder such as ``Movie 12`` for a movie without a title."""
    return F.concat(F.lit("Movie "), movie_id.cast("string"))


def format_two_decimals(number: Column) -> Column:
    """Format a number to exactly two decimals, with half-even rounding and no negative zero."""
    return F.bround(number, 2).cast("decimal(38,2)").cast("string")


def distinct_words(text: Column | str, min_length: int) -> Column:
    """Tokenize text into distinct lowercase words of at least ``min_length`` Unicode letters."""
    pattern = F.lit(rf"\p{{L}}{{{min_length},}}")
    return F.array_distinct(F.regexp_extract_all(F.lower(text), pattern, 0))
