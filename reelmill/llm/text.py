"""Column expressions over whole texts."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """The ``text`` column, with null read as empty."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """``whole_text`` for Python, which fails on bytes that are no UTF-8. They become U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. Pure ASCII takes ``lower``, which is much faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_matches(text: Column, pattern: str) -> Column:
    """The leftmost matches of a pattern that do not overlap, as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def indices(count: Column) -> Column:
    """The array 0, 1, ... below ``count``; empty if that is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    An expression that is mentioned inside an array lambda is computed again for every element,
    which would make the work on a text quadratic in its length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
