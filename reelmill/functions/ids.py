"""Helpers for user and movie ids, which producers send as inconsistently formatted strings."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_ID_PATTERN = r"\A[0-9]{1,9}\z"
_LENIENT_ID_PATTERN = r"\A[ \t\r\n]*([+-]?[0-9]+)(?:\.[0-9]*)?[ \t\r\n]*\z"


@cache
def parse_id(column: str) -> Column:
    """Parse a string id as a bigint, or null if it is not a decimal number in the signed 32-bit range.

    ``7``, `` 7 ``, ``07``, ``+7`` and ``7.9`` all parse to 7. The result does not depend on whether
    the session runs in ANSI mode.
    """
    raw_id = F.col(column)
    integer_part = F.nullif(F.regexp_extract(raw_id, _LENIENT_ID_PATTERN, 1), F.lit(""))
    # Fast path: nearly all ids are plain digits, and skipping the extraction halves the scan cost.
    return F.when(raw_id.rlike(_PLAIN_ID_PATTERN), raw_id.cast("bigint")).otherwise(
        integer_part.try_cast("int")
    )


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the seed and the row's keys.

    Unlike ``rand``, it is deterministic across task retries and independent of row order and
    partitioning.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
