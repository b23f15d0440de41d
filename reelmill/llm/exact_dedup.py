"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one bucket. Each pass splits every bucket by the next digit, which is a chunk
of the text's bytes. A document in a singleton bucket is unique and needs no further passes;
documents that end in the same bucket are duplicates. Texts are compared byte by byte, so hash
collisions cannot cause false matches.

Digit widths grow geometrically: the first short digit resolves most documents, and long duplicates
need only a few passes. Each pass shuffles only the unread suffix of the unresolved documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import union_all
from reelmill.llm.frames import (
    annotate,
    document_key,
    get_dropped_keys,
    exclude_and_deduplicate,
    materialize,
    with_group_aggregates,
)
from reelmill.llm.text import ascii_lower, text_or_empty

# Digit widths are in characters, so a digit never splits a multi-byte character.
INITIAL_DIGIT_WIDTH = 192
DIGIT_GROWTH_FACTOR = 12
MAX_DIGIT_WIDTH = 2**20


def mark_copies(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Flag exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are duplicates if they are identical, after ASCII lowercasing if ``ignore_case`` is set.
    Null and empty texts are equal. Each group keeps its largest ``doc_id``, and a null id only if
    there is no other. Rows with the same id and text each count toward ``group_size`` and get the
    same result. Rows that share only an id are different documents.
    """
    return annotate(
        docs,
        _find_duplicates(docs, ignore_case),
        lambda duplicate: {
            "keep_id": F.coalesce(duplicate["keep_id"], F.col("doc_id")),
            "group_size": F.coalesce(duplicate["group_size"], F.lit(1)),
            "kept": F.coalesce(duplicate["kept"], F.lit(True)),
        },
    )


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return exactly one row per distinct text, chosen from those ``mark_copies`` keeps."""
    return exclude_and_deduplicate(
        docs,
        get_dropped_keys(
            docs.sparkSession, lambda: _find_duplicates(docs, ignore_case)
        ),
    )


def _find_duplicates(docs: DataFrame, ignore_case: bool) -> DataFrame:
    """Return the key and deduplication result of each document whose text occurs more than once."""
    unresolved = docs.select(
        document_key(), F.lit(0).alias("bucket"), text_or_empty().alias("rest")
    )
    resolved, width = [], INITIAL_DIGIT_WIDTH
    while True:
        buckets = materialize(
            _split_buckets(unresolved, width, ignore_case), "radix_buckets"
        )
        resolved.append(buckets.filter("ended"))
        unresolved = buckets.filter(~F.col("ended"))
        if unresolved.isEmpty():
            break
        width = min(width * DIGIT_GROWTH_FACTOR, MAX_DIGIT_WIDTH)
    duplicates = union_all(resolved).select(
        "key",
        F.col("bucket.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("bucket")).alias("kept"),
    )
    return duplicates.distinct()


def _split_buckets(unresolved: DataFrame, width: int, ignore_case: bool) -> DataFrame:
    """Split buckets by the next digit and drop singletons. A bucket's id is its maximum key."""
    prefix = F.substring("rest", 1, width)
    suffix = F.substr("rest", F.lit(width + 1))
    digits = unresolved.select(
        "key",
        F.col("bucket").alias("parent"),
        (ascii_lower(prefix) if ignore_case else prefix).cast("binary").alias("digit"),
        (F.octet_length(prefix) == F.octet_length("rest")).alias("ended"),
        suffix.alias("rest"),
    )
    return with_group_aggregates(
        digits,
        ["parent", "digit", "ended"],
        [F.max("key").alias("bucket"), F.count("*").alias("group_size")],
        spread_by="key",
        having=F.col("group_size") > 1,
    ).drop("parent", "digit")
