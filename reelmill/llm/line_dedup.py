"""Remove boilerplate lines duplicated across documents, such as menus, headers and footers.

Lines are counted by fingerprint, so the aggregation shuffles only narrow rows. The full text is
shuffled once, to join it with the positions of the lines to drop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.frames import (
    annotate,
    document_key,
    materialize,
    with_group_aggregates,
)
from reelmill.llm.text import WHITESPACE, ascii_lower, indices, let, text_or_empty

# With 128 bits, the collision probability for a trillion distinct lines is below 1 in 10^14.
_FINGERPRINT_BYTES = 16


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are compared after trimming whitespace and ASCII lowercasing. A normalized line that has
    at least ``min_length`` characters and occurs in at least ``min_documents`` documents is kept
    only in the one with the smallest ``doc_id``, which retains all of its occurrences.

    Every input row is returned. A null or empty text counts as one empty line, and a text with all
    lines removed becomes empty. Rows that share an id count as one document. Rows with a null id do
    not count toward ``min_documents``, but still have shared lines removed.
    """
    occurrences = materialize(_fingerprint_lines(docs, min_length), "line_fingerprints")
    shared_lines = with_group_aggregates(
        occurrences.withColumn("doc_id", F.col("key.doc_id")),
        ["fingerprint"],
        [
            F.count_distinct("doc_id").alias("n_documents"),
            F.min("doc_id").alias("owner"),
        ],
        spread_by="key",
        having=F.col("n_documents") >= min_documents,
    )
    lines_to_drop = (
        shared_lines.filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy("key")
        .agg(F.collect_set("position").alias("positions"))
    )
    return annotate(docs, lines_to_drop, lambda row: _reassemble_text(row["positions"]))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _fingerprint_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one fingerprint row per line whose trimmed length is at least ``min_length``."""
    stripped = F.btrim("line", F.lit(WHITESPACE))
    digest = F.unhex(F.sha2(ascii_lower(stripped), 256))
    return (
        docs.select(document_key(), _split_lines().alias("lines"))
        .select("key", F.posexplode_outer("lines").alias("position", "line"))
        .filter(F.length(stripped) >= min_length)
        .select(
            "key",
            "position",
            F.substring(digest, 1, _FINGERPRINT_BYTES).alias("fingerprint"),
        )
    )


def _reassemble_text(dropped_positions: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = F.array_except(indices(F.size(lines)), dropped_positions)
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    return {
        "text": F.when(dropped_positions.isNull(), text_or_empty()).otherwise(
            let(_split_lines(), join_remaining_lines)
        ),
        "n_lines": F.size(_split_lines()).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped_positions), F.lit(0)).cast(
            "bigint"
        ),
    }
