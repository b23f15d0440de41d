"""Train a Zstandard dictionary per class and compress text windows with both.

Zstandard's built-in trainer fills a dictionary with the most frequent segments of its samples.
Toxic text is mostly ordinary words, so both dictionaries would contain those and differ only by
chance. This module also builds segments from short overlapping fragments, but scores each fragment
by how much more frequent it is in its own class than in the other.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.text import indices

WINDOW_BYTES = 200
MAX_FRAGMENTS = 8_000

# The fragment length is also the compressor's minimum match length.
_FRAGMENT_LENGTH = 6
_OVERLAP_LENGTH = 8
_MIN_LIFT = 10
_MIN_LOG_LIKELIHOOD = 10
# Zstandard stores barely compressible blocks raw and skips matching in a block's last bytes.
_PADDING = b"\x01" * 48


class Dictionaries(NamedTuple):
    """The contents of two raw Zstandard dictionaries of equal size."""

    toxic: bytes
    ordinary: bytes


def normalize_text(text: Column) -> Column:
    """Lowercase the text and keep only its words, with a single space before and after each."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    return F.regexp_replace(padded, r"[^a-z\p{L}\p{M}\p{N}]+", " ")


def count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count the distinct (previous word, next word) contexts for each class and word.

    Using distinct contexts prevents duplicate documents and lines from inflating the counts.
    """
    words = F.col("words")
    contexts = F.transform(
        indices(F.size(words) - 2),
        lambda i: F.struct(
            words[i + 1].alias("word"),
            F.xxhash64(words[i], words[i + 2]).alias("context"),
        ),
    )
    return (
        examples.select(
            "doc_id", "toxic", "calibrates", F.split("plain", " ").alias("words")
        )
        .select("doc_id", "toxic", "calibrates", F.inline_outer(contexts))
        .groupBy("toxic", "word", "context")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.bool_and("calibrates").alias("calibrates"),
        )
        .groupBy("toxic", "calibrates", "word")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
        )
    )


def train_dictionaries(counts: DataFrame) -> Dictionaries:
    """Train dictionaries of up to ``MAX_FRAGMENTS`` fragments each from ``count_word_contexts``."""
    totals = {False: 1, True: 1} | dict(counts.groupBy("toxic").sum("n").collect())
    word_bytes = F.concat(F.lit(" "), "word", F.lit(" ")).cast("binary")
    starts = indices(F.length("spelled") - _FRAGMENT_LENGTH + 1)
    word_fragments = F.transform(
        starts, lambda i: F.substring("spelled", i + 1, _FRAGMENT_LENGTH)
    )
    fragments = (
        counts.withColumn("spelled", word_bytes)
        .select(
            "toxic",
            "n",
            "first",
            "last",
            F.explode_outer(word_fragments).alias("fragment"),
        )
        .groupBy("fragment")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("n") * F.col("toxic").cast("int")).alias("n_toxic"),
            (F.min("first") < F.max("last")).alias("in_several_texts"),
        )
        .filter(F.col("in_several_texts") & F.col("fragment").isNotNull())
    )
    selected_rows = _select_discriminative_fragments(
        fragments, totals[True] / sum(totals.values())
    ).collect()
    toxic, non_toxic = (
        b"\0".join(
            _chain_fragments(
                [row.fragment for row in selected_rows if row.toxic == is_toxic]
            )
        )
        for is_toxic in (True, False)
    )
    size = max(len(toxic), len(non_toxic)) + _OVERLAP_LENGTH
    return Dictionaries(
        *(
            content.rjust(size, b"\0") + bytes(_OVERLAP_LENGTH)
            for content in (toxic, non_toxic)
        )
    )


def compression_savings(normalized_text: Column, dictionaries: Dictionaries) -> Column:
    """Compute the bytes saved per window by the toxic dictionary relative to the non-toxic one.

    Returns a struct with the ``total`` over all windows, the per-window ``peak``, and the text's
    ``size``.
    """

    @F.arrow_udf("total bigint, peak bigint, size bigint")
    def compare_compressed_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_toxic, compress_non_toxic = (
            _build_compressor(content).compress for content in dictionaries
        )

        def compute_savings(text: bytes) -> tuple[int, int, int]:
            starts = range(
                0, max(len(text) - _OVERLAP_LENGTH, 1), WINDOW_BYTES - _OVERLAP_LENGTH
            )
            windows = (
                _PADDING + text[start : start + WINDOW_BYTES] + _PADDING
                for start in starts
            )
            savings = [
                len(compress_non_toxic(window)) - len(compress_toxic(window))
                for window in windows
            ]
            return sum(savings), max(savings), len(text)

        result_type = pa.struct(dict.fromkeys(("total", "peak", "size"), pa.int64()))
        for texts in batches:
            yield pa.array(
                [compute_savings(text.as_py()) for text in texts], result_type
            )

    return compare_compressed_sizes(normalized_text.cast("binary"))


def _select_discriminative_fragments(
    fragments: DataFrame, toxic_fraction: float
) -> DataFrame:
    """Select fragments strongly associated with one class, by descending log-likelihood ratio."""
    n_toxic = F.col("n_toxic")
    n_non_toxic = F.col("n") - F.col("n_toxic")
    rates = (n_toxic / toxic_fraction, n_non_toxic / (1 - toxic_fraction))
    log_likelihood_ratio = sum(
        F.when(n > 0, n * F.log(rate / F.col("n"))).otherwise(0)
        for n, rate in zip((n_toxic, n_non_toxic), rates)
    )
    return (
        fragments.filter(F.greatest(*rates) >= _MIN_LIFT * F.least(*rates))
        .filter(log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD)
        .orderBy(log_likelihood_ratio.desc(), "fragment")
        .limit(MAX_FRAGMENTS)
        .select("fragment", (rates[0] > rates[1]).alias("toxic"))
    )


def _chain_fragments(fragments: Sequence[bytes]) -> list[bytes]:
    """Chain overlapping fragments. The most discriminative go last, where matches are cheapest."""
    unused, segments = set(fragments), []
    by_prefix = {fragment[:-1]: fragment for fragment in reversed(fragments)}
    by_suffix = {fragment[1:]: fragment for fragment in reversed(fragments)}
    for segment in fragments:
        if segment not in unused:
            continue
        unused.remove(segment)
        while (successor := by_prefix.get(segment[1 - _FRAGMENT_LENGTH :])) in unused:
            unused.remove(successor)
            segment += successor[-1:]
        while (predecessor := by_suffix.get(segment[: _FRAGMENT_LENGTH - 1])) in unused:
            unused.remove(predecessor)
            segment = predecessor[:1] + segment
        segments.append(segment)
    return segments[::-1]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses ``content`` as a raw dictionary.

    Setting ``target_length`` disables entropy coding of literals, so only matches affect the size.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        min_match=_FRAGMENT_LENGTH,
        target_length=1,
        window_log=17,
        hash_log=17,
        chain_log=14,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)
