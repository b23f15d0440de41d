"""Run the corpus operators with production settings on a folder with ``documents`` and ``labels``.

Results are compact reports: where an operator returns texts, spans or token ids, the query returns
their counts and digests so that runs can be compared.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.errors import MissingInputError
from reelmill.llm import (
    credentials,
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    pii,
    quality,
    toxicity,
)
from reelmill.llm.text import ascii_lower, text_or_empty
from reelmill.sources.tables import read_table, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096

# Limit web crawl data (src0 and any unlisted source) to 25% in favour of curated sources.
TRAINING_MIX = mixing.MixtureConfig(
    domains={
        **{f"src{number}": "books" for number in range(1, 6)},
        **{f"src{number}": "news" for number in range(6, 13)},
        **{f"src{number}": "forums" for number in range(13, 20)},
    },
    domain_weights={"web": 25, "books": 30, "news": 25, "forums": 20},
    lang_weights={"en": 55, "de": 15, "fr": 15, "es": 15},
    max_epochs=2,
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, table_path(folder, "documents"))


def pack_training_sequences(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Run ``packing.pack`` with the production tokenizer and checksum each segment's ``ids``.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_folder:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    tokenizer_path = os.path.join(tokenizer_folder, TOKENIZER_FILE)
    segments_df = packing.pack(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document segment in the packed training sequences."""
    return pack_training_sequences(read_documents(spark, folder)).drop("ids")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the pattern matches, plus all spans."""
    all_spans = F.col("personal_data")
    pattern_spans = F.filter(
        all_spans, lambda span: span["kind"].isin(*pii.PATTERN_KINDS)
    )
    tagger = pii.fit_tagger(pii.seed_examples(spark))
    tagged_df = pii.find_personal_data(read_documents(spark, folder), tagger)
    return tagged_df.select(
        "doc_id", *_span_report_columns(pii.PATTERN_KINDS, pattern_spans, all_spans)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts and its quality filter result."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = quality.score_quality(read_documents(spark, folder))
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines seen in earlier documents and report counts and a digest of the remaining text."""
    deduped_df = line_dedup.drop_shared_lines(read_documents(spark, folder))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster, linked by 85% overlap of 3-word shingles."""
    similarity = near_dedup.Similarity(shingle_words=3, percent=85)
    marked_df = near_dedup.mark_near_copies(read_documents(spark, folder), similarity)
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's explicitly named licenses (``base``) and all its license matches."""
    matches = F.col("licenses")
    base_matches = F.filter(
        matches, lambda entry: entry["template"] < len(licenses.SHORT_PHRASES)
    )
    return licenses.scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
    )


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per occurrence of a document in ``TRAINING_MIX``."""
    mixture_df = mixing.build_mixture(read_documents(spark, folder), TRAINING_MIX)
    return mixture_df.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the ids for evaluation."""
    docs = read_documents(spark, folder)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, table_path(folder, "labels")).filter(~is_held_out)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report which exact duplicate is kept for each document, and the normalized text's digest."""
    digest = F.sha2(ascii_lower(text_or_empty()), 256)
    marked_df = exact_dedup.mark_copies(
        read_documents(spark, folder).withColumn("text_sha256", digest)
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the strong matches, plus all spans."""
    kinds = [pattern.kind for pattern in credentials.STRONG_PATTERNS]
    all_spans = F.col("secrets")
    strong_spans = F.filter(all_spans, lambda span: span["kind"].isin(kinds))
    scanned_df = credentials.scan_secrets(read_documents(spark, folder))
    return scanned_df.select(
        "doc_id", *_span_report_columns(kinds, strong_spans, all_spans)
    )


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def _span_report_columns(
    kinds: Sequence[str], base_spans: Column, all_spans: Column
) -> list[Column]:
    """Build per-kind counts and a digest of the base spans, then list all as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]
