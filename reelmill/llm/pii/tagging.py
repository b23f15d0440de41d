"""Train the PII tagger on a labelled table and apply it to documents without a shuffle."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmill.llm.batches import chunk_batches
from reelmill.llm.pii import crf, shapes
from reelmill.llm.pii.examples import SPANS_SCHEMA
from reelmill.llm.pii.patterns import Span, pattern_spans
from reelmill.llm.text import valid_utf8_text

_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF tagger. Tag 0 marks a non-PII token, and tag i a token of ``kinds[i - 1]``."""

    kinds: Sequence[str]
    features: Sequence[str]
    weights: crf.Weights

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the PII spans in each text.

        A span covers consecutive same-tag tokens within a line, excluding trailing punctuation.
        """
        joined, offsets = _concatenate_texts(texts)
        tokens = shapes.tokenize(joined)
        tags = crf.viterbi(_build_sequence_batch(tokens, self.features), self.weights)
        first_indices = np.union1d(
            np.flatnonzero(np.diff(tags)) + 1, tokens.line_starts
        )
        last_indices = np.append(first_indices, len(tags))[1:] - 1
        is_pii = tags[first_indices] > 0
        results = [[] for _ in texts]
        for first, last in zip(first_indices[is_pii], last_indices[is_pii]):
            start = tokens.starts[first]
            length = len(
                joined[start : tokens.ends[last]].rstrip(shapes.TRAILING_PUNCTUATION)
            )
            text_index = np.searchsorted(offsets, start, "right") - 1
            start = int(start - offsets[text_index])
            if length:
                results[text_index].append(
                    (self.kinds[tags[first] - 1], start, start + length)
                )
        return results


def fit_tagger(labelled_df: DataFrame, max_examples: int = 5_000) -> Tagger:
    """Fit a tagger on short examples with ``text`` and ``spans``, such as ``seed_examples``.

    At most ``max_examples`` rows are sampled by hash. A token takes the label of a span it
    overlaps. Null spans are ignored, and a table with no spans yields a tagger that finds nothing.
    """
    df = labelled_df.select(
        valid_utf8_text().alias("text"), F.array_compact("spans").alias("spans")
    )
    examples = df.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    joined, offsets = _concatenate_texts([example.text for example in examples])
    spans = [
        (span.kind, offset + span.start, offset + span.end)
        for offset, example in zip(offsets, examples)
        for span in example.spans or ()
        if None not in span
    ]
    kinds = sorted({kind for kind, _, _ in spans})
    tokens = shapes.tokenize(joined)
    tags = np.zeros(len(tokens.starts), int)
    for kind, start, end in spans:
        first = tokens.ends.searchsorted(start, "right")
        stop = tokens.starts.searchsorted(end)
        tags[first:stop] = kinds.index(kind) + 1
    features = sorted({feature for features in tokens.features for feature in features})
    return Tagger(
        kinds,
        features,
        crf.fit(_build_sequence_batch(tokens, features), tags, len(kinds) + 1),
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``personal_data``: spans of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Pattern matches come first, sorted by kind in ``PATTERN_KINDS`` order and then by start. Tagger
    spans follow, also sorted by kind and start, excluding any contained in a pattern match.

    Spans depend only on the text, so duplicate rows get the same result. Null and empty texts have
    no spans.
    """
    span_type = to_arrow_type(DataType.fromDDL(SPANS_SCHEMA))

    @F.arrow_udf(SPANS_SCHEMA)
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results = []
            for chunk in chunk_batches(
                [pa.record_batch({"text": batch})], _CHUNK_BYTES
            ):
                texts = chunk["text"].to_pylist()
                results += map(
                    _merge_spans, map(pattern_spans, texts), tagger.spans(texts)
                )
            yield pa.array(results, span_type)

    return docs.withColumn("personal_data", detect_spans(valid_utf8_text()))


def _concatenate_texts(texts: Sequence[str]) -> tuple[str, np.ndarray]:
    """Join the texts with newlines and return the result with each text's start offset."""
    return "\n".join(texts), np.cumsum([0, *(len(text) + 1 for text in texts)])


def _build_sequence_batch(
    tokens: shapes.Tokens, features: Sequence[str]
) -> crf.SequenceBatch:
    return crf.SequenceBatch(
        tokens.line_starts, tokens.types, shapes.incidence(tokens, features)
    )


def _merge_spans(certain: list[Span], tagged: list[Span]) -> list[Span]:
    if certain and tagged:
        starts, ends = np.array(sorted([(-1, -1), *(span[1:] for span in certain)])).T
        running_max_end = np.maximum.accumulate(ends)
        tagged = [
            (kind, start, end)
            for kind, start, end in tagged
            if running_max_end[starts.searchsorted(start, "right") - 1] < end
        ]
    return certain + sorted(tagged)
