"""Helpers for processing text in size-bounded Arrow batches within a Spark task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    ``codes[bounds[i]:bounds[i + 1]]`` holds the words of text ``i`` as indices into ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches of any size so each one's ``text`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        _, starts, counts = np.unique(
            end_offsets // max_bytes, return_index=True, return_counts=True
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    offsets = np.concatenate([[0], np.cumsum(is_nonempty)])[
        token_lists.offsets.to_numpy()
    ]
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
