"""Shingle sets and their MinHash signatures."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from reelmill.llm.batches import chunk_batches, split_words

CHUNK_BYTES = 2 * 2**20
# Probability that two sets exactly at the threshold share no band. It falls steeply above that.
FALSE_NEGATIVE_RATE = 1e-5

_MAX_BANDS = 40
_HASH_BATCH_SIZE = 256
_GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Similarity:
    """Match criteria: at least ``percent`` Jaccard similarity on shingles of ``shingle_words``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 70 <= self.percent <= 99:
            raise ValueError(
                "Shingles need a word or more, and percent must be from 70 to 99"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The most selective (band count, hashes per band) that meets ``FALSE_NEGATIVE_RATE``."""
        options = (
            (
                math.ceil(
                    math.log(
                        FALSE_NEGATIVE_RATE, 1 - (self.percent / 100) ** band_width
                    )
                ),
                band_width,
            )
            for band_width in range(8, 0, -1)
        )
        return next(option for option in options if option[0] <= _MAX_BANDS)

    @property
    def min_agreement(self) -> float:
        """Matching hashes required: five standard deviations below the mean at the threshold."""
        n_hashes = math.prod(self.banding)
        threshold = self.percent / 100
        return (
            n_hashes * threshold
            - 5 * math.sqrt(n_hashes * threshold * (1 - threshold))
            - 1
        )


def compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a 128-bit shingle set ``digest`` and ``signature``."""
    n_hashes = math.prod(similarity.banding)
    multipliers, addends = np.random.default_rng(0).integers(
        2**32, size=(2, n_hashes), dtype=np.uint32
    )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            sets = shingle_sets(chunk["text"], similarity.shingle_words)
            yield (
                chunk.drop_columns("text")
                .append_column(
                    "n_shingles",
                    pa.array([len(shingles) for shingles in sets], pa.int64()),
                )
                .append_column(
                    "digest",
                    pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
                )
                .append_column(
                    "signature",
                    pa.array(
                        [
                            _compute_signature(shingles, multipliers | 1, addends)
                            for shingles in sets
                        ]
                    ),
                )
            )

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        sketch_partition,
        f"{passthrough_ddl}, n_shingles bigint, digest binary, signature binary",
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    return [
        _hash_shingles(hashes[start:end], shingle_words)
        for start, end in pairwise(words.bounds)
    ]


def _hash_shingles(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    width = min(shingle_words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1].copy()
    for shift in range(1, width):
        shingles *= _GOLDEN_64
        shingles += word_hashes[shift : shift + len(shingles)]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _compute_signature(
    shingles: np.ndarray, multipliers: np.ndarray, addends: np.ndarray
) -> bytes:
    """Return a one-byte fingerprint of the minimum under each multiply-add hash function."""
    values = shingles.astype(np.uint32)
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _HASH_BATCH_SIZE):
        hashed = values[start : start + _HASH_BATCH_SIZE, None] * multipliers
        hashed += addends
        np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
    return (min_hashes * _GOLDEN_32 >> 24).astype(np.uint8).tobytes()
