"""Tokenize and pack documents in one pass, without a shuffle.

Each task packs its own partition, in shards of about a thousand context windows. Sharding bounds
the tokens that a task holds in memory, and leaves about one window per shard unfilled.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmill.llm.batches import chunk_batches
from reelmill.llm.packing.encoder import Encoder
from reelmill.llm.packing.sum_of_squares import place
from reelmill.llm.text import valid_utf8_text

SHARD_TOKENS = 2**22

_CHUNK_BYTES = 4 * 2**20
_PIECES_PER_BATCH = 256
_TOKEN_ID_DTYPE = np.dtype("<u4")
_WINDOWS_PER_TASK = 2**32
_PIECES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"),
            pa.int64(),
        ),
        "ids": pa.binary(),
    }
)

TokenizedDocument = tuple[int | None, np.ndarray]


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    min_gap: int = 16,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each text is encoded with the ``tokenizers`` file and terminated with ``end_id``, for a total of
    ``doc_tokens`` tokens. A piece covers ``length`` of them from ``start``, stored in ``ids`` as
    little-endian uint32 values, and is placed at ``offset`` in ``sequence_id``. Every token is in
    exactly one piece and sequences are contiguous. No text is split to fill a gap smaller than
    ``min_gap``.

    A null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Other columns are dropped. A retried task produces the same pieces, but
    partitioning the input differently produces different sequences.
    """
    if capacity < 1 or min_gap < 1:
        raise ValueError("capacity and min_gap must be positive")
    # Workers keep broadcast values between tasks, so the encoder and its cache are reused too.
    encoder_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in encoder_state.value:
            encoder_state.value["encoder"] = Encoder(encoder_state.value["definition"])
        documents = _tokenize_documents(batches, encoder_state.value["encoder"], end_id)
        first_window = TaskContext.get().partitionId() * _WINDOWS_PER_TASK
        pieces = _pieces(documents, first_window, capacity, min_gap)
        while rows := list(islice(pieces, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECES_SCHEMA)
        pa.default_memory_pool().release_unused()

    # Sort for determinism: shuffled rows can arrive in a different order when a task is retried.
    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


def assemble(pieces: DataFrame, capacity: int = 4096, pad_id: int = 0) -> DataFrame:
    """Concatenate the pieces from ``pack`` into ``sequence_id``, ``n_tokens`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    pad_bytes = F.unhex(
        F.repeat(F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        ).alias("ids"),
    )
    return sequences.withColumn("ids", F.concat("ids", pad_bytes))


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[TokenizedDocument]:
    end_token = np.array([end_id], _TOKEN_ID_DTYPE)
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            yield doc_id, np.concatenate([ids, end_token], dtype=_TOKEN_ID_DTYPE)


def _shard_documents(
    documents: Iterable[TokenizedDocument],
) -> Iterator[list[TokenizedDocument]]:
    shard, n_tokens = [], 0
    for doc_id, ids in documents:
        shard.append((doc_id, ids))
        # Apply a minimum size to account for the memory overhead of very short documents.
        n_tokens += max(len(ids), 64)
        if n_tokens >= SHARD_TOKENS:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _pieces(
    documents: Iterable[TokenizedDocument],
    next_window: int,
    capacity: int,
    min_gap: int,
) -> Iterator[tuple]:
    for shard in _shard_documents(documents):
        first_window = next_window
        lengths = [len(ids) for _, ids in shard]
        for doc_index, start, length, window, offset in place(
            lengths, capacity, min_gap
        ):
            doc_id, ids = shard[doc_index]
            piece = ids[start : start + length].tobytes()
            yield doc_id, start, length, len(ids), first_window + window, offset, piece
            next_window = max(next_window, first_window + window + 1)
