"""Verify candidate pairs tile by tile, without materializing a row per pair.

A tile is a small group of member rows. Each member has a ``tile`` key, a ``node``, the node's
current component ``label``, and ``left`` and ``right`` flags, of which both may be set. Left
members are compared with right members of other components. If the tile has a ``band``, pairs that
already collided in an earlier band are skipped, since that band handles them.

Tiles are processed in two passes: a signature-only filter, then a comparison of the texts of the
members that passed.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.common.frames import task_count
from reelmill.llm.batches import chunk_batches
from reelmill.llm.near_dedup.minhash import CHUNK_BYTES, Similarity, shingle_sets

Tile = list[dict]

_ROWS_PER_BATCH = 5_000


def find_verified_edges(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same components as all true matches in the tiles.

    ``candidates`` provides the ``signature`` and ``text`` of each ``node``.
    """
    with_signatures = members.join(candidates.select("node", "signature"), "node")
    prefiltered = _map_tiles(
        with_signatures,
        _iter_members,
        partial(_filter_members_with_candidates, similarity),
        with_signatures.schema,
    )
    return _map_tiles(
        prefiltered.join(candidates.select("node", "text"), "node"),
        partial(_iter_members_with_shingles, similarity),
        partial(_iter_spanning_edges, similarity),
        StructType.fromDDL("a bigint, b bigint"),
    )


def _map_tiles(
    members: DataFrame,
    read_members: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]],
    process_tile: Callable[[Tile], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``process_tile`` to each tile.

    Most tiles have only two members, so they are streamed in order rather than sent individually.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = groupby(read_members(batches), itemgetter("tile"))
        results = (row for _, tile in tiles for row in process_tile(list(tile)))
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    partitioned = members.repartition(task_count(members.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "node").mapInArrow(
        process_partition, schema
    )


def _iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (member for batch in batches for member in batch.to_pylist())


def _iter_members_with_shingles(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    for chunk in chunk_batches(batches, CHUNK_BYTES):
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        for member, shingles in zip(chunk.drop_columns("text").to_pylist(), sets):
            yield member | {"shingles": shingles}


def _iter_candidate_matches(
    similarity: Similarity, tile: Tile, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left member's index with those of right members that pass the signature filter.

    Members that currently share a label are skipped; the caller may update ``labels`` as it goes.
    """
    signatures = np.frombuffer(
        b"".join(member["signature"] for member in tile), np.uint8
    )
    signatures = signatures.reshape(len(tile), *similarity.banding)
    pending_right = np.array([member["right"] for member in tile])
    min_agreement = similarity.min_agreement
    for index, member in enumerate(tile):
        if not member["left"]:
            continue
        pending_right[index] = False
        candidates = np.flatnonzero(pending_right & (labels != labels[index]))
        hash_matches = signatures[candidates] == signatures[index]
        collided_earlier = hash_matches[:, : member["band"]].all(axis=2).any(axis=1)
        candidates = candidates[
            (hash_matches.sum(axis=(1, 2)) >= min_agreement) & ~collided_earlier
        ]
        if len(candidates):
            yield index, candidates


def _filter_members_with_candidates(similarity: Similarity, tile: Tile) -> Tile:
    """Return the members that have at least one candidate match."""
    has_candidate = np.zeros(len(tile), bool)
    for index, candidates in _iter_candidate_matches(
        similarity, tile, np.array([member["label"] for member in tile])
    ):
        has_candidate[index] = has_candidate[candidates] = True
    return [tile[index] for index in np.flatnonzero(has_candidate)]


def _iter_spanning_edges(similarity: Similarity, tile: Tile) -> Iterator[dict]:
    """Check Jaccard similarity on the full shingle sets and yield one edge per component merge."""
    labels = np.array([member["label"] for member in tile])
    sizes = np.array([len(member["shingles"]) for member in tile])
    for index, candidates in _iter_candidate_matches(similarity, tile, labels):
        left_shingles = tile[index]["shingles"]
        right_shingles = np.concatenate(
            [tile[candidate]["shingles"] for candidate in candidates]
        )
        is_shared = (
            left_shingles.take(
                np.searchsorted(left_shingles, right_shingles), mode="clip"
            )
            == right_shingles
        )
        n_shared = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=int
        )
        is_match = 100 * n_shared >= similarity.percent * (
            sizes[index] + sizes[candidates] - n_shared
        )
        for label in np.unique(labels[candidates[is_match]]):
            yield {"a": labels[index], "b": label}
            labels[labels == label] = labels[index]
