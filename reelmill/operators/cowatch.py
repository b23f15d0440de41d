"""Exact Jaccard neighbors by shared viewers, computed without materializing a row per movie pair.

The co-watch counts of all pairs are the product of the user-by-movie matrix with its transpose,
which is computed here in tiles. Movies are ranked by viewer count and split into blocks, and a
user's movies in one block form a *basket*. Each tile, a pair of blocks, is accumulated in a dense
array from the baskets of users present in both blocks, and the task emits only its top neighbors.

A tile with more views than cells is sharded by user instead, and the partial counts are merged in
strips of a few movies. This prevents skewed users or movies from overloading a single task.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmill.common.frames import task_count, union_all
from reelmill.common.ranking import with_row_number, top_n_per_group
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import join_dimension
from reelmill.functions.arrays import Batches, concatenated_ranges, unpack_lists
from reelmill.operators.interactions import get_distinct_pairs

MIN_BLOCK_MOVIES = 1_024
MAX_BLOCK_MOVIES = 4_096
STRIP_MOVIES = 32

_TILE_KEY = ["row_block", "column_block"]
_STRIP_KEY = [*_TILE_KEY, "transposed", "first_slot"]
_NEIGHBOR_COLUMNS = ["movie_id", "other_movie_id", "common_viewers", "similarity"]
_STRIP_SCHEMA = "row_block bigint, column_block bigint, transposed boolean, first_slot bigint, counts binary"
_NEIGHBOR_SCHEMA = (
    "movie_id bigint, other_movie_id bigint, common_viewers bigint, similarity double"
)

GroupKey = tuple[pa.Scalar, ...]


class _MovieBlock(NamedTuple):
    """Movie ids and viewer counts along one axis of a tile."""

    ids: np.ndarray
    viewers: np.ndarray


@dataclass(frozen=True)
class _SelectionCriteria:
    """Top-N limit and minimum co-watch count for selecting neighbors from a tile."""

    n: int
    min_common: int

    def best_of_rows(
        self, counts: np.ndarray, rows: _MovieBlock, columns: _MovieBlock
    ) -> Batches:
        """Yield the top ``n`` neighbors of each row's movie by Jaccard similarity."""
        neighbors = []
        for slot in np.flatnonzero(counts.max(axis=1) >= self.min_common):
            row = counts[slot]
            movie_id = rows.ids[slot]
            viewers = rows.viewers[slot]
            candidates = np.flatnonzero(row >= self.min_common)
            candidates = candidates[columns.ids[candidates] != movie_id]
            ids = columns.ids[candidates]
            common = row[candidates].astype(np.int64)
            similarity = common / (viewers + columns.viewers[candidates] - common)
            threshold = (
                np.partition(similarity, -self.n)[-self.n] if len(ids) > self.n else 0.0
            )
            top = np.flatnonzero(similarity >= threshold)
            top = top[np.lexsort((ids[top], -similarity[top]))[: self.n]]
            neighbors.append(
                (np.full(len(top), movie_id), ids[top], common[top], similarity[top])
            )
        if neighbors:
            yield pa.record_batch(
                [np.concatenate(parts) for parts in zip(*neighbors)], _NEIGHBOR_COLUMNS
            )


def co_watch_neighbors(
    watches: DataFrame, n: int = 10, min_common: int = 2
) -> DataFrame:
    """Return each movie's top ``n`` neighbors by Jaccard similarity of their viewer sets.

    Neighbors need at least ``min_common`` common viewers, and always at least one.
    """
    pairs = checkpoint(get_distinct_pairs(watches))
    viewer_counts = checkpoint(
        pairs.groupBy("movie_id")
        .agg(F.count("*").alias("viewers"))
        .filter(F.col("viewers") >= min_common)
    )
    size = min(
        max(math.ceil(viewer_counts.count() / 8), MIN_BLOCK_MOVIES), MAX_BLOCK_MOVIES
    )
    blocks = checkpoint(_build_blocks(viewer_counts, size))
    tiles = _build_tiles(blocks)
    baskets = _build_tile_baskets(pairs, blocks)
    criteria = _SelectionCriteria(n, max(min_common, 1))
    is_sharded = F.col("shards") > 1
    neighbors = _aggregate_unsharded_tiles(
        tiles.filter(~is_sharded), baskets.filter(~is_sharded), size, criteria
    )
    if not blocks.filter(is_sharded).isEmpty():
        sharded_neighbors = _aggregate_sharded_tiles(
            tiles.filter(is_sharded), baskets.filter(is_sharded), size, criteria
        )
        neighbors = neighbors.unionByName(sharded_neighbors)
    return top_n_per_group(
        neighbors, ["movie_id"], [F.desc("similarity"), "other_movie_id"], n
    )


def _build_blocks(viewer_counts: DataFrame, size: int) -> DataFrame:
    """Return one row per ``block`` with its sorted ``movies`` and required number of ``shards``."""
    ranked = with_row_number(
        viewer_counts, [], [F.desc("viewers"), "movie_id"], "number"
    )
    n_shards = F.least(
        F.ceil(F.sum("viewers") / size**2),
        F.lit(task_count(viewer_counts.sparkSession)),
    )
    return ranked.groupBy(F.floor((F.col("number") - 1) / size).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("movie_id", "viewers"))).alias("movies"),
        n_shards.alias("shards"),
    )


def _build_tiles(blocks: DataFrame) -> DataFrame:
    """Return one row per tile on or above the diagonal, with the movies of both blocks.

    Blocks are ordered by descending viewer count, so the column block bounds a tile's user count
    and determines its shard count.
    """
    row_blocks = blocks.select(
        F.col("block").alias("row_block"), F.col("movies").alias("row_movies")
    )
    return (
        blocks.withColumnsRenamed({"block": "column_block", "movies": "column_movies"})
        .withColumn("row_block", F.explode(F.sequence(F.lit(0), "column_block")))
        .join(row_blocks, "row_block")
    )


def _build_tile_baskets(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row per user and tile they contribute to, with their movie slots in each block."""
    movie_slots = blocks.select(
        "block", "shards", F.posexplode("movies.movie_id").alias("slot", "movie_id")
    )
    baskets = checkpoint(
        join_dimension(pairs, movie_slots, ["movie_id"], "inner")
        .groupBy("user_id", "block", "shards")
        .agg(F.collect_list(F.col("slot").cast("smallint")))
    )
    row_baskets = baskets.drop("shards").toDF("user_id", "row_block", "row_slots")
    column_baskets = baskets.toDF("user_id", "column_block", "shards", "column_slots")
    return row_baskets.join(column_baskets, "user_id").filter(
        F.col("row_block") <= F.col("column_block")
    )


def _aggregate_unsharded_tiles(
    tiles: DataFrame, baskets: DataFrame, size: int, criteria: _SelectionCriteria
) -> DataFrame:
    """Aggregate each tile in a single task and return the top neighbors of each row and column."""

    def aggregate_tile(key: GroupKey, batches: Batches) -> Batches:
        counts = np.zeros((size, size), np.uint32)
        blocks = None
        for batch in batches:
            _accumulate_cowatch_counts(counts, batch)
            blocks = blocks or _extract_movie_blocks(batch)
        yield from criteria.best_of_rows(counts, *blocks)
        if key[0] != key[1]:
            yield from criteria.best_of_rows(counts.T, *reversed(blocks))

    inputs = union_all([tiles, baskets]).drop("user_id", "shards")
    return _repartition_and_group(inputs, _TILE_KEY).applyInArrow(
        aggregate_tile, _NEIGHBOR_SCHEMA
    )


def _aggregate_sharded_tiles(
    tiles: DataFrame, baskets: DataFrame, size: int, criteria: _SelectionCriteria
) -> DataFrame:
    """Aggregate each tile by user shard, then merge counts and select top neighbors per strip."""
    strip_offsets = list(range(0, size, STRIP_MOVIES))

    def aggregate_shard(key: GroupKey, batches: Batches) -> Batches:
        counts = np.zeros((size, size), np.uint32)
        for batch in batches:
            _accumulate_cowatch_counts(counts, batch)
        for transposed in {False, key[0] != key[1]}:
            strips = np.split(counts.T if transposed else counts, strip_offsets[1:])
            for first_slot, strip in zip(strip_offsets, strips):
                row = (
                    key[0].as_py(),
                    key[1].as_py(),
                    transposed,
                    first_slot,
                    strip.tobytes(),
                )
                yield pa.record_batch(
                    [[value] for value in row], [*_STRIP_KEY, "counts"]
                )

    def merge_strip(key: GroupKey, batches: Batches) -> Batches:
        transposed = key[2].as_py()
        first_slot = key[3].as_py()
        counts = np.zeros((min(STRIP_MOVIES, size - first_slot), size), np.uint32)
        blocks = None
        for batch in batches:
            for strip in batch["counts"].drop_null():
                counts += np.frombuffer(strip.as_buffer(), np.uint32).reshape(
                    counts.shape
                )
            blocks = blocks or _extract_movie_blocks(batch)
        row_movies, column_movies = reversed(blocks) if transposed else blocks
        strip_movies = _MovieBlock(
            row_movies.ids[first_slot:], row_movies.viewers[first_slot:]
        )
        yield from criteria.best_of_rows(counts, strip_movies, column_movies)

    shard = F.pmod(F.xxhash64("user_id"), F.col("shards")).alias("shard")
    sharded = baskets.select(*_TILE_KEY, shard, "row_slots", "column_slots")
    partial_counts = _repartition_and_group(
        sharded, [*_TILE_KEY, "shard"]
    ).applyInArrow(aggregate_shard, _STRIP_SCHEMA)
    strips = tiles.withColumn("transposed", F.explode(F.lit([False, True]))).withColumn(
        "first_slot", F.explode(F.lit(strip_offsets))
    )
    return (
        union_all([strips, partial_counts])
        .groupBy(*_STRIP_KEY)
        .applyInArrow(merge_strip, _NEIGHBOR_SCHEMA)
    )


def _repartition_and_group(rows: DataFrame, keys: list[str]) -> GroupedData:
    """Group by ``keys`` with an explicit partition count to prevent partition coalescing.

    Tiles are far more expensive to compute than their input size suggests.
    """
    return rows.repartition(4 * task_count(rows.sparkSession), *keys).groupBy(*keys)


def _extract_movie_blocks(batch: pa.RecordBatch) -> list[_MovieBlock]:
    """Return the row and column blocks, or ``[]`` if the batch lacks the tile's metadata row."""
    return [
        _MovieBlock(*(field.to_numpy() for field in movies.values.flatten()))
        for column_name in ("row_movies", "column_movies")
        for movies in batch[column_name].drop_null()
    ]


def _accumulate_cowatch_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Update ``counts`` in place, adding the column baskets of each movie's viewers to its row."""
    row_sizes, row_slots = unpack_lists(batch["row_slots"])
    column_sizes, column_slots = unpack_lists(batch["column_slots"])
    column_offsets = np.cumsum(column_sizes) - column_sizes
    slot_order = np.argsort(row_slots, kind="stable")
    user_indices = np.repeat(np.arange(len(batch)), row_sizes)[slot_order]
    slots, slot_offsets = np.unique(row_slots[slot_order], return_index=True)
    for slot, viewers in zip(slots, np.split(user_indices, slot_offsets[1:])):
        cowatched_slots = column_slots[
            concatenated_ranges(column_offsets[viewers], column_sizes[viewers])
        ]
        counts[slot] += np.bincount(cowatched_slots, minlength=len(counts)).astype(
            np.uint32
        )
