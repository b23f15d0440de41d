"""Top-k search for when neither side is small enough to broadcast.

Candidates are partitioned into cells. Each query first searches its most promising cell, and its
k-th best score there becomes its threshold (``floor``). It then searches only the cells that can
reach that threshold. Skewed cells are split on both sides, so every work unit has a bounded size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmill.common.ranking import top_n_per_group
from reelmill.common.scratch import checkpoint
from reelmill.functions.arrays import Batches, pack_lists, to_matrix
from reelmill.functions.ids import seeded_uniform
from reelmill.functions.vectors import unit_vector
from reelmill.operators.matching.kernel import (
    MATCH_SCHEMA,
    NO_MIN_SCORE,
    make_tiles,
    build_match_table,
)
from reelmill.operators.matching.layouts import DirectionTree, Layout, LengthBands

LEAF_CANDIDATES = 4_096
BAND_CANDIDATES = 131_072
UNIT_CANDIDATES = 262_144
UNIT_QUERIES = 32_768
MAX_DEPTH = 16
SAMPLE_PER_CELL = 16

_ROUTING_ROWS = 2_048
_QUERY_SCHEMA = "id bigint, features array<double>, wanted bigint, barred array<bigint>, floor double"


def find_matches_by_cell(
    queries: DataFrame, candidates: DataFrame, cosine: bool, radius_share: float
) -> DataFrame:
    """Return a superset of each query's top matches as ``MATCH_SCHEMA`` rows."""
    max_k, rank = queries.agg(
        F.max(F.col("wanted") + F.size("barred")), F.max(F.size("features"))
    ).first()
    candidates = checkpoint(_drop_excess_duplicates(candidates, cosine, rank, max_k))
    layout = _build_layout(candidates, cosine, radius_share)

    @F.arrow_udf("bigint")
    def assign_cell(features: pa.Array) -> pa.Array:
        return pa.array(layout.place(to_matrix(features)))

    @F.arrow_udf("bigint")
    def get_initial_cell(features: pa.Array) -> pa.Array:
        return pa.array(layout.first_visit(to_matrix(features)))

    assigned_candidates = checkpoint(
        candidates.withColumn("cell", assign_cell("features"))
    )
    assigned_queries = checkpoint(
        queries.withColumn("cell", get_initial_cell("features"))
    )
    initial_matches = checkpoint(
        _search_cells(assigned_queries, assigned_candidates, cosine)
    )
    min_scores = (
        top_n_per_group(initial_matches, ["id"], [F.desc("score")], max_k)
        .filter(F.col("rank") == F.col("wanted"))
        .select("id", F.col("score").alias("floor"))
    )
    bounded_queries = (
        assigned_queries.drop("floor")
        .join(min_scores, "id", "left")
        .fillna({"floor": NO_MIN_SCORE})
    )
    routed_queries = checkpoint(_route_queries(bounded_queries, layout))
    exploded_queries = routed_queries.withColumn("cell", F.explode("cells")).drop(
        "cells"
    )
    return initial_matches.unionByName(
        _search_cells(exploded_queries, assigned_candidates, cosine)
    )


def _drop_excess_duplicates(
    candidates: DataFrame, cosine: bool, rank: int, max_k: int
) -> DataFrame:
    """Keep the ``max_k`` smallest ids among duplicate vectors, as the rest always lose the tie."""
    dedup_key = unit_vector("features", rank) if cosine else F.col("features")
    # Key on two hashes (96 bits in total) instead of the vector, since sorting by an array is slow.
    hashed = candidates.withColumns(
        {"hash_a": F.xxhash64(dedup_key), "hash_b": F.hash(dedup_key)}
    )
    return top_n_per_group(hashed, ["hash_a", "hash_b"], ["id"], max_k).select(
        "id", "features"
    )


def _build_layout(candidates: DataFrame, cosine: bool, radius_share: float) -> Layout:
    n_candidates = candidates.count()
    target_cells = n_candidates / (LEAF_CANDIDATES if cosine else BAND_CANDIDATES)
    depth = min(max(math.ceil(math.log2(target_cells)), 0), MAX_DEPTH)
    fraction = max(SAMPLE_PER_CELL * 2**depth, 20_000) / n_candidates
    sample_table = (
        candidates.filter(seeded_uniform(0, "id") < fraction)
        .select("features")
        .toArrow()
    )
    sample = to_matrix(sample_table["features"])
    if cosine:
        return DirectionTree.from_sample(sample, depth, radius_share)
    return LengthBands.from_sample(sample, depth)


def _route_queries(queries: DataFrame, layout: Layout) -> DataFrame:
    """Replace each query's initial ``cell`` with the remaining ``cells`` it has to search."""
    columns = ["id", "features", "wanted", "barred", "floor"]

    def route(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_ROWS):
                chunk = batch.slice(start, _ROUTING_ROWS)
                vectors = to_matrix(chunk["features"])
                min_scores = chunk["floor"].to_numpy()
                rows, cells = layout.reachable(vectors, min_scores)
                is_unvisited = cells != chunk["cell"].to_numpy()[rows]
                cell_lists = pack_lists(
                    np.bincount(rows[is_unvisited], minlength=len(chunk)),
                    cells[is_unvisited],
                )
                yield chunk.select(columns).append_column("cells", cell_lists)

    return queries.mapInArrow(route, f"{_QUERY_SCHEMA}, cells array<bigint>").filter(
        F.size("cells") > 0
    )


def _search_cells(
    assigned_queries: DataFrame, assigned_candidates: DataFrame, cosine: bool
) -> DataFrame:
    """Search each queried cell, salted into a grid of bounded query lanes by candidate shards."""
    lane_counts = assigned_queries.groupBy("cell").agg(
        F.ceil(F.count("*") / UNIT_QUERIES).alias("lanes")
    )
    shard_counts = assigned_candidates.groupBy("cell").agg(
        F.ceil(F.count("*") / UNIT_CANDIDATES).alias("shards")
    )
    # Safe to broadcast: one row per cell, so at most 2 ** MAX_DEPTH rows.
    grid = F.broadcast(checkpoint(lane_counts.join(shard_counts, "cell")))

    def salt_and_group(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> GroupedData:
        salt = F.pmod(F.xxhash64("id"), F.col(f"{salt_col}s"))
        other_salts = F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1))
        salted = df.join(grid, "cell").select(
            *df.columns, salt.alias(salt_col), other_salts.alias(other_salt_col)
        )
        # Re-alias the columns, since the two sides of a cogroup need distinct column references.
        return salted.toDF(*salted.columns).groupBy("cell", "lane", "shard")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return build_match_table(queries, make_tiles(candidates, cosine), cosine)

    cogrouped = salt_and_group(assigned_queries, "lane", "shard").cogroup(
        salt_and_group(assigned_candidates, "shard", "lane")
    )
    return cogrouped.applyInArrow(search, MATCH_SCHEMA)
