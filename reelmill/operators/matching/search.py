"""Plan selection and execution for top-k similarity search."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import task_count, union_all
from reelmill.common.ranking import top_n_per_group
from reelmill.common.scratch import checkpoint
from reelmill.functions.arrays import Batches, pack_lists
from reelmill.functions.vectors import is_nonzero_vector
from reelmill.operators.matching.cells import find_matches_by_cell
from reelmill.operators.matching.kernel import (
    MATCH_SCHEMA,
    NO_MIN_SCORE,
    find_top_matches,
    make_tiles,
    build_match_table,
)

# At most 20 MB at rank 10, which leaves room for a catalog of 100,000 titles.
BROADCAST_VECTORS = 150_000
# A cosine scan cannot prune any pair. Above this many pairs, cell-based search is cheaper.
SCANNED_COSINES = 15_000_000_000
# A scan gets one task per MIN_TASK_PAIRS until all cores are busy, then scales by the MAX limits.
MIN_TASK_PAIRS = 4_000_000
MAX_TASK_PAIRS = 2_000_000_000
MAX_TASK_VECTORS = 1_000_000

_MATCH_LIST_SCHEMA = "id bigint, matches array<struct<match_id: bigint, score: double>>"


class _VectorCounts(NamedTuple):
    """Vector counts for one side of a search: in total, and in its largest partition."""

    total: int
    largest: int


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    excluded: DataFrame | None = None,
    neighbors: bool = False,
    radius_share: float = 1.0,
) -> DataFrame:
    """Return each query's top matches as rows of ``id``, ``rank``, ``match_id`` and ``score``.

    Matches are ranked by descending score, with ties broken by smaller id. Both sides have a unique
    ``id`` and ``features``, and each query gives its number of matches in ``wanted``. ``excluded``
    holds the pairs of ``id`` and ``match_id`` to filter out.

    The score is the dot product. With ``neighbors`` it is the cosine similarity instead, and
    self-matches and all-zero vectors are excluded. A ``radius_share`` below 1 forces an approximate
    cell-based search at any size, which skips the cells least likely to hold a neighbor; the
    scores stay exact.
    """
    queries, candidates = _prepare_inputs(queries, candidates, neighbors)
    if (
        excluded is not None
        and radius_share == 1
        and candidates.count() <= BROADCAST_VECTORS
    ):
        return unpack_matches(_scan_queries(queries, candidates, excluded, neighbors))
    return _search(queries, candidates, excluded, neighbors, radius_share)


def top_match_lists(
    queries: DataFrame, candidates: DataFrame, *, excluded: DataFrame | None = None
) -> DataFrame:
    """Return dot product ``top_matches`` as one row per query, with a possibly empty ``matches``."""
    queries, candidates = _prepare_inputs(queries, candidates, neighbors=False)
    if candidates.count() <= BROADCAST_VECTORS:
        rebalanced = queries.hint("rebalance", "id") if excluded is None else queries
        return _scan_queries(rebalanced, candidates, excluded, cosine=False)
    sorted_matches = F.sort_array(F.collect_list(F.struct("rank", "match_id", "score")))
    match_lists = (
        _search(queries, candidates, excluded, cosine=False, radius_share=1.0)
        .groupBy("id")
        .agg(
            F.transform(sorted_matches, lambda match: match.dropFields("rank")).alias(
                "matches"
            )
        )
    )
    return queries.join(match_lists, "id", "left").select(
        "id", F.coalesce("matches", F.array()).alias("matches")
    )


def unpack_matches(match_lists: DataFrame, column: str = "matches") -> DataFrame:
    """Explode an ordered array of structs into the other columns, ``rank`` and the struct fields."""
    other_columns = [name for name in match_lists.columns if name != column]
    exploded = match_lists.select(
        *other_columns, F.posexplode(column).alias("place", "entry")
    )
    return exploded.select(
        *other_columns, (F.col("place") + 1).alias("rank"), "entry.*"
    )


def _prepare_inputs(
    queries: DataFrame, candidates: DataFrame, neighbors: bool
) -> tuple[DataFrame, DataFrame]:
    if neighbors:
        queries = queries.filter(is_nonzero_vector("features"))
        candidates = candidates.filter(is_nonzero_vector("features"))
    excluded_ids = F.array("id") if neighbors else F.array()
    queries = queries.filter(F.col("wanted") > 0).select(
        F.col("id").cast("bigint"),
        F.col("features").cast("array<double>"),
        F.col("wanted").cast("bigint"),
        excluded_ids.cast("array<bigint>").alias("barred"),
        F.lit(NO_MIN_SCORE).alias("floor"),
    )
    return queries, candidates.select(F.col("id").cast("bigint"), "features")


def _scan_queries(
    queries: DataFrame, candidates: DataFrame, excluded: DataFrame | None, cosine: bool
) -> DataFrame:
    """Broadcast a candidate set known to be small, and find each query's top-k in its partition."""
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
        candidates.toArrow()
    )
    if excluded is not None:
        # Only candidate ids are collected, so no exclusion set is larger than the broadcast.
        candidate_ids = F.broadcast(candidates.select(F.col("id").alias("match_id")))
        exclusion_sets = (
            excluded.join(candidate_ids, "match_id", "left_semi")
            .groupBy("id")
            .agg(F.collect_set(F.col("match_id").cast("bigint")).alias("excluded"))
        )
        excluded_ids = F.concat("barred", F.coalesce("excluded", F.array()))
        queries = queries.join(exclusion_sets.hint("merge"), "id", "left")
        queries = queries.withColumn("barred", excluded_ids).drop("excluded")

    def search(batches: Batches) -> Batches:
        tiles = list(make_tiles(broadcast_candidates.value, cosine))
        for batch in batches:
            matches = find_top_matches(batch, tiles, cosine)
            entries = pa.StructArray.from_arrays(
                [matches.ids, matches.scores], ["match_id", "score"]
            )
            match_lists = pack_lists(
                np.bincount(matches.rows, minlength=len(batch)), entries
            )
            yield pa.record_batch([batch["id"], match_lists], ["id", "matches"])

    return queries.mapInArrow(search, _MATCH_LIST_SCHEMA)


def _scan_candidates(
    queries: DataFrame, candidates: DataFrame, cosine: bool
) -> DataFrame:
    """Broadcast a query set known to be small, and find its top-k in each candidate partition."""
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search(batches: Batches) -> Batches:
        tiles = (tile for batch in batches for tile in make_tiles(batch, cosine))
        yield from build_match_table(
            broadcast_queries.value, tiles, cosine
        ).to_batches()

    return candidates.mapInArrow(search, MATCH_SCHEMA)


def _repartition_by_workload(
    vectors: DataFrame, size: _VectorCounts, pairs_per_vector: int, parallelism: int
) -> DataFrame:
    """Repartition vectors by the number of pairs to score, which byte size does not reflect.

    The shuffle is skipped if no partition exceeds the per-task limits or twice an even share.
    """
    n_pairs = size.total * pairs_per_vector
    target_tasks = min(n_pairs / MIN_TASK_PAIRS, parallelism)
    min_tasks = max(1, n_pairs / MAX_TASK_PAIRS, size.total / MAX_TASK_VECTORS)
    if size.largest <= size.total / max(target_tasks / 2, min_tasks):
        return vectors
    return vectors.repartition(math.ceil(max(target_tasks, min_tasks)), "id")


def _measure_inputs(
    queries: DataFrame, candidates: DataFrame
) -> tuple[_VectorCounts, _VectorCounts, int]:
    """Return the vector counts of both sides and the largest k that any query requests."""
    stats = (
        union_all([queries.select("wanted"), candidates.select("id")])
        .groupBy(F.spark_partition_id())
        .agg(
            F.count("wanted").alias("asking"),
            F.count_if(F.isnull("wanted")).alias("offered"),
            F.max("wanted").alias("wanted"),
        )
        .agg(
            F.sum("asking"),
            F.max("asking"),
            F.sum("offered"),
            F.max("offered"),
            F.max("wanted"),
        )
    )
    *counts, max_k = (value or 0 for value in stats.first())
    return _VectorCounts(*counts[:2]), _VectorCounts(*counts[2:]), max_k


def _search(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame | None,
    cosine: bool,
    radius_share: float,
) -> DataFrame:
    """Choose and run a plan by input size. Exact search broadcasts the smaller side if it fits."""
    if excluded is not None:
        return _search_with_overfetch(
            queries, candidates, excluded, cosine, radius_share
        )
    queries = checkpoint(queries)
    query_counts, candidate_counts, max_k = _measure_inputs(queries, candidates)
    n_queries = query_counts.total
    n_candidates = candidate_counts.total
    n_pairs = n_queries * n_candidates
    if not n_pairs:
        return unpack_matches(
            _scan_queries(queries.limit(0), candidates.limit(0), None, cosine)
        )
    needs_cells = (
        radius_share < 1
        or min(n_queries, n_candidates) > BROADCAST_VECTORS
        or (cosine and n_pairs > SCANNED_COSINES)
    )
    if needs_cells:
        return _rank_matches(
            find_matches_by_cell(queries, candidates, cosine, radius_share), max_k
        )
    spark = queries.sparkSession
    if n_candidates <= n_queries:
        repartitioned = _repartition_by_workload(
            queries, query_counts, n_candidates, task_count(spark)
        )
        return unpack_matches(_scan_queries(repartitioned, candidates, None, cosine))
    # Each task emits a top-k list for every query, so more tasks than cores would only add rows.
    repartitioned = _repartition_by_workload(
        candidates, candidate_counts, n_queries, spark.sparkContext.defaultParallelism
    )
    return _rank_matches(_scan_candidates(queries, repartitioned, cosine), max_k)


def _search_with_overfetch(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame,
    cosine: bool,
    radius_share: float,
) -> DataFrame:
    """Fetch one extra match per exclusion, so enough remain after excluded pairs are removed."""
    queries = checkpoint(queries)
    excluded = checkpoint(excluded.select("id", "match_id").distinct())
    overfetch_queries = (
        queries.join(excluded.groupBy("id").count(), "id", "left")
        .withColumn("wanted", F.col("wanted") + F.coalesce("count", F.lit(0)))
        .drop("count")
    )
    filtered_matches = (
        _search(overfetch_queries, candidates, None, cosine, radius_share)
        .drop("rank")
        .join(excluded, ["id", "match_id"], "left_anti")
        .join(queries.select("id", "wanted"), "id")
    )
    return _rank_matches(filtered_matches, queries.agg(F.max("wanted")).first()[0])


def _rank_matches(matches: DataFrame, max_k: int | None) -> DataFrame:
    ranked = top_n_per_group(matches, ["id"], [F.desc("score"), "match_id"], max_k or 1)
    return ranked.filter(F.col("rank") <= F.col("wanted")).select(
        "id", "rank", "match_id", "score"
    )
