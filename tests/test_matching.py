"""Tests comparing top-k matching with brute-force scoring for all three execution plans."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.common.scratch import checkpoint
from reelmill.model import FactorModel
from reelmill.operators import recommend
from reelmill.operators.matching import cells, kernel, search, top_matches
from reelmill.plans import serving
from reelmill.plans.inputs import DataFolder
from reelmill.schemas import FACTOR_SCHEMA
from reelmill.sources.tables import create_literal_df
from tests.comparison import physical_plan, collect_sorted_rows, select

N_QUERIES, N_CANDIDATES = 60, 400
BROADCAST_LIMITS = {"few candidates": 1_000, "few queries": 100, "cells": 10}


def make_factors_df(spark, vectors):
    return create_literal_df(
        spark, FACTOR_SCHEMA, enumerate(vectors.tolist())
    ).repartition(3)


def make_edge_case_vectors(n, seed):
    """Generate vectors with varying norms. One is the zero vector, and a third are identical."""
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-99, 100, (n, 4)) * rng.integers(1, 9, (n, 1)) / 64
    vectors[::3], vectors[1] = vectors[0], 0
    return vectors


def brute_force_top_k(queries, candidates, get_k, cosine, excluded=frozenset()):
    matches = []
    norms = np.linalg.norm(candidates, axis=1)
    for query_id, query in enumerate(queries):
        ids = np.arange(len(candidates))
        if cosine:
            ids = ids[(norms > 0) & (ids != query_id) & query.any()]
        scores = (
            candidates[ids]
            @ query
            / (norms[ids] * np.linalg.norm(query) if cosine else 1)
        )
        order = (
            i for i in np.lexsort((ids, -scores)) if (query_id, ids[i]) not in excluded
        )
        ranks = range(1, get_k(query_id) + 1)
        matches += [
            (query_id, rank, ids[i], scores[i]) for rank, i in zip(ranks, order)
        ]
    return matches


@pytest.fixture(params=BROADCAST_LIMITS)
def any_plan(request, monkeypatch):
    monkeypatch.setattr(search, "BROADCAST_VECTORS", BROADCAST_LIMITS[request.param])
    for name in (
        "LEAF_CANDIDATES",
        "BAND_CANDIDATES",
        "UNIT_CANDIDATES",
        "UNIT_QUERIES",
    ):
        monkeypatch.setattr(cells, name, 30)
    monkeypatch.setattr(kernel, "TILE_CANDIDATES", 64)
    monkeypatch.setattr(kernel, "TILE_QUERIES", 8)


@pytest.mark.parametrize("cosine", [False, True])
def test_matches_are_exact_and_break_ties_by_lowest_id(spark, any_plan, cosine):
    candidates = make_edge_case_vectors(N_CANDIDATES, seed=1)
    queries = candidates[:N_QUERIES]
    queries_df = make_factors_df(spark, queries).withColumn("wanted", F.col("id") % 8)
    actual = top_matches(
        queries_df, make_factors_df(spark, candidates), neighbors=cosine
    )
    assert collect_sorted_rows(actual) == brute_force_top_k(
        queries, candidates, lambda i: i % 8, cosine
    )


@pytest.mark.parametrize(
    ("key", "max_pairs", "moved"),
    [("id", 10**6, False), ("least(id, 50)", 10**6, True), ("id", 3_000, True)],
    ids=["even", "lopsided", "too large"],
)
def test_repartitions_candidates_only_when_skewed_or_oversized(
    spark, monkeypatch, key, max_pairs, moved
):
    monkeypatch.setattr(search, "MIN_TASK_PAIRS", 100)
    monkeypatch.setattr(search, "MAX_TASK_PAIRS", max_pairs)
    candidates = make_edge_case_vectors(N_CANDIDATES, seed=1)
    queries = candidates[:N_QUERIES]
    candidates_df = checkpoint(
        make_factors_df(spark, candidates).repartition(4, F.expr(key))
    )
    actual = top_matches(
        make_factors_df(spark, queries).withColumn("wanted", F.lit(5)), candidates_df
    )
    assert ("REPARTITION_BY_NUM" in physical_plan(actual)) == moved
    assert collect_sorted_rows(actual) == brute_force_top_k(
        queries, candidates, lambda i: 5, False
    )


def test_returns_top_k_of_candidates_remaining_after_exclusions(spark, any_plan):
    queries = make_edge_case_vectors(N_QUERIES, seed=2)
    candidates = make_edge_case_vectors(N_CANDIDATES, seed=3)
    excluded = [
        (query_id, match_id)
        for query_id in range(N_QUERIES)
        for match_id in range(query_id * 7)
    ]
    actual = top_matches(
        make_factors_df(spark, queries).withColumn("wanted", F.lit(5)),
        make_factors_df(spark, candidates),
        excluded=create_literal_df(
            spark, "id bigint, match_id bigint", excluded + excluded[:50]
        ),
    )
    assert collect_sorted_rows(actual) == brute_force_top_k(
        queries, candidates, lambda i: 5, False, set(excluded)
    )


def test_approximate_neighbors_have_high_recall(spark, monkeypatch):
    monkeypatch.setattr(search, "BROADCAST_VECTORS", 100)
    monkeypatch.setattr(cells, "LEAF_CANDIDATES", 64)
    vectors = (
        np.random.default_rng(4)
        .normal(size=(4_000, 10))
        .astype(np.float32)
        .astype(float)
    )
    model = FactorModel(
        make_factors_df(spark, vectors), make_factors_df(spark, vectors[:0])
    )
    approximate = collect_sorted_rows(
        recommend.similar_users(model, 5, recommend.APPROXIMATE_RADIUS_SHARE)
    )
    exact = {
        (row[0], row[2]): row[3]
        for row in brute_force_top_k(vectors, vectors, lambda i: 5, True)
    }
    hits = {
        (user, neighbor): score
        for user, _, neighbor, score in approximate
        if (user, neighbor) in exact
    }
    assert len(approximate) == len(exact)
    assert len(hits) >= 0.95 * len(exact)
    assert hits == pytest.approx({pair: exact[pair] for pair in hits})


def test_approximate_neighbors_are_exact_for_small_model(spark, odd_dir):
    expected = select(
        odd_dir,
        """
        SELECT a.user_id, row_number() OVER best AS rank, b.user_id
        FROM model_users a JOIN model_users b ON a.user_id <> b.user_id AND a.norm * b.norm > 0
        WINDOW best AS (
            PARTITION BY a.user_id ORDER BY list_dot_product(a.v, b.v) / b.norm DESC, b.user_id)
        QUALIFY rank <= 5
        """,
    )
    actual = serving.similar_users_all_approx(spark, odd_dir)
    assert collect_sorted_rows(actual.drop("similarity")) == sorted(expected)


def test_recommend_movies_requires_positive_n(spark):
    vectors = make_factors_df(spark, make_edge_case_vectors(3, seed=5))
    with pytest.raises(ValueError, match="at least one"):
        recommend.recommend_movies(FactorModel(vectors, vectors), n=0)


def test_approximate_neighbors_are_independent_of_size_thresholds(
    spark, larger_sample_dir, monkeypatch
):
    monkeypatch.setattr(cells, "LEAF_CANDIDATES", 24)
    approximate = collect_sorted_rows(
        serving.similar_users_all_approx(spark, larger_sample_dir)
    )
    exact = collect_sorted_rows(
        recommend.similar_users(DataFolder(spark, larger_sample_dir).model())
    )
    min_similarity = {user: similarity for user, _, _, similarity in exact}
    hits = sum(
        similarity >= min_similarity[user] - 1e-6
        for user, _, _, similarity in approximate
    )
    assert 0.9 * len(exact) <= hits < len(exact)
    monkeypatch.setattr(search, "BROADCAST_VECTORS", 0)
    monkeypatch.setattr(search, "SCANNED_COSINES", 0)
    assert (
        collect_sorted_rows(serving.similar_users_all_approx(spark, larger_sample_dir))
        == approximate
    )


def test_empty_model_has_no_approximate_neighbors(spark, empty_dir):
    assert collect_sorted_rows(serving.similar_users_all_approx(spark, empty_dir)) == []
