"""Tests for near-duplicate detection against a brute-force pairwise reference."""

from itertools import combinations
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from reelmill.llm import queries
from reelmill.llm.near_dedup import (
    Similarity,
    drop_near_copies,
    groups,
    mark_near_copies,
)
from reelmill.llm.near_dedup.components import connected_components
from reelmill.llm.near_dedup.minhash import FALSE_NEGATIVE_RATE, compute_sketches
from reelmill.sources.tables import create_literal_df
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    ascii_lower,
    ascii_words,
    make_documents_df,
    prose,
    read_texts,
    words,
)


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def deduplicate_brute_force(texts, similarity):
    def extract_shingles(text):
        tokens = ascii_words(ascii_lower(text))
        starts = range(max(len(tokens) - similarity.shingle_words + 1, bool(tokens)))
        return {
            tuple(tokens[start : start + similarity.shingle_words]) for start in starts
        }

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n
        and 100 * n >= similarity.percent * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    roots = find_component_roots(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def test_query_matches_brute_force_reference(spark, corpus_with):
    chain_words = words(5, 400)
    base_words = words(6, 102)
    chain_texts = [
        " ".join(chain_words[start : start + 102])
        for start in Random(0).sample(range(0, 280, 7), 40)
    ]
    boundary_texts = [
        " ".join(tokens) for tokens in (base_words, base_words[:87], base_words[16:])
    ]
    data_dir = corpus_with(*chain_texts, *boundary_texts)
    expected = deduplicate_brute_force(read_texts(data_dir), Similarity(3, 85))
    assert collect_sorted_rows(queries.near_copies(spark, data_dir)) == expected
    assert [is_canonical for *_, is_canonical in expected[-3:]] == [True, False, True]


def test_finds_edges_between_non_pivot_documents_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_SHINGLES", 20_000)
    components_spy = Mock(wraps=connected_components)
    monkeypatch.setattr(groups, "connected_components", components_spy)
    # All pivots come from the first texts, which share a prefix but are too dissimilar to match.
    prefix = words(7, 100)
    suffix_lengths = [28] * 70 + [1, 2, 4, 6, 8, 10, 12, 16, 20, 23]
    texts = [
        " ".join(prefix + words(100 + seed, n)) for seed, n in enumerate(suffix_lengths)
    ]
    marked = mark_near_copies(make_documents_df(spark, texts)).drop("text")
    expected = deduplicate_brute_force(dict(enumerate(texts)), Similarity())
    assert collect_sorted_rows(marked) == expected
    assert sum(is_canonical for *_, is_canonical in expected) == 71
    assert components_spy.call_count == 2


def test_handles_null_ids_duplicate_ids_duplicate_rows_and_empty_texts(spark):
    text, other_text = prose(1), prose(2)
    rows = [
        (None, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (5, other_text),
        (6, text),
    ]
    docs = make_documents_df(spark, [*rows, (7, None), (8, ""), (None, "alone")])
    expected = {
        (5, f"{text} more"),
        (5, other_text),
        (7, None),
        (8, ""),
        (None, "alone"),
    }
    actual = collect_sorted_rows(drop_near_copies(docs))
    assert (set(actual), len(actual)) == (expected, len(expected))


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(2)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 300)), (7, 7)]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(90)]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    result = connected_components(
        create_literal_df(spark, "a bigint, b bigint", edges * 2)
    )
    assert collect_sorted_rows(result) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_minhash_collisions_are_independent_and_match_jaccard_similarity(spark):
    similarity = Similarity(1, 85)
    word_lists = [words(seed, 100) for seed in range(300)]
    texts = [" ".join(tokens[:length]) for tokens in word_lists for length in (100, 85)]
    rows = (
        compute_sketches(make_documents_df(spark, texts), similarity)
        .orderBy("doc_id")
        .collect()
    )
    signatures = np.frombuffer(b"".join(row.signature for row in rows), np.uint8)
    full_hashes, prefix_hashes = signatures.reshape(
        -1, 2, *similarity.banding
    ).swapaxes(0, 1)
    assert (full_hashes == prefix_hashes).mean() == pytest.approx(0.85, abs=0.01)
    assert (full_hashes == prefix_hashes).all(axis=2).mean() == pytest.approx(
        0.85**8, abs=0.02
    )


@pytest.mark.parametrize("percent", [70, 80, 85, 99])
def test_banding_stays_within_false_negative_rate(percent):
    bands, rows_per_band = Similarity(percent=percent).banding
    assert (1 - (percent / 100) ** rows_per_band) ** bands <= FALSE_NEGATIVE_RATE
