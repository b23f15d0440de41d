"""Tests for data mixing: token budgets (checked by hand or by bisection) and document sampling."""

from collections import Counter
from dataclasses import replace
from itertools import product
from random import Random

import pytest

from reelmill.errors import InvalidInputError
from reelmill.llm import mixing
from reelmill.llm.mixing import LEVELS, MixtureConfig, allocate_budgets, build_mixture
from reelmill.sources.tables import create_literal_df
from tests.comparison import collect_sorted_rows

LEAF_SCHEMA = "domain string, lang string, source string, supply bigint"
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def allocate_by_bisection(leaves, budget, config, depth=0):
    if depth == len(LEVELS):
        return [budget]
    children = {
        leaf[depth]: [x for x in leaves if x[depth] == leaf[depth]] for leaf in leaves
    }

    def compute_shares(rate):
        return [
            min(
                config.max_epochs * sum(leaf[3] for leaf in subtree),
                rate * config.weights(LEVELS[depth]).get(name, 1),
            )
            for name, subtree in children.items()
        ]

    low, high = 0, 1e9
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if sum(compute_shares(middle)) < budget else (low, middle)
        )
    allocations = zip(children.values(), compute_shares(high))
    return [
        n
        for subtree, share in allocations
        for n in allocate_by_bisection(subtree, share, config, depth + 1)
    ]


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    leaves = [
        ("books", "de", "a", 50),
        ("books", "en", "a", 10),
        ("books", "en", "b", 9_000),
        ("web", "en", "c", 9_000),
    ]
    budgets = allocate_budgets(
        create_literal_df(spark, LEAF_SCHEMA, leaves),
        MixtureConfig(total_tokens=800, max_epochs=2),
    )
    assert [budget for *_, budget in collect_sorted_rows(budgets)] == [
        100,
        20,
        280,
        400,
    ]


@pytest.mark.parametrize("share", [0.5, 1.7, 3])
def test_budgets_match_bisection_reference(spark, share):
    rng = Random(3)
    leaves = [
        (*path, int(10 ** rng.uniform(1, 5))) for path in product("abc", "def", "ghij")
    ]
    weights = {name: rng.choice([1, 1, 2.5, 9]) for name in "abcdefghij"}
    config = MixtureConfig(
        {}, "web", weights, weights, weights, corpus_share=share, max_epochs=2
    )
    expected = allocate_by_bisection(
        leaves, share * sum(leaf[3] for leaf in leaves), config
    )
    budgets = collect_sorted_rows(
        allocate_budgets(create_literal_df(spark, LEAF_SCHEMA, leaves), config)
    )
    assert [budget for *_, budget in budgets] == pytest.approx(expected, abs=0.51)


def test_each_leaf_fills_its_budget_with_prefix_of_seeded_order(spark):
    sources = ["large"] * 900 + ["small"] * 60 + ["banned"] * 40
    rows = [
        (i, "word " * (1 + i % 19), "en", source) for i, source in enumerate(sources)
    ]
    docs = create_literal_df(spark, DOCUMENT_SCHEMA, rows)
    config = MixtureConfig(source_weights={"large": 2, "banned": 0}, total_tokens=4_500)

    def collect_mixture(docs, config):
        return collect_sorted_rows(
            build_mixture(docs, config).select("source", "epoch", "doc_id", "n_tokens")
        )

    sampled = collect_mixture(docs, config)
    tokens_by_source = Counter()
    for source, _, _, n_tokens in sampled:
        tokens_by_source[source] += n_tokens
    assert tokens_by_source == pytest.approx({"large": 3_000, "small": 1_500}, abs=10)
    docs_per_epoch = Counter(row[:2] for row in sampled)
    assert set(docs_per_epoch) == {
        ("large", 0),
        ("small", 0),
        ("small", 1),
        ("small", 2),
    }
    assert docs_per_epoch["small", 0] == docs_per_epoch["small", 1] == 60
    assert set(sampled) < set(
        collect_mixture(docs.repartition(7), replace(config, total_tokens=6_000))
    )
    assert collect_mixture(docs, replace(config, seed=1)) != sampled


def test_nulls_are_valid_group_keys_and_duplicate_rows_are_sampled_together(spark):
    rows = [(None, "a b", None, None), (1, "c", "en", None), (1, "c", "en", None)]
    docs = create_literal_df(
        spark, DOCUMENT_SCHEMA, [*rows, (1, "c", None, "en"), (2, None, "en", "x")]
    )
    mixture = build_mixture(docs, MixtureConfig(corpus_share=5, max_epochs=2)).select(
        docs.columns
    )
    assert Counter(collect_sorted_rows(mixture)) == {
        rows[0]: 2,
        rows[1]: 4,
        (1, "c", None, "en"): 2,
    }


@pytest.mark.parametrize("mistake", [{"lang_weights": {"en": -1}}, {"max_epochs": 0}])
def test_rejects_invalid_config(mistake):
    with pytest.raises(ValueError):
        MixtureConfig(**mistake)


def test_rejects_tree_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_LEAVES", 1)
    docs = create_literal_df(
        spark, DOCUMENT_SCHEMA, [(1, "a", "en", "x"), (2, "b", "en", "y")]
    )
    with pytest.raises(InvalidInputError, match="group the sources"):
        build_mixture(docs, MixtureConfig())
