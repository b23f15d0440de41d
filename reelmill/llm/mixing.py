"""Sample a corpus to match target mixture weights.

A token budget is allocated top-down over a tree of domains, languages and sources in proportion to
their weights. Each node is capped at what its documents can supply. Excess budget is redistributed
to its siblings first, and to its ancestors' siblings only once those are all at capacity.

Each leaf's documents get one seeded random order per epoch. The epochs are concatenated, and the
leaf contributes the prefix of that sequence that fills its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.common.skew import join_dimension
from reelmill.errors import InvalidInputError
from reelmill.llm.frames import annotate, document_key, materialize, temp_column_name
from reelmill.llm.text import WORD_PATTERN, indices, text_or_empty

LEVELS = ("domain", "lang", "source")
# Unlike the documents, the tree is processed in a single task, so larger trees are rejected.
MAX_LEAVES = 2_000_000


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for the target data mixture.

    ``domains`` maps each source to its domain; unmapped sources use ``default_domain``. Weights are
    relative among siblings. Unlisted and null names get ``default_weight``, and a weight of 0
    excludes a branch. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the
    corpus's tokens. No document is sampled more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = chain.from_iterable(self.weights(level).values() for level in LEVELS)
        if (
            min(
                self.default_weight, self.corpus_share, self.total_tokens or 0, *weights
            )
            < 0
        ):
            raise ValueError("Weights and budgets must not be negative")
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")

    def weights(self, level: str) -> Mapping[str, float]:
        """Return the weights for one of the ``LEVELS``."""
        return (self.domain_weights, self.lang_weights, self.source_weights)[
            LEVELS.index(level)
        ]


def build_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``domain``, ``n_tokens`` and ``epoch``.

    ``docs`` must also have ``lang`` and ``source``, where null is treated as a regular value.
    ``token_count`` is the document length and defaults to the word count. Documents are never
    split: one is sampled if its midpoint falls within the prefix, so each leaf is within half a
    document of its budget. If the corpus cannot fill the budget, every document with a positive
    weight is sampled ``max_epochs`` times.

    Documents without tokens, such as null and empty texts, are never sampled. Duplicate rows all
    count and are sampled together. Sampling depends on the rows and the seed, not on partitioning.
    """
    return annotate(
        docs,
        _build_sampling_plan(docs, config, token_count),
        lambda plan_row: {
            "domain": plan_row["domain"],
            "n_tokens": plan_row["n_tokens"],
            "epoch": indices(plan_row["uses"]),
        },
        _mixture_document_key(config),
    ).withColumn("epoch", F.explode("epoch"))


def select(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return the same rows as ``build_mixture`` without adding or changing any columns."""
    epoch_col = temp_column_name()
    plan = _build_sampling_plan(docs, config, token_count)
    with_epochs = annotate(
        docs,
        plan,
        lambda plan_row: {epoch_col: indices(plan_row["uses"])},
        _mixture_document_key(config),
    )
    return with_epochs.withColumn(epoch_col, F.explode(epoch_col)).drop(epoch_col)


def allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``budget``, given one row per ``domain``, ``lang`` and ``source`` with its ``supply``."""
    weights = {
        level: _lookup_with_default(
            config.weights(level), level, config.default_weight
        ).cast("double")
        for level in LEVELS
    }
    total_budget = F.lit(config.total_tokens)
    if config.total_tokens is None:
        total_budget = F.sum("supply").over(Window.partitionBy()) * config.corpus_share
    nodes = leaves.withColumns(
        {
            "budget": total_budget.cast("double"),
            "capacity": F.col("supply") * config.max_epochs,
        }
    ).filter(F.least(*weights.values()) > 0)
    for depth, level in enumerate(LEVELS):
        nodes = _allocate_level_budget(nodes, LEVELS[:depth], level, weights[level])
    return nodes.select(
        *leaves.columns, F.round("budget").cast("bigint").alias("budget")
    )


def _leaf_key(config: MixtureConfig) -> Column:
    domain = _lookup_with_default(config.domains, "source", config.default_domain)
    return F.struct(domain.alias("domain"), "lang", "source").alias("leaf")


def _mixture_document_key(config: MixtureConfig) -> Column:
    return document_key(F.to_json(_leaf_key(config)))


def _build_sampling_plan(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    """Compute how many times to sample each document, using only document lengths."""
    if token_count is None:
        token_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
    lengths = materialize(
        docs.select(
            _mixture_document_key(config),
            _leaf_key(config),
            token_count.cast("bigint").alias("n_tokens"),
        )
        .groupBy("key", "leaf")
        .agg(F.max("n_tokens").alias("n_tokens"), F.sum("n_tokens").alias("tokens")),
        "document_lengths",
    ).filter(F.col("tokens") > 0)
    leaves = lengths.groupBy("leaf").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("n")
    )
    if not leaves.offset(MAX_LEAVES).isEmpty():
        raise InvalidInputError(
            f"Over {MAX_LEAVES} leaves in the mixing tree; group the sources"
        )
    budgets = materialize(
        allocate_budgets(leaves.select("*", "leaf.*"), config).drop(*LEVELS),
        "leaf_budgets",
    )
    use_counts = _with_use_counts(
        join_dimension(lengths, budgets, ["leaf"], "inner"), config.seed
    )
    return use_counts.select("key", "leaf.domain", "n_tokens", "uses")


def _lookup_with_default(mapping: Mapping, name: str, default: object) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(lookup_map, F.col(name)), F.lit(default))


def _allocate_level_budget(
    leaves: DataFrame, parent_keys: Sequence[str], level: str, weight: Column
) -> DataFrame:
    """Split each parent's ``budget`` among its nodes at ``level``, storing the result on each leaf.

    Uses water-filling: siblings saturate in order of capacity divided by weight. If the first k are
    saturated, the others share the remaining budget at some rate per unit of weight, and the true
    rate is the maximum over all k. Each node is represented by its first leaf.
    """
    node_window = Window.partitionBy(*parent_keys, level)
    sibling_window = Window.partitionBy(*parent_keys)
    is_first_leaf = F.row_number().over(node_window.orderBy(*LEVELS)) == 1
    sort_keys = [F.col("room") / weight, *map(F.col, LEVELS)]
    preceding_window = sibling_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = sibling_window.orderBy(*(key.desc() for key in sort_keys))
    allocated = F.coalesce(
        F.sum(F.when(F.col("first"), F.col("room"))).over(preceding_window), F.lit(0)
    )
    remaining_weight = F.sum(F.when(F.col("first"), weight)).over(remaining_window)
    return (
        leaves.withColumns(
            {"room": F.sum("capacity").over(node_window), "first": is_first_leaf}
        )
        .withColumn(
            "rate",
            F.when(F.col("first"), (F.col("budget") - allocated) / remaining_weight),
        )
        .withColumn(
            "budget",
            F.least(F.col("room"), weight * F.max("rate").over(sibling_window)),
        )
        .select(leaves.columns)
    )


def _with_use_counts(lengths: DataFrame, seed: int) -> DataFrame:
    """Add ``uses``: one per full epoch, plus one if the document is in the final partial epoch.

    The seeded order of a leaf with n documents is split into about sqrt(n) slices. Running totals
    within and across slices give each document's token offset, so no task sorts a whole leaf.
    """
    full_epochs = F.expr("budget div supply")
    random_value = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), full_epochs, "key"), 11) / 2**53
    )
    sliced = lengths.withColumns(
        {"draw": random_value, "slice": F.floor(random_value * F.ceil(F.sqrt("n")))}
    )
    leaf_window = Window.partitionBy("leaf").orderBy("slice")
    slice_starts = (
        sliced.groupBy("leaf", "slice")
        .agg(F.sum("tokens").alias("size"))
        .select(
            "leaf",
            "slice",
            (F.sum("size").over(leaf_window) - F.col("size")).alias("slice_start"),
        )
    )
    slice_window = Window.partitionBy("leaf", "slice").orderBy("draw", "key")
    midpoint = (
        F.col("slice_start") + F.sum("tokens").over(slice_window) - F.col("tokens") / 2
    )
    in_partial_epoch = midpoint < F.col("budget") % F.col("supply")
    return sliced.join(slice_starts, ["leaf", "slice"]).withColumn(
        "uses", (full_epochs + in_partial_epoch.cast("int")).cast("int")
    )
