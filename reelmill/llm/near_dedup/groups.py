"""Group near-duplicate documents using MinHash locality-sensitive hashing (LSH).

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes whose signatures match on a band share a bucket, and each is compared with the bucket's
   smallest node, its pivot. This takes linear time and connects almost every group, however large.
3. If a bucket's non-pivot nodes still span several components, those outside its largest component
   (by weight) are compared with all the rest, in tiles of bounded size.

Bucket sizes are never capped, and the components match an all-pairs comparison within each bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.skew import salted_join
from reelmill.llm.frames import (
    annotate,
    document_key,
    get_dropped_keys,
    exclude_and_deduplicate,
    materialize,
    with_group_aggregates,
)
from reelmill.llm.near_dedup.components import connected_components
from reelmill.llm.near_dedup.minhash import Similarity, compute_sketches
from reelmill.llm.near_dedup.tiles import find_verified_edges
from reelmill.llm.text import text_or_empty

# A tile has two blocks of about this many shingles. Each node also adds a fixed overhead.
BLOCK_SHINGLES = 1_000_000
_NODE_SHINGLES = 1_000


def mark_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Flag near-duplicates by adding ``n_shingles``, ``component_id`` and ``kept`` to every row.

    Words are split on ASCII whitespace, with A to Z lowercased. Every match is verified on the
    full shingle sets; see ``FALSE_NEGATIVE_RATE`` for the probability of missing one.
    ``component_id`` is the smallest ``doc_id`` in the connected component; that document is kept.

    A null text or one without words has no shingles and matches nothing. A null id is kept only if
    its component has no non-null id. Rows with the same id and text get the same result, while rows
    that only share an id are treated as different documents.
    """
    result_columns = ("n_shingles", "component_id", "kept")
    assignments = _assign_duplicate_groups(docs, similarity)
    return annotate(
        docs,
        assignments,
        lambda result: {name: result[name] for name in result_columns},
    )


def drop_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return exactly one row per near-duplicate group, from those ``mark_near_copies`` keeps."""
    return exclude_and_deduplicate(
        docs,
        get_dropped_keys(
            docs.sparkSession, lambda: _assign_duplicate_groups(docs, similarity)
        ),
    )


def _assign_duplicate_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    sketches = _sketches_with_nodes(texts, similarity)
    roots = _find_component_roots(
        sketches.filter(F.col("signature").isNotNull()), texts, similarity
    )
    labelled = materialize(
        _with_component_labels(sketches.select("key", "n_shingles", "node"), roots),
        "components",
    )
    canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    grouped = with_group_aggregates(
        labelled, ["label"], [canonical_key.alias("first")], spread_by="key"
    )
    return grouped.select(
        "key",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("kept"),
    ).distinct()


def _sketches_with_nodes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each document a ``node``, keeping one signature per node that has shingles."""
    # Materializing the row ids keeps them stable if anything is recomputed later.
    with_row_ids = compute_sketches(texts, similarity).withColumn(
        "row", F.monotonically_increasing_id()
    )
    digest_groups = with_group_aggregates(
        materialize(with_row_ids, "sketches"),
        ["digest"],
        [F.min("row").alias("twin")],
        spread_by="row",
    )
    has_shingles = F.col("n_shingles") > 0
    is_representative = has_shingles & (F.col("row") == F.col("twin"))
    sketches = digest_groups.select(
        "key",
        "n_shingles",
        F.when(has_shingles, F.col("twin")).otherwise(F.col("row")).alias("node"),
        F.when(is_representative, F.col("signature")).alias("signature"),
    )
    return materialize(sketches, "nodes")


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the component ``root`` of every node that is connected to a smaller node."""
    members = materialize(_bucket_members(nodes, similarity), "bucket_members")
    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node")
        .join(texts, "key")
        .select("node", "signature", "text")
        .dropDuplicates(["node"]),
        "candidates",
    )
    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    roots = connected_components(
        find_verified_edges(_build_pivot_tiles(non_pivots), candidates, similarity)
    )
    cross_component_tiles = _build_cross_component_tiles(
        materialize(_with_component_labels(non_pivots, roots), "labelled_members")
    )
    extra_edges = materialize(
        find_verified_edges(cross_component_tiles, candidates, similarity), "late_links"
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(roots.union(extra_edges))
    )


def _bucket_members(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a row per node and band with the bucket's ``pivot``, excluding singleton buckets."""
    n_bands, band_width = similarity.banding
    bands = nodes.withColumn("band", F.explode(F.lit(list(range(n_bands)))))
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_width + 1, band_width)
    )
    return with_group_aggregates(
        bands.select("node", "n_shingles", "band", bucket.alias("bucket")),
        ["band", "bucket"],
        [F.min("node").alias("pivot"), F.count("*").alias("size")],
        spread_by="node",
        having=F.col("size") > 1,
    ).drop("size")


def _with_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = salted_join(rows, roots, ["node"], "left")
    return joined.select(*rows.columns, F.coalesce("root", "node").alias("label"))


def _build_pivot_tiles(non_pivots: DataFrame) -> DataFrame:
    """Build a two-member tile for each distinct (pivot, node) pair."""
    pairs = (
        non_pivots.select("pivot", "node")
        .distinct()
        .select(F.struct("*").alias("tile"))
    )
    tile_members = pairs.withColumn(
        "node", F.explode(F.array("tile.pivot", "tile.node"))
    )
    is_pivot = F.col("node") == F.col("tile.pivot")
    return tile_members.withColumns(
        {"label": F.col("node"), "band": F.lit(0), "left": is_pivot, "right": ~is_pivot}
    )


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for the buckets that span several components.

    A bucket's main component is the one with the largest weight. Nodes of the minor components are
    hashed into the first blocks, and those of the main component into the rest. Each minor block is
    paired with itself and every later block; main blocks are never paired with each other.
    """
    minor_weight = F.sum("weight") - F.max("weight")
    unresolved_buckets = (
        members.groupBy("band", "bucket", "label")
        .agg(F.sum(F.col("n_shingles") + _NODE_SHINGLES).alias("weight"))
        .groupBy("band", "bucket")
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("main"),
            F.ceil(F.max("weight") / BLOCK_SHINGLES).alias("main_blocks"),
            F.ceil(minor_weight / BLOCK_SHINGLES).alias("stray_blocks"),
        )
        .filter(F.col("stray_blocks") > 0)
    )
    n_minor_blocks = F.col("stray_blocks")
    n_main_blocks = F.col("main_blocks")
    is_minor = F.col("label") != F.col("main")
    node_hash = F.xxhash64("node")
    block = F.when(is_minor, F.pmod(node_hash, n_minor_blocks)).otherwise(
        n_minor_blocks + F.pmod(node_hash, n_main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_minor, n_minor_blocks + n_main_blocks).otherwise(n_minor_blocks) - 1,
    )
    other_block = F.col("other")
    block_pair = (
        F.least(block, other_block).alias("first"),
        F.greatest(block, other_block).alias("second"),
    )
    return (
        salted_join(members, unresolved_buckets, ["band", "bucket"], "inner")
        .withColumn("other", F.explode(paired_blocks))
        .select(
            F.struct("band", "bucket", *block_pair).alias("tile"),
            "node",
            "label",
            "band",
            (block <= other_block).alias("left"),
            (block >= other_block).alias("right"),
        )
    )
