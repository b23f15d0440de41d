"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage's output is materialized as Parquet on shared storage and read back by the next, so
executor loss never recomputes an earlier stage. After the write, the stage's intermediate tables
and the previous stage's output are deleted, so at most two stage outputs exist at any time. All
stages except the last preserve their input columns.
"""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm import exact_dedup, mixing, near_dedup, quality, queries
from reelmill.llm.frames import materialize_and_clean_up

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Use one epoch so mixing does not reintroduce duplicates and a chunk's doc_id identifies one document.
SINGLE_EPOCH_MIX = replace(queries.TRAINING_MIX, max_epochs=1, corpus_share=0.7)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.drop_low_quality(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return near_dedup.drop_near_copies(
        docs, near_dedup.Similarity(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target domain, language and source weights."""
    return mixing.select(docs, SINGLE_EPOCH_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack, returning one row per chunk with its token ids and sequence position."""
    return queries.pack_training_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run the stages recursively and return the final output, cleaning up intermediate outputs."""
    if not stages:
        return queries.read_documents(spark, sf_dir)
    *upstream, (name, stage) = stages
    return materialize_and_clean_up(
        spark, lambda: stage(spark, _run_stages(upstream, spark, sf_dir), sf_dir), name
    )


def main() -> None:
    """Run the pipeline and write the packed chunks to an output path that must not already exist."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="where to write the packed pieces")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    run(builder.getOrCreate(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
