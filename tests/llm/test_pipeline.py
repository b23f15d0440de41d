"""Tests for the corpus pipeline, from documents to packed sequences."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmill.llm.frames import materialize, materialize_and_clean_up
from reelmill.sources.tables import create_literal_df
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import prose, words, write_data_folder

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def list_checkpoint_entries(spark):
    return {
        entry.name for entry in Path(spark.conf.get("spark.checkpoint.dir")).iterdir()
    }


def test_each_stage_drops_expected_documents(spark):
    texts = {
        **{doc_id: prose(doc_id, 200) for doc_id in range(40)},
        40: None,
        41: "",
        # Synthetic low-quality text that resembles a navigation menu.
        42: " | ".join(words(42, 80)),
        43: prose(1, 200).lower(),
        44: prose(2, 200) + " One more line.",
        45: prose(45, 30_000),
        None: prose(46, 200),
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 3 else "en",
            None if doc_id == 4 else "src0",
            None,
        )
        for doc_id, text in texts.items()
    ]
    docs = create_literal_df(spark, SCHEMA, [*rows, rows[5]])
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("kept", "key", "epoch", "domain")}
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))
        ]

    assert ids_by_stage["quality_rules"] == [None, *sorted([*range(40), 5]), 43, 44, 45]
    assert ids_by_stage["exact_dedup"] == [None, 0, *range(2, 40), 43, 44, 45]
    assert ids_by_stage["near_dedup"] == [None, 0, *range(2, 40), 43, 45]
    assert {3, 4} < set(ids_by_stage["source_mixing"]) < set(ids_by_stage["near_dedup"])
    assert len(set(ids_by_stage["source_mixing"])) == len(ids_by_stage["source_mixing"])
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["source_mixing"])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, []))
    assert collect_sorted_rows(packed_df) == []
    assert {"doc_id", "sequence_id", "offset", "ids"} < set(packed_df.columns)


def test_run_removes_intermediate_tables_and_keeps_input_and_output(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, [*map(prose, range(12)), prose(1), prose(2) + " One more."]
    )
    before = list_checkpoint_entries(spark)
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert [name.split("-")[0] for name in list_checkpoint_entries(spark) - before] == [
        "packing"
    ]
    packed_ids = {
        doc_id for (doc_id,) in collect_sorted_rows(packed_df.select("doc_id"))
    }
    assert packed_ids and packed_ids <= {0, *range(2, 13)}
    assert spark.read.parquet(f"{data_dir}/documents.parquet").count() == 14


def test_failed_step_cleans_up_without_affecting_later_tables(spark):
    def failing_step():
        materialize(spark.range(3), "working")
        raise LookupError

    before = list_checkpoint_entries(spark)
    with pytest.raises(LookupError):
        materialize_and_clean_up(spark, failing_step, "result")
    later_df = materialize(spark.range(3), "later")
    assert [name.split("-")[0] for name in list_checkpoint_entries(spark) - before] == [
        "later"
    ]
    assert later_df.count() == 3
