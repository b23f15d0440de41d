"""Edge-case tests for all operators: empty tables, nulls, duplicates and column name conflicts."""

import pytest
from pyspark.sql import functions as F

from reelmill.llm import (
    credentials,
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    pii,
    quality,
    queries,
    toxicity,
)
from reelmill.sources.tables import create_literal_df
from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm.made_up import prose

SCHEMA = "doc_id bigint, text string, lang string, source string"
ROWS = [
    (1, prose(1), "en", "a"),
    (1, prose(1), "en", "a"),
    (None, prose(2), None, None),
]
# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "_salt",
    "bucket",
    "node",
    "leaf",
    "carried",
    "words",
    "a.b",
    "`c d`",
)


def mix_once(docs):
    return mixing.build_mixture(docs, mixing.MixtureConfig(max_epochs=1))


def tag(docs):
    return pii.find_personal_data(
        docs, pii.fit_tagger(pii.seed_examples(docs.sparkSession), 20)
    )


def rate_toxicity(docs):
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))


def with_passthrough_columns(operator):
    return lambda docs: operator(docs, carry=docs.columns)


# Operators keyed by one of their output columns.
OPERATORS = {
    "group_size": exact_dedup.mark_copies,
    "n_dropped": line_dedup.drop_shared_lines,
    "component_id": near_dedup.mark_near_copies,
    "quality": with_passthrough_columns(quality.score_quality),
    "licenses": with_passthrough_columns(licenses.scan_licenses),
    "secrets": with_passthrough_columns(credentials.scan_secrets),
    "epoch": mix_once,
    "personal_data": tag,
    "toxicity": rate_toxicity,
}


@pytest.mark.parametrize("result", OPERATORS)
def test_extra_columns_pass_through_and_empty_input_yields_same_schema(spark, result):
    extra_columns = {
        name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, result.upper())
    }
    docs = create_literal_df(spark, SCHEMA, ROWS).withColumns(extra_columns)
    output = OPERATORS[result](docs)
    empty_output = OPERATORS[result](docs.limit(0))
    n_passthrough = len(docs.columns) - 1
    assert output.columns[:n_passthrough] == docs.columns[:n_passthrough]
    assert sorted(
        map(str, (row[:n_passthrough] for row in output.collect()))
    ) == sorted(str((*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES))) for row in ROWS)
    assert [name for name in output.columns if name.lower() == result] == [result]
    assert (empty_output.dtypes, collect_sorted_rows(empty_output)) == (
        output.dtypes,
        [],
    )
    if result not in ("personal_data", "toxicity"):
        assert "Python" not in physical_plan(output)


def test_packing_ignores_extra_columns(spark):
    docs = create_literal_df(spark, SCHEMA, ROWS)
    wide_docs = docs.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, "ids", "start")}
    )
    assert collect_sorted_rows(
        queries.pack_training_sequences(wide_docs)
    ) == collect_sorted_rows(queries.pack_training_sequences(docs))
    assert collect_sorted_rows(queries.pack_training_sequences(docs.limit(0))) == []


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_docs, valid_docs = (
        spark.range(1).select(
            F.col("id").alias("doc_id"), F.lit(text).cast("string").alias("text")
        )
        for text in (b"caf\xff a@example.org", "caf\ufffd a@example.org")
    )
    assert collect_sorted_rows(
        queries.pack_training_sequences(invalid_docs)
    ) == collect_sorted_rows(queries.pack_training_sequences(valid_docs))
    assert tag(invalid_docs).select("personal_data").first()[0] == [("email", 5, 18)]
