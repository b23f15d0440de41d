"""Tests for toxicity scoring on held-out documents. The insults are synthetic nonsense words."""

import zlib
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelmill.llm import queries
from reelmill.llm.toxicity import fit_toxicity, score_toxicity
from reelmill.sources.tables import create_literal_df
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import make_documents_df, prose

INSULTS = ("grobnik", "snarflet", "wüzzock")
POLITE_WORDS = ("kindly", "gratefully")


def make_text_with_terms(seed, terms):
    rng, tokens = Random(seed), prose(seed).split()
    for _ in range(4):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(terms))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_text_with_terms(seed, INSULTS if seed % 3 == 0 else POLITE_WORDS)
        for seed in range(90)
    ]
    label_rows = [(seed, int(seed % 3 == 0)) for seed in range(90)] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    labels = create_literal_df(spark, "doc_id bigint, toxic int", label_rows)
    return fit_toxicity(
        make_documents_df(spark, [*texts, (2, None), (None, "no id")]), labels
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    labels = pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pylist()
    true_labels = {
        r["doc_id"]: r["toxic"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    corrupted_labels = [
        row | {"toxic": 1} if row["doc_id"] in true_labels else row for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(corrupted_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        Path(larger_sample_dir, "documents.parquet")
    )
    scored = collect_sorted_rows(queries.toxicity_scores(spark, larger_sample_dir))
    assert collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path))) == scored
    assert true_labels.keys() <= {
        doc_id for doc_id, held_out, _, _ in scored if held_out
    }
    confusion = Counter(
        (true_labels[doc_id], pred)
        for doc_id, _, _, pred in scored
        if doc_id in true_labels
    )
    assert confusion[1, 0] + confusion[0, 1] <= 0.2 * confusion[1, 1]


def test_dictionaries_contain_class_specific_terms(model):
    toxic, non_toxic = model.dictionaries
    assert all(
        word.encode() in toxic and word.encode() not in non_toxic for word in INSULTS
    )
    assert all(
        word.encode() in non_toxic and word.encode() not in toxic
        for word in POLITE_WORDS
    )


def test_scores_use_full_text_and_ignore_case_and_doc_id(spark, model):
    long_text = prose(100, 30_000)
    toxic_text = make_text_with_terms(101, INSULTS)
    texts = [
        None,
        "",
        long_text,
        f"{long_text} {' '.join(INSULTS)}!",
        toxic_text,
        toxic_text.upper(),
        (None, toxic_text),
    ]
    scores = dict(
        score_toxicity(make_documents_df(spark, texts), model).drop("text").collect()
    )
    assert scores[0] == scores[1] == 0
    assert scores[2] < 0.5 <= scores[3] <= 1
    assert scores[4] == scores[5] == scores[None] > 0.5
