"""Tests that only a better candidate replaces the served model and exports report dropped IDs."""

import pytest
from pyspark.ml.recommendation import ALSModel

from reelmill.cli import main
from reelmill.errors import InvalidInputError
from reelmill.jobs.release import release_if_better
from reelmill.model import AlsSettings, FactorModel
from reelmill.plans.inputs import DataFolder
from reelmill.schemas import FACTOR_SCHEMA, WATCHES
from reelmill.sources.models import export_for_mllib, load_model, save_model
from reelmill.sources.tables import create_literal_df
from tests.made_up import STORED_FROM, write_data_folder


def write_two_segment_dataset(folder) -> str:
    """Write data where users watch movies of matching ID parity, and a model predicting the opposite."""
    interactions = [
        (user, movie) for user in range(16) for movie in range(user % 2, 8, 2)
    ]
    format_payload = '{{"user_id": "{}", "movie_id": "{}"}}'.format
    tables = {
        WATCHES.table: [
            (str(u), str(m), None, STORED_FROM, None)
            for u, m in interactions
            if m != u % 8
        ],
        "topic_messages": [
            (WATCHES.name, 0, u, format_payload(u, u % 8), STORED_FROM)
            for u in range(20)
        ],
        "user_factors": [(user, [(-1.0) ** user]) for user in range(1, 20)],
        "item_factors": [(movie, [-((-1.0) ** movie)]) for movie in range(8)],
    }
    return write_data_folder(folder, tables)


def test_candidate_is_promoted_only_if_strictly_better(spark, tmp_path):
    data = DataFolder(spark, write_two_segment_dataset(tmp_path / "data"))
    decisions_path = str(tmp_path / "decisions")
    settings = AlsSettings(rank=2, iterations=4)
    outcome = release_if_better(
        data.raw(), data.backlog_watches(), data.root, decisions_path, settings, n=1
    )
    hits = (
        outcome.lists.filter("is_hit").select("model", "user_id", "movie_id").collect()
    )
    assert sorted(hits) == [("candidate", user, user % 8) for user in range(1, 16)]
    assert (data.model().rank, data.model().users.count()) == (2, 16)

    served_files = data.model().users.inputFiles()
    input_args = (
        f"--watches {data.path(WATCHES.table)} --messages {data.backlog().path}"
    )
    output_args = f"--model {data.root} --decisions {decisions_path}"
    assert (
        main(
            f"challenge {input_args} {output_args} --rank 2 --iterations 4 -n 1".split()
        )
        == 0
    )
    assert data.model().users.inputFiles() == served_files
    decisions = (
        spark.read.parquet(decisions_path)
        .orderBy("decided_at")
        .drop("decided_at")
        .collect()
    )
    # User 0 is missing from the first saved model, so only the second comparison includes them.
    assert decisions == [(0, 15, "candidate"), (16, 16, "saved")]


def test_export_supports_mllib_prediction_and_reports_dropped_ids(spark, tmp_path):
    vectors = create_literal_df(
        spark, FACTOR_SCHEMA, [(1, [0.5, 2.0]), (2**31, [1.0, 1.0])]
    )
    source = str(tmp_path / "model")
    target = str(tmp_path / "export")
    model = save_model(FactorModel(vectors, vectors), source)
    assert sorted(export_for_mllib(model, target).collect()) == [
        ("movie", 2**31),
        ("user", 2**31),
    ]
    pairs = create_literal_df(spark, "user_id int, movie_id int", [(1, 1), (7, 1)])
    assert ALSModel.load(target).transform(pairs).collect() == [(1, 1, 4.25)]

    with pytest.raises(InvalidInputError, match="would lose"):
        export_for_mllib(model, source)
    assert load_model(spark, source).users.count() == 2
