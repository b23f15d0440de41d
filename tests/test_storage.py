"""Tests for Parquet tables, versioned tables, model persistence and the shared scratch directory."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import functions as F

from reelmill.common.scratch import checkpoint, new_scratch_path, temporary_folder
from reelmill.errors import InvalidInputError, JobError, MissingInputError
from reelmill.model import FactorModel
from reelmill.schemas import FACTOR_SCHEMA
from reelmill.sources.models import ModelRegistry, load_model, save_model
from reelmill.sources.tables import inventory_tables, create_literal_df
from reelmill.sources.versioned import TableSpec
from tests.comparison import collect_sorted_rows

WRITE_FAILURE = (PySparkException, Py4JJavaError)
LOG_SPEC = TableSpec("log", "key string, n bigint")
TOTALS_SPEC = TableSpec(
    "totals", LOG_SPEC.schema, lambda df: df.groupBy("key").sum().toDF("key", "n")
)


def make_log_df(spark, *rows):
    return create_literal_df(spark, LOG_SPEC.schema, rows)


def inject_failure(df):
    return df.repartition(2).filter(F.raise_error(F.rand().cast("string")).isNull())


def make_small_model(spark, first_id, rank):
    users = create_literal_df(spark, FACTOR_SCHEMA, [(first_id, [0.1] * rank)])
    movies = create_literal_df(spark, FACTOR_SCHEMA, [(first_id + 1, [0.0] * rank)])
    return FactorModel(users, movies)


def test_inventory_continues_past_missing_and_unreadable_tables(spark, tmp_path):
    make_log_df(spark, ("a", 1), ("a", 1)).write.parquet(str(tmp_path / "filled"))
    make_log_df(spark).write.parquet(str(tmp_path / "no_rows"))
    (tmp_path / "no_files").mkdir()
    (tmp_path / "damaged").mkdir()
    # Write a deliberately corrupt Parquet file for the test.
    (tmp_path / "damaged" / "part-0.parquet").write_text("not Parquet")
    expected = [
        ("absent", "missing", None),
        ("damaged", "unreadable", None),
        ("filled", "available", 2),
        ("no_files", "unreadable", None),
        ("no_rows", "available", 0),
    ]
    locations = {name: str(tmp_path / name) for name, *_ in expected}
    assert collect_sorted_rows(inventory_tables(spark, locations)) == expected


def test_new_commits_preserve_earlier_versions(spark, tmp_path):
    table = LOG_SPEC.open(spark, str(tmp_path))
    assert [table.append(make_log_df(spark, (key, 1))) for key in "ab"] == [0, 1]
    assert collect_sorted_rows(table.read(as_of=0)) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]
    with pytest.raises(MissingInputError, match="No version 2"):
        table.read(as_of=2)


def test_recommitting_existing_version_is_noop(spark, tmp_path):
    table = LOG_SPEC.open(spark, str(tmp_path))
    for key in "ab":
        table.commit(make_log_df(spark, (key, 1)), version=0)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_incomplete_commit_is_invisible_and_can_be_retried(spark, tmp_path):
    table = LOG_SPEC.open(spark, str(tmp_path))
    table.append(make_log_df(spark, ("lost", 1)))
    next((tmp_path / "log" / "_log").glob("commit-*")).unlink()
    assert collect_sorted_rows(table.read()) == []
    assert table.append(make_log_df(spark, ("a", 1))) == 0
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_compaction_reduces_files_read_and_preserves_all_versions(spark, tmp_path):
    table = TOTALS_SPEC.open(spark, str(tmp_path))
    table.append(make_log_df(spark, ("a", 1), ("b", 1)))
    table.append(make_log_df(spark, ("a", 2)))
    assert not table.compact(min_growth=100)
    assert table.compact()
    table.append(make_log_df(spark, ("a", 4)))
    totals = [
        collect_sorted_rows(table.read(as_of=version)) for version in table.versions()
    ]
    assert totals == [[("a", total), ("b", 1)] for total in (1, 3, 7)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_save_model_fully_overwrites_existing_model(spark, tmp_path):
    save_model(make_small_model(spark, 1, rank=3), str(tmp_path))
    new_model = make_small_model(spark, 2**40, rank=2)
    save_model(new_model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert collect_sorted_rows(loaded.vectors()) == collect_sorted_rows(
        new_model.vectors()
    )
    assert loaded.settings == {"rank": 2}


def test_model_can_be_saved_to_its_source_path(spark, tmp_path):
    model = make_small_model(spark, 1, rank=2)
    saved_twice = save_model(save_model(model, str(tmp_path)), tmp_path.as_uri())
    assert collect_sorted_rows(saved_twice.vectors()) == collect_sorted_rows(
        model.vectors()
    )


def test_partially_saved_model_cannot_be_loaded(spark, tmp_path):
    save_model(make_small_model(spark, 1, rank=2), str(tmp_path))
    new_model = make_small_model(spark, 5, rank=2)
    with pytest.raises(WRITE_FAILURE):
        save_model(
            FactorModel(new_model.users, inject_failure(new_model.movies), {"rank": 2}),
            str(tmp_path),
        )
    with pytest.raises(InvalidInputError, match="not saved completely"):
        load_model(spark, str(tmp_path))


def test_missing_model_raises_clear_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No saved model"):
        load_model(spark, str(tmp_path / "nothing"))


def test_models_saved_by_mllib_can_be_loaded(spark, tmp_path):
    ratings = create_literal_df(
        spark, "user int, item int, rating float", [(1, 5, 1.0), (2, 6, 3.0)]
    )
    als_model = ALS(rank=2, maxIter=1, numUserBlocks=1, numItemBlocks=1).fit(ratings)
    als_model.save(str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    assert (loaded.rank, collect_sorted_rows(loaded.movies)) == (
        2,
        collect_sorted_rows(als_model.itemFactors),
    )


def test_save_model_fully_overwrites_mllib_model(spark, tmp_path):
    model_path = str(tmp_path)
    new_model = make_small_model(spark, 50, rank=3)
    ratings = create_literal_df(
        spark, "user int, item int, rating float", [(1, 5, 1.0), (2, 6, 3.0)]
    )
    old_model = ALS(rank=2, maxIter=1, numUserBlocks=1, numItemBlocks=1).fit(ratings)
    old_model.write().overwrite().save(model_path)
    (tmp_path / "notes.txt").write_text("unrelated")

    large_id_model = FactorModel(
        new_model.users.withColumn("id", F.col("id") + 2**40), new_model.movies
    )
    with pytest.raises(InvalidInputError, match="32 bits"):
        save_model(large_id_model, model_path)
    assert load_model(spark, model_path).rank == 2

    save_model(new_model, model_path)
    als_model = ALSModel.load(model_path)
    converted_model = FactorModel(als_model.userFactors, als_model.itemFactors)
    for loaded in load_model(spark, model_path), converted_model:
        assert collect_sorted_rows(loaded.vectors()) == collect_sorted_rows(
            new_model.vectors()
        )
    assert als_model.rank == 3
    assert als_model.recommendForAllUsers(1).count() == new_model.users.count()
    assert (tmp_path / "notes.txt").read_text() == "unrelated"


def test_save_model_refuses_to_overwrite_registry(spark, tmp_path):
    ModelRegistry(spark, str(tmp_path)).publish(make_small_model(spark, 1, rank=2))
    with pytest.raises(InvalidInputError, match="is a registry"):
        save_model(make_small_model(spark, 5, rank=2), str(tmp_path))


def test_registry_publishes_models_atomically(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    old_model = make_small_model(spark, 1, rank=2)
    new_model = make_small_model(spark, 5, rank=2)
    registry.publish(old_model)
    served_model = load_model(spark, str(tmp_path))
    with pytest.raises(WRITE_FAILURE):
        registry.publish(
            FactorModel(new_model.users, inject_failure(new_model.movies), {"rank": 2})
        )
    assert registry.current_version() == 0
    assert registry.publish(new_model) == 1
    assert collect_sorted_rows(served_model.vectors()) == collect_sorted_rows(
        old_model.vectors()
    )
    assert collect_sorted_rows(
        load_model(spark, str(tmp_path)).vectors()
    ) == collect_sorted_rows(new_model.vectors())


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert Path(new_scratch_path(spark, "purpose")).parent == checkpoint_dir


def test_temporary_folder_is_deleted_even_on_failure_without_affecting_siblings(spark):
    with temporary_folder(spark, "purpose") as outer:
        spark.range(3).write.parquet(f"{outer}/numbers")
        with pytest.raises(WRITE_FAILURE), temporary_folder(spark, "purpose") as inner:
            inject_failure(spark.range(3)).write.parquet(f"{inner}/numbers")
        assert not Path(inner).exists()
        assert spark.read.parquet(f"{outer}/numbers").count() == 3
    assert not Path(outer).exists()
    assert Path(outer).parent.samefile(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(type(session.conf), "get", lambda *args: None)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "purpose")
