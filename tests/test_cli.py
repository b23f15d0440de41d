"""End-to-end tests for the CLI commands, chained as an operator would run them."""

import shlex

import pytest
from pyspark.ml.recommendation import ALSModel

from reelmill.cli import build_parser, main
from reelmill.model import FactorModel
from reelmill.schemas import FACTOR_SCHEMA
from reelmill.sources.models import load_model, save_model
from reelmill.sources.tables import create_literal_df
from tests.made_up import write_exports

RUN_ONCE_ARGS = "--output {work}/out --progress {work}/progress --once"
MESSAGES_ARGS = "--messages {data}/topic_messages.parquet"
WATCHES_ARGS = "--watches {data}/stream_watches.parquet"
CATALOG_ARGS = "--catalog {data}/movie_lines.parquet"
REQUESTS_ARGS = "--requests {data}/service_requests.parquet"


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys):
    def run_command(line: str, status: int = 0) -> str:
        assert main(shlex.split(line.format(data=odd_dir, work=tmp_path))) == status
        return "".join(capsys.readouterr())

    return run_command


def test_end_to_end_from_exports_and_messages_to_recommendations(spark, run, tmp_path):
    write_exports(tmp_path / "exports")
    assert "averageRating" in run("load --input {work}/exports --output {work}/out")
    assert "movieId, title" in run("check-catalog --movies {work}/out/movies.parquet")
    run("load-catalog --movies {work}/exports/movies.dat --output {work}/out")
    run(f"stream ingest {MESSAGES_ARGS} {RUN_ONCE_ARGS}")
    assert run("inventory --tables {work}/out").count("available") == 3
    run("train --tables {work}/out --model {work}/model --rank 2 --iterations 1")
    assert load_model(spark, str(tmp_path / "model")).rank == 2
    recommend_args = "--model {work}/model --catalog {work}/out/catalog.parquet"
    assert "Été: again" in run(f"--rows 50 recommend {recommend_args} --ids 7 -n 50")


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        (f"audience --model {{data}} {CATALOG_ARGS} --ids 3", "Kiln 3, The"),
        (f"similar --model {{data}} {REQUESTS_ARGS}", "similar_user_id"),
        ("popular --model {data} -n 1", "Movie "),
        ("popular --model {data} --mean-of 3", "popularity_score"),
        (f"check-model --model {{data}} {WATCHES_ARGS}", "), Movie "),
        (f"check-user 7 --model {{data}} {WATCHES_ARGS}", "watch_count"),
        (
            "validate-ratings --ratings {data}/rating_lines.parquet --output {work}",
            "superseded",
        ),
        (
            f"backfill {WATCHES_ARGS} {MESSAGES_ARGS} --output {{work}}",
            "Committed version 1",
        ),
        (
            f"run-all --movies {{data}}/movie_lines.parquet {MESSAGES_ARGS} --workspace {{work}}",
            "Kiln 3, The",
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_command_prints_expected_output(run, line, shown):
    assert shown in run(line)


@pytest.mark.parametrize(
    "line",
    [
        "publish --tables {data} --messages {work}/out",
        "precompute --model {data} --output {work}/out",
        "--save {work}/out query catalog_ids --data {data}",
        f"archive {MESSAGES_ARGS} --output {{work}}/out",
        f"compact {WATCHES_ARGS} --output {{work}}/out",
        f"stream dedup {MESSAGES_ARGS} {RUN_ONCE_ARGS} --horizon '14 days'",
        f"stream-counts {MESSAGES_ARGS} {RUN_ONCE_ARGS} {WATCHES_ARGS}",
        f"stream-scores {MESSAGES_ARGS} {RUN_ONCE_ARGS} --model {{data}}",
        f"stream-refresh {MESSAGES_ARGS} {RUN_ONCE_ARGS} --model {{data}} {WATCHES_ARGS}",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_parquet_output(run, tmp_path, line):
    run(line)
    assert list((tmp_path / "out").rglob("part-*.parquet"))


def test_serves_latest_model_version_after_release_and_retrain(spark, run, tmp_path):
    registry_args = "--registry {work}/models"
    assert "version 0" in run(f"release --model {{data}} {registry_args}")
    run(f"retrain {registry_args} {WATCHES_ARGS}")
    run(f"stream-answers {REQUESTS_ARGS} {RUN_ONCE_ARGS} {registry_args}")
    assert (
        spark.read.parquet(str(tmp_path / "out" / "answers")).first().model_version == 1
    )


def test_job_error_prints_message_and_exits_nonzero(run):
    assert run("popular --model {work}", status=1).startswith(
        "reelmill: No saved model at"
    )


def test_rejects_horizon_for_non_dedup_stream(run):
    assert "Only dedup" in run(
        f"stream recent {MESSAGES_ARGS} {RUN_ONCE_ARGS} --horizon '1 day'", status=1
    )


def test_rejects_top_n_of_zero(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["popular", "--model", "anywhere", "-n", "0"])
    assert "at least 1" in capsys.readouterr().err


def test_exported_model_loads_in_mllib(spark, run, tmp_path):
    factors = create_literal_df(spark, FACTOR_SCHEMA, [(1, [0.5, 2.0])])
    save_model(FactorModel(factors, factors), str(tmp_path / "model"))
    run("export-mllib --model {work}/model --output {work}/exported")
    assert (
        ALSModel.load(str(tmp_path / "exported")).itemFactors.collect()
        == factors.collect()
    )
